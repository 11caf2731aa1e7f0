"""Tests for the command-line interface."""

import pytest

from farmcredit.catalog import get_jobs
from farmcredit.cli import build_parser, main
from farmcredit.operators.scoring import ScoreDesign
from farmcredit.sources.raw import raw_path
from farmcredit.sources.tables import Table
from tests.expected import assert_same_rows, run_reference_sql


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert [name for name in get_jobs() if name not in help_text] == []


def test_options_are_parsed_into_typed_arguments():
    parse = build_parser().parse_args
    assert parse(
        ["build_farm_gold", "--data-dir", "in", "--design", '{"mean": 700}']
    ).design == ScoreDesign(mean=700)
    assert parse(
        ["merge_farm_updates", "--data-dir", "in", "--cut-offs", '["2024-01-01"]']
    ).cut_offs == ["2024-01-01"]
    assert parse(["rank_farm_actions", "--data-dir", "in", "--top", "1"]).top == 1
    with pytest.raises(SystemExit):
        parse(["build_farm_gold"])


def test_result_is_printed_or_saved(spark, awkward_dir, tmp_path, capsys):
    main(["top_feature_summary", "--data-dir", awkward_dir])
    assert "approval_candidate" in capsys.readouterr().out
    main(["top_feature_summary", "--data-dir", awkward_dir, "--save-as", str(tmp_path)])
    assert Table(spark, str(tmp_path)).read().count() == 3


def test_streaming_job_processes_landing_directory(spark, awkward_dir, tmp_path):
    landing_dir = raw_path(awkward_dir, "station_readings")
    main(
        [
            "start_district_rainfall",
            "--landing-dir",
            landing_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    output_df = Table(spark, f"{tmp_path}/district_rainfall").read()
    assert_same_rows(
        output_df.toArrow(), run_reference_sql("stream_district_rainfall", awkward_dir)
    )
