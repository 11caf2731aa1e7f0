"""Tests for streaming jobs with duplicates, late data, restarts and crashes."""

import json
import math
import os
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farmcredit.operators.assessment import latest_applications
from farmcredit.plans.farm_gold import build_farm_gold
from farmcredit.plans.layers import read_gold
from farmcredit.sources.raw import raw_path
from farmcredit.sources.tables import Table, Version
from farmcredit.streaming.applications import (
    live_assessments,
    start_daily_decisions,
    start_latest_assessments,
    start_request_service,
)
from farmcredit.streaming.farms import start_farm_service, start_gold_refresh
from farmcredit.streaming.runner import (
    STATE_SETTINGS,
    TriggerConfig,
    read_landing,
    start,
)
from farmcredit.streaming.uploads import load_ledger, start_bronze_loader
from farmcredit.streaming.weather import (
    start_district_rainfall,
    stream_district_rainfall,
)
from tests.awkward import HEADER
from tests.builders import (
    FORM,
    NOON,
    make_application,
    append_parquet_file,
    make_reading,
    make_report,
    request,
    make_stump,
    write_tables,
)
from tests.expected import assert_same_rows, run_reference_sql

EARLIER = NOON - timedelta(days=700)
LATER = NOON + timedelta(days=2)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def model_path(empty_dir):
    return raw_path(empty_dir, "forest_nodes")


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a helper that runs a stream and fails it right after a table commit, forcing a batch replay."""
    original_commit = Version.commit

    def run_until_crash(table_name, start_stream):
        def commit_then_fail(version, notes):
            original_commit(version, notes)
            if f"/{table_name}/" in version.path:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Version, "commit", commit_then_fail)
            start_stream().awaitTermination()

    return run_until_crash


def test_requests_are_processed_exactly_once_across_restarts(
    spark, landing, model_path, output
):
    valid = request(1, json.dumps(FORM))
    malformed = request(2, "{cut")
    for batch in (
        [valid, malformed, valid],
        [malformed, request(3, json.dumps(FORM | {"cibil_score": 500}))],
        [valid],
    ):
        append_parquet_file(landing, "application_requests", batch)
        query = start_request_service(spark, landing, model_path, output)
        query.awaitTermination()
    responses_df = spark.read.parquet(f"{output}/responses").select(
        "request_id", "violations", "tier", "reasons"
    )
    assert sorted(responses_df.collect()) == [
        (1, "", "strong", None),
        (2, "payload", "error", None),
        (3, "", "rejected", "low_score"),
    ]
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_running_stream_replaces_entire_assessment_and_ignores_stale_updates(
    spark, landing, model_path, output
):
    query = start_latest_assessments(
        spark, landing, model_path, output, TriggerConfig(interval="100 milliseconds")
    )
    steps = [
        (
            make_application(5, applicant_id=1, cibil_score=500),
            (5, "rejected", "low_score"),
        ),
        (
            make_application(9, applicant_id=1, submitted_at=EARLIER),
            (5, "rejected", "low_score"),
        ),
        (make_application(6, applicant_id=1, cibil_score=None), (6, "error", None)),
    ]
    try:
        for application, expected in steps:
            append_parquet_file(
                landing,
                "loan_applications",
                [application, make_application(7, applicant_id=None)],
            )
            query.processAllAvailable()
            latest_df = live_assessments(spark, output).read()
            assert latest_df.select("application_id", "tier", "reasons").collect() == [
                expected
            ]
    finally:
        query.stop()


def test_daily_totals_are_not_double_counted_after_crash(
    spark, landing, model_path, output, crash_after_writing
):
    start_stream = partial(start_daily_decisions, spark, landing, model_path, output)
    append_parquet_file(
        landing,
        "loan_applications",
        [make_application(1), make_application(2, loan_term=7)],
    )
    crash_after_writing("daily_decisions", start_stream)
    append_parquet_file(
        landing,
        "loan_applications",
        [make_application(1), make_application(3, received_at=LATER)],
    )
    start_stream().awaitTermination()
    totals = sorted(Table(spark, f"{output}/daily_decisions").read().collect())
    assert totals == [
        (NOON.date(), "error", 1, 0, None, None),
        (NOON.date(), "strong", 2, 1, 20_000_000, 0.95),
    ]


def test_corrections_retract_previous_readings_after_crash(
    spark, landing, output, crash_after_writing
):
    start_stream = partial(start_district_rainfall, spark, landing, output)
    april = date(2024, 4, 30)
    append_parquet_file(
        landing,
        "station_readings",
        [
            make_reading(1, 1),
            make_reading(2, 2, district_id=2),
            make_reading(3, 1, observed_on=april),
        ],
    )
    start_stream().awaitTermination()
    corrections = [
        make_reading(4, 1, district_id=3, rainfall_mm=math.nan),
        make_reading(5, 2, district_id=None, received_at=LATER),
        make_reading(6, 1, received_at=EARLIER),
    ]
    append_parquet_file(landing, "station_readings", corrections)
    crash_after_writing("live_readings", start_stream)
    start_stream().awaitTermination()
    monthly_rows = sorted(Table(spark, f"{output}/district_rainfall").read().collect())
    assert monthly_rows == [
        (1, date(2024, 4, 1), 1, 1, 50.0, 50.0),
        (3, date(2024, 5, 1), 1, 0, None, None),
    ]


def test_new_farm_updates_percentiles_of_existing_farms(
    spark, landing, empty_dir, output, crash_after_writing
):
    start_stream = partial(start_gold_refresh, spark, landing, empty_dir, output)
    append_parquet_file(landing, "farm_reports", [make_report(1, 1)])
    start_stream().awaitTermination()
    append_parquet_file(
        landing,
        "farm_reports",
        [
            make_report(2, 2, crop_yield_kg_ha="3000"),
            make_report(3, 1, reported_at=EARLIER),
        ],
    )
    crash_after_writing("live_farms", start_stream)
    assert read_gold(spark, output).farms.select(
        "report_id", "percentile"
    ).collect() == [(1, 0.5)]
    start_stream().awaitTermination()
    assert sorted(
        read_gold(spark, output).farms.select("report_id", "percentile").collect()
    ) == [(1, 0.25), (2, 0.75)]


def test_reports_are_scored_once_against_current_gold_snapshot(
    spark, tmp_path, landing, output
):
    def rebuild_gold_and_score(yields, incoming_yields):
        farms = [
            make_report(i, i, crop_yield_kg_ha=text) for i, text in enumerate(yields)
        ]
        nodes = make_stump("default_risk", "crop_yield_kg_ha", 5000)
        data_dir = write_tables(
            tmp_path / f"raw{len(yields)}", farm_reports=farms, forest_nodes=nodes
        )
        build_farm_gold(spark, data_dir, output)
        append_parquet_file(
            landing,
            "farm_reports",
            [
                make_report(i, None, crop_yield_kg_ha=text)
                for i, text in incoming_yields.items()
            ],
        )
        start_farm_service(spark, landing, data_dir, output, output).awaitTermination()

    rebuild_gold_and_score(["1000", "3000"], {1: "2000", 2: "9000"})
    rebuild_gold_and_score(
        ["1000", "3000", "4000", "5000"], {1: "2000", 3: "2000", 4: "n/a"}
    )
    scores_df = spark.read.parquet(f"{output}/report_scores").select(
        "report_id", "percentile", "default_probability"
    )
    assert sorted(scores_df.collect()) == [
        (1, 0.5, 0.1),
        (2, 0.75, 0.95),
        (3, 0.25, 0.1),
        (4, 0.5, 0.1),
    ]


def test_files_are_loaded_exactly_once_after_crash(
    spark, landing, output, crash_after_writing
):
    start_stream = partial(start_bronze_loader, spark, landing, output)
    content = f"{HEADER}\n1,1,1,1,1\n1,1,1,1,1\nshort\n"
    Path(landing, "first.csv").write_text(content)
    crash_after_writing("load_ledger", start_stream)
    for name, text in (("same.csv", content), ("empty.csv", "")):
        Path(landing, name).write_text(text)
        os.utime(Path(landing, name), (0, EARLIER.timestamp()))
        start_stream().awaitTermination()
    ledger = sorted(load_ledger(spark, output).read().collect())
    assert ledger == [
        ("empty.csv", "empty", 0, 0),
        ("first.csv", "loaded", 2, 1),
        ("same.csv", "loaded", 2, 1),
    ]
    assert [
        Table(spark, f"{output}/crop_yields_{name}").read().count()
        for name in ("bronze", "quarantine")
    ] == [4, 2]


def test_most_duplicates_are_dropped_before_state_store(
    spark, landing, model_path, output
):
    append_parquet_file(
        landing,
        "application_requests",
        [request(1, "{}")] * 25_000 + [request(2, "{}")],
    )
    query = start_request_service(spark, landing, model_path, output)
    query.awaitTermination()
    assert spark.read.parquet(f"{output}/responses").count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_latest_applications_supports_stateful_streaming(spark, landing, output):
    append_parquet_file(
        landing, "loan_applications", [make_application(1, applicant_id=7)]
    )
    append_parquet_file(
        landing,
        "loan_applications",
        [make_application(2, applicant_id=7, submitted_at=EARLIER)],
    )
    single_file_trigger = TriggerConfig(max_batch_bytes=1)
    latest_df = latest_applications(
        read_landing(spark, landing, "loan_applications", single_file_trigger)
    )
    writer = (
        latest_df.writeStream.outputMode("complete")
        .format("memory")
        .queryName("latest_in_state")
    )
    query = start(spark, writer, output, "latest", single_file_trigger)
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert spark.table("latest_in_state").select(
        "applicant_id", "application_id"
    ).collect() == [(7, 1)]


def test_upsert_compaction_does_not_change_stream_result(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr("farmcredit.streaming.runner.REPLAY_DELIVERIES", 12)
    result_df = stream_district_rainfall(spark, awkward_dir, output)
    assert Table(spark, f"{output}/live_readings").superseded()
    assert_same_rows(
        result_df.toArrow(), run_reference_sql("stream_district_rainfall", awkward_dir)
    )
