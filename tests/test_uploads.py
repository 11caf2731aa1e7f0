"""Tests for CSV upload ingestion. All files are synthetic, and some are deliberately malformed."""

import csv
import io
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import PythonException

from farmcredit.operators.bronze import BRONZE_COLUMNS
from farmcredit.plans.layers import read_gold
from farmcredit.plans.source_files import load_source_files
from farmcredit.plans.uploads import (
    consolidate_farm_sources,
    ingest_csv_bronze,
    normalize_csv_headers,
    score_csv_to_gold,
)
from farmcredit.sources.files import Folder
from farmcredit.sources.landing import read_batch_file_paths, land_uploads, read_lines
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import Table
from farmcredit.streaming.uploads import (
    load_ledger,
    start_bronze_loader,
    stream_csv_bronze,
)
from tests.awkward import CSV_FILES, HEADER
from tests.builders import NOON, make_report, write_tables
from tests.expected import assert_same_rows, run_reference_sql, collect_rows


def uploads(csv_texts):
    return [
        {"file_name": f"{i}.csv", "landed_at": NOON, "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(1)
    csv_texts = []
    expected = Counter()
    for i in range(60):
        columns, buffer = rng.sample(BRONZE_COLUMNS, rng.randint(1, 7)), io.StringIO()
        writer_options = {
            "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            "lineterminator": rng.choice(["\n", "\r\n"]),
        }
        writer = csv.DictWriter(buffer, columns, **writer_options)
        writer.writeheader()
        for _ in range(20):
            row = {
                name: "".join(rng.choices('a ,""\t\\#é🌱', k=rng.randrange(5)))
                for name in columns
            }
            writer.writerow(row)
            expected[
                (f"{i}.csv", *(row.get(name) or None for name in BRONZE_COLUMNS))
            ] += 1
        csv_texts.append(buffer.getvalue())
    loaded_df = ingest_csv_bronze(
        spark, write_tables(tmp_path, crop_yield_files=uploads(csv_texts))
    )
    assert Counter(loaded_df.collect()) == expected


@pytest.mark.parametrize(
    "csv_job", [normalize_csv_headers, ingest_csv_bronze, stream_csv_bronze]
)
def test_fuzzed_csv_results_match_reference_sql(spark, tmp_path, csv_job):
    rng = random.Random(1)
    tokens = [
        "Farmer ID",
        "crop name",
        ",",
        ",",
        '"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\ufeff",
        " ",
        "1",
    ]
    csv_texts = [
        "".join(rng.choices(tokens, k=rng.choice([1, 2, 4, 30]))) for _ in range(300)
    ]
    data_dir = write_tables(tmp_path, crop_yield_files=uploads(csv_texts))
    assert_same_rows(
        csv_job(spark, data_dir).toArrow(),
        run_reference_sql(csv_job.__name__, data_dir),
    )


def test_invalid_lines_files_and_farmer_ids_are_quarantined_with_reason(
    spark, empty_dir, tmp_path
):
    landing = tmp_path / "landing folder"
    landing.mkdir()
    for name in ("plain.csv", "quotes.csv", "collision.csv"):
        (landing / f"50% + {name}").write_bytes(CSV_FILES[name].encode())
    gold_df = score_csv_to_gold(spark, empty_dir, str(tmp_path), str(landing))
    assert Counter(row.file_name for row in gold_df.collect()) == {
        "50% + plain.csv": 3,
        "50% + quotes.csv": 2,
    }

    reasons = dict(
        Table(spark, f"{tmp_path}/crop_yields_quarantine")
        .read()
        .select("line", "reason")
        .collect()
    )
    assert len(reasons) == 6
    assert reasons['"cut off,Rice,9,700'] == "unbalanced quotes"
    assert reasons["short,1"] == "2 fields under a header of 4"
    assert reasons["Farmer ID,Farm Size (ha),farm_size_ha"].endswith(
        '["Farm Size (ha)","farm_size_ha"]'
    )
    assert {
        row.farmer_id
        for row in Table(spark, f"{tmp_path}/farms_quarantine").read().collect()
    } == {"x", None}
    with pytest.raises(ValueError, match="not per farmer"):
        read_gold(spark, str(tmp_path))


def test_header_applies_to_all_file_splits(spark, empty_dir, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = ["\ufeff", *[""] * 1500, HEADER, *(f"{i},1,2,3,4" for i in range(1000))]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    assert (
        read_lines(spark.read, str(tmp_path)).select("split_start").distinct().count()
        > 5
    )
    rows = ingest_csv_bronze(spark, empty_dir, landing_dir=str(tmp_path)).collect()
    assert sorted((int(row.farmer_id), row.crop_yield_kg_ha) for row in rows) == [
        (i, "4") for i in range(1000)
    ]


def test_land_uploads_is_idempotent_on_hadoop_only_filesystem(
    spark, awkward_dir, tmp_path
):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.uploads.link./data", tmp_path.as_uri())
    for _ in range(2):
        land_uploads(
            read_raw(spark, awkward_dir, "crop_yield_files"),
            "viewfs://uploads/data/landing",
        )
    output_dir = "viewfs://uploads/data/output"
    start_bronze_loader(
        spark, "viewfs://uploads/data/landing", output_dir
    ).awaitTermination()
    bronze = Table(spark, f"{output_dir}/crop_yields_bronze")
    ledger = load_ledger(spark, output_dir)
    bronze_df = bronze.read().select("file_name", *BRONZE_COLUMNS)
    assert_same_rows(
        bronze_df.toArrow(), run_reference_sql("ingest_csv_bronze", awkward_dir)
    )
    assert_same_rows(
        ledger.read().toArrow(), run_reference_sql("stream_csv_bronze", awkward_dir)
    )


@pytest.mark.parametrize(
    "csv_job", [ingest_csv_bronze, score_csv_to_gold, stream_csv_bronze]
)
def test_loads_file_with_long_name(spark, tmp_path, csv_job):
    upload = uploads([f"{HEADER}\n1,1,1,1,1\n"])[0] | {
        "file_name": "खरीफ_फसल_उपज_" * 23 + ".csv"
    }
    loaded_df = csv_job(spark, write_tables(tmp_path, crop_yield_files=[upload]))
    assert [row.file_name for row in loaded_df.collect()] == [upload["file_name"]]


def test_bronze_preserves_columns_from_weather_and_loan_files(spark, tmp_path):
    csv_texts = [
        "District ID,Rainfall (mm),Soil Quality\n4, 812 ,\n",
        'Loan ID,Principal\n7,"1,250"\n',
    ]
    ingest_csv_bronze(
        spark,
        write_tables(tmp_path / "raw", crop_yield_files=uploads(csv_texts)),
        str(tmp_path),
    )
    bronze_df = (
        Table(spark, f"{tmp_path}/crop_yields_bronze").read().orderBy("file_name")
    )
    assert bronze_df.select("district_id", "other_fields").collect() == [
        ("4", {"rainfall_mm": " 812 ", "soil_quality": ""}),
        (None, {"loan_id": "7", "principal": "1,250"}),
    ]


def test_land_uploads_raises_if_landing_dir_is_not_shared_with_executors(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "create", lambda folder: None)
    with pytest.raises(PythonException, match="not shared"):
        land_uploads(read_raw(spark, awkward_dir, "crop_yield_files"), str(tmp_path))


def test_micro_batch_processes_only_its_own_files(spark, tmp_path, settings):
    settings({"spark.sql.streaming.fileSource.log.compactInterval": "2"})
    landing = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing.mkdir()
    for names in (["a.csv", "b +%.csv"], ["c.csv"]):
        for name in names:
            (landing / name).write_text(HEADER if "%" in name else "")
        start_bronze_loader(spark, str(landing), output_dir).awaitTermination()
    (batch_file,) = read_batch_file_paths(
        spark, f"{output_dir}/checkpoints/crop_yields_bronze", 1
    ).collect()
    assert batch_file.file_path.endswith("/c.csv")
    statuses = sorted(
        row[:2] for row in load_ledger(spark, output_dir).read().collect()
    )
    assert statuses == [("a.csv", "empty"), ("b +%.csv", "loaded"), ("c.csv", "empty")]


def test_source_files_are_parsed_into_typed_records(spark, tmp_path):
    files = {
        "district_conditions/a.csv": 'DISTRICT ID,DISTRICT NAME,RAINFALL MM,SOIL QUALITY\n1," A, ""B""", 800.5,N/A\n',
        "station_readings/a.csv": "RAINFALL MM,READING ID,RECEIVED AT,SOIL QUALITY\nNaN,2,2024-06-01 12:00:00,10.0\n",
        "loan_history/a.csv": "LOAN ID,ISSUED ON,PRINCIPAL\n3,2024-07-01,-5\nshort\n",
        "loan_history/b.csv": "PRINCIPAL,ISSUED ON,LOAN ID\n-5,2024-07-01,3\n",
    }
    for name, text in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_text(text)
    records = collect_rows(
        load_source_files(spark, f"{tmp_path}/landing", str(tmp_path)).orderBy(
            "record_id"
        )
    )
    assert [
        [value for value in record.values() if value is not None] for record in records
    ] == [
        ["district_conditions", 1, 1, 1, ' A, "B"', 800.5],
        ["station_readings", 2, 1, NOON, 10.0],
        ["loan_history", 3, 2, date(2024, 7, 1), -5],
    ]
    assert (
        Table(spark, f"{tmp_path}/loan_history_quarantine").read().first().line
        == "short"
    )


def test_consolidation_prefers_latest_source_and_fills_nulls_from_other(
    spark, tmp_path
):
    csv_texts = [
        f"{HEADER}\n1,9,9,9,9\n2,1,5,,2000\n",
        f"{HEADER}\n1,8,8,8,8\n1,,3,100.0,n/a\n4,,1,,500\n",
    ]
    reports = [
        make_report(1, 1, reported_at=NOON - timedelta(days=1)),
        make_report(2, 2, farm_size_ha="?"),
        make_report(3, 3),
    ]
    data_dir = write_tables(
        tmp_path / "raw", crop_yield_files=uploads(csv_texts), farm_reports=reports * 2
    )
    assert sorted(
        row[:-1]
        for row in consolidate_farm_sources(spark, data_dir, str(tmp_path)).collect()
    ) == [
        (1, "upload", 1, 3, 100, 2000, 2, 1),
        (2, "form", 1, 5, 100, 2000, 1, 0),
        (3, "form", 1, 2, 100, 2000, 0, 0),
        (4, "upload", None, 1, 100, 500, 0, 0),
    ]
    assert read_gold(spark, str(tmp_path)).population.size == 4
