"""Uploaded crop-yield CSV files, from the landing folder through bronze and silver to gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import FARM_SCORE, MEASURES
from farmcredit.functions.csv_text import (
    flag_duplicate_names,
    column_names,
    extract_first_line,
    split_fields,
)
from farmcredit.functions.parsing import parse_id
from farmcredit.operators.bronze import BRONZE_COLUMNS, load_bronze
from farmcredit.operators.farms import (
    RECORD_FIELDS,
    join_district_conditions,
    current_reports,
    parse_reports,
    reconcile_farm_records,
)
from farmcredit.operators.joins import lookup_join
from farmcredit.operators.keyed import get_latest_per_key
from farmcredit.operators.scoring import STANDARD_DESIGN, ScoreDesign
from farmcredit.plans import inputs
from farmcredit.plans.layers import (
    MEASURES_SCHEMA,
    SILVER_SCHEMA,
    publish_gold_from_silver,
    publish_silver,
)
from farmcredit.sources.landing import land_uploads, read_lines
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import materialize, resolve_output_dir

CROP_YIELDS = "crop_yields"
RECORDS_SCHEMA = f"file_name string, line_id bigint, farmer_id bigint, district_id bigint, {MEASURES_SCHEMA}"


@job
def normalize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each uploaded file's headers to column names and flag name collisions.

    Returns one row per file and header field, showing ahead of ingestion which files would be rejected. The header
    is a file's first non-empty line.
    """
    headers_df = (
        read_raw(spark, data_dir, "crop_yield_files")
        .withColumn("header", extract_first_line("csv_text"))
        .filter("header != ''")
        .withColumn("raw_header", split_fields("header"))
        .withColumn("column_name", column_names("raw_header"))
        .withColumns(
            {
                "collides": flag_duplicate_names("column_name"),
                "column_no": F.expr("sequence(1, size(raw_header))"),
            }
        )
    )
    return headers_df.selectExpr(
        "file_name", "inline(arrays_zip(column_no, raw_header, column_name, collides))"
    )


def publish_bronze(
    spark: SparkSession, landing_dir: str, table_prefix: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``<table_prefix>_bronze`` and ``<table_prefix>_quarantine`` from landed files, and return bronze."""
    load_result = load_bronze(read_lines(spark.read, landing_dir), landing_dir, columns)
    Table(spark, f"{table_prefix}_quarantine").replace(load_result.quarantine)
    return Table(spark, f"{table_prefix}_bronze").replace(load_result.rows)


def _publish_crop_yield_bronze(
    spark: SparkSession, data_dir: str, output_dir: str, landing_dir: str | None
) -> DataFrame:
    if landing_dir is None:
        landing_dir = resolve_output_dir(spark, None)
        land_uploads(read_raw(spark, data_dir, "crop_yield_files"), landing_dir)
    return publish_bronze(
        spark, landing_dir, f"{output_dir}/{CROP_YIELDS}", BRONZE_COLUMNS
    )


def _parse_and_quarantine_farms(bronze_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse bronze IDs and measures, overwriting ``farms_quarantine`` with rows that lack a valid ``farmer_id``."""
    is_invalid_farmer_id = parse_id("farmer_id").isNull()
    Table(bronze_df.sparkSession, f"{output_dir}/farms_quarantine").replace(
        bronze_df.filter(is_invalid_farmer_id).selectExpr(
            "file_name", *BRONZE_COLUMNS, "'no readable farmer_id' AS reason"
        )
    )
    return (
        parse_reports(bronze_df.filter(~is_invalid_farmer_id))
        .withColumns({name: parse_id(name) for name in ("farmer_id", "district_id")})
        .select("file_name", "split_start", "line_id", "farmer_id", *RECORD_FIELDS)
    )


@job
def ingest_csv_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest CSV files into a bronze table of raw strings, quarantining malformed lines and files.

    Returns one row per data line, including duplicates, with fields matched by header name. Every line break ends
    a record, even inside quotes. Lines with unbalanced quotes or the wrong field count, and files whose headers
    collide, are quarantined with a reason. The stored table keeps unexpected columns in ``other_fields``.

    Reads the files in ``landing_dir``; if it is omitted, the uploads in ``crop_yield_files`` are first written out
    as files. Overwrites the tables ``crop_yields_bronze`` and ``crop_yields_quarantine``.
    """
    bronze_df = _publish_crop_yield_bronze(
        spark, data_dir, resolve_output_dir(spark, output_dir), landing_dir
    )
    return bronze_df.select("file_name", *BRONZE_COLUMNS)


@job
def score_csv_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    design: ScoreDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Process CSV files into a gold table with one scored farm record per line.

    Overwrites the tables written by ``ingest_csv_bronze``, then ``farms_silver`` and ``farmers_scored_gold``.
    Rows without a valid ``farmer_id`` go to ``farms_quarantine``. A farmer can have multiple records
    here, so other jobs reject this gold table; use ``consolidate_farm_sources`` to build one they accept.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    records_df = _parse_and_quarantine_farms(
        _publish_crop_yield_bronze(spark, data_dir, output_dir, landing_dir), output_dir
    )
    farms_df = join_district_conditions(
        records_df, inputs.district_conditions(spark, data_dir), "line_id"
    )
    publish_silver(farms_df, output_dir, RECORDS_SCHEMA)
    gold_df = publish_gold_from_silver(spark, output_dir, design, row_id="line_id")
    return gold_df.select(
        "file_name", "farmer_id", "district_id", *MEASURES, FARM_SCORE
    )


@job
def consolidate_farm_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: ScoreDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Reconcile each farmer's current report with their latest uploaded record, and score the merged records.

    Returns one row per farmer in either source. The newer record takes precedence and its nulls are filled from
    the other; ``conflict_count`` is the number of conflicting fields. Overwrites the same tables as
    ``score_csv_to_gold``, but with one row per farmer, so other jobs can use the output directory as ``gold_dir``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    records_df = _parse_and_quarantine_farms(
        _publish_crop_yield_bronze(spark, data_dir, output_dir, None), output_dir
    )
    files_df = read_raw(spark, data_dir, "crop_yield_files")
    arrival_times_df = files_df.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at")
    )
    timestamped_df = lookup_join(
        records_df, materialize(arrival_times_df), "file_name", row_id="line_id"
    )
    uploads_df = get_latest_per_key(
        timestamped_df,
        ["farmer_id"],
        ["landed_at", "file_name", "split_start", "line_id"],
    )
    reports_df = parse_reports(
        current_reports(
            read_raw(spark, data_dir, "farm_reports").select(*inputs.REPORT_COLUMNS)
        )
    )
    farms_df = join_district_conditions(
        reconcile_farm_records(reports_df, uploads_df),
        inputs.district_conditions(spark, data_dir),
        "farmer_id",
    )
    publish_silver(
        farms_df,
        output_dir,
        f"{SILVER_SCHEMA}, lead_source string, borrowed_count int, conflict_count int",
    )
    gold_df = publish_gold_from_silver(spark, output_dir, design)
    return gold_df.select(
        "farmer_id",
        "lead_source",
        *RECORD_FIELDS,
        "borrowed_count",
        "conflict_count",
        FARM_SCORE,
    )
