"""Streaming ingestion of uploaded crop-yield CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farmcredit.catalog import job
from farmcredit.operators.bronze import load_bronze
from farmcredit.plans.uploads import CROP_YIELDS
from farmcredit.sources.landing import (
    read_batch_file_paths,
    land_uploads,
    read_lines,
    with_file_names,
)
from farmcredit.sources.local import create_small_dataframe
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import KeyedTable, Table
from farmcredit.sources.workspace import resolve_output_dir
from farmcredit.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_checkpoint_dir,
    create_landing_reader,
    replay_history,
    start,
)

BRONZE_TABLE = f"{CROP_YIELDS}_bronze"
QUARANTINE_TABLE = f"{CROP_YIELDS}_quarantine"
LEDGER_TABLE = "load_ledger"
LEDGER_SCHEMA = (
    "file_name string, load_state string, loaded_rows bigint, quarantined_rows bigint"
)


def load_ledger(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that tracks the load status of each landed file."""
    return KeyedTable(
        spark, f"{output_dir}/{LEDGER_TABLE}", ["file_name"], lambda df: df.distinct()
    )


@job
def start_bronze_loader(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest each new CSV file exactly once into the bronze and quarantine tables, and record it in ``load_ledger``."""
    bronze_table = Table(spark, f"{output_dir}/{BRONZE_TABLE}")
    quarantine_table = Table(spark, f"{output_dir}/{QUARANTINE_TABLE}")
    ledger_table = load_ledger(spark, output_dir)

    def load_batch(lines_df: DataFrame, batch_id: int) -> None:
        load_result = load_bronze(lines_df, landing_dir)
        entries_df = load_result.ledger(
            bronze_table.append(load_result.rows, batch_id),
            quarantine_table.append(load_result.quarantine, batch_id),
        )
        batch_files_df = read_batch_file_paths(
            spark, get_checkpoint_dir(output_dir, BRONZE_TABLE), batch_id
        )
        empty_files_df = with_file_names(
            batch_files_df.join(load_result.files, "file_path", "left_anti"),
            landing_dir,
        )
        ledger_table.upsert(
            entries_df.union(
                empty_files_df.selectExpr("file_name", "'empty'", "0L", "0L")
            )
        )
        ledger_table.expire(pace.keep_versions)

    writer = read_lines(
        create_landing_reader(spark, pace), landing_dir
    ).writeStream.foreachBatch(load_batch)
    return start(spark, writer, output_dir, BRONZE_TABLE, pace)


@job
def stream_csv_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all uploads through the bronze loader in arrival order and return the load ledger.

    Returns one row per file with its status (``loaded``, ``empty`` or ``refused``) and its bronze and
    quarantine row counts. Files with identical content but different names are all loaded.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    landing_dir = f"{output_dir}/landing/{BRONZE_TABLE}"
    replay_history(
        read_raw(spark, data_dir, "crop_yield_files"),
        landing_dir,
        lambda source_dir: start_bronze_loader(spark, source_dir, output_dir),
        arrival="landed_at",
        land=land_uploads,
    )
    ledger_table = load_ledger(spark, output_dir)
    return (
        ledger_table.read()
        if ledger_table.exists()
        else create_small_dataframe(spark, [], LEDGER_SCHEMA)
    )
