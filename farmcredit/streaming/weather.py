"""Streaming jobs for weather station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farmcredit.catalog import job
from farmcredit.operators.weather import (
    READING_KEYS,
    clean_readings,
    get_latest_readings,
    aggregate_monthly_rainfall,
)
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import KeyedTable, Table
from farmcredit.sources.workspace import resolve_output_dir
from farmcredit.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing,
    replay_history,
    start,
)

READINGS_TABLE = "live_readings"
RAINFALL_TABLE = "district_rainfall"


def _latest_readings_sorted_by_month(readings: DataFrame) -> DataFrame:
    """Sort the latest readings by month within partitions, so Parquet statistics let a batch skip unaffected months."""
    return get_latest_readings(readings).sortWithinPartitions("observed_month")


@job
def start_district_rainfall(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``district_rainfall``, retracting readings that are superseded by corrections.

    A correction can change a reading's district but not its month, so each micro-batch recomputes
    only the affected months from ``live_readings`` and leaves the others unchanged.
    """
    readings_table = KeyedTable(
        spark,
        f"{output_dir}/{READINGS_TABLE}",
        READING_KEYS,
        _latest_readings_sorted_by_month,
    )
    rainfall_table = Table(spark, f"{output_dir}/{RAINFALL_TABLE}")

    def refresh_rainfall(batch_df: DataFrame, _batch_id: int) -> None:
        upserted_df = readings_table.upsert(
            clean_readings(batch_df).drop("soil_quality")
        )
        totals_df = aggregate_monthly_rainfall(readings_table.read())
        if rainfall_table.exists():
            is_affected_month = F.col("observed_month").isin(
                upserted_df.agg(F.collect_set("observed_month")).first()[0]
            )
            totals_df = totals_df.filter(is_affected_month).unionByName(
                rainfall_table.read().filter(~is_affected_month)
            )
        rainfall_table.replace(totals_df)
        for table in (readings_table, rainfall_table):
            table.expire(pace.keep_versions)

    writer = read_landing(
        spark, landing_dir, "station_readings", pace
    ).writeStream.foreachBatch(refresh_rainfall)
    return start(spark, writer, output_dir, RAINFALL_TABLE, pace)


@job
def stream_district_rainfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the station feed through the rainfall stream and return its output table.

    Returns one row per district and month that still has a reading after all corrections. The mean and maximum
    are computed over valid values only.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    replay_history(
        read_raw(spark, data_dir, "station_readings"),
        f"{output_dir}/landing/{RAINFALL_TABLE}",
        lambda landing_dir: start_district_rainfall(spark, landing_dir, output_dir),
    )
    return Table(spark, f"{output_dir}/{RAINFALL_TABLE}").read()
