"""Helpers for starting streaming queries and replaying stored tables through them."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from farmcredit.session import is_local
from farmcredit.sources.deliveries import split_by_time
from farmcredit.sources.raw import SCHEMAS

REPLAY_DELIVERIES = 3

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STATE_STORE = "spark.sql.streaming.stateStore"
# Deduplication keys never expire, so keep state on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and version retention settings for a stream.

    With an ``interval`` such as ``"1 minute"``, the stream runs until stopped. Without one, it processes
    all available data and terminates, which suits scheduled runs. Of the superseded table versions written
    by the current run, ``keep_versions`` are retained for slow readers and older ones are deleted.
    """

    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30
    keep_versions: int = 3


AVAILABLE_NOW = TriggerConfig()


def create_landing_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Create a stream reader that processes each landed file once, regardless of its modification time."""
    # By default, Spark launches one task per file in a batch just to look up its size.
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, max(spark.sparkContext.defaultParallelism, 16))
    return spark.readStream.options(
        maxBytesPerTrigger=trigger_config.max_batch_bytes, maxFileAge="36500d"
    )


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of the raw table ``table_name``."""
    return (
        create_landing_reader(spark, trigger_config)
        .schema(SCHEMAS[table_name])
        .parquet(landing_dir)
        .drop("remarks")
    )


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_checkpoint_dir(output_dir: str, stream_name: str) -> str:
    """Return the checkpoint location for the named stream."""
    return f"{output_dir}/checkpoints/{stream_name}"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    stream_name: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start or resume the named stream. The query copies the session configuration at startup."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_default_settings(spark, settings):
        return (
            writer.trigger(**trigger_kwargs)
            .option("checkpointLocation", get_checkpoint_dir(output_dir, stream_name))
            .start()
        )


def land_rows(delivery: DataFrame, landing_dir: str) -> None:
    """Add a delivery to a landing folder as Parquet files."""
    delivery.drop("remarks").write.mode("append").parquet(landing_dir)


def replay_history(
    history_df: DataFrame,
    landing_dir: str,
    start_stream: Callable[[str], StreamingQuery],
    arrival: str = "received_at",
    land: Callable[[DataFrame, str], object] = land_rows,
) -> None:
    """Replay ``history_df`` through a stream in arrival order, stopping and resuming the query between batches."""
    for batch_df in split_by_time(history_df, arrival, REPLAY_DELIVERIES):
        land(batch_df, landing_dir)
        start_stream(landing_dir).awaitTermination()
