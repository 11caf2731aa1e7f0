"""Shared helpers for corpus operators: text cleanup, row keys, repartitioning and joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.operators.joins import MAX_SALT_BUCKETS, salted_join
from farmcredit.sources.workspace import ship_library, materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HOT_KEY_THRESHOLD = 1000


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, for use in keys instead of the full text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct into columns, replacing ``text`` and recomputing ``n_chars`` if present."""
    docs = df.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size in bytes, unless already configured.

    A worker's memory use is a few dozen times the size of its batch or its longest text.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_small_input(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes < df.sparkSession.sparkContext.defaultParallelism * BATCH_BYTES
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to use every core. Return larger inputs unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if _is_small_input(df)
        else df
    )


def repartition_and_materialize_if_small(df: DataFrame, staging_dir: str) -> DataFrame:
    """Repartition and materialize a small input, so Spark can't push an expensive filter below the repartition."""
    return (
        materialize_as_parquet(repartition_if_small(df), staging_dir)
        if _is_small_input(df)
        else df
    )


def attach_findings(docs: DataFrame, findings: DataFrame, column: str) -> DataFrame:
    """Left join ``column`` from ``findings`` onto ``docs``, leaving it null for unmatched rows.

    ``findings`` must have at most one row per ``doc_id`` and ``text_hash`` (the ``xxhash64`` of the text).
    The hash distinguishes rows with duplicate or null ids and distributes them across partitions.
    """
    keyed_docs = docs.drop(column).select(
        F.struct("*").alias("doc"), F.xxhash64("text").alias("own_hash")
    )
    return keyed_docs.join(
        findings, F.expr("doc.doc_id <=> doc_id AND own_hash = text_hash"), "left"
    ).select("doc.*", column)


def find_hot_keys(key_counts: DataFrame, key: str) -> list:
    """Return up to ``MAX_SALT_BUCKETS`` hot keys, in descending order of ``n_rows``.

    Any key excluded by this limit holds at most ``1 / MAX_SALT_BUCKETS`` of the rows.
    """
    hot_keys = (
        key_counts.filter(F.col("n_rows") >= _HOT_KEY_THRESHOLD)
        .orderBy(F.desc("n_rows"))
        .limit(MAX_SALT_BUCKETS)
    )
    return [row[key] for row in hot_keys.select(key).collect()]


def join_with_key_counts(
    facts: DataFrame, key_counts: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a materialized per-key aggregate, salting the hot keys identified by ``n_rows``."""
    return salted_join(
        facts,
        key_counts.drop("n_rows"),
        key,
        hot=find_hot_keys(key_counts, key),
        row_id=row_id,
        how=how,
    )
