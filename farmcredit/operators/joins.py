"""Joins that handle data skew, where one farmer, applicant or value accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SALT_BUCKETS = 1024
MAX_BROADCAST_BYTES = 32 * 2**20
# Pre-aggregating to one row per day only pays off once a key exceeds a few years' worth of daily rows.
HOT_KEY_MIN_ROWS = 1000


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets to distribute a hot key across."""
    return min(
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16),
        MAX_SALT_BUCKETS,
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to ``MAX_SALT_BUCKETS`` keys, including every key with more than one task's share of the rows."""
    return (
        df.filter(f"{key} IS NOT NULL")
        .freqItems([key], 1 / get_salt_bucket_count(df))
        .first()[0]
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    hot: Sequence,
    row_id: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Inner or left join a large fact table to a ``lookup`` table with few rows per key, salting hot keys.

    Fact rows with a ``hot`` or null key are salted with a hash of ``row_id``, and only the lookup
    rows of hot keys are replicated across the salt buckets. The choice of hot keys does not affect
    the result. ``where`` is an additional join condition.
    """
    num_buckets = get_salt_bucket_count(lookup)
    is_hot = F.col(key).isin(list(hot))
    # A nullable salt would make the optimizer push down a not-null filter that recomputes the join key.
    salt = F.expr(f"coalesce(pmod(xxhash64({row_id}), {num_buckets}), 0)")
    salted = facts.withColumn(
        "_salt", F.when(is_hot | F.isnull(key), salt).otherwise(0)
    )
    max_salt = F.when(is_hot, num_buckets - 1).otherwise(0)
    replicated = lookup.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), max_salt))
    ).withColumnRenamed(key, "_key")
    condition = F.expr(f"{key} = _key AND _salt = _copy")
    return salted.join(
        replicated, condition if where is None else condition & where, how
    ).drop("_salt", "_copy", "_key")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, measured as uncompressed JSON, is small enough to broadcast."""
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, *, row_id: str, how: str = "left"
) -> DataFrame:
    """Inner or left join to a ``lookup`` table that is usually, but not always, small.

    Uses a broadcast join if the lookup's measured size allows, and a salted shuffle join otherwise.
    Hot keys can't be detected on a stream, but its micro-batches are bounded in size.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    hot_keys = [] if facts.isStreaming else find_hot_keys(facts, key)
    return salted_join(facts, lookup, key, hot=hot_keys, row_id=row_id, how=how)


def _preaggregate_hot_keys(df: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Drop rows with a null key or day, and aggregate hot keys to their maximum ``value`` per day.

    The sketch detects any key with at least 1 / ``MAX_SALT_BUCKETS`` of the rows. Unlike ``find_hot_keys``
    it returns counts, so rare keys are excluded, and the hot-key branch is pruned from the plan if no key is hot.
    """
    keyed = df.filter(f"{key} IS NOT NULL")
    top_keys = keyed.selectExpr(
        f"approx_top_k({key}, {MAX_SALT_BUCKETS}, {4 * MAX_SALT_BUCKETS})"
    ).first()[0]
    is_hot = F.col(key).isin(
        [item for item, count in top_keys if count > HOT_KEY_MIN_ROWS]
    )
    valid = keyed.filter(f"{day} IS NOT NULL")
    daily_max = valid.filter(is_hot).groupBy(key, day).agg(F.max(value).alias(value))
    return valid.filter(~is_hot).unionByName(daily_max)


def as_of_join(
    requests: DataFrame, history: DataFrame, key: str, day: str, order: Sequence[str]
) -> DataFrame:
    """Return the history row in effect for each distinct requested key and day.

    Both sides have ``key`` and the date column ``day``; in ``history`` this is the date the row became
    available. Of the rows available on or before a requested day, the last by ``order`` is returned;
    unmatched requests are dropped. Rows are shuffled once, by key. Only hot keys are pre-aggregated to
    one row per side and day, which bounds their cost by the number of distinct days.
    """
    fields = [
        *order,
        *(name for name in history.columns if name not in (key, day, *order)),
    ]
    history_df = _preaggregate_hot_keys(
        history.select(key, day, F.struct(*fields).alias("known")), key, day, "known"
    )
    requests_df = _preaggregate_hot_keys(
        requests.selectExpr(key, day, "true AS requested"), key, day, "requested"
    )
    # Requests sort after history rows of the same day. Keeping only the day's last request deduplicates them.
    key_window = Window.partitionBy(key).orderBy(day, F.asc_nulls_first("requested"))
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = history_df.unionByName(
        requests_df, allowMissingColumns=True
    ).withColumns(
        {
            "known": F.max("known").over(running_window),
            "next_day": F.lead(day).over(key_window),
        }
    )
    matched = timeline.filter(
        f"requested AND next_day IS DISTINCT FROM {day} AND known IS NOT NULL"
    )
    return matched.select(key, day, "known.*")
