"""Exact medians without a global sort or collecting a column into a single task.

Spark's ``median`` holds every distinct value in one task. Instead, each pass here builds a histogram
and selects the bucket containing the median. If that bucket has multiple distinct values, the
next pass subdivides it. Each pass covers all columns, and one or two passes are usually enough.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farmcredit.functions.literals import double_sql

_BUCKETS = 4096


@dataclass(frozen=True)
class ColumnProfile:
    """Summary statistics of a column's non-null values; all are 0 if there are none."""

    minimum: float = 0.0
    maximum: float = 0.0
    mean: float = 0.0
    median: float = 0.0


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the value at the 1-based ``rank`` among a column's values between ``low`` and ``high``."""

    column: str
    rank: int
    low: float
    high: float

    def values_and_buckets(self) -> tuple[str, str]:
        low = double_sql(self.low)
        high = double_sql(self.high)
        value = f"if({self.column} >= {low} AND {self.column} <= {high}, {self.column}, NULL)"
        return value, f"floor(({value} - {low}) / ({high} - {low}) * {_BUCKETS})"


def _build_histograms(
    df: DataFrame, expr_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a histogram for each (value, bucket) expression pair, as one row per bucket with its rank range.

    Each bucket expression must be non-decreasing in the value.
    """
    structs = ", ".join(
        f"struct({i} AS no, {value} AS value, {bucket} AS bucket)"
        for i, (value, bucket) in enumerate(expr_pairs)
    )
    buckets = (
        df.selectExpr(f"inline(array({structs}))")
        .filter("value IS NOT NULL")
        .groupBy("no", "bucket")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS size",
                    "min(value) AS low",
                    "max(value) AS high",
                    "sum(value) AS total",
                ),
            )
        )
    )
    return buckets.selectExpr(
        "*", "sum(size) OVER (PARTITION BY no ORDER BY bucket) - size AS before"
    )


def _narrow_to_bucket(bucket: Row, column: str, rank: int) -> _RankSearch:
    return _RankSearch(column, rank - bucket.before, bucket.low, bucket.high)


def _narrow_searches(
    df: DataFrame, searches: Sequence[_RankSearch]
) -> dict[_RankSearch, _RankSearch]:
    """Narrow each search to the bucket containing its rank, in a single pass over the data."""
    rank = f"array({', '.join(str(search.rank) for search in searches)})[no]"
    buckets = _build_histograms(
        df, [search.values_and_buckets() for search in searches]
    )
    matches = buckets.filter(f"{rank} > before AND {rank} <= before + size").collect()
    return {
        searches[row.no]: _narrow_to_bucket(
            row, searches[row.no].column, searches[row.no].rank
        )
        for row in matches
    }


def profile_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnProfile]:
    """Compute the minimum, maximum, mean and exact median of columns of finite doubles, ignoring nulls."""
    log_scale_exprs = [
        (name, f"floor(signum({name}) * log1p(abs({name})) * {_BUCKETS})")
        for name in columns
    ]
    median_buckets = (
        _build_histograms(df, log_scale_exprs)
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY no) AS present",
            "min(low) OVER (PARTITION BY no) AS minimum",
            "max(high) OVER (PARTITION BY no) AS maximum",
            "sum(total) OVER (PARTITION BY no) AS grand_total",
        )
        .filter("before <= present DIV 2 AND before + size >= (present + 1) DIV 2")
        .collect()
    )
    searches = [
        _narrow_to_bucket(bucket, columns[bucket.no], rank)
        for bucket in median_buckets
        for rank in ((bucket.present + 1) // 2, bucket.present // 2 + 1)
        if bucket.before < rank <= bucket.before + bucket.size
    ]
    while pending := [
        search for search in dict.fromkeys(searches) if search.low < search.high
    ]:
        narrowed = _narrow_searches(df, pending)
        searches = [narrowed.get(search, search) for search in searches]

    profiles = dict.fromkeys(columns, ColumnProfile())
    for bucket in median_buckets:
        column = columns[bucket.no]
        lower, upper = (search.low for search in searches if search.column == column)
        mean = bucket.grand_total / bucket.present
        profiles[column] = ColumnProfile(
            bucket.minimum, bucket.maximum, mean, (lower + upper) / 2
        )
    return profiles
