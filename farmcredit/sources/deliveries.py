"""Split historical data into time-ordered batches to simulate incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmcredit.functions.times import is_before


def split_at_cutoffs(
    df: DataFrame, time_column: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split rows at ascending, exclusive ``cutoffs``. The last batch holds the rest, including null timestamps."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = is_before(time_column, cutoff)
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff | F.isnull(time_column))
    return [*batches, df]


def split_by_time(df: DataFrame, time_column: str, num_batches: int) -> list[DataFrame]:
    """Split rows into ``num_batches`` batches of roughly equal size, oldest batch first."""
    if num_batches < 2:
        return [df]
    cutoffs = F.percentile_approx(
        time_column, [i / num_batches for i in range(1, num_batches)], 100
    )
    return split_at_cutoffs(
        df, time_column, df.agg(cutoffs.cast("array<string>")).first()[0] or []
    )
