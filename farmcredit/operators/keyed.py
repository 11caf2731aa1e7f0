"""Per-key deduplication and row selection. Rows are reduced map-side first, so hot keys add no extra cost."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    String columns are added to the grouping key. This does not change the result for exact
    duplicates, but it lets Spark use a hash aggregate instead of a sort aggregate.
    """
    return df.dropDuplicates(
        [key, *(name for name, dtype in df.dtypes if dtype == "string")]
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Streaming version of ``deduplicate``: emit each integer key once, however late its duplicates arrive.

    Spark's stateful operator would shuffle all duplicates of a key to one task, so each input task
    first deduplicates within every Arrow batch.
    """

    @F.arrow_udf("boolean")
    def first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), dtype=bool)
        is_first[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return stream.filter(first_in_batch.asNondeterministic()(key)).dropDuplicates([key])


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    across: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row for each key, according to ``order``. Supports batch and streaming DataFrames.

    ``across`` maps output columns to aggregates that are computed over all of a key's rows instead.
    """
    across = across or {}
    value_cols = [
        name for name in df.columns if name not in keys and name not in across
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("latest")
    grouped = df.groupBy(*keys).agg(
        latest, *(column.alias(name) for name, column in across.items())
    )
    return grouped.select(*keys, "latest.*", *across)


def get_top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with a 1-based row number in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {k}")
