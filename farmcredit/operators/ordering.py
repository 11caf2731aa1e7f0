"""Exact ranking and window operations for groups that are too large for a single task.

A standard window shuffles an entire group to one task. These operators split the sort order into
blocks, run the window within each block, and pass only a summary between blocks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farmcredit.operators.joins import get_salt_bucket_count

_BLOCK = "_block"
_BOUNDARIES_PER_TASK = 4


def _preceding_rows_window(keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_running_totals(
    counts: DataFrame,
    value_col: str,
    weight_cols: Sequence[str],
    block_width: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_below`` (the running total over strictly lower values) and ``<weight>_total`` per group.

    ``counts`` must have one row per group and value. A window partition holds at most one block of
    values spanning ``block_width``, or one row per block of a group. Null keys are grouped like any other.
    """
    blocked = counts.withColumn(
        _BLOCK, F.struct(*keys, F.expr(f"floor({value_col} / {block_width}) AS number"))
    )
    group_cols = [f"{_BLOCK}.{key}" for key in keys]
    prior_blocks = _preceding_rows_window(group_cols, f"{_BLOCK}.number")
    group_window = Window.partitionBy(*group_cols)
    block_sums = blocked.groupBy(_BLOCK).agg(
        *(F.sum(weight).alias(weight) for weight in weight_cols)
    )
    offsets = block_sums.select(
        _BLOCK,
        *(
            F.sum(weight).over(prior_blocks).alias(f"{weight}_below")
            for weight in weight_cols
        ),
        *(
            F.sum(weight).over(group_window).alias(f"{weight}_total")
            for weight in weight_cols
        ),
    )
    prior_values = _preceding_rows_window([_BLOCK], value_col)
    running_totals = {
        f"{weight}_below": F.zeroifnull(f"{weight}_below")
        + F.zeroifnull(F.sum(weight).over(prior_values))
        for weight in weight_cols
    }
    return blocked.join(offsets, _BLOCK).withColumns(running_totals).drop(_BLOCK)


def with_next_row(
    df: DataFrame, key: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a struct holding the key's next row by ``order``, or null for its last row.

    ``order`` must be unique and non-null within a key, and ``df`` should be materialized. A
    bounded random sample provides the block boundaries, which range-partition each key in
    proportion to its size. The last row of a block takes the boundary row that starts the next
    block, so the result does not depend on the sample.
    """
    fields = [
        *order,
        *(name for name in df.columns if name != key and name not in order),
    ]
    packed = df.withColumn("_row", F.struct(*fields))
    sample_size = _BOUNDARIES_PER_TASK * get_salt_bucket_count(df)
    boundaries = packed.sample(
        min(sample_size / max(df.count(), 1), 1.0), seed=0
    ).limit(2 * sample_size)
    blocks = boundaries.selectExpr(
        f"{key} AS _key",
        f"lag(_row) OVER (PARTITION BY {key} ORDER BY _row) AS _start",
        "_row AS _end",
    )
    in_block = F.expr(
        f"{key} = _key AND _row < _end AND (_start IS NULL OR _start <= _row)"
    )
    joined = packed.join(F.broadcast(blocks), in_block, "left")
    next_row = F.lead("_row").over(Window.partitionBy(key, "_end").orderBy("_row"))
    return joined.withColumn(output_col, F.coalesce(next_row, "_end")).select(
        key, "_row.*", output_col
    )


def bucketize_columns(
    df: DataFrame, edges: Sequence[float], columns: Mapping[str, str], base: int = 0
) -> DataFrame:
    """Add bucket indices: ``base`` plus the number of sorted ``edges`` at or below each value.

    ``columns`` maps output column names to input column names.
    """
    splits = [-math.inf, *map(float, edges), math.inf]
    # Bucketizer requires strictly increasing splits, so shift duplicate edges down to the next representable float.
    for i in range(len(edges) - 1, 0, -1):
        splits[i] = min(splits[i], math.nextafter(splits[i + 1], -math.inf))
    for output_col, input_col in columns.items():
        df = Bucketizer(
            splits=splits, inputCol=input_col, outputCol=f"_bucket_{output_col}"
        ).transform(df)
    bucket_cols = {
        output_col: F.expr(f"{base} + int(_bucket_{output_col})")
        for output_col in columns
    }
    return df.withColumns(bucket_cols).drop(
        *(f"_bucket_{output_col}" for output_col in columns)
    )
