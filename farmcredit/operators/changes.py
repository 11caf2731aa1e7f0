"""Change tracking for a merged table, relative to its initial load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmcredit.operators.keyed import get_latest_per_key

FIRST_LOADED_COLUMN = "first_loaded_id"


def mark_initial_load(rows: DataFrame, row_id: str) -> DataFrame:
    """Mark rows, one per key, as the baseline for detecting later changes."""
    return rows.withColumn(FIRST_LOADED_COLUMN, F.col(row_id))


def latest_with_change_kind(
    rows: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key with its ``change_kind``: ``inserted``, ``updated`` or ``kept``.

    The last column of ``order`` is the row id. It is compared with the initial load's id rather than
    the previous merge's, so merging the same batch again is idempotent.
    """
    if FIRST_LOADED_COLUMN not in rows.columns:
        rows = rows.withColumn(FIRST_LOADED_COLUMN, F.lit(None).cast("bigint"))
    latest = get_latest_per_key(
        rows, [key], order, across={FIRST_LOADED_COLUMN: F.max(FIRST_LOADED_COLUMN)}
    )
    kind = f"""CASE WHEN {FIRST_LOADED_COLUMN} IS NULL THEN 'inserted'
                    WHEN {FIRST_LOADED_COLUMN} = {order[-1]} THEN 'kept'
                    ELSE 'updated' END"""
    return latest.withColumn("change_kind", F.expr(kind))
