"""Dropping and imputing missing values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmcredit.functions.literals import double_sql
from farmcredit.operators.medians import profile_columns

DROP, MEAN, MEDIAN = "drop", "mean", "median"


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with each column's fill value and add ``filled_count``, the number of values imputed per row."""
    filled_cols = {
        name: F.expr(f"coalesce({name}, {double_sql(value)})")
        for name, value in fill_values.items()
    }
    null_count_sql = (
        " + ".join(f"cast({name} IS NULL AS int)" for name in fill_values) or "0"
    )
    return df.withColumns({**filled_cols, "filled_count": F.expr(null_count_sql)})


def handle_missing(df: DataFrame, strategies: Mapping[str, str | float]) -> DataFrame:
    """Apply each column's missing-value strategy: ``DROP``, ``MEAN``, ``MEDIAN`` or a constant.

    Rows are dropped first, so means and medians are computed over the remaining rows.
    """
    named_strategies = {
        name: strategy
        for name, strategy in strategies.items()
        if isinstance(strategy, str)
    }
    if unknown := set(named_strategies.values()) - {DROP, MEAN, MEDIAN}:
        raise ValueError(f"unknown strategies for missing values: {sorted(unknown)}")
    required_cols = [
        name for name, strategy in named_strategies.items() if strategy == DROP
    ]
    valid_df = df.dropna(subset=required_cols) if required_cols else df
    fill_values = {
        name: strategy
        for name, strategy in strategies.items()
        if name not in named_strategies
    }
    if cols_to_profile := [
        name for name in named_strategies if name not in required_cols
    ]:
        for name, profile in profile_columns(valid_df, cols_to_profile).items():
            fill_values[name] = (
                profile.mean if named_strategies[name] == MEAN else profile.median
            )
    return fill_missing(valid_df, fill_values)
