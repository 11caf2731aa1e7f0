"""Joining loan outcomes to scored farms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(key: str) -> Column:
    """Return whether a key is in the 20% holdout set, which is used for evaluation and never for training."""
    return F.expr(f"{key} % {HOLDOUT_MODULUS} = 0")


def join_loan_outcomes(
    farms: DataFrame,
    loans: DataFrame,
    *group_cols: Column,
    on: Sequence[str] = ("farmer_id",),
    how: str = "inner",
) -> DataFrame:
    """Add each farmer's counts of closed ``loans`` and ``defaults``, optionally broken down by ``group_cols``.

    Loans are aggregated before the join, so a borrower with many loans does not skew it.
    """
    counts = loans.groupBy(*on, *group_cols).agg(
        F.expr("count(*) AS loans"), F.expr("sum(defaulted) AS defaults")
    )
    return farms.join(counts, list(on), how)


def to_weighted_cases(outcomes: DataFrame) -> DataFrame:
    """Unpivot counts of ``loans`` and ``defaults`` into one row per ``defaulted`` label, weighted by ``cases``."""
    cases = outcomes.selectExpr(
        "*", "stack(2, 1, defaults, 0, loans - defaults) AS (defaulted, cases)"
    )
    return cases.filter("cases > 0")
