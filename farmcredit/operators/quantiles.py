"""Exact quantiles of an integer column, hundreds at a time and without a global sort.

Uses radix selection. Each pass buckets rows by the leading bits of their value and keeps the
buckets that contain a quantile; the next pass examines more bits of those buckets only. Only
counts are shuffled, and a few passes are enough for any number of rows.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST_PASS_BITS = 13
_MAX_CELLS = 2**16


@dataclass(frozen=True)
class Quantiles:
    """Ascending ``values``, with the counts of rows ``equal`` to and ``below`` each, out of ``total`` rows."""

    values: np.ndarray
    equal: np.ndarray
    below: np.ndarray
    total: int

    def reaching(self, probabilities: np.ndarray) -> "Quantiles":
        """Keep the values at which the cumulative distribution first reaches one of the sorted ``probabilities``."""
        start_indices = np.searchsorted(
            probabilities, self.below / self.total, side="right"
        )
        mask = start_indices < np.searchsorted(
            probabilities, (self.below + self.equal) / self.total, side="right"
        )
        return Quantiles(
            self.values[mask], self.equal[mask], self.below[mask], self.total
        )


def _build_coarse_histogram(
    df: DataFrame, column: str, weight: str, shift_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values after a right shift by ``shift_bits``, in ascending order, and their counts."""
    buckets = df.groupBy(F.expr(f"shiftright({column}, {shift_bits}) AS cell"))
    counts = buckets.agg(F.expr(f"sum({weight}) AS count")).toArrow().sort_by("cell")
    return counts["cell"].to_numpy(), counts["count"].to_numpy()


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: np.ndarray,
    max_value: int,
    weight: str = "1",
) -> Quantiles:
    """Compute the quantiles at the sorted ``probabilities`` of a column with values from 0 to ``max_value``.

    ``df`` should be materialized. Rows are weighted by ``weight``. Each pass collects at most ``_MAX_CELLS`` counts.
    """
    shift_bits = max(max_value.bit_length() - _FIRST_PASS_BITS, 0)
    buckets, counts = _build_coarse_histogram(df, column, weight, shift_bits)
    quantiles = Quantiles(
        buckets, counts, counts.cumsum() - counts, int(counts.sum())
    ).reaching(probabilities)
    while shift_bits and len(quantiles.values):
        max_step_bits = max(int(math.log2(_MAX_CELLS / len(quantiles.values))), 1)
        step_bits = (
            shift_bits
            if quantiles.equal.sum() <= _MAX_CELLS
            else min(max_step_bits, shift_bits)
        )
        buckets_sql = ", ".join(f"{bucket}L" for bucket in quantiles.values)
        candidates = df.filter(f"shiftright({column}, {shift_bits}) IN ({buckets_sql})")
        shift_bits -= step_bits
        buckets, counts = _build_coarse_histogram(
            candidates, column, weight, shift_bits
        )
        pruned_below = quantiles.below - (quantiles.equal.cumsum() - quantiles.equal)
        below = (
            pruned_below[np.searchsorted(quantiles.values, buckets >> step_bits)]
            + counts.cumsum()
            - counts
        )
        quantiles = Quantiles(buckets, counts, below, quantiles.total).reaching(
            probabilities
        )
    return quantiles
