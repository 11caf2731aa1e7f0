"""Definition of the farm credit score: imputation, min-max scaling, weighting and the target distribution."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.domain import MAX_SCORE, MEASURES, MIN_SCORE, FIXED_POINT_SCALE
from farmcredit.functions.literals import double_sql
from farmcredit.models.skew_normal import SkewNormal
from farmcredit.operators.medians import profile_columns
from farmcredit.operators.missing import fill_missing
from farmcredit.sources.workspace import materialize

DEFAULT_WEIGHTS = {
    "crop_yield_kg_ha": 0.30,
    "soil_quality": 0.25,
    "rainfall_mm": 0.20,
    "fertilizer_kg": 0.15,
    "farm_size_ha": 0.10,
}


@dataclass(frozen=True)
class ScoreDesign:
    """Scoring configuration: the weight of each measure and the target skew-normal score distribution."""

    weights: dict[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    mean: float = 725.0
    scale: float = 100.0
    shape: float = -4.0

    def __post_init__(self):
        if set(self.weights) != set(MEASURES):
            raise ValueError(f"give exactly one weight for each of {MEASURES}")
        if (
            min(self.weights.values()) < 0
            or round(sum(self.weights.values()) * FIXED_POINT_SCALE) > FIXED_POINT_SCALE
        ):
            raise ValueError("weights must not be negative or add up to more than 1")
        if self.scale <= 0:
            raise ValueError("the scale must be positive")

    def cut_points(self) -> np.ndarray:
        """Return the percentile threshold for each score above the minimum.

        All thresholds are positive, so percentile 0 maps to the minimum score.
        """
        distribution = SkewNormal.with_mean(self.mean, self.scale, self.shape)
        probabilities = distribution.cdf(np.arange(MIN_SCORE, MAX_SCORE) + 0.5)
        return np.maximum.accumulate(np.clip(probabilities, np.finfo(float).tiny, 1.0))


STANDARD_DESIGN = ScoreDesign()


@dataclass(frozen=True)
class MeasureScales:
    """A population's imputation value and min-max scaling bounds for each measure."""

    fill_values: dict[str, float]
    minima: dict[str, float]
    maxima: dict[str, float]

    def scaled_sql(self, measure: str, value_sql: str) -> str:
        """Return SQL that min-max scales a value and clips it to [0, 1], or 0.5 if the measure is constant."""
        low = self.minima[measure]
        high = self.maxima[measure]
        if low == high:
            return "0.5D"
        return f"least(greatest((({value_sql}) - {double_sql(low)}) / {double_sql(high - low)}, 0D), 1D)"

    def raw_ticks(
        self, weights: Mapping[str, float], overrides: Mapping[str, str] | None = None
    ) -> Column:
        """Return the weighted sum of the scaled measures as a fixed-point integer.

        ``overrides`` maps measure names to SQL expressions to use in their place.
        """
        exprs = {name: name for name in weights} | dict(overrides or {})
        terms = (
            f"{double_sql(weight)} * {self.scaled_sql(name, exprs[name])}"
            for name, weight in weights.items()
        )
        return F.expr(f"floor(({' + '.join(terms)}) * {FIXED_POINT_SCALE} + 0.5D)")


@dataclass(frozen=True)
class MeasuredFarms:
    """Materialized farms before imputation, and the scales fitted on them."""

    unfilled: DataFrame
    scales: MeasureScales

    @classmethod
    def of(cls, farms: DataFrame) -> "MeasuredFarms":
        """Compute medians and bounds in the same passes, since median imputation does not change the bounds."""
        farms = materialize(farms)
        profiles = profile_columns(farms, MEASURES).items()
        scales = MeasureScales(
            fill_values={name: profile.median for name, profile in profiles},
            minima={name: profile.minimum for name, profile in profiles},
            maxima={name: profile.maximum for name, profile in profiles},
        )
        return cls(farms, scales)

    def filled(self) -> DataFrame:
        """Return the farms with missing measures imputed with medians, plus ``filled_count``."""
        return fill_missing(self.unfilled, self.scales.fill_values)

    def weighed(self, design: ScoreDesign) -> DataFrame:
        """Return the imputed farms with their raw score in ``raw_ticks``."""
        return self.filled().withColumn(
            "raw_ticks", self.scales.raw_ticks(design.weights)
        )
