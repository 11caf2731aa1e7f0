"""Ranking a population of farms, and scoring farms against a snapshot of that population.

The score is a step function of the raw score, with 600 thresholds that are exact quantiles of the
population. These are enough to score any real or hypothetical farm without a join or a shuffle.
Only percentile lookups need the full ranking.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmcredit.domain import FARM_SCORE, MEASURES, MIN_SCORE, FIXED_POINT_SCALE
from farmcredit.models.what_if import FrozenFarmScorer
from farmcredit.operators.joins import salted_join, get_salt_bucket_count
from farmcredit.operators.missing import fill_missing
from farmcredit.operators.ordering import bucketize_columns, add_running_totals
from farmcredit.operators.quantiles import Quantiles, exact_quantiles
from farmcredit.operators.scoring import (
    STANDARD_DESIGN,
    MeasuredFarms,
    MeasureScales,
    ScoreDesign,
)

RANKING_SCHEMA = (
    "raw_ticks bigint, farms bigint, farms_below bigint, farms_total bigint"
)
MID_RANK = "(farms_below + farms / 2) / farms_total"

# Raw scores span FIXED_POINT_SCALE values, so a ranking has under a thousand blocks of at most this many rows.
_RANK_BLOCK = 2**20
# Page size of the percentile index, and the maximum number of top-level pages inlined in the query plan.
RANGES_PER_PAGE, _TOP_PAGES = 32, 1024


def rank_raw_scores(farms: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and ``raw_ticks``, with the counts ``farms``, ``farms_below`` and ``farms_total``."""
    counts = farms.groupBy(*keys, "raw_ticks").agg(F.expr("count(*) AS farms"))
    return add_running_totals(counts, "raw_ticks", ["farms"], _RANK_BLOCK, keys)


def _compute_score_thresholds(
    quantiles: Quantiles, cut_points: np.ndarray
) -> list[int]:
    """Return, for each cut point, the lowest raw score whose percentile is at or above it."""
    if not quantiles.total:
        return [FIXED_POINT_SCALE + 1] * len(cut_points)
    indices = np.searchsorted(
        (quantiles.below + quantiles.equal) / quantiles.total, cut_points
    )
    mid_ranks = (quantiles.below + quantiles.equal / 2) / quantiles.total
    # If a quantile's mid-rank is below the cut point, use the next raw score, which ranks above all the tied farms.
    return (quantiles.values[indices] + (mid_ranks[indices] < cut_points)).tolist()


@dataclass(frozen=True)
class Population:
    """A snapshot of a farm population's scoring parameters; a few kilobytes regardless of population size."""

    design: ScoreDesign
    scales: MeasureScales
    size: int
    steps: list[int]
    crowded_ticks: list[int]

    @classmethod
    def of(
        cls,
        raw_scores: DataFrame,
        scales: MeasureScales,
        design: ScoreDesign,
        farms: str = "1",
    ) -> "Population":
        """Build a snapshot from ``raw_ticks`` computed with ``scales`` and ``design``.

        ``farms`` is a SQL expression for the number of farms each row represents.
        """
        cut_points = design.cut_points()
        num_buckets = get_salt_bucket_count(raw_scores)
        # Evenly spaced quantiles detect every hot key: a raw score with more than one task's share of the farms.
        probabilities = np.union1d(cut_points, np.linspace(0, 1, num_buckets + 1))
        quantiles = exact_quantiles(
            raw_scores, "raw_ticks", probabilities, FIXED_POINT_SCALE, farms
        )
        hot_keys = quantiles.values[quantiles.equal * num_buckets > quantiles.total]
        return cls(
            design,
            scales,
            quantiles.total,
            _compute_score_thresholds(quantiles, cut_points),
            hot_keys.tolist(),
        )

    @classmethod
    def from_notes(cls, metadata: dict) -> "Population":
        """Deserialize a population from the output of ``to_notes``."""
        return cls(
            **{
                **metadata,
                "design": ScoreDesign(**metadata["design"]),
                "scales": MeasureScales(**metadata["scales"]),
            }
        )

    def to_notes(self) -> dict:
        """Serialize the population to a dict, to be stored as metadata alongside the gold tables."""
        return asdict(self)

    def fill(self, farms: DataFrame) -> DataFrame:
        """Impute missing measures with this population's medians."""
        return fill_missing(farms, self.scales.fill_values)

    def raw_ticks(self, overrides: Mapping[str, str] | None = None) -> Column:
        """Return an imputed farm's raw score on this population's scales, with optional measure ``overrides``."""
        return self.scales.raw_ticks(self.design.weights, overrides)

    def scores_of(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Convert raw scores to credit scores. ``columns`` maps output column names to input column names."""
        return bucketize_columns(df, self.steps, columns, MIN_SCORE)

    def score(self, farms: DataFrame) -> DataFrame:
        """Add ``raw_ticks`` and the credit score to imputed farms, overwriting any existing values."""
        return self.scores_of(
            farms.withColumn("raw_ticks", self.raw_ticks()), {FARM_SCORE: "raw_ticks"}
        )

    def frozen_score(self) -> FrozenFarmScorer:
        """Return a NumPy equivalent of ``score``, for evaluating many what-if scenarios per farm within a task."""
        weights = tuple(
            (MEASURES.index(name), weight)
            for name, weight in self.design.weights.items()
        )
        minima, maxima = np.array(
            [(self.scales.minima[name], self.scales.maxima[name]) for name in MEASURES]
        ).T
        return FrozenFarmScorer(weights, minima, maxima, np.array(self.steps))

    def with_percentile(
        self, scored: DataFrame, ranking: DataFrame, row_id: str
    ) -> DataFrame:
        """Add ``raw_score`` and the exact ``percentile`` to scored rows, which must belong to this population."""
        percentiles = ranking.selectExpr(
            "raw_ticks",
            f"raw_ticks / {FIXED_POINT_SCALE} AS raw_score",
            f"{MID_RANK} AS percentile",
        )
        return salted_join(
            scored,
            percentiles,
            "raw_ticks",
            hot=self.crowded_ticks,
            row_id=row_id,
            how="inner",
        )

    @property
    def _index_levels(self) -> range:
        """Index levels from the top down. Raw scores span ``FIXED_POINT_SCALE`` values, so there are at most four."""
        max_ranges = min(self.size, FIXED_POINT_SCALE) + 1
        top_level = 0
        while max_ranges > _TOP_PAGES * RANGES_PER_PAGE ** (top_level + 1):
            top_level += 1
        return range(top_level, -1, -1)

    def percentile_index(self, ranking: DataFrame) -> DataFrame:
        """Build a multi-level range index over all possible raw scores, split by rank into fixed-size pages.

        At level 0, each raw score in the ranking starts a range. A higher-level range covers the
        ``next_page`` of the level below. This keeps pages balanced however skewed the scores are.
        """
        lower_bound = ranking.sparkSession.range(1).selectExpr(
            "id AS raw_ticks", "0L AS farms"
        )
        range_starts = (
            ranking.select("raw_ticks", "farms").union(lower_bound).groupBy("raw_ticks")
        )
        counts = range_starts.agg(F.expr("sum(farms) AS farms"), F.expr("1L AS ranges"))
        range_ids_sql = ", ".join(
            f"ranges_below DIV {RANGES_PER_PAGE**level}"
            for level in reversed(self._index_levels)
        )
        ranges = (
            add_running_totals(counts, "raw_ticks", ["farms", "ranges"], _RANK_BLOCK)
            .selectExpr(
                "*", f"posexplode(array({range_ids_sql})) AS (level, next_page)"
            )
            .groupBy(
                "level", F.expr(f"next_page DIV {RANGES_PER_PAGE} AS page"), "next_page"
            )
            .agg(
                F.expr("min(raw_ticks) AS from_ticks"),
                F.expr("sum(farms) AS farms"),
                F.expr("min(farms_below) AS farms_below"),
            )
        )
        page_window = Window.partitionBy("level", "page").orderBy("from_ticks")
        return ranges.withColumn(
            "until_ticks",
            F.lead("from_ticks", default=FIXED_POINT_SCALE + 1).over(page_window),
        )

    def look_up_percentile(
        self, scored: DataFrame, index: DataFrame, row_id: str
    ) -> DataFrame:
        """Add the exact ``percentile`` to any scored batch or stream. Returns no rows if the population is empty.

        Pages with more than one task's share of the farms are salted. The page join key is non-nullable,
        because the optimizer would otherwise inline the whole scoring expression in a filter before the join.
        """
        top_level = self._index_levels[0]
        is_hot = F.expr(
            f"sum(farms) * {get_salt_bucket_count(index)} > {self.size} AS is_hot"
        )
        pages = index.groupBy("level", "page").agg(
            F.expr("min(from_ticks) AS from_ticks"), is_hot
        )
        top_or_hot_pages = pages.filter(f"level = {top_level} OR is_hot").collect()
        edges = sorted(
            page.from_ticks
            for page in top_or_hot_pages
            if page.level == top_level and page.page
        )
        df = bucketize_columns(
            scored, edges or [FIXED_POINT_SCALE + 1], {"next_page": "raw_ticks"}
        )
        for level in self._index_levels:
            df = salted_join(
                df.selectExpr(
                    *scored.columns, "coalesce(bigint(next_page), -1) AS page"
                ),
                index.filter(f"level = {level} AND {self.size} > 0"),
                "page",
                hot=[
                    page.page
                    for page in top_or_hot_pages
                    if page.level == level and page.is_hot
                ],
                row_id=row_id,
                how="inner",
                where=F.expr("raw_ticks >= from_ticks AND raw_ticks < until_ticks"),
            )
        mid_rank_sql = "farms_below + if(raw_ticks = from_ticks, farms / 2, farms)"
        return df.selectExpr(
            *scored.columns, f"try_divide({mid_rank_sql}, {self.size}) AS percentile"
        )


@dataclass(frozen=True)
class ScoredFarms:
    """Imputed and scored farms, together with their population snapshot."""

    farms: DataFrame
    population: Population


def score_farms(df: DataFrame, design: ScoreDesign = STANDARD_DESIGN) -> ScoredFarms:
    """Impute missing measures in typed farm records and score the farms relative to one another."""
    measured = MeasuredFarms.of(df)
    raw_scores = measured.weighed(design)
    population = Population.of(raw_scores, measured.scales, design)
    return ScoredFarms(
        population.scores_of(raw_scores, {FARM_SCORE: "raw_ticks"}), population
    )
