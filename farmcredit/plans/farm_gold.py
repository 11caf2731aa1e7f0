"""Gold layer: compute and audit farm credit scores."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import (
    EXCELLENT_SCORE,
    FARM_SCORE,
    MIN_LENDING_SCORE,
    MEASURES,
    MIN_SCORE,
    FIXED_POINT_SCALE,
)
from farmcredit.functions.literals import double_sql
from farmcredit.functions.parsing import normalize_crop
from farmcredit.functions.times import is_before
from farmcredit.operators.joins import find_hot_keys, salted_join
from farmcredit.operators.ordering import bucketize_columns
from farmcredit.operators.population import (
    MID_RANK,
    Population,
    rank_raw_scores,
    score_farms,
)
from farmcredit.operators.scoring import STANDARD_DESIGN, MeasuredFarms, ScoreDesign
from farmcredit.plans import inputs
from farmcredit.plans.layers import publish_gold_from_silver, publish_silver
from farmcredit.session import map_concurrently
from farmcredit.sources.raw import read_raw
from farmcredit.sources.workspace import resolve_output_dir

# The percentile error is bounded by half a grid step plus the sketch error, 0.001 in total.
_GRID_POINTS = 1000
_SKETCH_ERROR = 0.0005


@job
def build_farm_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: ScoreDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Compute each farmer's credit score (300 to 900) from their rank on weighted farm measures.

    ``raw_score`` is the weighted sum of the measures, each scaled to 0..1 over all farms. ``percentile`` is the
    fraction of farms with a lower raw score, counting ties as half (mid-rank). The credit score is the
    corresponding quantile of the distribution specified by ``design``.

    Overwrites the ``farms_silver`` and ``farmers_scored_gold`` tables.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    publish_silver(inputs.current_farms(spark, data_dir), output_dir)
    gold = publish_gold_from_silver(spark, output_dir, design)
    return gold.select(
        "farmer_id", "district_id", "raw_score", "percentile", FARM_SCORE
    )


@job
def approx_farm_scores(
    spark: SparkSession, data_dir: str, design: ScoreDesign = STANDARD_DESIGN
) -> DataFrame:
    """Score all farms using a quantile sketch to avoid the shuffles of an exact ranking.

    Returns one row per farmer. The raw score matches the gold table and the percentile is within 0.001 of the
    gold value. Scoring is monotonic: equal raw scores get equal results, and a higher one never scores lower.
    """
    farms = MeasuredFarms.of(inputs.current_farms(spark, data_dir)).weighed(design)
    probabilities = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
    quantiles = farms.approxQuantile(
        "raw_ticks", probabilities.tolist(), _SKETCH_ERROR
    ) or [0]
    # Each quantile adds half a step at its own raw score and a full step above it, so ties get their mid-rank.
    boundaries = sorted(quantiles + [quantile + 1 for quantile in quantiles])
    percentiles = bucketize_columns(
        farms, boundaries, {"halves": "raw_ticks"}
    ).selectExpr(
        "farmer_id",
        f"raw_ticks / {FIXED_POINT_SCALE} AS raw_score",
        f"halves / {len(boundaries)} AS percentile",
    )
    return bucketize_columns(
        percentiles, design.cut_points(), {FARM_SCORE: "percentile"}, MIN_SCORE
    )


@job
def farm_score_components(
    spark: SparkSession, data_dir: str, design: ScoreDesign = STANDARD_DESIGN
) -> DataFrame:
    """Break down each farm's raw score by measure: scaled value, contribution and headroom.

    Returns five rows per farmer, whose contributions sum to the raw score. ``headroom`` is the gain from
    reaching the best value in the population, and ``was_filled`` flags imputed values.
    """
    measured = MeasuredFarms.of(inputs.current_farms(spark, data_dir))

    def build_component(name: str, weight: float) -> Column:
        value = f"coalesce({name}, {double_sql(measured.scales.fill_values[name])})"
        return F.expr(
            f"""struct('{name}' AS measure_name, {value} AS measure_value, {name} IS NULL AS was_filled,
                       {measured.scales.scaled_sql(name, value)} AS scaled, {double_sql(weight)} AS weight)"""
        )

    components = F.array(
        *(build_component(name, weight) for name, weight in design.weights.items())
    )
    return measured.unfilled.select("farmer_id", F.inline(components)).selectExpr(
        "* EXCEPT (weight)",
        "weight * scaled AS contribution",
        "weight * (1 - scaled) AS headroom",
    )


@job
def farm_score_distribution(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Compute score statistics, overall and per district, for auditing against the target distribution.

    Returns one row per ``area``: each district id, ``unknown`` for farms without one, and ``all``. Scores are
    always relative to the full population.
    """
    farms = inputs.load_scored_farms(spark, data_dir, gold_dir).farms
    # An area has at most 601 distinct scores, so the exact median can be computed from their frequencies.
    counts = farms.groupBy("district_id", F.col(FARM_SCORE).alias("score")).agg(
        F.expr("count(*) AS size"), F.expr("count_if(filled_count > 0) AS filled")
    )
    areas = counts.withColumn(
        "area",
        F.expr("explode(array(coalesce(string(district_id), 'unknown'), 'all'))"),
    )
    mean = "sum(score * size) / sum(size)"
    mean_square = "sum(score * score * size) / sum(size)"
    return areas.groupBy("area").agg(
        F.expr("sum(size) AS farms"),
        F.expr("min(score) AS min_score"),
        F.expr("max(score) AS max_score"),
        F.expr(f"{mean} AS mean_score"),
        F.expr("percentile(score, 0.5, size) AS median_score"),
        F.expr(f"sqrt(greatest({mean_square} - pow({mean}, 2), 0)) AS score_spread"),
        F.expr(f"sum(if(score < {MIN_LENDING_SCORE}, size, 0)) AS below_650"),
        F.expr(f"sum(if(score > {EXCELLENT_SCORE}, size, 0)) AS above_750"),
        F.expr("sum(filled) AS filled_farms"),
    )


@job
def farm_score_shift(
    spark: SparkSession, data_dir: str, old_build_before: str = "2025-01-01"
) -> DataFrame:
    """Compare current scores with scores from reports received before a cutoff, and classify each change.

    Returns one row per farmer. Scores are rank-based, so besides ``own_report`` and ``new_farm``, a change can
    be caused solely by a shift in the ``population``.
    """
    reports = read_raw(spark, data_dir, "farm_reports")
    snapshots = {
        "old": reports.filter(is_before("received_at", old_build_before)),
        "new": reports,
    }

    def score_snapshot(name: str) -> DataFrame:
        farms = score_farms(
            inputs.build_unfilled_farms(
                snapshots[name], inputs.district_conditions(spark, data_dir)
            )
        ).farms
        return farms.selectExpr(
            "farmer_id", f"report_id AS {name}_report", f"{FARM_SCORE} AS {name}_score"
        )

    old_scores, new_scores = map_concurrently(spark, score_snapshot, snapshots)
    cause = """CASE WHEN old_report IS NULL THEN 'new_farm'
                    WHEN old_report != new_report THEN 'own_report'
                    WHEN old_score != new_score THEN 'population'
                    ELSE 'unchanged' END"""
    return new_scores.join(old_scores, "farmer_id", "left").selectExpr(
        "farmer_id",
        "old_score",
        "new_score",
        "new_score - old_score AS score_shift",
        f"{cause} AS cause",
    )


@job
def score_weight_sensitivity(
    spark: SparkSession, data_dir: str, design: ScoreDesign = STANDARD_DESIGN
) -> DataFrame:
    """Compute how much scores change when each measure's weight is set to 0 in turn.

    Returns one row per measure, showing how sensitive scores are to its manually chosen weight. The other
    weights are held constant, and the full population is re-ranked.
    """
    measured = MeasuredFarms.of(inputs.current_farms(spark, data_dir))
    variants = {"ordinary": design.weights} | {
        name: design.weights | {name: 0.0} for name in MEASURES
    }
    raw_scores = [
        measured.scales.raw_ticks(weights).alias(name)
        for name, weights in variants.items()
    ]
    farms = measured.filled().select(*raw_scores)

    def build_population(variant: str) -> Population:
        variant_farms = farms.withColumnRenamed(variant, "raw_ticks")
        return Population.of(
            variant_farms, measured.scales, replace(design, weights=variants[variant])
        )

    scores = farms
    for variant, population in zip(
        variants, map_concurrently(spark, build_population, variants)
    ):
        scores = population.scores_of(scores, {variant: variant})
    rescored = scores.unpivot("ordinary", list(MEASURES), "measure_name", "score")
    return rescored.groupBy("measure_name").agg(
        F.expr("count(*) AS farms"),
        F.expr("count_if(score != ordinary) AS changed_farms"),
        F.expr("avg(abs(score - ordinary)) AS mean_abs_shift"),
        F.expr("max(abs(score - ordinary)) AS max_abs_shift"),
        F.expr(
            f"count_if(ordinary >= {MIN_LENDING_SCORE} AND score < {MIN_LENDING_SCORE}) AS fell_below_650"
        ),
        F.expr(
            f"count_if(ordinary < {MIN_LENDING_SCORE} AND score >= {MIN_LENDING_SCORE}) AS rose_to_650"
        ),
    )


@job
def district_peer_percentile(
    spark: SparkSession, data_dir: str, design: ScoreDesign = STANDARD_DESIGN
) -> DataFrame:
    """Rank each farm within its district and crop to control for local rainfall and soil.

    Returns one row per farmer. Crop names are trimmed and compared ignoring ASCII case, and a null district or
    crop forms its own group. Rank 1 is the best; ``percentile`` matches the gold table, for comparison.
    """
    with_crop = inputs.current_farms(spark, data_dir, "crop").withColumn(
        "crop", normalize_crop("crop")
    )
    farms = MeasuredFarms.of(with_crop).weighed(design)
    global_ranks = rank_raw_scores(farms).selectExpr(
        "raw_ticks", f"{MID_RANK} AS percentile"
    )
    with_percentile = salted_join(
        farms,
        global_ranks,
        "raw_ticks",
        hot=find_hot_keys(farms, "raw_ticks"),
        row_id="farmer_id",
    )

    # Peers with the same raw score share a composite join key. Its hash identifies hot keys, and
    # comparing it as a struct keeps the join null-safe on district and crop.
    join_key = F.struct("district_id", "crop", "raw_ticks")
    join_key_hash = F.xxhash64(join_key).alias("place_hash")
    peer_ranks = rank_raw_scores(farms, ["district_id", "crop"]).select(
        join_key_hash,
        join_key.alias("place"),
        F.expr("farms_total AS peers"),
        F.expr("farms_total - farms_below - farms + 1 AS peer_rank"),
        F.expr(f"{MID_RANK} AS peer_percentile"),
    )
    ranked = salted_join(
        with_percentile.select("*", join_key_hash),
        peer_ranks,
        "place_hash",
        hot=find_hot_keys(farms.select(join_key_hash), "place_hash"),
        row_id="farmer_id",
        where=join_key == F.col("place"),
    )
    return ranked.select(
        "farmer_id",
        "district_id",
        "crop",
        "peers",
        "peer_rank",
        "peer_percentile",
        "percentile",
    )
