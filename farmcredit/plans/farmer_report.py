"""Farmer-facing reports: credit score, default risk and recommended actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import FARM_SCORE, MIN_LENDING_SCORE, MEASURES, RISK_MODEL
from farmcredit.operators.actions import (
    MAX_RECOMMENDED_ACTIONS,
    rank_actions,
    rank_actions_by_risk_reduction,
    with_advice,
    with_greedy_plan,
)
from farmcredit.plans import inputs
from farmcredit.plans.farm_gold import build_farm_gold
from farmcredit.plans.layers import read_gold
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import resolve_output_dir

REPORT_TABLE = "farmer_report"


@job
def rank_farm_actions(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    top: int = MAX_RECOMMENDED_ACTIONS,
) -> DataFrame:
    """Rank each farmer's candidate actions by score gain.

    Each action is simulated once, independently, with the population held fixed. Returns up to ``top`` rows per
    farmer, only for actions with a positive gain; ties go to the lower action id.
    """
    gold = inputs.load_scored_farms(spark, data_dir, gold_dir)
    ranked = rank_actions(
        gold.farms, gold.population, inputs.farm_actions(spark, data_dir), top
    )
    return ranked.select(
        "farmer_id", "action_rank", "action_id", "new_score", "score_gain"
    )


@job
def rank_actions_by_default_risk(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Rank each farmer's candidate actions by reduction in default probability.

    Each action is simulated once, independently, using the updated measure and recomputed score as model inputs.
    Returns one row per action that reduces risk, even if it lowers the score; ties go to the lower action id.
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    gold = inputs.load_scored_farms(spark, data_dir, gold_dir)
    farms = gold.farms.select("farmer_id", *MEASURES)
    return rank_actions_by_risk_reduction(
        farms, gold.population, inputs.farm_actions(spark, data_dir), forest
    ).drop(*MEASURES)


@job
def explain_default_risk(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Attribute each farmer's default probability to their five measures and score using exact Shapley values.

    Returns six rows per farmer, ranked by descending ``contribution``; ties preserve feature order. A
    contribution is the feature's marginal effect on risk, averaged over all feature orderings. The six
    contributions plus ``base_probability``, the expected risk with no features known, sum to the prediction.
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    if forest.trees.value.is_boosted:
        raise ValueError(
            "boosted trees add up log-odds, so their probability can't be divided in this way"
        )
    farms = inputs.load_scored_farms(spark, data_dir, gold_dir).farms.withColumn(
        "credits", forest.shapley_values()
    )
    sorted_contributions = "sort_array(transform(credits, (credit, feature_no) -> struct(0 - credit AS sort_key, feature_no)))"
    return farms.selectExpr(
        "*", f"posexplode({sorted_contributions}.feature_no) AS (place, feature_no)"
    ).select(
        "farmer_id",
        F.get(F.lit(list(forest.features)), "feature_no").alias("feature"),
        F.get(F.array(*forest.features), "feature_no").alias("feature_value"),
        F.lit(forest.trees.value.base_outcome()).alias("base_probability"),
        F.expr("credits[feature_no] AS contribution"),
        F.expr("place + 1 AS contribution_rank"),
    )


@job
def plan_steps_to_target_score(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    target: int = MIN_LENDING_SCORE,
) -> DataFrame:
    """Build a greedy action plan that raises each farmer's score toward ``target``.

    Returns one row per farmer below the target. Each step selects the remaining action with the largest
    marginal gain. ``reached`` is false if the actions are exhausted before the target is met.
    """
    gold = inputs.load_scored_farms(spark, data_dir, gold_dir)
    below_target = gold.farms.filter(f"{FARM_SCORE} < {target}")
    action_plans = with_greedy_plan(
        below_target, gold.population, inputs.farm_actions(spark, data_dir), target
    )
    return action_plans.selectExpr(
        "farmer_id",
        f"{FARM_SCORE} AS start_score",
        "plan.final_score",
        "size(plan.action_ids) AS step_count",
        "array_join(cast(plan.action_ids AS array<string>), ',') AS action_ids",
        f"plan.final_score >= {target} AS reached",
    )


@job
def publish_farmer_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Publish each farmer's dashboard data: score, default probability and advice.

    Reads the gold table from ``gold_dir``, or builds it in ``output_dir`` first if ``gold_dir``
    is not set. Overwrites the ``farmer_report`` table.
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    output_dir = resolve_output_dir(spark, output_dir)
    if gold_dir is None:
        build_farm_gold(spark, data_dir, output_dir)
    gold = read_gold(spark, gold_dir or output_dir)
    scored = gold.farms.withColumn("default_probability", forest.probability())
    report = with_advice(
        scored, gold.population, inputs.farm_actions(spark, data_dir)
    ).select(
        "farmer_id",
        FARM_SCORE,
        "default_probability",
        "best_action_id",
        "score_gain",
        "advice",
    )
    return Table(spark, f"{output_dir}/{REPORT_TABLE}").replace(report)
