"""Evaluate the farm score and the stored default model against observed loan outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import FARM_SCORE, MAX_SCORE, MEASURES, MIN_SCORE, RISK_MODEL
from farmcredit.functions.literals import double_sql
from farmcredit.operators.metrics import risk_metrics
from farmcredit.operators.ordering import add_running_totals
from farmcredit.operators.outcomes import join_loan_outcomes
from farmcredit.plans import inputs
from farmcredit.sources.workspace import materialize

BAND_WIDTH = 50
CURVE_POINTS = 5
# Probabilities have nine decimal places, so a block of this width has at most a million distinct values.
_PROBABILITY_BLOCK = 0.001


def _load_scored_outcomes(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None,
    model_path: str | None,
    *group_cols: Column,
) -> DataFrame:
    """Load finished loan counts and the predicted default ``probability`` for each scored borrower."""
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    farms = inputs.load_scored_farms(spark, data_dir, gold_dir).farms
    outcomes = join_loan_outcomes(
        farms, inputs.load_finished_loans(spark, data_dir), *group_cols
    )
    return outcomes.withColumn("probability", forest.probability())


@job
def default_model_metrics(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Evaluate the default model (``r2``, ``auc``) and the farm score (``score_auc``), overall and per issue year.

    Returns one row per ``cohort``: each issue year, ``unknown`` for loans without a date, and ``all``. Includes
    every finished loan of a scored farm. Metrics are null for cohorts with only one outcome class.
    """
    issue_year = F.expr("coalesce(string(year(issued_on)), 'unknown') AS issue_year")
    predictions = (
        _load_scored_outcomes(spark, data_dir, gold_dir, model_path, issue_year)
        .withColumn("score_as_risk", F.expr(f"1 - {FARM_SCORE} / {MAX_SCORE}"))
        .withColumn("cohort", F.expr("explode(array(issue_year, 'all'))"))
        .unpivot(
            ["cohort", "loans", "defaults"],
            ["probability", "score_as_risk"],
            "predictor",
            "risk",
        )
    )
    metrics = risk_metrics(predictions, "risk", ["cohort", "predictor"])
    return metrics.groupBy("cohort", "loans", "defaults").agg(
        F.expr("max(r2) FILTER (WHERE predictor = 'probability') AS r2"),
        F.expr("max(auc) FILTER (WHERE predictor = 'probability') AS auc"),
        F.expr("max(auc) FILTER (WHERE predictor = 'score_as_risk') AS score_auc"),
    )


@job
def default_calibration_table(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Compare predicted and observed default rates by risk decile. Equal probabilities share a decile.

    Returns one row per decile that has finished loans. If the probabilities shown to farmers are well calibrated,
    ``mean_probability`` is close to ``default_rate`` in every row.
    """
    outcomes = _load_scored_outcomes(spark, data_dir, gold_dir, model_path)
    counts = outcomes.groupBy("probability").agg(
        F.expr("sum(loans) AS loans"), F.expr("sum(defaults) AS defaults")
    )
    cumulative_counts = add_running_totals(
        materialize(counts), "probability", ["loans"], _PROBABILITY_BLOCK
    )
    return cumulative_counts.groupBy(
        F.expr("int(10 * loans_below DIV loans_total) + 1 AS decile")
    ).agg(
        F.expr("sum(loans) AS loans"),
        F.expr("sum(defaults) AS defaults"),
        F.expr("min(probability) AS min_probability"),
        F.expr("max(probability) AS max_probability"),
        F.expr("sum(loans * probability) / sum(loans) AS mean_probability"),
        F.expr("sum(defaults) / sum(loans) AS default_rate"),
    )


@job
def default_rate_by_score_band(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Compute the default rate in each farm score band and the cumulative rate at or above that band.

    Returns one row for each of the twelve 50-point bands, including empty ones; the top band includes 900.
    Use it to validate the score against observed outcomes and to choose a lending threshold.
    """
    farms = inputs.load_scored_farms(spark, data_dir, gold_dir).farms
    band_start = f"least({FARM_SCORE} - ({FARM_SCORE} - {MIN_SCORE}) % {BAND_WIDTH}, {MAX_SCORE - BAND_WIDTH})"
    banded = join_loan_outcomes(
        farms, inputs.load_finished_loans(spark, data_dir), how="left"
    ).selectExpr(f"{band_start} AS band_start", "1 AS farms", "loans", "defaults")
    all_bands = spark.range(MIN_SCORE, MAX_SCORE, BAND_WIDTH).selectExpr(
        "int(id) AS band_start"
    )
    band_totals = (
        banded.unionByName(all_bands, allowMissingColumns=True)
        .groupBy("band_start")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("farms", "loans", "defaults")
            )
        )
    )
    cumulative_window = "OVER (ORDER BY band_start DESC)"
    return band_totals.selectExpr(
        "*",
        "try_divide(defaults, loans) AS default_rate",
        f"try_divide(sum(defaults) {cumulative_window}, sum(loans) {cumulative_window}) AS rate_at_or_above",
    )


@job
def default_risk_response_curves(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the partial dependence of the farm score and default risk on each measure.

    Returns one row per measure at each of five evenly spaced values across its range, averaged over all farms.
    Recommendations are only valid where risk decreases as the score increases.
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    gold = inputs.load_scored_farms(spark, data_dir, gold_dir)
    minima = gold.population.scales.minima
    maxima = gold.population.scales.maxima
    points = [
        f"('{name}', {i}, {double_sql(minima[name] + i * (maxima[name] - minima[name]) / (CURVE_POINTS - 1))})"
        for name in MEASURES
        for i in range(CURVE_POINTS)
    ]
    grid = gold.farms.selectExpr(
        "*",
        f"inline(array({', '.join(points)})) AS (measure_name, grid_no, measure_value)",
    )
    overrides = {
        name: F.expr(f"if(measure_name = '{name}', measure_value, {name})")
        for name in MEASURES
    }
    scored = gold.population.score(grid.withColumns(overrides)).withColumn(
        "risk", forest.probability()
    )
    return scored.groupBy("measure_name", "grid_no", "measure_value").agg(
        F.expr(f"avg({FARM_SCORE}) AS mean_score"),
        F.expr("avg(risk) AS mean_default_probability"),
    )
