"""Lending analytics jobs: prospect shortlists, open portfolio risk and historical loan audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import FARM_SCORE, MIN_LENDING_SCORE, RISK_MODEL
from farmcredit.operators.joins import find_hot_keys, salted_join
from farmcredit.operators.keyed import deduplicate, get_top_k_per_key
from farmcredit.plans import inputs
from farmcredit.sources.raw import read_raw

DROUGHT_CUTS_PERCENT = (0, 25, 50)
DROUGHT_MEASURES = ("rainfall_mm", "crop_yield_kg_ha")


def _load_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct farmer IDs in the loan history, with a ``borrowed`` flag."""
    return (
        read_raw(spark, data_dir, "loan_history")
        .select("farmer_id")
        .distinct()
        .withColumn("borrowed", F.lit(True))
    )


@job
def score_at_loan_issue(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Compute each loan's farm score and default probability from the farm data as of its issue date.

    Returns one row per loan, for auditing past lending. Only reports received before the issue date are used, and
    they are scored against the current population. Loans without such a report have nulls in the added columns.
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    loans_df = read_raw(spark, data_dir, "loan_history").select(
        "loan_id", "farmer_id", "issued_on"
    )
    population = inputs.load_scored_farms(spark, data_dir, gold_dir).population
    as_of_scores_df = population.score(
        population.fill(inputs.load_farms_as_of_issue(spark, data_dir, loans_df))
    ).select(
        "farmer_id",
        F.expr("issued_on AS known_on"),
        "report_id",
        F.expr("datediff(issued_on, date(reported_at)) AS report_age_days"),
        FARM_SCORE,
        forest.probability().alias("default_probability"),
    )
    scored_loans_df = salted_join(
        deduplicate(loans_df, "loan_id"),
        as_of_scores_df,
        "farmer_id",
        hot=find_hot_keys(loans_df, "farmer_id"),
        row_id="loan_id",
        where=F.expr("issued_on = known_on"),
    )
    return scored_loans_df.drop("known_on")


@job
def thin_file_coverage_by_district(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Count thin-file farmers (no loan history) per district, and how many are eligible by farm score.

    Returns one row per district with farms, showing how much the score expands access to credit. A farmer with
    any loan counts as a borrower, and eligibility requires a score of at least 650.
    """
    farms_df = inputs.load_scored_farms(spark, data_dir, gold_dir).farms
    flagged_df = farms_df.join(
        _load_distinct_borrowers(spark, data_dir), "farmer_id", "left"
    ).withColumn("thin", F.isnull("borrowed"))
    district_stats_df = flagged_df.groupBy("district_id").agg(
        F.expr("count(*) AS farms"),
        F.expr("count_if(thin) AS thin_farms"),
        F.expr(
            f"count_if(thin AND {FARM_SCORE} >= {MIN_LENDING_SCORE}) AS thin_eligible"
        ),
        F.expr(f"avg(if(thin, {FARM_SCORE}, NULL)) AS thin_mean_score"),
        F.expr(f"avg(if(thin, NULL, {FARM_SCORE})) AS borrower_mean_score"),
    )
    district_names_df = read_raw(spark, data_dir, "district_conditions").select(
        "district_id", "district_name"
    )
    return district_names_df.join(district_stats_df, "district_id", "right")


@job
def shortlist_thin_file_farms(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Shortlist each district's lowest-risk eligible farmers with no loan history as lending prospects.

    Returns up to ``top`` rows per district, from farmers who score at least 650. Rows are ranked by default
    probability, then by score descending, then by farmer ID.
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    farms_df = inputs.load_scored_farms(spark, data_dir, gold_dir).farms
    candidates_df = (
        farms_df.filter(
            f"district_id IS NOT NULL AND {FARM_SCORE} >= {MIN_LENDING_SCORE}"
        )
        .join(_load_distinct_borrowers(spark, data_dir), "farmer_id", "left_anti")
        .withColumn("default_probability", forest.probability())
    )
    order_by = ["default_probability", F.desc(FARM_SCORE), "farmer_id"]
    shortlist_df = get_top_k_per_key(
        candidates_df, ["district_id"], order_by, top, "shortlist_rank"
    )
    return shortlist_df.select(
        "district_id", "shortlist_rank", "farmer_id", FARM_SCORE, "default_probability"
    )


@job
def open_loan_risk_by_district(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the principal at risk per district by weighting open loans by default probability.

    Loans whose borrower has no scored farm are grouped under a null ``district_id``.
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    open_loans_df = read_raw(spark, data_dir, "loan_history").filter(
        "defaulted IS NULL AND principal > 0"
    )
    borrowers_df = (
        deduplicate(open_loans_df, "loan_id")
        .groupBy("farmer_id")
        .agg(F.expr("count(*) AS loans"), F.expr("sum(principal) AS principal"))
        .join(
            inputs.load_scored_farms(spark, data_dir, gold_dir).farms,
            "farmer_id",
            "left",
        )
        .withColumn("risk", forest.probability(where=F.isnotnull(FARM_SCORE)))
    )
    return borrowers_df.groupBy("district_id").agg(
        F.expr("sum(loans) AS open_loans"),
        F.expr("sum(principal) AS open_principal"),
        F.expr("sum(if(risk IS NULL, loans, 0)) AS unscored_loans"),
        F.expr("sum(if(risk IS NULL, principal, 0)) AS unscored_principal"),
        F.expr("coalesce(sum(loans * risk), 0) AS expected_defaults"),
        F.expr("coalesce(sum(principal * risk), 0) AS principal_at_risk"),
    )


@job
def drought_stress_test(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
    cuts_percent: Sequence[int] = DROUGHT_CUTS_PERCENT,
) -> DataFrame:
    """Rescore farms with reduced rainfall and yield against the current population, and aggregate by district.

    Returns one row per percentage cut and district, showing where drought exposure is highest. The reference
    population is held fixed, because re-ranking would mask a loss common to all farms. A cut of 0 reproduces the
    published results.
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    gold = inputs.load_scored_farms(spark, data_dir, gold_dir)
    scenarios_df = gold.farms.withColumn(
        "cut_percent", F.explode(F.lit(list(cuts_percent)))
    )
    stressed_df = scenarios_df.withColumns(
        {name: F.expr(f"{name} * (1 - cut_percent / 100)") for name in DROUGHT_MEASURES}
    )
    rescored_df = gold.population.score(stressed_df).withColumn(
        "risk", forest.probability()
    )
    return rescored_df.groupBy("cut_percent", "district_id").agg(
        F.expr("count(*) AS farms"),
        F.expr(f"avg({FARM_SCORE}) AS mean_score"),
        F.expr(f"count_if({FARM_SCORE} < {MIN_LENDING_SCORE}) AS below_650"),
        F.expr("avg(risk) AS mean_default_probability"),
    )
