"""Assess loan applications with the saved approval model and explain the decisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import (
    AMOUNT_STEP,
    APPROVAL_MODEL,
    FARM_SCORE,
    MAX_AMOUNT,
    MAX_SCORE,
    MIN_AMOUNT,
    MIN_SCORE,
    SCORE_STEP,
)
from farmcredit.functions.form import encode_features, violations
from farmcredit.operators.assessment import (
    APPLICATION_ORDER,
    DECISION_COLUMNS,
    assess_forms,
    explain,
    latest_applications,
)
from farmcredit.operators.changes import mark_initial_load, latest_with_change_kind
from farmcredit.operators.importances import TOP_FEATURES
from farmcredit.operators.joins import find_hot_keys, salted_join
from farmcredit.operators.keyed import deduplicate
from farmcredit.plans import inputs
from farmcredit.sources.deliveries import split_at_cutoffs
from farmcredit.sources.tables import KeyedTable, Table
from farmcredit.sources.workspace import resolve_output_dir


@job
def assess_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the decision, confidence, tier and key financial metrics for every application.

    Invalid applications get an error outcome, whereas a missing model fails the job before anything
    is written. Overwrites the ``assessments`` table.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    assessed_df = inputs.load_assessed_applications(spark, data_dir, forest).select(
        "application_id",
        "applicant_id",
        "p_approved",
        *DECISION_COLUMNS,
        "loan_to_income",
        "total_assets",
    )
    return Table(spark, f"{resolve_output_dir(spark, output_dir)}/assessments").replace(
        assessed_df
    )


@job
def explain_assessments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Generate rule-based explanations: strengths for approvals, reasons and recommendations for rejections.

    Returns one row per application. The codes are for reporting, and ``explanation`` is the applicant-facing text.
    Codes that don't apply to a tier are null.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    assessed_df = inputs.load_assessed_applications(spark, data_dir, forest)
    return explain(assessed_df).select(
        "application_id",
        "tier",
        "score_band",
        "reasons",
        "recommendations",
        "explanation",
    )


def latest_assessments(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the target table of ``upsert_latest_assessment``."""
    merge_fn = partial(
        latest_with_change_kind, key="applicant_id", order=APPLICATION_ORDER
    )
    return KeyedTable(
        spark, f"{output_dir}/latest_assessments", ["applicant_id"], merge_fn
    )


@job
def upsert_latest_assessment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    first_load_before: str = "2025-07-01",
) -> DataFrame:
    """Upsert each applicant's latest assessment into the ``latest_assessments`` table.

    For a new table, applications received before ``first_load_before`` form the initial load and the
    rest are upserted. For an existing table, all are upserted, so ``data_dir`` only needs to contain
    the new batch, and only that batch is written. Late-arriving older applications have no effect.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    pending_df = inputs.load_raw_applications(spark, data_dir)
    columns = ("applicant_id", "application_id", "submitted_at", *DECISION_COLUMNS)

    def assess_latest(batch_df: DataFrame) -> DataFrame:
        return assess_forms(latest_applications(batch_df), forest).select(*columns)

    table = latest_assessments(spark, resolve_output_dir(spark, output_dir))
    if not table.exists():
        initial_df, pending_df = split_at_cutoffs(
            pending_df, "received_at", [first_load_before]
        )
        table.merge(mark_initial_load(assess_latest(initial_df), "application_id"))
    table.upsert(assess_latest(pending_df))
    return table.read().select(*columns, "change_kind")


@job
def assess_thin_file_applicants(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Assess applications that lack a valid bureau score, substituting the applicant's farm score.

    This lets applicants with no credit history qualify for a loan. Returns one row per such application. The
    outcome is an error if the applicant has no farm or another field is invalid.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    farms_df = inputs.load_scored_farms(spark, data_dir, gold_dir).farms
    invalid_score_sql = (
        f"cibil_score IS NULL OR cibil_score < {MIN_SCORE} OR cibil_score > {MAX_SCORE}"
    )
    thin_file_df = inputs.load_raw_applications(spark, data_dir).filter(
        invalid_score_sql
    )
    joined_df = salted_join(
        deduplicate(thin_file_df, "application_id"),
        farms_df.selectExpr("farmer_id AS applicant_id", f"{FARM_SCORE} AS farm_score"),
        "applicant_id",
        hot=find_hot_keys(thin_file_df, "applicant_id"),
        row_id="application_id",
    )
    imputed_df = joined_df.withColumn("cibil_score", F.col("farm_score")).withColumn(
        "violations", violations()
    )
    assessed_df = assess_forms(imputed_df, forest)
    return assessed_df.select(
        "application_id", "applicant_id", "farm_score", "violations", *DECISION_COLUMNS
    )


@job
def find_approvable_changes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """For each rejection, find the nearest lower loan amount and nearest higher score that would be approved.

    These counterfactuals quantify the recommendations. One field is varied at a time, in the form's increments;
    the result is null if no allowed value of that field leads to approval.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    rejected_df = inputs.load_assessed_applications(
        spark, data_dir, forest, categories=True
    ).filter("loan_status = 'Rejected'")
    features = encode_features().values()
    descending_amounts = range(MAX_AMOUNT, MIN_AMOUNT - 1, -AMOUNT_STEP)
    ascending_scores = range(MIN_SCORE, MAX_SCORE + 1, SCORE_STEP)
    return rejected_df.select(
        "application_id",
        "loan_amount",
        "cibil_score",
        forest.nearest_passing("loan_amount", descending_amounts, *features).alias(
            "approvable_amount"
        ),
        forest.nearest_passing("cibil_score", ascending_scores, *features)
        .cast("int")
        .alias("approvable_score"),
    )


@job
def decision_path_contributions(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    top: int = TOP_FEATURES,
) -> DataFrame:
    """Return the largest feature contributions to each valid application's approval probability.

    At each split on a tree's decision path, the change in approval rate is attributed to the split feature.
    Returns ``top`` rows per application, ranked by absolute mean contribution, with ties broken by feature order.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    contributions_df = inputs.load_valid_applications(spark, data_dir).withColumn(
        "credits", forest.contributions()
    )
    ranking_sql = "sort_array(transform(credits, (credit, feature_no) -> struct(-abs(credit) AS sort_key, feature_no)))"
    top_features_df = contributions_df.selectExpr(
        "application_id",
        "credits",
        f"posexplode(slice({ranking_sql}.feature_no, 1, {top})) AS (place, feature_no)",
    )
    return top_features_df.select(
        "application_id",
        F.expr("place + 1 AS contribution_rank"),
        F.get(F.lit(list(forest.features)), "feature_no").alias("feature"),
        F.expr("credits[feature_no] AS contribution"),
    )
