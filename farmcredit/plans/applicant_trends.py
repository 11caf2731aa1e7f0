"""Applicant analytics: profiles, rejection reasons and reapplication outcomes."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import APPROVAL_MODEL, MAX_SCORE, MIN_SCORE
from farmcredit.functions.form import loan_to_income
from farmcredit.functions.times import truncate_to_month
from farmcredit.models.skew_normal import fit_skew_normal
from farmcredit.operators.assessment import (
    APPLICATION_ORDER,
    latest_applications,
    add_reason_codes,
)
from farmcredit.operators.ordering import with_next_row
from farmcredit.plans import inputs
from farmcredit.sources.local import create_small_dataframe
from farmcredit.sources.workspace import materialize

# HyperLogLog sketches with 2**14 buckets estimate distinct applicants with a standard error below 1%.
_SKETCH_BITS = 14
_MEDIAN_ACCURACY = 1000
_FIT_SCHEMA = "applicants bigint, fit_location double, fit_scale double, fit_shape double, fit_mean double"


def _load_assessed_applications(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> DataFrame:
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    return inputs.load_assessed_applications(spark, data_dir, forest)


@job
def monthly_rejection_reasons(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count rejections by submission month and reason.

    An application is counted once per reason, so a month's shares can sum to more than 1. A high
    ``multiple_factors`` count indicates that the rules no longer explain the model.
    """
    rejected_df = add_reason_codes(
        _load_assessed_applications(spark, data_dir, model_path)
    ).filter("tier = 'rejected'")
    reasons_df = rejected_df.select(
        "*",
        truncate_to_month("submitted_at").alias("submit_month"),
        F.expr("posexplode(split(reasons, ',')) AS (place, reason)"),
    )
    totals_df = reasons_df.groupBy("submit_month", "reason").agg(
        F.expr("count(*) AS rejections"),
        F.expr("count_if(reasons = reason) AS sole_reason"),
        F.expr("count(DISTINCT applicant_id) AS applicants"),
        F.expr("sum(loan_amount) AS total_amount"),
        F.expr("count_if(place = 0) AS listed_first"),
    )
    monthly_share = F.expr(
        "rejections / sum(listed_first) OVER (PARTITION BY submit_month)"
    )
    return totals_df.withColumn("share_of_month", monthly_share).drop("listed_first")


@job
def reapplication_outcomes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare each rejection with the applicant's next valid application to show whether advice is followed.

    Returns one row per rejection with a non-null ``applicant_id``. Applications are ordered by submission
    time, then ID. The outcome and change columns are null if there is no subsequent application.
    """
    applications_df = (
        _load_assessed_applications(spark, data_dir, model_path)
        .filter("applicant_id IS NOT NULL AND loan_status != 'Error'")
        .select(
            "applicant_id",
            *APPLICATION_ORDER,
            "loan_status",
            "loan_amount",
            "cibil_score"
        )
    )
    with_next_df = with_next_row(
        materialize(applications_df), "applicant_id", APPLICATION_ORDER, "next"
    )
    return with_next_df.filter("loan_status = 'Rejected'").selectExpr(
        "application_id",
        "applicant_id",
        "next.application_id AS next_application_id",
        "next.loan_status AS next_status",
        "datediff(date(next.submitted_at), date(submitted_at)) AS days_between",
        "next.loan_amount - loan_amount AS amount_change",
        "next.cibil_score - cibil_score AS score_change",
    )


@job
def approx_monthly_applicant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct applicants, and the monthly median loan-to-income ratio.

    Returns one row per month with valid applications. Application counts are exact. Applicant counts use
    HyperLogLog sketches, which merge across months without a second pass. The median's rank error is at most 0.1%.
    """
    monthly_df = (
        inputs.load_valid_applications(spark, data_dir)
        .groupBy(truncate_to_month("submitted_at").alias("submit_month"))
        .agg(
            F.expr("count(*) AS applications"),
            F.hll_sketch_agg("applicant_id", _SKETCH_BITS).alias("people"),
            F.percentile_approx(loan_to_income(), 0.5, _MEDIAN_ACCURACY).alias(
                "median_ratio"
            ),
        )
    )
    return monthly_df.selectExpr(
        "submit_month",
        "applications",
        "hll_sketch_estimate(people) AS applicants",
        "hll_sketch_estimate(hll_union_agg(people) OVER (ORDER BY submit_month)) AS applicants_to_date",
        "median_ratio",
    )


@job
def fit_bureau_score_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a skew-normal distribution to applicants' latest bureau scores, as a target for the farm score.

    Only a histogram over the 601 possible scores is collected to the driver, as it is a sufficient
    statistic for the fit. The fit columns are null if there are fewer than three distinct scores.
    """
    valid_scores_df = inputs.load_raw_applications(spark, data_dir).filter(
        F.col("cibil_score").between(MIN_SCORE, MAX_SCORE)
    )
    latest_df = latest_applications(
        valid_scores_df.select("applicant_id", *APPLICATION_ORDER, "cibil_score")
    )
    histogram = sorted(latest_df.groupBy("cibil_score").count().collect())
    result = {"applicants": sum(count for _, count in histogram)}
    if len(histogram) >= 3:
        fit = fit_skew_normal(*np.array(histogram, dtype=float).T)
        result |= {
            "fit_location": fit.location,
            "fit_scale": fit.scale,
            "fit_shape": fit.shape,
            "fit_mean": fit.mean,
        }
    return create_small_dataframe(spark, [result], _FIT_SCHEMA)
