"""Approval model monitoring: accuracy, decision thresholds, fairness, drift and feature importance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import (
    APPLICATION_FEATURES,
    APPROVAL_MODEL,
    CANDIDATE_MODEL,
    CATEGORICAL_FIELDS,
    FIXED_POINT_SCALE,
)
from farmcredit.functions import decisions
from farmcredit.functions.form import is_valid_form
from farmcredit.operators.assessment import approval_probability
from farmcredit.operators.keyed import deduplicate
from farmcredit.operators.metrics import classification_metrics
from farmcredit.operators.ordering import add_running_totals
from farmcredit.plans import inputs
from farmcredit.sources.workspace import materialize

FAIRNESS_ATTRIBUTES = ("education", "self_employed", "no_of_dependents")
_SWEEP_STEP_PERCENT = 5
# Bucket width for running totals. Valid features are integers up to 10**8, giving fewer than 1,600 buckets.
_DRIFT_BLOCK = 2**16


@job
def approval_model_metrics(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Evaluate the production and candidate models against loan officers' historical decisions.

    Returns one row per model, computed over all valid labelled decisions. ``f1`` is for the approved class, and
    ``weighted_f1`` is the support-weighted average of both classes.
    """
    model_names = (APPROVAL_MODEL, CANDIDATE_MODEL)
    forests = [
        inputs.load_stored_forest(spark, data_dir, name, model_path)
        for name in model_names
    ]
    predictions_df = (
        inputs.load_labelled_decisions(spark, data_dir)
        .withColumns({forest.name: forest.probability() for forest in forests})
        .withColumns({name: decisions.prediction(name) for name in model_names})
    )
    metrics_df = predictions_df.agg(
        *(classification_metrics("approved", name).alias(name) for name in model_names)
    )
    return metrics_df.unpivot([], list(model_names), "model_name", "metrics").select(
        "model_name", "metrics.*"
    )


@job
def approval_threshold_sweep(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute approvals, precision, recall and accuracy on historical decisions for thresholds from 5% to 95%.

    Returns one row per threshold, for choosing how strict lending should be. An application is approved if its
    probability is strictly above the threshold. Ratios with a zero denominator are null.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    fixed_point_step = FIXED_POINT_SCALE * _SWEEP_STEP_PERCENT // 100
    scored_df = inputs.load_labelled_decisions(spark, data_dir).withColumn(
        "p_approved", forest.probability()
    )
    # Count each row once, at the highest threshold it exceeds; a running sum covers the lower thresholds.
    threshold_sql = f"(bigint(rint(p_approved * {FIXED_POINT_SCALE})) - 1) DIV {fixed_point_step} * {_SWEEP_STEP_PERCENT}"
    binned_df = scored_df.selectExpr(
        f"{threshold_sql} AS cut_off",
        "1 AS cases",
        "approved",
        "bigint(loan_amount) AS amount",
    )
    all_thresholds_df = binned_df.union(
        spark.range(0, 100, _SWEEP_STEP_PERCENT).selectExpr("id", "0", "0", "0")
    )
    cumulative_df = all_thresholds_df.groupBy("cut_off").agg(
        F.expr("sum(sum(cases)) OVER (ORDER BY cut_off DESC) AS passed"),
        F.expr("sum(sum(amount)) OVER (ORDER BY cut_off DESC) AS passed_amount"),
        F.expr("sum(sum(approved)) OVER (ORDER BY cut_off DESC) AS true_pos"),
        F.expr("sum(sum(cases)) OVER () AS all_cases"),
        F.expr("sum(sum(approved)) OVER () AS positives"),
    )
    return cumulative_df.filter("cut_off > 0").selectExpr(
        "int(cut_off) AS threshold_percent",
        "passed",
        "passed_amount",
        "true_pos",
        "try_divide(true_pos, passed) AS precision_share",
        "try_divide(true_pos, positives) AS recall_share",
        "try_divide(all_cases - (passed - true_pos) - (positives - true_pos), all_cases) AS accuracy",
    )


@job
def compare_approval_models(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    candidate_path: str | None = None,
) -> DataFrame:
    """Show how valid applications would move between tiers if the candidate replaced the production model.

    Returns one row per observed tier pair, including unchanged tiers. The candidate is loaded from the node
    table at ``candidate_path`` if given, otherwise from the raw tables.
    """
    current_model = inputs.load_stored_forest(
        spark, data_dir, APPROVAL_MODEL, model_path
    )
    candidate_model = inputs.load_stored_forest(
        spark, data_dir, CANDIDATE_MODEL, candidate_path
    )
    valid_df = inputs.load_raw_applications(spark, data_dir).filter(is_valid_form())
    probability_columns = {
        "current_p": approval_probability(current_model),
        "candidate_p": approval_probability(candidate_model),
    }
    scored_df = deduplicate(
        valid_df.withColumns(probability_columns).drop(*CATEGORICAL_FIELDS),
        "application_id",
    )
    tier_columns = decisions.tier("current_p").alias("current_tier"), decisions.tier(
        "candidate_p"
    ).alias("candidate_tier")
    return scored_df.groupBy(*tier_columns).agg(
        F.expr("count(*) AS applications"),
        F.expr("count(DISTINCT applicant_id) AS applicants"),
        F.expr("sum(loan_amount) AS total_amount"),
        F.expr("avg(current_p) AS mean_current_p"),
        F.expr("avg(candidate_p) AS mean_candidate_p"),
    )


@job
def approval_rates_by_group(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare the model's approval rates by education, employment and family size, as a fairness check.

    Returns one row per attribute and value, computed over valid applications. ``rate_to_best`` is the ratio of a
    group's approval rate to the highest rate for that attribute.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    assessed_df = inputs.load_assessed_applications(
        spark, data_dir, forest, categories=True
    ).filter("loan_status != 'Error'")
    group_rates_df = (
        assessed_df.withColumn("no_of_dependents", F.expr("string(no_of_dependents)"))
        .unpivot("loan_status", list(FAIRNESS_ATTRIBUTES), "attribute", "group_value")
        .groupBy("attribute", "group_value")
        .agg(
            F.expr("count(*) AS applications"),
            F.expr("count_if(loan_status = 'Approved') AS approvals"),
        )
        .withColumn("approval_rate", F.expr("approvals / applications"))
    )
    max_rate = F.max("approval_rate").over(Window.partitionBy("attribute"))
    return group_rates_df.withColumn(
        "rate_to_best", F.try_divide("approval_rate", max_rate)
    )


@job
def application_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in applications per feature and year, using historical decisions as the baseline.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic: the maximum absolute difference
    between the two empirical CDFs.
    """
    exploded_features = F.posexplode(F.array(*APPLICATION_FEATURES)).alias(
        "no", "value"
    )
    incoming_df = inputs.load_valid_applications(spark, data_dir).select(
        F.year("submitted_at").alias("year"), exploded_features
    )
    values_df = incoming_df.unionByName(
        inputs.load_labelled_decisions(spark, data_dir).select(exploded_features),
        allowMissingColumns=True,
    )
    histogram_df = materialize(
        values_df.groupBy("year", "no", "value").agg(F.expr("count(*) AS size"))
    )

    # Baseline counts have a null year, so replicate them across all years for comparison.
    years = F.lit(histogram_df.agg(F.collect_set("year")).first()[0]).cast("array<int>")
    paired_counts_df = (
        histogram_df.withColumn(
            "submit_year",
            F.explode(F.when(F.isnull("year"), years).otherwise(F.array("year"))),
        )
        .groupBy("submit_year", "no", "value")
        .agg(
            F.expr("sum(if(year IS NULL, 0, size)) AS new"),
            F.expr("sum(if(year IS NULL, size, 0)) AS old"),
        )
    )
    cumulative_df = add_running_totals(
        paired_counts_df, "value", ["new", "old"], _DRIFT_BLOCK, ["submit_year", "no"]
    )
    return cumulative_df.groupBy(
        "submit_year", F.get(F.lit(list(APPLICATION_FEATURES)), "no").alias("feature")
    ).agg(
        F.expr("sum(new) AS applications"),
        F.expr("try_divide(sum(value * old), sum(old)) AS baseline_mean"),
        F.expr("sum(value * new) / sum(new) AS year_mean"),
        F.expr(
            "max(abs((new_below + new) / new_total - try_divide(old_below + old, old_total))) AS distance"
        ),
    )


@job
def shuffled_feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute permutation importance: the drop in approval model accuracy when one feature is shuffled.

    Returns one row per feature, computed over labelled historical decisions. This cross-checks the importances
    cited in advice, which are biased towards high-cardinality features. An unused feature has a drop of exactly 0.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    correct_counts_df = forest.shuffled_hits(
        materialize(inputs.load_labelled_decisions(spark, data_dir)),
        "decision_id",
        "approved",
    )
    accuracy_df = correct_counts_df.groupBy("feature").agg(
        F.expr("sum(cases) AS cases"),
        F.expr("sum(hits) / sum(cases) AS accuracy"),
        F.expr("sum(shuffled_hits) / sum(cases) AS shuffled_accuracy"),
    )
    return accuracy_df.withColumn(
        "accuracy_drop", F.expr("accuracy - shuffled_accuracy")
    )
