"""Global feature importances. These explain a model as a whole, not individual predictions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farmcredit.domain import APPLICATION_FEATURES, RISK_FEATURES, RISK_MODEL
from farmcredit.functions.formatting import fill_template, format_fixed, format_title
from farmcredit.functions.wording import NO_IMPORTANCES_MESSAGE
from farmcredit.sources.local import create_small_dataframe

TOP_FEATURES = 5


def _compute_split_gains(nodes: DataFrame) -> DataFrame:
    """Compute the decrease in Gini impurity at each split.

    The formula uses a squared term instead of a difference of impurities, so that an
    uninformative split has a gain of exactly 0.
    """
    left = nodes.selectExpr(
        "model_name",
        "tree_no",
        "node_no AS left_no",
        "count_0 AS left_0",
        "count_1 AS left_1",
    )
    splits = nodes.join(left, ["model_name", "tree_no", "left_no"]).selectExpr(
        "*",
        "double(count_0 - left_0) AS right_0",
        "double(count_1 - left_1) AS right_1",
    )
    denominator = "(left_0 + left_1) * (right_0 + right_1) * (count_0 + count_1)"
    return splits.withColumn(
        "gain",
        F.expr(f"2 * pow(left_0 * right_1 - left_1 * right_0, 2) / ({denominator})"),
    )


def rank_importances(importances: DataFrame, model_col: str) -> DataFrame:
    """Add ``importance_rank``, partitioned by ``model_col``. Ties are broken by feature order."""
    # Round so that floating-point error from the summation order does not break ties.
    rank_window = Window.partitionBy(model_col).orderBy(
        F.round("importance", 12).desc(), "feature_no"
    )
    return importances.withColumn("importance_rank", F.row_number().over(rank_window))


def compute_forest_importances(nodes: DataFrame) -> DataFrame:
    """Compute each feature's normalized gain, averaged over trees. Models with no gain are omitted."""
    gain_shares = (
        _compute_split_gains(nodes)
        .filter("gain > 0")
        .groupBy("model_name", "tree_no", "feature")
        .agg(F.expr("sum(gain) AS gain"))
        .repartition("model_name")
        .withColumn(
            "share", F.expr("gain / sum(gain) OVER (PARTITION BY model_name, tree_no)")
        )
        .groupBy("model_name", "feature")
        .agg(F.expr("sum(share) AS share"))
    )
    # Each tree's shares sum to 1, so their total is the number of trees with a positive gain.
    models = gain_shares.groupBy("model_name").agg(
        F.expr("map_from_entries(collect_list(struct(feature, share))) AS shares"),
        F.expr("rint(sum(share)) AS trees"),
    )
    risk_features = F.lit(list(RISK_FEATURES))
    application_features = F.lit(list(APPLICATION_FEATURES))
    features = F.when(F.col("model_name") == RISK_MODEL, risk_features).otherwise(
        application_features
    )
    importances = models.select(
        "*", F.posexplode(features).alias("feature_no", "feature")
    ).selectExpr(
        "model_name",
        "feature",
        "feature_no",
        "coalesce(shares[feature], 0D) / trees AS importance",
    )
    return rank_importances(importances, "model_name")


def summarize_importances(
    ranked: DataFrame, model_col: str, top_k: int = TOP_FEATURES
) -> DataFrame:
    """Return each model's top features, comma-separated in ``top_features`` and numbered in ``feature_text``."""
    title = format_title("feature")
    weight = format_fixed("importance", 3)
    line = fill_template(
        "{importance_rank}. {title}: {weight}", title=title, weight=weight
    )
    top_features = (
        ranked.filter(f"importance_rank <= {top_k}")
        .withColumn("line", line)
        .groupBy(model_col)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(importance_rank, feature, line))) AS best"
            )
        )
    )
    return top_features.select(
        model_col,
        F.array_join("best.feature", ",").alias("top_features"),
        F.array_join("best.line", "\n").alias("feature_text"),
    )


def _collect_feature_text(ranked: DataFrame) -> str:
    summary = summarize_importances(ranked, "model_name").first()
    return summary.feature_text if summary else NO_IMPORTANCES_MESSAGE


def feature_text(nodes: DataFrame) -> str:
    """Format the top features of the single forest in ``nodes`` for use in prompts."""
    return _collect_feature_text(compute_forest_importances(nodes))


def format_trained_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> str:
    """Format a trained model's saved importances, given in feature order, the same way as ``feature_text``."""
    rows = [
        {
            "model_name": "",
            "feature": name,
            "feature_no": feature_no,
            "importance": importance,
        }
        for feature_no, (name, importance) in enumerate(importances.items())
        if any(importances.values())
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "model_name string, feature string, feature_no int, importance double",
    )
    return _collect_feature_text(rank_importances(df, "model_name"))
