"""Exact model evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RISK_BLOCKS = 4096


def classification_metrics(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate struct of ``cases``, confusion matrix counts, ``accuracy``, ``f1`` and ``weighted_f1``.

    The positive class is 1. The three ratios are null for empty input.
    """
    true_pos = f"count_if({prediction_col} = 1 AND {label_col} = 1)"
    false_pos = f"count_if({prediction_col} = 1 AND {label_col} = 0)"
    false_neg = f"count_if({prediction_col} = 0 AND {label_col} = 1)"
    true_neg = f"count_if({prediction_col} = 0 AND {label_col} = 0)"

    def f1_sql(correct: str) -> str:
        return f"coalesce(try_divide(2 * {correct}, 2 * {correct} + {false_pos} + {false_neg}), 0D)"

    weighted_sum = f"{f1_sql(true_pos)} * ({true_pos} + {false_neg}) + {f1_sql(true_neg)} * ({true_neg} + {false_pos})"
    return F.expr(f"""struct(
            count(*) AS cases,
            {true_pos} AS true_pos, {false_pos} AS false_pos, {false_neg} AS false_neg, {true_neg} AS true_neg,
            try_divide({true_pos} + {true_neg}, count(*)) AS accuracy,
            if(count(*) > 0, {f1_sql(true_pos)}, NULL) AS f1,
            try_divide({weighted_sum}, count(*)) AS weighted_f1)""")


def risk_metrics(
    outcomes: DataFrame, risk_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the predicted default probability in ``risk_col`` against counts of ``loans`` and ``defaults``.

    Returns both totals for each group, plus ``mean_probability``, ``r2`` (1 - mean squared error /
    outcome variance) and ``auc`` (the fraction of defaulted/repaid loan pairs that are ranked
    correctly, with ties counting as half). The last two are null if only one class is present.

    Concordant pairs are counted without a cross join: first within narrow risk blocks, then across blocks.
    """
    counts_by_risk = (
        outcomes.groupBy(*keys, F.col(risk_col).alias("risk"))
        .agg(
            F.expr("sum(defaults) AS defaults"),
            F.expr("sum(loans - defaults) AS repaid"),
        )
        .withColumn("block", F.expr(f"floor(risk * {_RISK_BLOCKS})"))
        .withColumn(
            "repaid_so_far",
            F.sum("repaid").over(Window.partitionBy(*keys, "block").orderBy("risk")),
        )
    )
    block_stats = (
        counts_by_risk.groupBy(*keys, "block")
        .agg(
            F.expr("sum(defaults) AS defaults"),
            F.expr("sum(repaid) AS repaid"),
            F.expr("sum(defaults * (repaid_so_far - repaid / 2)) AS right_inside"),
            F.expr("sum((defaults + repaid) * risk) AS expected_defaults"),
            F.expr(
                "sum(defaults * (1 - risk) * (1 - risk) + repaid * risk * risk) AS squared_error"
            ),
        )
        .withColumn(
            "repaid_so_far",
            F.sum("repaid").over(Window.partitionBy(*keys).orderBy("block")),
        )
        .withColumn(
            "right_between", F.expr("double(defaults) * (repaid_so_far - repaid)")
        )
    )
    loan_count = "sum(defaults + repaid)"
    pair_count = "double(sum(defaults)) * sum(repaid)"
    return block_stats.groupBy(*keys).agg(
        F.expr(f"coalesce({loan_count}, 0) AS loans"),
        F.expr("coalesce(sum(defaults), 0) AS defaults"),
        F.expr(f"try_divide(sum(expected_defaults), {loan_count}) AS mean_probability"),
        F.expr(
            f"1 - try_divide(sum(squared_error) * {loan_count}, {pair_count}) AS r2"
        ),
        F.expr(f"try_divide(sum(right_inside + right_between), {pair_count}) AS auc"),
    )
