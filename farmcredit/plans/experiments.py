"""Experiment tracking: the run log and feature importances of stored forests."""

from pyspark.sql import DataFrame, SparkSession

from farmcredit.catalog import job
from farmcredit.functions.wording import NO_IMPORTANCES_MESSAGE
from farmcredit.models.forest import read_nodes
from farmcredit.models.runs import RunTable, get_best_runs, fold_entries, summarize_runs
from farmcredit.operators.importances import (
    compute_forest_importances,
    summarize_importances,
)
from farmcredit.plans import inputs
from farmcredit.sources.deliveries import split_by_time
from farmcredit.sources.raw import read_raw
from farmcredit.sources.workspace import resolve_output_dir


@job
def log_experiment_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Merge the training log into the ``runs`` table in chronological batches, keeping each run's latest state.

    The table stores all parameters and metrics; only the main ones are returned.
    """
    runs = RunTable(spark, resolve_output_dir(spark, output_dir))
    for batch in split_by_time(
        read_raw(spark, data_dir, "experiment_runs"), "logged_at", instalments
    ):
        runs.merge(batch)
    return summarize_runs(runs.read())


@job
def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best finished run by R-squared, with its model path.

    Returns one row per experiment, using each run's latest state. Failed and unfinished runs are excluded, ties
    go to the lowest run id, and an experiment with no eligible run has null run columns.
    """
    return get_best_runs(
        summarize_runs(fold_entries(read_raw(spark, data_dir, "experiment_runs")))
    )


@job
def stored_feature_importances(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank each stored forest's features by their share of the split gain.

    Returns one row per model and feature, including unused features. Importances sum to 1 per model; models
    with zero split gain are omitted.
    """
    return compute_forest_importances(
        read_nodes(spark, inputs.resolve_model_path(data_dir, model_path))
    )


@job
def top_feature_summary(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Format each stored forest's five most important features as text for use in prompts.

    Returns one row per model, with lines such as ``1. Cibil Score: 0.812``, or a fallback message if the model
    has no importances.
    """
    nodes = read_nodes(spark, inputs.resolve_model_path(data_dir, model_path))
    summaries = summarize_importances(compute_forest_importances(nodes), "model_name")
    models = nodes.select("model_name").distinct()
    return models.join(summaries, "model_name", "left").fillna(
        {"top_features": "", "feature_text": NO_IMPORTANCES_MESSAGE}
    )
