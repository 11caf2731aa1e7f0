"""Train and tune the approval model on loan officers' historical decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import APPLICATION_FEATURES, CANDIDATE_MODEL
from farmcredit.functions.decisions import prediction
from farmcredit.models.forest import StoredForest
from farmcredit.models.runs import RunTable, Trial, trial_id
from farmcredit.models.selection import (
    cross_validate,
    mean_metrics,
    evaluate_classifier,
)
from farmcredit.models.trees import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    TrainingSet,
    TreeModel,
    TreeSettings,
)
from farmcredit.operators.outcomes import is_held_out
from farmcredit.plans import inputs
from farmcredit.plans.approval_monitoring import compare_approval_models
from farmcredit.sources.local import create_small_dataframe
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import (
    materialize,
    resolve_output_dir,
    scratch_folder,
    materialize_as_parquet,
)

APPROVAL_MODEL_FOLDER = "approval_model"
APPROVAL_FOREST = TreeSettings(
    RANDOM_FOREST, max_depth=8, num_trees=20, min_leaf_rows=5
)
APPROVAL_CANDIDATES = (
    TreeSettings(RANDOM_FOREST, max_depth=4, num_trees=20, min_leaf_rows=5),
    APPROVAL_FOREST,
    TreeSettings(
        BOOSTED_TREES, max_depth=4, num_trees=6, min_leaf_rows=5, learning_rate=0.5
    ),
    TreeSettings(
        BOOSTED_TREES, max_depth=8, num_trees=3, min_leaf_rows=5, learning_rate=0.5
    ),
)
FOLDS = 3

_FOLDS_SCHEMA = """model_family string, max_depth int, fold int, train_rows bigint, test_rows bigint,
                   accuracy double, weighted_f1 double, is_best boolean"""


@job
def train_approval_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = APPROVAL_FOREST,
) -> DataFrame:
    """Train the approval model on 80% of the historical decisions and score the 20% holdout set.

    Saves ``approval_model`` with its feature order and importances, scores with the reloaded
    model, and logs the training row count, accuracy and F1 to the ``runs`` table. If there are no
    labelled decisions, saves no model and returns an empty DataFrame.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    experiment = "approval"
    model_path = f"{output_dir}/{APPROVAL_MODEL_FOLDER}"
    labelled_df = materialize(inputs.load_labelled_decisions(spark, data_dir))
    training_set = TrainingSet.of(
        labelled_df.filter(~is_held_out("decision_id")),
        APPLICATION_FEATURES,
        "approved",
    )
    if not training_set.size and labelled_df.isEmpty():
        return create_small_dataframe(
            spark,
            [],
            "decision_id bigint, approved int, p_approved double, prediction int",
        )
    settings.fit(training_set).save(spark, model_path)

    model = TreeModel.load(spark, model_path)
    holdout_df = labelled_df.filter(is_held_out("decision_id"))
    metrics = {
        "train_rows": training_set.size,
        **evaluate_classifier(model, holdout_df, "approved").asDict(),
    }
    trial = Trial(
        trial_id(experiment, settings, training_set), settings, metrics, model_path
    )
    RunTable(spark, output_dir).log(experiment, [trial])
    scored_df = model.score(holdout_df, "p_approved")
    return scored_df.select(
        "decision_id",
        "approved",
        "p_approved",
        prediction("p_approved").alias("prediction"),
    )


@job
def cross_validate_approval_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate random forests and boosted trees, with folds grouped by applicant.

    The candidate with the best mean weighted F1 is refitted on the full dataset and saved as
    ``approval_model``. Every candidate is logged to the ``runs`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    experiment = "approval_tuning"
    fold_column = F.expr(f"pmod(coalesce(applicant_id, decision_id), {FOLDS}) AS fold")
    with scratch_folder(spark) as temp_dir:
        labelled_df = materialize_as_parquet(
            inputs.load_labelled_decisions(spark, data_dir).select(
                *APPLICATION_FEATURES, "approved", fold_column
            ),
            temp_dir,
        )
        results = cross_validate(
            labelled_df, APPLICATION_FEATURES, "approved", APPROVAL_CANDIDATES, FOLDS
        )
        training_set = TrainingSet.of(labelled_df, APPLICATION_FEATURES, "approved")
    avg_metrics = {
        settings: mean_metrics(results, settings) for settings in APPROVAL_CANDIDATES
    }
    best_settings = max(
        avg_metrics, key=lambda settings: avg_metrics[settings].get("weighted_f1", -1)
    )

    model_paths = {}
    if training_set.size:
        model_paths[best_settings] = f"{output_dir}/{APPROVAL_MODEL_FOLDER}"
        best_settings.fit(training_set).save(spark, model_paths[best_settings])
    trials = [
        Trial(
            trial_id(experiment, settings, training_set),
            settings,
            metrics,
            model_paths.get(settings),
        )
        for settings, metrics in avg_metrics.items()
    ]
    RunTable(spark, output_dir).log(experiment, trials)

    rows = [
        {
            **result.settings.headline(),
            **vars(result),
            "is_best": result.settings == best_settings,
        }
        for result in results
    ]
    return create_small_dataframe(spark, rows, _FOLDS_SCHEMA)


@job
def export_forest(
    spark: SparkSession, model_path: str, nodes_path: str, model_name: str
) -> DataFrame:
    """Export a trained random forest or boosted model as a node table that can be read without Spark ML.

    Batch and streaming scoring jobs expect the model names ``approval``, ``approval_candidate`` and ``default_risk``.
    """
    model = StoredForest.load(spark, model_path, model_name)
    return Table(spark, nodes_path).replace(
        model.nodes, {"settings": model.settings, "importances": model.importances}
    )


@job
def compare_retrained_approval_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the approval model and show which decisions would change if it were deployed.

    Writes the outputs of ``train_approval_model`` and the new model's node table, ``candidate_nodes``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    nodes_path = f"{output_dir}/candidate_nodes"
    train_approval_model(spark, data_dir, output_dir)
    export_forest(
        spark, f"{output_dir}/{APPROVAL_MODEL_FOLDER}", nodes_path, CANDIDATE_MODEL
    )
    return compare_approval_models(spark, data_dir, candidate_path=nodes_path)
