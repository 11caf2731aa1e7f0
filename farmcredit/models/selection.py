"""Model selection by holdout evaluation or cross-validation. Candidates are fitted concurrently."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession

from farmcredit.domain import RISK_FEATURES
from farmcredit.functions.decisions import prediction
from farmcredit.models.runs import RunTable, Trial, trial_id
from farmcredit.models.trees import (
    RANDOM_FOREST,
    TrainingSet,
    TreeModel,
    TreeSettings,
    fit_candidate_group,
    group_candidates_by_fit,
)
from farmcredit.operators.metrics import classification_metrics, risk_metrics
from farmcredit.operators.outcomes import to_weighted_cases, is_held_out
from farmcredit.session import map_concurrently
from farmcredit.sources.tables import VersionedFolder

BEST_MODEL_ALIAS = "best_default_model"
DEPLOYED_MODEL_ALIAS = "default_model_in_service"

# Each concurrent fit caches its own copy of the training data, at a few hundred bytes per row.
_CACHED_CASES_PER_CORE = 1_000_000


def _choose_fit_parallelism(spark: SparkSession, num_rows: int) -> int:
    """Choose the number of concurrent fits: enough to keep the cores busy without spilling cached data to disk."""
    return math.ceil(
        _CACHED_CASES_PER_CORE
        * spark.sparkContext.defaultParallelism
        / max(num_rows, 1)
    )


def build_loan_training_set(
    outcomes: DataFrame, features: Sequence[str] = RISK_FEATURES
) -> TrainingSet:
    """Build a training set that gives equal weight to every loan counted in ``outcomes``."""
    return TrainingSet.of(
        to_weighted_cases(outcomes), features, "defaulted", weight="cases"
    )


def evaluate_risk_model(model: TreeModel, outcomes: DataFrame) -> Row:
    """Compute ``risk_metrics`` for a default-risk model on the loans counted in ``outcomes``."""
    return risk_metrics(model.score(outcomes, "risk"), "risk").first()


def compute_holdout_metrics(
    model: TreeModel, outcomes: DataFrame, training_set: TrainingSet
) -> dict[str, float | None]:
    """Evaluate a default-risk model on the holdout set and return the metrics to log in the run table."""
    metrics = evaluate_risk_model(model, outcomes.filter(is_held_out("farmer_id")))
    return {
        "train_rows": training_set.size,
        "holdout_rows": metrics.loans,
        "r2": metrics.r2,
        "auc": metrics.auc,
    }


def _trial_sort_key(trial: Trial) -> tuple:
    """Return a key that sorts trials by highest holdout R-squared, then lowest depth, then random forests first."""
    r2 = trial.metrics["r2"]
    return (
        math.inf if r2 is None else -r2,
        trial.settings.max_depth,
        trial.settings.family != RANDOM_FOREST,
    )


def run_trials(
    outcomes: DataFrame, candidates: Sequence[TreeSettings], output_dir: str
) -> list[Trial]:
    """Fit, save, evaluate and log each candidate default-risk model, then update the best-model alias.

    Trials are returned best first. A trial's id is derived from its settings and training data, so after
    a restart, a trial whose model is already saved is neither refitted nor duplicated in the run table.
    """
    spark = outcomes.sparkSession
    experiment = "default_selection"
    training_set = build_loan_training_set(outcomes.filter(~is_held_out("farmer_id")))
    run_ids = {
        settings: trial_id(experiment, settings, training_set)
        for settings in candidates
    }
    paths = {
        settings: f"{output_dir}/default_trials/{run_id}"
        for settings, run_id in run_ids.items()
    }

    def run_group(group: list[TreeSettings]) -> list[Trial]:
        saved = [
            settings
            for settings in group
            if VersionedFolder(spark, paths[settings]).exists()
        ]
        models = {
            settings: TreeModel.load(spark, paths[settings]) for settings in saved
        }
        if missing := [settings for settings in group if settings not in saved]:
            for model in fit_candidate_group(missing, training_set):
                model.save(spark, paths[model.settings])
                models[model.settings] = model
        return [
            Trial(
                run_ids[settings],
                settings,
                compute_holdout_metrics(models[settings], outcomes, training_set),
                paths[settings],
            )
            for settings in group
        ]

    groups = group_candidates_by_fit(candidates, training_set.features)
    parallelism = _choose_fit_parallelism(spark, training_set.size)
    trials = {
        trial.settings: trial
        for group_trials in map_concurrently(spark, run_group, groups, parallelism)
        for trial in group_trials
    }
    best, *others = sorted(
        (trials[settings] for settings in candidates), key=_trial_sort_key
    )
    RunTable(spark, output_dir).log(experiment, [best, *others])
    alias = VersionedFolder(spark, f"{output_dir}/{BEST_MODEL_ALIAS}").draft()
    alias.commit({"run_id": best.run_id, "model_path": best.model_path})
    return [best, *others]


def load_best_model(spark: SparkSession, output_dir: str) -> TreeModel:
    """Load the best model from the latest ``run_trials`` call in ``output_dir``."""
    alias = VersionedFolder(spark, f"{output_dir}/{BEST_MODEL_ALIAS}").current()
    return TreeModel.load(spark, alias.notes()["model_path"])


def deploy_model(spark: SparkSession, output_dir: str, model_path: str) -> str:
    """Point the deployed-model alias at a default-risk model and return the path jobs should use as ``model_path``.

    If the source is itself an alias, it is resolved now so that later selection runs don't change the deployed model.
    """
    source = VersionedFolder(spark, model_path)
    if source.exists():
        model_path = source.current().notes().get("model_path", model_path)
    alias = VersionedFolder(spark, f"{output_dir}/{DEPLOYED_MODEL_ALIAS}")
    alias.draft().commit({"model_path": model_path})
    return alias.path


def evaluate_classifier(model: TreeModel, df: DataFrame, label_col: str) -> Row:
    """Compute ``classification_metrics`` for a model on labelled data."""
    predictions_df = model.score(df, "chance").withColumn(
        "predicted", prediction("chance")
    )
    return predictions_df.agg(classification_metrics(label_col, "predicted")).first()[0]


@dataclass(frozen=True)
class FoldResult:
    """The result for one candidate on one fold. Metrics are None if the training or test split is empty."""

    settings: TreeSettings
    fold: int
    train_rows: int
    test_rows: int
    accuracy: float | None = None
    f1: float | None = None
    weighted_f1: float | None = None


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    candidates: Sequence[TreeSettings],
    num_folds: int,
) -> list[FoldResult]:
    """Run k-fold cross-validation for every candidate, using the fold assignments in the ``fold`` column.

    Spark ML's ``CrossValidator`` is insufficient here because it reports only one metric, averaged over the folds.
    """
    spark = df.sparkSession

    def build_training_set(fold: int) -> TrainingSet:
        return TrainingSet.of(df.filter(f"fold != {fold}"), features, label_col)

    training_sets = map_concurrently(spark, build_training_set, range(num_folds))

    def evaluate_fold(task: tuple[list[TreeSettings], int]) -> list[FoldResult]:
        group, fold = task
        training_set = training_sets[fold]
        test_df = df.filter(f"fold = {fold}")
        if not training_set.size:
            return [
                FoldResult(settings, fold, 0, test_df.count()) for settings in group
            ]
        group_metrics = [
            evaluate_classifier(model, test_df, label_col)
            for model in fit_candidate_group(group, training_set)
        ]
        return [
            FoldResult(
                settings,
                fold,
                training_set.size,
                metrics.cases,
                metrics.accuracy,
                metrics.f1,
                metrics.weighted_f1,
            )
            for settings, metrics in zip(group, group_metrics)
        ]

    tasks = [
        (group, fold)
        for group in group_candidates_by_fit(candidates, features)
        for fold in range(num_folds)
    ]
    parallelism = _choose_fit_parallelism(
        spark, max((training_set.size for training_set in training_sets), default=0)
    )
    results = [
        result
        for task_results in map_concurrently(spark, evaluate_fold, tasks, parallelism)
        for result in task_results
    ]
    return sorted(
        results, key=lambda result: (candidates.index(result.settings), result.fold)
    )


def mean_metrics(
    results: Sequence[FoldResult], settings: TreeSettings
) -> dict[str, float]:
    """Average one candidate's metrics across folds, skipping folds without metrics."""
    scored_folds = [
        result
        for result in results
        if result.settings == settings and result.accuracy is not None
    ]
    if not scored_folds:
        return {}
    return {
        name: fmean(getattr(result, name) for result in scored_folds)
        for name in ("accuracy", "f1", "weighted_f1")
    }
