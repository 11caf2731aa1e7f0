"""The run table, which tracks each training trial's latest state, settings, metrics and model path."""

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.models.trees import TrainingSet, TreeSettings
from farmcredit.operators.keyed import get_latest_per_key
from farmcredit.sources.local import create_small_dataframe
from farmcredit.sources.raw import SCHEMAS
from farmcredit.sources.tables import KeyedTable

RUN_TABLE = "runs"
SUMMARY_PARAMS = ("max_depth", "num_trees")
SUMMARY_METRICS = ("r2", "accuracy", "f1")


def _stable_id(*parts: object) -> int:
    return (
        int.from_bytes(
            hashlib.blake2b(repr(parts).encode(), digest_size=8).digest(), "big"
        )
        >> 1
    )


def trial_id(experiment: str, settings: TreeSettings, training_set: TrainingSet) -> int:
    """Return a deterministic run id. Repeating a trial on the same training data gives the same id."""
    return _stable_id(experiment, settings, training_set.size, training_set.fingerprint)


@dataclass(frozen=True)
class Trial:
    """A finished training trial."""

    run_id: int
    settings: TreeSettings
    metrics: dict[str, float | None]
    model_path: str | None = None


def fold_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest log entry for each run, with the run's earliest timestamp as ``first_logged_at``."""
    timestamp_sql = (
        "coalesce(first_logged_at, logged_at)"
        if "first_logged_at" in entries.columns
        else "logged_at"
    )
    return get_latest_per_key(
        entries,
        ["run_id"],
        ["logged_at"],
        across={"first_logged_at": F.expr(f"min({timestamp_sql})")},
    )


def _last_value_sql(array_col: str, name: str) -> str:
    return f"try_element_at(filter({array_col}, pair -> pair.name = '{name}'), -1).val"


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Extract the summary parameters and metrics of deduplicated runs into columns. Non-finite metrics become null."""
    summary_df = runs.selectExpr(
        "run_id",
        "experiment_id",
        "run_state",
        "model_family",
        "first_logged_at",
        *(f"{_last_value_sql('params', name)} AS {name}" for name in SUMMARY_PARAMS),
        *(f"{_last_value_sql('metrics', name)} AS {name}" for name in SUMMARY_METRICS),
        "model_path",
    )
    finite_metrics = {
        name: F.expr(f"if(abs({name}) < double('inf'), {name}, NULL)")
        for name in SUMMARY_METRICS
    }
    return summary_df.withColumns(finite_metrics)


def get_best_runs(summaries: DataFrame, metric: str = "r2") -> DataFrame:
    """Return the finished run with the highest ``metric`` per experiment, breaking ties by lowest run id."""
    eligible_sql = f"run_state = 'FINISHED' AND {metric} IS NOT NULL"
    ranking_sql = f"struct(-{metric} AS sort_key, run_id AS best_run_id, model_family, {metric}, model_path)"
    experiments_df = summaries.groupBy("experiment_id").agg(
        F.expr("count(*) AS runs"),
        F.expr(f"count_if({eligible_sql}) AS eligible_runs"),
        F.expr(f"min(if({eligible_sql}, {ranking_sql}, NULL)) AS best"),
    )
    return experiments_df.select(
        "experiment_id", "runs", "eligible_runs", "best.*"
    ).drop("sort_key")


class RunTable(KeyedTable):
    """The ``runs`` table in an output directory. Runs are upserted by ``run_id``, so they are never duplicated."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, f"{output_dir}/{RUN_TABLE}", ["run_id"], fold_entries)
        self._spark = spark

    def log(self, experiment: str, trials: Sequence[Trial]) -> None:
        """Record finished trials for the given experiment."""
        entries = [
            {
                "run_id": trial.run_id,
                "experiment_id": _stable_id(experiment),
                "logged_at": datetime.now(timezone.utc).replace(tzinfo=None),
                "run_state": "FINISHED",
                "model_family": trial.settings.family,
                "params": [
                    {"name": name, "val": str(value)}
                    for name, value in asdict(trial.settings).items()
                ],
                "metrics": [
                    {"name": name, "val": value}
                    for name, value in trial.metrics.items()
                ],
                "model_path": trial.model_path,
            }
            for trial in trials
        ]
        self.merge(
            create_small_dataframe(self._spark, entries, SCHEMAS["experiment_runs"])
        )
