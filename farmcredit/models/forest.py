"""Scoring with stored tree models of any family and size.

A row goes to the left child if its value is at most the node's threshold. Probabilities have nine decimal places.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.domain import (
    APPLICATION_FEATURES,
    APPROVAL_THRESHOLD,
    RISK_FEATURES,
    RISK_MODEL,
)
from farmcredit.models.tree_walk import FlatTrees, to_matrix
from farmcredit.models.trees import ModelNotFoundError, load_model_as_nodes
from farmcredit.operators.importances import feature_text, format_trained_importances
from farmcredit.sources.files import Folder
from farmcredit.sources.raw import SCHEMAS
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import ship_library

_ROWS_PER_PARTITION = 20_000


def get_model_features(model_name: str) -> tuple[str, ...]:
    """Return the input feature names of a stored model."""
    return RISK_FEATURES if model_name == RISK_MODEL else APPLICATION_FEATURES


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table at ``path``, which is either plain Parquet or a table published by a job."""
    if not Folder(spark, path).exists():
        raise ModelNotFoundError(f"there are no stored models at {path}")
    table = Table(spark, path)
    return (
        table.read()
        if table.exists()
        else spark.read.schema(SCHEMAS["forest_nodes"]).parquet(path)
    )


class StoredForest:
    """A single model from a node table, read once and broadcast (49 bytes per node).

    For models trained by this library, ``settings`` and ``importances`` come from the saved metadata.
    """

    def __init__(
        self,
        nodes: DataFrame,
        name: str,
        features: Sequence[str] | None = None,
        notes: dict | None = None,
    ):
        self.name = name
        self.features = tuple(features or get_model_features(name))
        self.nodes = nodes.filter(F.col("model_name") == name)
        self.settings, self.importances = (
            (notes or {}).get(key, {}) for key in ("settings", "importances")
        )
        arrow_nodes = self.nodes.drop("node_id", "model_name").toArrow()
        if not arrow_nodes:
            raise ModelNotFoundError(f"the stored models include none named {name!r}")
        split_features = (
            arrow_nodes["feature"]
            .filter(arrow_nodes["left_no"].to_numpy() >= 0)
            .unique()
            .to_pylist()
        )
        if unknown := set(split_features) - set(self.features):
            raise ValueError(
                f"model {name!r} splits on unknown features: {sorted(unknown)}"
            )
        ship_library(nodes.sparkSession)
        self.trees = nodes.sparkSession.sparkContext.broadcast(
            FlatTrees(arrow_nodes, self.features)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, name: str) -> "StoredForest":
        """Load the model at ``path`` for serving under ``name``.

        The path may be a node table, a model saved by a training job, or an alias such as
        ``best_default_model`` that points to either.
        """
        table = Table(spark, path)
        metadata = table.current().notes() if table.exists() else {}
        if "model_path" in metadata:
            return cls.load(spark, metadata["model_path"], name)
        nodes = (
            load_model_as_nodes(spark, path, name)
            if "features" in metadata
            else read_nodes(spark, path)
        )
        return cls(nodes, name, notes=metadata)

    def headline(self) -> list[Column]:
        """Return the ``model_family`` and ``max_depth`` columns, which are null for externally trained models."""
        family, depth = (
            F.lit(self.settings.get(name)) for name in ("family", "max_depth")
        )
        return [
            family.cast("string").alias("model_family"),
            depth.cast("int").alias("max_depth"),
        ]

    def feature_text(self) -> str:
        """Format the model's most important features for use in prompts."""
        if self.importances:
            return format_trained_importances(self.nodes.sparkSession, self.importances)
        return feature_text(self.nodes)

    def probability(
        self, *features: Column | str, where: Column | None = None
    ) -> Column:
        """Return the probability of class 1. Inputs default to the columns named after the model's features.

        Rows that don't satisfy ``where`` are not scored and get null.
        """
        trees = self.trees

        @F.arrow_udf("double")
        def forest_probability(mask: pa.Array, *columns: pa.Array) -> pa.Array:
            should_score = mask.fill_null(False).to_numpy(zero_copy_only=False)
            probabilities = np.zeros(len(mask))
            probabilities[should_score] = trees.value.probability(
                to_matrix(columns)[should_score]
            )
            return pa.array(probabilities, mask=~should_score)

        # Mark the UDF nondeterministic, or the optimizer inlines it into filters on its result and scores rows twice.
        score_udf = forest_probability.asNondeterministic()
        return score_udf(
            F.lit(True) if where is None else where, *(features or self.features)
        )

    def _per_feature(
        self, attribution_fn: Callable[[FlatTrees, np.ndarray], np.ndarray]
    ) -> Column:
        trees = self.trees

        @F.arrow_udf("array<double>")
        def forest_credits(*columns: pa.Array) -> pa.Array:
            attributions = attribution_fn(trees.value, to_matrix(columns))
            offsets = np.arange(0, attributions.size + 1, len(columns), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, attributions.ravel())

        return forest_credits.asNondeterministic()(*self.features)

    def contributions(self) -> Column:
        """Return how much each feature's splits contribute to the row's probability, as an array in feature order.

        Boosted trees sum log-odds, so their contributions are in log-odds.
        """
        return self._per_feature(FlatTrees.contributions)

    def shapley_values(self) -> Column:
        """Return Shapley values: like ``contributions``, but averaged over all feature orderings."""
        return self._per_feature(FlatTrees.shapley_values)

    def nearest_passing(
        self, feature: str, candidates: range, *features: Column | str
    ) -> Column:
        """Return the first of ``candidates`` beyond the row's current ``feature`` value that would predict class 1.

        The range's direction determines whether to search above or below. Every candidate is evaluated
        because predictions are not monotonic. The result is null if none passes.
        """
        trees = self.trees
        feature_idx = self.features.index(feature)
        values = np.array(candidates, dtype=np.int64)
        is_beyond = np.greater if candidates.step > 0 else np.less

        @F.arrow_udf("bigint")
        def forest_nearest_passing(*columns: pa.Array) -> pa.Array:
            rows = to_matrix(columns)
            passes = trees.value.passing(
                rows, feature_idx, values, APPROVAL_THRESHOLD
            ) & is_beyond(values, rows[:, [feature_idx]])
            return pa.array(values[passes.argmax(axis=1)], mask=~passes.any(axis=1))

        return forest_nearest_passing(*features)

    def shuffled_hits(self, df: DataFrame, id_col: str, label_col: str) -> DataFrame:
        """Count correct predictions per hash bucket and feature, for permutation importance.

        ``cases`` is the row count; ``hits`` and ``shuffled_hits`` count correct predictions before and after
        permuting the feature. Rows are assigned to large buckets and sorted by a hash of their id, and the feature
        is rotated by one row, so the result is independent of input partitioning. ``df`` should be materialized.
        """
        trees, features = self.trees, self.features

        def evaluate_bucket(bucket: pa.Table) -> pa.Table:
            bucket = bucket.sort_by("seat")
            matrix = to_matrix([bucket[name] for name in features])
            labels = bucket[label_col].to_numpy()

            def count_correct(permuted_feature: str | None) -> int:
                rows = np.where(
                    [name == permuted_feature for name in features],
                    np.roll(matrix, 1, axis=0),
                    matrix,
                )
                return int(
                    np.sum(
                        (trees.value.probability(rows) > APPROVAL_THRESHOLD) == labels
                    )
                )

            baseline = {"cases": len(bucket), "hits": count_correct(None)}
            return pa.Table.from_pylist(
                [
                    {"feature": name, **baseline, "shuffled_hits": count_correct(name)}
                    for name in features
                ]
            )

        hashed_df = df.select(*features, label_col, F.xxhash64(id_col).alias("seat"))
        buckets = hashed_df.groupBy(
            F.pmod("seat", F.lit(df.count() // _ROWS_PER_PARTITION + 1))
        )
        return buckets.applyInArrow(
            evaluate_bucket,
            "feature string, cases bigint, hits bigint, shuffled_hits bigint",
        )
