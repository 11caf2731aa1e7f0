"""Training, saving and applying tree ensembles with Spark ML."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.sources.tables import Version, VersionedFolder
from farmcredit.sources.workspace import materialize, scratch_folder

RANDOM_FOREST, BOOSTED_TREES = FAMILIES = ("random_forest", "boosted_trees")
_MODEL_CLASSES = {
    RANDOM_FOREST: RandomForestClassificationModel,
    BOOSTED_TREES: GBTClassificationModel,
}

# Every tree level is a Spark job, so partition size grows along with the partition count, within these bounds.
_MIN_PARTITION_ROWS = 2_500
_MAX_PARTITION_ROWS = 2_000_000
# Declaring both classes saves a pass over the data, and keeps two probabilities when only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Spark ML grows a whole level of a forest in one pass as long as the level's class counts fit in this much memory.
_LEVEL_BYTES, _BYTES_PER_BIN = 256 * 2**20, 16
_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
_LEAF = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": _NO_SPLIT}


class ModelNotFoundError(LookupError):
    """Raised when the saved model that a job needs for scoring does not exist."""


class NoTrainingCasesError(ValueError):
    """Raised when fitting a model on an empty training set."""

    def __init__(self):
        super().__init__("there are no labelled cases to train on")


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column, assembled in the given order."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


@dataclass(frozen=True)
class TrainingSet:
    """Weighted training examples, reusable across fits. The same input rows give the same ``fingerprint``."""

    examples: DataFrame
    features: tuple[str, ...]
    size: int
    has_both_classes: bool
    fingerprint: int

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], label_col: str, weight: str = "1"
    ) -> "TrainingSet":
        """Build a training set from labelled rows. ``df`` is read twice, so it should be materialized.

        Duplicates are aggregated into one weighted example, so a borrower with many loans yields at most
        two rows. Spark ML samples by position, so partitioning and sort order are derived from the data
        alone, which makes a fit reproducible on any cluster.
        """
        df = df.selectExpr(
            *features, f"double({label_col}) AS label", f"{weight} AS weight"
        )
        summary = df.selectExpr(
            "count(*)", "sum(weight)", "min(label) < max(label)", "sum(hash(*))"
        )
        n_rows, size, has_both_classes, fingerprint = summary.first()
        n_partitions = math.ceil(
            max(
                math.sqrt(n_rows / _MIN_PARTITION_ROWS), n_rows / _MAX_PARTITION_ROWS, 2
            )
        )
        partitioned = (
            df.groupBy(*features, "label")
            .agg(F.expr("sum(weight) AS weight"))
            .repartition(n_partitions, *features)
            .sortWithinPartitions(*features, "label")
        )
        examples = materialize(
            assemble_features(partitioned, features).select(
                "features", "label", "weight"
            )
        )
        examples = examples.withMetadata("label", _BINARY_LABEL_METADATA)
        return cls(
            examples,
            tuple(features),
            size or 0,
            bool(has_both_classes),
            fingerprint or 0,
        )


@dataclass(frozen=True)
class TreeSettings:
    """The family and hyperparameters of one model."""

    family: str
    max_depth: int
    num_trees: int
    min_leaf_rows: int = 1
    max_bins: int = 64
    learning_rate: float = 0.3
    seed: int = 42

    def __post_init__(self):
        if self.family not in FAMILIES:
            raise ValueError(
                f"the model family must be one of {FAMILIES}, not {self.family!r}"
            )

    def headline(self) -> dict:
        """Return the settings that identify a candidate in reports."""
        return {"model_family": self.family, "max_depth": self.max_depth}

    def fit(self, training_set: TrainingSet) -> "TreeModel":
        """Fit a model with these settings."""
        if not training_set.size:
            raise NoTrainingCasesError
        common_params = {
            "weightCol": "weight",
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }
        if self.family == RANDOM_FOREST:
            estimator = RandomForestClassifier(numTrees=self.num_trees, **common_params)
        else:
            estimator = GBTClassifier(
                maxIter=self.num_trees, stepSize=self.learning_rate, **common_params
            )
        return TreeModel(
            estimator.fit(training_set.examples), self, training_set.features
        )


def group_candidates_by_fit(
    candidates: Sequence[TreeSettings], features: Sequence[str]
) -> list[list[TreeSettings]]:
    """Group the candidates that can share a single fit in ``fit_candidate_group``.

    Forests that differ only in depth draw the same samples and features as long as they grow level by level, so
    the shallower ones are truncations of the deepest. Boosted models can't share a fit, as each tree corrects
    the full-depth trees before it.
    """
    groups = defaultdict(list)
    for settings in candidates:
        level_bytes = (
            settings.num_trees
            * 2**settings.max_depth
            * len(features)
            * settings.max_bins
            * _BYTES_PER_BIN
        )
        can_share_fit = settings.family == RANDOM_FOREST and level_bytes <= _LEVEL_BYTES
        groups[replace(settings, max_depth=0) if can_share_fit else settings].append(
            settings
        )
    return list(groups.values())


def fit_candidate_group(
    group: Sequence[TreeSettings], training_set: TrainingSet
) -> list["TreeModel"]:
    """Fit the deepest candidate and truncate it for the others, giving the same models as separate fits."""
    deepest = max(group, key=lambda settings: settings.max_depth).fit(training_set)
    spark = training_set.examples.sparkSession
    return [
        (
            deepest
            if settings == deepest.settings
            else _truncate_forest(spark, deepest, settings)
        )
        for settings in group
    ]


def _truncate_tree(
    nodes: Mapping[int, dict], depth: int, root: int = 0, first_id: int = 0
) -> list[dict]:
    """Return the saved nodes down to ``depth`` levels below ``root``, renumbered in preorder.

    As in a fitted tree, sibling leaves that predict the same class are merged into their parent.
    """
    node = nodes[root] | {"id": first_id}
    if depth and node["leftChild"] >= 0:
        left = _truncate_tree(nodes, depth - 1, node["leftChild"], first_id + 1)
        right = _truncate_tree(
            nodes, depth - 1, node["rightChild"], first_id + 1 + len(left)
        )
        if (
            len(left) + len(right) > 2
            or left[0]["prediction"] != right[0]["prediction"]
        ):
            return [
                node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
                *left,
                *right,
            ]
    return [node | _LEAF]


def _truncate_forest(
    spark: SparkSession, forest: "TreeModel", settings: TreeSettings
) -> "TreeModel":
    """Truncate a forest to ``settings.max_depth``. Spark ML only exports and imports nodes as saved models."""
    with scratch_folder(spark) as tmp_dir:
        source_path = f"{tmp_dir}/whole"
        target_path = f"{tmp_dir}/top"
        forest.ensemble.write().session(spark).save(source_path)
        nodes = spark.read.parquet(f"{source_path}/data").toArrow()
        trees = defaultdict(dict)
        for row in nodes.to_pylist():
            trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
        truncated = {
            tree_no: _truncate_tree(tree, settings.max_depth)
            for tree_no, tree in trees.items()
        }
        node_rows = [
            {"treeID": tree_no, "nodeData": node}
            for tree_no, tree in truncated.items()
            for node in tree
        ]
        spark.createDataFrame(
            pa.Table.from_pylist(node_rows, nodes.schema)
        ).write.parquet(f"{target_path}/data")
        spark.read.text(f"{source_path}/metadata").write.text(f"{target_path}/metadata")
        spark.read.parquet(f"{source_path}/treesMetadata").write.parquet(
            f"{target_path}/treesMetadata"
        )
        ensemble = (
            RandomForestClassificationModel.read().session(spark).load(target_path)
        )
    return TreeModel(
        ensemble.copy({ensemble.maxDepth: settings.max_depth}),
        settings,
        forest.features,
    )


def _get_saved_version(spark: SparkSession, path: str) -> Version:
    folder = VersionedFolder(spark, path)
    if not folder.exists():
        raise ModelNotFoundError(f"there is no saved model at {path}")
    return folder.current()


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble together with the order of its features."""

    ensemble: RandomForestClassificationModel | GBTClassificationModel
    settings: TreeSettings
    features: tuple[str, ...]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1 to a batch or streaming DataFrame. Features must be non-null."""
        scored = self.ensemble.transform(assemble_features(df, self.features))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, in feature order."""
        return dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model at ``path``, with its settings, feature order and importances as metadata."""
        version = VersionedFolder(spark, path).draft()
        self.ensemble.write().session(spark).save(f"{version.path}/ensemble")
        metadata = {
            "settings": asdict(self.settings),
            "features": self.features,
            "importances": self.importances(),
        }
        version.commit(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load the latest model saved at ``path``."""
        version = _get_saved_version(spark, path)
        metadata = version.notes()
        settings = TreeSettings(**metadata["settings"])
        ensemble = (
            _MODEL_CLASSES[settings.family]
            .read()
            .session(spark)
            .load(f"{version.path}/ensemble")
        )
        return cls(ensemble, settings, tuple(metadata["features"]))


def load_model_as_nodes(spark: SparkSession, path: str, model_name: str) -> DataFrame:
    """Load the model saved at ``path`` as one row per tree node, the format used by scoring jobs and streams.

    Boosted tree nodes have no per-class counts: ``count_0`` holds all of a node's samples, and ``margin``
    is its contribution to the log-odds. A forest's margins are null.
    """
    version = _get_saved_version(spark, path)
    metadata = version.notes()
    nodes = spark.read.parquet(f"{version.path}/ensemble/data").select(
        "treeID", "nodeData.*"
    )
    if metadata["settings"]["family"] == BOOSTED_TREES:
        weights = spark.read.parquet(f"{version.path}/ensemble/treesMetadata").toDF(
            "treeID", "metadata", "weight"
        )
        nodes = nodes.join(weights, "treeID")
        value_exprs = ("0L AS count_1", "2 * weight * prediction AS margin")
    else:
        value_exprs = ("bigint(impurityStats[1]) AS count_1", "double(NULL) AS margin")
    return nodes.select(
        F.expr("shiftleft(bigint(treeID), 32) + id AS node_id"),
        F.lit(model_name).alias("model_name"),
        F.expr("treeID AS tree_no"),
        F.expr("id AS node_no"),
        F.coalesce(
            F.get(F.lit(metadata["features"]), "split.featureIndex"), F.lit("")
        ).alias("feature"),
        F.expr("coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold"),
        F.expr("leftChild AS left_no"),
        F.expr("rightChild AS right_no"),
        F.expr("bigint(impurityStats[0]) AS count_0"),
        *map(F.expr, value_exprs),
    )
