"""An LSM-style index of all lines seen so far, stored as levels of sorted runs of line hashes."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.llm.corpus import get_shuffle_partitions
from farmcredit.sources.tables import VersionedFolder

_RUN_SCHEMA = "line_hash binary, keeper bigint"


def _merge_runs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two runs with a sort-merge join, which avoids the shuffle that a union would need."""
    joined = first.join(
        second.withColumnRenamed("keeper", "other_keeper"), "line_hash", "full"
    )
    return joined.select(
        "line_hash", F.coalesce("keeper", "other_keeper").alias("keeper")
    )


class LineIndex:
    """Maps each line hash to its owner (``keeper``): the largest id containing it in the first batch it appeared in.

    A run is a Parquet table, bucketed and sorted by hash, and each hash is in exactly one run. All runs
    use the same bucketing, so only the incoming batch is shuffled. When a level reaches ``fan_in`` runs,
    they are compacted into one run at the next level, keeping the run count logarithmic in the batch count.
    A run becomes visible only once the updated run list is committed, so the index can be reopened after
    a crash. Adding a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 2):
        if fan_in < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark, self._fan_in = spark, fan_in
        self._versions = VersionedFolder(spark, path)
        state = self._versions.current().notes() if self._versions.exists() else {}
        self._buckets = state.get("buckets", get_shuffle_partitions(self._spark))
        self.levels: list[list[str]] = state.get("levels", [[]])

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    @contextmanager
    def _tables(self, runs: Sequence[str]) -> Iterator[list[str]]:
        """Temporarily register runs as external tables so Spark knows their bucketing. Their files are kept on exit."""
        table_names = [f"line_run_{uuid.uuid4().hex}" for _ in runs]
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS"
        try:
            for name, run in zip(table_names, runs):
                self._spark.sql(
                    f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{run}}",
                    run=run,
                )
            yield table_names
        finally:
            for name in table_names:
                self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _commit_run(
        self, df: DataFrame, level: int, replaced_runs: Sequence[str] = ()
    ) -> None:
        version = self._versions.draft()
        with self._tables([version.path]) as (table,):
            df.write.insertInto(table)
        levels = [
            [run for run in runs if run not in replaced_runs] for runs in self.levels
        ]
        if level == len(levels):
            levels.append([])
        levels[level].append(version.path)
        version.commit({"buckets": self._buckets, "levels": levels})
        self.levels = levels

    def compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        level = 0
        while level < len(self.levels):
            if len(runs := self.levels[level]) >= self._fan_in:
                with self._tables(runs) as tables:
                    self._commit_run(
                        reduce(_merge_runs, map(self._spark.table, tables)),
                        level + 1,
                        runs,
                    )
            level += 1

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``line_hash``, ``doc_id``) rows, writing hashes that are not yet indexed as a new run."""
        self.compact()
        new_hashes = lines.groupBy("line_hash").agg(F.max("doc_id").alias("keeper"))
        if self._buckets != get_shuffle_partitions(self._spark):
            new_hashes = new_hashes.repartition(self._buckets, "line_hash")
        with self._tables(self._runs()) as tables:
            for table in reversed(tables):
                new_hashes = new_hashes.join(
                    self._spark.table(table).hint("merge"), "line_hash", "left_anti"
                )
            self._commit_run(new_hashes, level=0)

    def repeats(self, lines: DataFrame) -> DataFrame:
        """Return the lines owned by another document. ``lines`` must already have been added to the index."""
        owners = (
            self._spark.read.schema(_RUN_SCHEMA)
            .parquet(*self._runs())
            .toDF("kept_hash", "keeper")
        )
        return lines.join(
            owners, F.expr("line_hash = kept_hash AND doc_id <=> keeper"), "left_anti"
        )
