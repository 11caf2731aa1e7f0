"""Versioned output tables with atomic commits.

Each write goes to a new numbered directory and becomes visible only once its commit file exists.
A job that fails midway leaves the previous version readable, and data is never overwritten in place.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farmcredit.operators.joins import fits_broadcast
from farmcredit.sources.files import Folder

COMMIT_FILE = "_commit.json"
_SNAPSHOT_LABEL = "whole"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-(.+)")
# A compacted version's label encodes its compaction depth and the first version number it covers.
_COMPACTED_LABEL_PATTERN = re.compile(r"compacted-(\d+)-from-(\d+)")

_drafted_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Version:
    """A single version of a table or model, stored in a numbered directory."""

    spark: SparkSession
    path: str
    number: int
    label: str

    @property
    def depth(self) -> int:
        """The number of times this version's rows have been compacted."""
        return (
            int(match[1])
            if (match := _COMPACTED_LABEL_PATTERN.fullmatch(self.label))
            else 0
        )

    @property
    def first_number(self) -> int:
        """The oldest version number that this version covers."""
        return (
            int(match[2])
            if (match := _COMPACTED_LABEL_PATTERN.fullmatch(self.label))
            else self.number
        )

    def is_committed(self) -> bool:
        """Return whether the version's commit file exists."""
        return Folder(self.spark, self.path).contains(COMMIT_FILE)

    def commit(self, metadata: dict) -> None:
        """Write the commit file with ``metadata``, making the data under ``path`` visible to readers."""
        Folder(self.spark, self.path).write(COMMIT_FILE, json.dumps(metadata).encode())

    def notes(self) -> dict:
        """Return the version's commit metadata."""
        return json.loads(Folder(self.spark, self.path).read(COMMIT_FILE))


class VersionedFolder:
    """A directory of versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def _versions(self) -> list[Version]:
        """List all versions, including uncommitted ones, oldest first."""
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Version(self.spark, f"{self.path}/{match[0]}", int(match[1]), match[2])
            for match in matches
        ]

    def draft(self, label: str = _SNAPSHOT_LABEL) -> Version:
        """Allocate a new version, numbered after all existing ones, including abandoned drafts."""
        number = max((version.number for version in self._versions()), default=0) + 1
        version = Version(
            self.spark, f"{self.path}/{number:08d}-{label}", number, label
        )
        _drafted_in_this_run.add(version.path)
        return version

    def live_versions(self) -> list[Version]:
        """List the latest committed version per label, newest first, back to and including the last snapshot.

        Versions that have been compacted into a newer one are excluded.
        """
        live_by_label, covered_from = {}, math.inf
        for version in reversed(self._versions()):
            if (
                version.number < covered_from
                and version.label not in live_by_label
                and version.is_committed()
            ):
                live_by_label[version.label], covered_from = (
                    version,
                    version.first_number,
                )
                if version.label == _SNAPSHOT_LABEL:
                    break
        return list(live_by_label.values())

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which can be expired once their readers have finished."""
        live_numbers = {version.number for version in self.live_versions()}
        older_versions = (
            version
            for version in self._versions()
            if version.number < max(live_numbers, default=0)
        )
        return [
            version.path
            for version in older_versions
            if version.number not in live_numbers
        ]

    def expire(self, keep_versions: int) -> None:
        """Delete this run's superseded versions that predate the last ``keep_versions`` superseded snapshots.

        Those snapshots are retained for in-flight readers. Versions from earlier runs are never deleted.
        """
        for path in reversed(self.superseded()):
            if keep_versions:
                keep_versions -= path.endswith(f"-{_SNAPSHOT_LABEL}")
            elif path in _drafted_in_this_run:
                Folder(self.spark, path).remove()
                _drafted_in_this_run.discard(path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.live_versions())

    def current(self) -> Version:
        """Return the latest committed version."""
        return self._required_versions()[0]

    def _required_versions(self) -> list[Version]:
        versions = self.live_versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return versions


def write_version(
    version: Version,
    df: DataFrame,
    metadata: dict | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` to a draft version, commit it, and return a DataFrame over the written files."""
    df.write.save(version.path, file_format, mode="append")
    version.commit(
        {"format": file_format, "schema": df.schema.jsonValue(), **(metadata or {})}
    )
    return version.spark.read.load(version.path, file_format, df.schema)


def read_versions(*versions: Version) -> DataFrame:
    """Read committed versions using the file format and schema of the first."""
    metadata = versions[0].notes()
    paths = [version.path for version in versions]
    return versions[0].spark.read.load(
        paths, metadata["format"], StructType.fromJson(metadata["schema"])
    )


class Table(VersionedFolder):
    """A table that supports full replacement and appends of labelled batches.

    Every ``fan_in`` batches are compacted into one version, recursively, so both the number of live
    versions and the write amplification grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        fan_in: int = 16,
    ):
        super().__init__(spark, path)
        self._file_format = file_format
        self._fan_in = fan_in

    def replace(self, df: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored snapshot."""
        return write_version(self.draft(), df, metadata, self._file_format)

    def _compact(self, incoming_label: str) -> None:
        while len(candidates := self.live_versions()[: self._fan_in]) == self._fan_in:
            if any(
                version.label in (_SNAPSHOT_LABEL, incoming_label)
                or version.depth != candidates[0].depth
                for version in candidates
            ):
                return
            label = f"compacted-{candidates[0].depth + 1}-from-{candidates[-1].first_number}"
            write_version(
                self.draft(label),
                read_versions(*candidates),
                file_format=self._file_format,
            )

    def append(self, df: DataFrame, batch_id: int | str) -> DataFrame:
        """Append a batch and return its stored rows. Retrying the latest batch supersedes the previous attempt."""
        self._compact(f"batch-{batch_id}")
        return write_version(
            self.draft(f"batch-{batch_id}"), df, file_format=self._file_format
        )

    def read(self) -> DataFrame:
        """Read the table's committed rows. The result is isolated from later writes."""
        return read_versions(*self._required_versions())


class KeyedTable:
    """A table that is unique on ``keys`` and supports merges and upserts.

    ``reduce_fn`` reduces a DataFrame to one row per key. It must give the same result for
    duplicated, reordered or partially reduced input, which makes every merge idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        max_batches: int = 8,
    ):
        self._table = Table(spark, path)
        self._keys = keys
        self._fold = reduce_fn
        self._max_batches = max_batches

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._table.exists()

    def expire(self, keep_versions: int) -> None:
        """Delete old versions written by this run. See ``Table.expire``."""
        self._table.expire(keep_versions)

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` into the table with a full rewrite and return the stored snapshot."""
        if self._table.exists():
            df = self._table.read().unionByName(df, allowMissingColumns=True)
        return self._table.replace(self._fold(df))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert a small batch without rewriting the table, and return the batch reduced to one row per key.

        Batches are stored as deltas and merged on read, until ``max_batches`` of them have
        accumulated and are compacted into a new snapshot.
        """
        stored_df = self._table.append(self._fold(df), uuid.uuid4().hex)
        if len(self._table.live_versions()) > self._max_batches:
            self._table.replace(self.read())
        return stored_df

    def read(self) -> DataFrame:
        """Read one committed row per key. If the updated keys fit in a broadcast, only their rows are shuffled and merged."""
        *batches, base = self._table.live_versions() or [self._table.current()]
        if not batches:
            return read_versions(base)
        base_df = read_versions(base)
        updates_df = read_versions(*batches)
        join_key = F.struct(*self._keys)
        updated_keys_df = updates_df.select(join_key.alias("_touched"))
        if not fits_broadcast(updated_keys_df):
            return self._fold(base_df.unionByName(updates_df))
        join_condition = join_key == F.col("_touched")
        matched_df, unmatched_df = (
            base_df.join(F.broadcast(updated_keys_df), join_condition, how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(self._fold(matched_df.unionByName(updates_df)))
