"""Intermediate results, persisted in the cluster's shared directory so that they survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from farmcredit.session import is_local
from farmcredit.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="farmcredit-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            f"{Folder(spark, configured_dir).location}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Like ``materialize``, but uses Parquet for compression, column pruning and planner size statistics."""
    path = f"{base_dir or get_shared_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory for data that is read only inside the ``with`` block, and delete it on exit."""
    folder = Folder(spark, f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}")
    folder.create()
    try:
        yield folder.location
    finally:
        folder.remove()


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("farmcredit", resources.files("farmcredit"))]
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it without installing it."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId not in _shipped_to:
            folder = Folder(spark, get_shared_dir(spark))
            archive_name = f"farmcredit-{uuid.uuid4().hex}.zip"
            folder.write(archive_name, _zip_library())
            sc.addPyFile(f"{folder.location}/{archive_name}")
            _shipped_to.add(sc.applicationId)
