"""The landing folder in which CSV files arrive."""

import json
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from farmcredit.sources.files import Folder

# Other names could be too long, allow path traversal, be ignored by Spark or be treated as compressed files.
_SAFE_NAME = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,200}\.csv\z"
# Maps hashed names to original file names. The leading underscore hides it from scans of the landing directory.
_NAMES_TABLE = "_names/rows"
_NAMES_SCHEMA = "upload string, file_name string"


def _write_to_mounted(files: DataFrame, landing: Folder) -> None:
    """Write files directly from the executors to a shared mount. Each task checks that the mount is visible."""
    landing_path = Path(landing.location.removeprefix("file:"))
    probe_name = f"_probe-{uuid.uuid4().hex}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (landing_path / probe_name).exists():
            raise OSError(
                f"the landing folder {landing_path} is not shared with the executors"
            )
        for batch in batches:
            for name, text in zip(batch["upload"].to_pylist(), batch["csv_text"]):
                if not (landing_path / name).exists():
                    temp_path = landing_path / f".{uuid.uuid4().hex}"
                    temp_path.write_bytes(text.as_buffer())
                    temp_path.rename(landing_path / name)
            yield batch.select(["upload"])

    probe = Folder(files.sparkSession, f"{landing.location}/{probe_name}")
    probe.create()
    try:
        files.mapInArrow(write_files, "upload string").count()
    finally:
        probe.remove()


def _write_through_spark(files: DataFrame, landing: Folder) -> None:
    """Write files to non-mounted storage with Spark's text writer, one ``upload=<name>`` partition per file.

    The writer appends a line feed to every file, which adds no data line. A trailing carriage
    return is doubled so that it is preserved as data instead of being read as part of a CRLF line ending.
    """
    existing_files_df = files.sparkSession.read.load(
        landing.location, "binaryFile", recursiveFileLookup=True
    )
    existing_names_df = existing_files_df.select(
        _extract_file_name(F.col("_metadata.file_path")).alias("upload")
    )
    new_files_df = files.dropDuplicates(["upload"]).join(
        existing_names_df, "upload", "left_anti"
    )
    contents_df = new_files_df.selectExpr(
        "upload", "if(endswith(csv_text, chr(13)), csv_text || chr(13), csv_text)"
    )
    writer = contents_df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2
    )
    writer.partitionBy("upload").text(landing.location, compression="none")


def land_uploads(uploads: DataFrame, landing_dir: str) -> None:
    """Have the executors write each (``file_name``, ``csv_text``) row as a file in the landing folder.

    A file appears whole or not at all, and one that has landed before is left as it is. An upload
    whose name no file system would take as it is lands under a hash, after its true name is recorded.
    """
    safe_name_sql = f"if(file_name RLIKE r'{_SAFE_NAME}', file_name, 'hashed~' || sha2(file_name, 256) || '.csv') AS upload"
    landing = Folder(uploads.sparkSession, landing_dir)
    landing.create()
    name_mapping_df = uploads.selectExpr(safe_name_sql, "file_name").filter(
        "upload != file_name"
    )
    if not name_mapping_df.isEmpty():
        name_mapping_df.write.mode("append").parquet(
            f"{landing.location}/{_NAMES_TABLE}"
        )
    write = (
        _write_to_mounted
        if landing.location.startswith("file:")
        else _write_through_spark
    )
    write(
        uploads.selectExpr(safe_name_sql, "coalesce(csv_text, '') AS csv_text"), landing
    )


def _extract_file_name(path: Column) -> Column:
    partition_value = F.nullif(
        F.regexp_extract(path, r"/upload=([^/]+)/[^/]+\z", 1), F.lit("")
    )
    return F.url_decode(
        F.replace(
            F.coalesce(partition_value, F.substring_index(path, "/", -1)),
            F.lit("+"),
            F.lit("%2B"),
        )
    )


def with_file_names(files: DataFrame, landing_dir: str) -> DataFrame:
    """Add a ``file_name`` column with the original upload name of each ``file_path``."""
    spark = files.sparkSession
    names_path = f"{landing_dir}/{_NAMES_TABLE}"
    landed_df = files.withColumn("upload", _extract_file_name(F.col("file_path")))
    if not Folder(spark, names_path).exists():
        return landed_df.withColumnRenamed("upload", "file_name")
    joined_df = landed_df.join(
        spark.read.schema(_NAMES_SCHEMA).parquet(names_path).distinct(),
        "upload",
        "left",
    )
    return joined_df.withColumn("file_name", F.coalesce("file_name", "upload")).drop(
        "upload"
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """One row per line of every file in the landing folder or below it, as a table or a stream.

    Large files are split over many tasks; ``split_start`` is the byte at which a line's split
    begins. Only LF ends a line here, and the text source drops a leading byte order mark.
    """
    return reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def read_batch_file_paths(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return the ``file_path`` of every file in a micro-batch, including files that produce no rows.

    Paths are read from the checkpoint's file source log to avoid listing the landing directory again.
    """
    offset_log = Folder(spark, f"{checkpoint_dir}/offsets")
    source_log = Folder(spark, f"{checkpoint_dir}/sources/0")

    def read_log_offset(batch: int) -> int:
        return (
            json.loads(offset_log.read(str(batch)).splitlines()[-1])["logOffset"]
            if batch >= 0
            else -1
        )

    offsets = range(read_log_offset(batch_id - 1) + 1, read_log_offset(batch_id) + 1)
    log_paths = [
        f"{source_log.location}/{offset}{'' if source_log.contains(str(offset)) else '.compact'}"
        for offset in offsets
    ]
    entries_df = spark.read.json(log_paths, "path string, batchId long").filter(
        F.col("batchId") >= offsets.start
    )
    # Normalize URIs: the log includes an empty authority (file:///a), whereas a scan reports file:/a.
    return entries_df.select(
        F.regexp_replace("path", "^([^/]+)///", "$1/").alias("file_path")
    ).distinct()
