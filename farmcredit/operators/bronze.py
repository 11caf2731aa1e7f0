"""Parsing the lines of landed CSV files into bronze rows and quarantined records."""

from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.domain import REPORTED_MEASURES
from farmcredit.functions.csv_text import (
    flag_duplicate_names,
    column_names,
    has_unclosed_quote,
    split_fields,
)
from farmcredit.operators.joins import lookup_join
from farmcredit.sources.landing import with_file_names
from farmcredit.sources.workspace import materialize, materialize_as_parquet

BRONZE_COLUMNS = (
    "farmer_id",
    "district_id",
    *REPORTED_MEASURES,
    "crop_name",
    "remarks_if_any",
)

_TEXT_BYTES_PER_TASK = 128 * 2**20
_STRIP_CR_SQL = "if(endswith(line, chr(13)), left(line, length(line) - 1), line)"


@dataclass(frozen=True)
class BronzeLoad:
    """The result of loading ``files``: raw text ``rows``, and a ``quarantine`` of rejected lines with reasons."""

    files: DataFrame
    rows: DataFrame
    quarantine: DataFrame

    def ledger(self, stored_rows: DataFrame, stored_quarantine: DataFrame) -> DataFrame:
        """Return each file's ``load_state`` and the counts of loaded and quarantined rows actually written."""
        counts = (
            stored_rows.selectExpr("file_name", "true AS loaded")
            .union(stored_quarantine.selectExpr("file_name", "false AS loaded"))
            .groupBy("file_name")
            .agg(
                F.expr("count_if(loaded) AS good"),
                F.expr("count_if(NOT loaded) AS bad"),
            )
        )
        return self.files.join(counts, "file_name", "left").selectExpr(
            "file_name",
            "load_state",
            "coalesce(good, 0) AS loaded_rows",
            "if(load_state = 'loaded', coalesce(bad, 0), 0) AS quarantined_rows",
        )


def _describe_files(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its header position, column names and ``load_state``."""
    indexed_lines = lines.withColumn(
        "placed", F.expr(f"struct(split_start, line_id, {_STRIP_CR_SQL} AS text)")
    )
    files = indexed_lines.groupBy("file_path").agg(
        F.expr("min(placed) FILTER (WHERE placed.text != '') AS first_filled"),
        F.expr("max(placed) AS last"),
        F.expr("max(file_size) AS file_size"),
        F.expr("sum(octet_length(line) + 1) AS line_bytes"),
    )
    # Counting an LF for every line exceeds the file size by one byte if there is no trailing newline.
    unterminated_line = F.expr(
        f"if(file_size - line_bytes + 1 IN (0, {len(BOM_UTF8)}), last, NULL)"
    )
    files_with_headers = (
        files.withColumn("unended", unterminated_line)
        .withColumn("header", F.coalesce("first_filled", "unended"))
        .withColumn("headers", split_fields("header.text"))
        .withColumn("names", column_names("headers"))
        .withColumn("collides", flag_duplicate_names("names"))
    )
    return files_with_headers.selectExpr(
        "file_path",
        "file_size",
        "header",
        "names",
        "unended.line_id AS unended_id",
        "filter(headers, (field, place) -> collides[place]) AS colliding",
        """CASE WHEN header IS NULL THEN 'empty'
                WHEN array_contains(collides, true) THEN 'refused'
                ELSE 'loaded' END AS load_state""",
    )


def _parse_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each accepted file's data lines into ``fields``, with a rejection ``reason`` for malformed lines."""
    accepted_files = files.filter("load_state = 'loaded'").selectExpr(
        "file_path", "file_name", "names", "unended_id", "header.line_id AS header_id"
    )
    joined = lookup_join(
        lines, accepted_files, "file_path", row_id="line_id", how="inner"
    )
    # A carriage return is part of the line ending only if a line feed follows it.
    normalized = joined.withColumn(
        "line", F.expr(f"if(line_id = unended_id, line, {_STRIP_CR_SQL})")
    )
    field_count_error = F.expr(
        "if(size(fields) = size(names), NULL, concat(size(fields), ' fields under a header of ', size(names)))"
    )
    return (
        normalized.filter("line != '' AND line_id != header_id")
        .withColumn("fields", split_fields("line"))
        .withColumn(
            "reason",
            F.when(has_unclosed_quote("line"), "unbalanced quotes").otherwise(
                field_count_error
            ),
        )
    )


def _get_field_by_name(name: str) -> Column:
    """Return a line's field for the given column name, or null if it is empty or the file has no such column."""
    return F.expr(
        f"nullif(get(fields, int(array_position(names, '{name}')) - 1), '') AS {name}"
    )


def _extra_fields_map(columns: Sequence[str]) -> Column:
    """Return a name-to-value map of a valid line's fields that aren't in ``columns``."""
    extra_fields = F.map_filter(
        F.map_from_arrays("names", "fields"), lambda name, _: ~name.isin(*columns)
    )
    return F.when(F.isnull("reason"), extra_fields).alias("other_fields")


def load_bronze(
    landed_lines: DataFrame, landing_dir: str, columns: Sequence[str] = BRONZE_COLUMNS
) -> BronzeLoad:
    """Parse every line against its own file's header, regardless of file size.

    The expected ``columns`` become string columns, and every other field is kept in the ``other_fields`` map.
    A file whose headers normalize to duplicate column names is rejected entirely. ``line_id`` is unique within
    a load, even for duplicate lines; sorting by ``split_start`` and then ``line_id`` gives the order in the file.
    """
    lines = materialize(
        landed_lines.withColumn("line_id", F.monotonically_increasing_id())
    )
    files = materialize(with_file_names(_describe_files(lines), landing_dir))
    # Small uploads are read by many tasks, so coalesce to avoid writing as many small files to bronze.
    landed_bytes = files.agg(F.sum("file_size")).first()[0] or 0
    n_partitions = max(
        landed_bytes // _TEXT_BYTES_PER_TASK + 1,
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    parsed = materialize_as_parquet(
        _parse_data_lines(lines.coalesce(n_partitions), files).select(
            "file_name",
            "split_start",
            "line_id",
            *map(_get_field_by_name, columns),
            _extra_fields_map(columns),
            F.expr("if(reason IS NULL, NULL, line) AS line"),
            "reason",
        )
    )
    valid_rows = parsed.filter("reason IS NULL").drop("line", "reason")
    rejected_files = files.filter("load_state = 'refused'").selectExpr(
        "file_name",
        "header.text AS line",
        "concat('file refused, headers collide: ', to_json(colliding)) AS reason",
    )
    quarantine = (
        parsed.filter("reason IS NOT NULL")
        .select("file_name", "line", "reason")
        .unionByName(rejected_files)
    )
    return BronzeLoad(files, valid_rows, quarantine)
