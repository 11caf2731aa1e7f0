"""Line-level deduplication across documents, using only built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.functions.parsing import lower_ascii
from farmcredit.llm.corpus import (
    WORD_PATTERN,
    attach_findings,
    digest,
    join_with_key_counts,
    repartition_if_small,
    unpack_with_text,
    sanitized_text,
)
from farmcredit.llm.line_index import LineIndex
from farmcredit.sources.workspace import scratch_folder, materialize_as_parquet


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and ``line_hash`` of each line with at least ``min_chars`` code points after normalization.

    Normalization trims leading and trailing whitespace and lowercases ASCII letters.
    """
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        lower_ascii(sanitized_text()).alias("text"),
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    normalized_line = F.btrim("line", F.lit(string.whitespace))
    return (
        lines.filter(F.length(normalized_line) >= min_chars)
        .withColumn("line_hash", digest(normalized_line))
        .drop("line")
    )


def _split_by_id_desc(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split lines into at most ``batches`` id ranges of similar size, in descending order with null ids last."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        lines.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    ranges = []
    for boundary in sorted(set(boundaries or ()), reverse=True):
        ranges.append(lines.filter(F.col("doc_id") > boundary))
        lines = lines.filter((F.col("doc_id") <= boundary) | F.isnull("doc_id"))
    return [*ranges, lines]


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Add ``dropped_lines``, ``n_lines`` and ``kept_text``. Only line numbers are joined back to the documents."""
    dropped_by_doc = materialize_as_parquet(
        lines_to_drop.groupBy("doc_id", "text_hash").agg(
            F.collect_set("line_no").alias("dropped_lines")
        )
    )
    annotated_docs = attach_findings(docs, dropped_by_doc, "dropped_lines")

    def join_kept_lines(lines: Column) -> Column:
        kept_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
        )
        return F.array_join(
            F.transform(kept_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    all_lines = F.split(sanitized_text(), "\n")
    deduplicated_text = F.transform(F.array(all_lines), join_kept_lines)[0]
    return annotated_docs.withColumns(
        {
            "dropped_lines": F.sort_array(F.coalesce("dropped_lines", F.array())),
            "n_lines": F.size(all_lines).cast("long"),
            "kept_text": F.when(F.isnull("dropped_lines"), sanitized_text()).otherwise(
                deduplicated_text
            ),
        }
    )


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate lines, adding ``n_lines``, ``dropped_lines`` (zero-based line numbers) and the remaining ``kept_text``.

    A normalized line that occurs in at least ``min_documents`` documents is removed from all of them except
    the one with the largest ``doc_id``. The corpus is added to a ``LineIndex`` in ``batches``, largest ids
    first; the batch count doesn't affect the result.

    A null or empty text counts as one empty line. Rows that share an id count as one document, as do all
    rows with a null id, which sorts lowest; each row still gets its own result. Texts are never truncated,
    and empty input returns no rows. Other columns are preserved unless an added column has the same name.
    """
    spark = docs.sparkSession
    with scratch_folder(spark) as scratch:
        lines = materialize_as_parquet(
            hash_lines(repartition_if_small(docs.select("doc_id", "text")), min_chars),
            scratch,
        )
        index = LineIndex(spark, f"{scratch}/index")
        for batch in _split_by_id_desc(lines, batches):
            index.add(batch)
        duplicates = materialize_as_parquet(index.repeats(lines).distinct(), scratch)
        line_counts = duplicates.groupBy("line_hash").agg(
            F.count("*").alias("n_rows"),
            (1 + F.count_distinct(F.struct("doc_id"))).alias("n_documents"),
        )
        frequent_lines = materialize_as_parquet(
            line_counts.filter(F.col("n_documents") >= min_documents), scratch
        )
        return _remove_lines(
            docs,
            join_with_key_counts(
                duplicates, frequent_lines, "line_hash", "doc_id, text_hash, line_no"
            ),
        )


def apply_line_dedup(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Apply ``deduplicate_lines`` to ``text``, keeping the input columns and dropping rows it leaves with no words.

    A text with no dropped lines is returned unchanged, even if it is null or empty.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )
    deduplicated = deduplicate_lines(packed, min_chars, min_documents)
    is_unchanged = F.size("dropped_lines") == 0
    retained_docs = deduplicated.filter(
        is_unchanged | F.col("kept_text").rlike(WORD_PATTERN)
    )
    return unpack_with_text(
        retained_docs, F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    )


def deduplicate_lines_incremental(
    batch: DataFrame, index: LineIndex, min_chars: int = 20
) -> DataFrame:
    """Deduplicate incrementally: add a batch to a persistent index and drop lines owned by another document.

    Output columns and edge-case handling match ``deduplicate_lines``.
    """
    with scratch_folder(batch.sparkSession) as scratch:
        lines = materialize_as_parquet(hash_lines(batch, min_chars), scratch)
        index.add(lines)
        return _remove_lines(batch, index.repeats(lines))
