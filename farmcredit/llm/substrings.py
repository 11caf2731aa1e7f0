"""Exact substring deduplication using super-k-mer partitioning.

Identical windows have the same minimiser, so they hash to the same bucket. Consecutive windows usually
share a minimiser and are shuffled as one string, a super-k-mer, so each word is shuffled about three times
instead of once per window. The documents stay in place, and the duplicate spans are joined back to them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmcredit.llm.arrays.ragged import changes, lengths_to_offsets, mix64
from farmcredit.llm.arrays.stretches import LENGTH, SPAN_COLUMNS, Stretches
from farmcredit.llm.arrays.words import WordBatch
from farmcredit.llm.corpus import (
    attach_findings,
    repartition_if_small,
    prepare_workers,
    get_shuffle_partitions,
    sanitized_text,
)
from farmcredit.sources.workspace import materialize_as_parquet

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_PAYLOAD_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "places": pa.binary(), "words": pa.binary()}
)
_BATCH_FREQUENCY_THRESHOLD = 4
_CORPUS_FREQUENCY_THRESHOLD = 1000
_MAX_FREQUENT_PHRASES = 2**18
_DICTIONARY_BYTES = 2**16
_DICTIONARY_SAMPLES = 1000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions windows into buckets. Only ``width`` affects the result; the other fields tune performance."""

    width: int
    phrase_width: int
    n_buckets: int
    bucket_words: int
    frequent: pd.Index
    dictionary: bytes

    @cached_property
    def _packer(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        )

    @cached_property
    def _unpacker(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )

    def parcels(self, chunks: Stretches) -> pa.RecordBatch:
        """Build one compressed shuffle payload of super-k-mers per bucket.

        Duplicate windows within a batch are resolved on the map side. Only their spans are shuffled, in
        a payload without words, so a bucket receives a passage once per batch however many copies exist.
        """
        is_first, is_duplicate = chunks.firsts_and_repeats()
        starts, lengths, minimisers = chunks.runs(
            is_first, chunks.minimisers(self.phrase_width, self.frequent)
        )
        buckets = mix64(minimisers) % self.n_buckets
        order = np.argsort(buckets, kind="stable")
        spans = chunks.places_of(starts, lengths)[order]
        texts = chunks.texts_of(starts[order], lengths[order])
        bucket_starts = np.flatnonzero(changes(buckets[order])).tolist()
        rows = [
            (
                int(buckets[order[lo]]),
                _serialize_spans(spans[lo:hi]),
                self._packer.compress(b" ".join(texts[lo:hi])),
            )
            for lo, hi in zip(bucket_starts, [*bucket_starts[1:], len(order)])
        ]
        duplicate_spans = chunks.places_of(*chunks.runs(is_duplicate)[:2])
        rows.append(
            (
                int(mix64(spans).sum()) % self.n_buckets,
                _serialize_spans(duplicate_spans),
                None,
            )
        )
        return pa.record_batch(list(zip(*rows)), schema=_SHUFFLE_PAYLOAD_SCHEMA)

    def repeats(
        self, payloads: Iterator[tuple[bytes, bytes | None]]
    ) -> Iterator[np.ndarray]:
        """Yield one bucket's duplicate spans. An oversized bucket is incrementally compacted to first occurrences."""
        spans = []
        texts = []
        remaining_capacity = 4 * self.bucket_words
        for serialized_spans, compressed_words in payloads:
            if compressed_words is None:
                yield _deserialize_spans(serialized_spans)
                continue
            spans.append(_deserialize_spans(serialized_spans))
            texts.append(self._unpacker.decompress(compressed_words))
            remaining_capacity -= spans[-1][:, LENGTH].sum()
            if remaining_capacity < 0:
                chunks = Stretches(np.concatenate(spans), texts, self.width)
                unique_runs, duplicate_runs = (
                    chunks.runs(mask)[:2] for mask in chunks.firsts_and_repeats()
                )
                yield chunks.places_of(*duplicate_runs)
                spans = [chunks.places_of(*unique_runs)]
                texts = chunks.texts_of(*unique_runs)
                remaining_capacity = max(self.bucket_words, spans[0][:, LENGTH].sum())
        if spans:
            chunks = Stretches(np.concatenate(spans), texts, self.width)
            yield chunks.places_of(*chunks.runs(chunks.firsts_and_repeats()[1])[:2])


def _serialize_spans(spans: np.ndarray) -> bytes:
    """Serialize spans with bytes grouped by significance, which improves shuffle compression."""
    return np.ascontiguousarray(spans).view(np.uint8).T.tobytes()


def _deserialize_spans(data: bytes) -> np.ndarray:
    return (
        np.frombuffer(data, np.uint8)
        .reshape(8 * len(SPAN_COLUMNS), -1)
        .T.copy()
        .view(np.int64)
    )


def _find_frequent_phrases(texts: DataFrame, phrase_width: int) -> tuple[int, pd.Index]:
    """Return the corpus word count and the hashes of its most frequent phrases."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordBatch(batch["text"])
            hashes = words.phrase_hashes(
                np.arange(len(words) - phrase_width + 1), phrase_width
            )
            phrases, counts = np.unique(hashes.view(np.int64), return_counts=True)
            is_frequent = counts >= _BATCH_FREQUENCY_THRESHOLD
            yield pa.record_batch(
                {"phrase": phrases[is_frequent], "n": counts[is_frequent]}
            )
            yield pa.record_batch(
                {"phrase": pa.nulls(1, pa.int64()), "n": [len(words)]}
            )

    counts = texts.select("text").mapInArrow(count_phrases, "phrase long, n long")
    totals = (
        counts.groupBy("phrase")
        .agg(F.sum("n").alias("n"))
        .where(f"phrase IS NULL OR n >= {_CORPUS_FREQUENCY_THRESHOLD}")
    )
    top_phrases = totals.orderBy(F.desc("n")).limit(_MAX_FREQUENT_PHRASES).toArrow()
    return pc.max(top_phrases["n"]).as_py() or 0, pd.Index(
        top_phrases["phrase"].drop_null().to_numpy()
    )


def _train_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary so that small payloads compress well. Return empty bytes if the corpus is too small.

    Training uses a bounded sample of text prefixes. The sample affects payload sizes but not results.
    """
    samples = [
        row[0].encode()
        for row in texts.select(F.left("text", F.lit(2000))).take(_DICTIONARY_SAMPLES)
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def find_duplicate_spans(
    docs: DataFrame, width: int = 20, bucket_words: int = 400_000
) -> DataFrame:
    """Return word spans that duplicate earlier ones, as ``doc_id``, ``text_hash``, ``start`` and ``length``.

    Spans may overlap. The corpus is partitioned into one bucket per ``bucket_words`` words to bound task memory.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc_id"
        ),
        F.xxhash64("text").alias("text_hash"),
        sanitized_text().alias("text"),
    )
    dictionary = _train_compression_dictionary(texts)
    texts = repartition_if_small(texts)
    phrase_width = max(width // 5, 1)
    n_words, frequent_phrases = _find_frequent_phrases(texts, phrase_width)
    n_buckets = max(n_words // bucket_words, 2 * get_shuffle_partitions(spark))
    partitioner = spark.sparkContext.broadcast(
        _WindowPartitioner(
            width, phrase_width, n_buckets, bucket_words, frequent_phrases, dictionary
        )
    )

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                partitioner.value.parcels, Stretches.of_documents(batch, width)
            )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        payloads = (
            pair
            for batch in batches
            for pair in zip(batch["places"].to_pylist(), batch["words"].to_pylist())
        )
        for duplicate_spans in partitioner.value.repeats(payloads):
            yield pa.record_batch(dict(zip(SPAN_COLUMNS, duplicate_spans.T)))

    # Map-side deduplication depends on the rows in each batch, so a retried task must form the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_hash")
    buckets = sorted_texts.mapInArrow(
        build_payloads, "bucket long, places binary, words binary"
    ).groupBy("bucket")
    spans = buckets.applyInArrow(
        find_bucket_duplicates, ", ".join(f"{name} long" for name in SPAN_COLUMNS)
    )
    return spans.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID_SENTINEL)))


def _materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately rather than at garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    flat_spans = spans.flatten()
    starts = (
        words.offsets[pc.list_parent_indices(spans).to_numpy()]
        + flat_spans.field("start").to_numpy()
    )
    ends = starts + flat_spans.field("length").to_numpy()
    coverage_deltas = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        ends, minlength=len(words) + 1
    )
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    columns = [
        words.counts,
        np.diff(lengths_to_offsets(~keep_mask)[words.offsets]),
        words.joined(keep_mask).cast(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])


def drop_repeated_passages(
    docs: DataFrame, width: int = 20, bucket_words: int = 400_000
) -> DataFrame:
    """Add a ``deduplicated`` struct: ``n_words``, ``n_removed`` and ``kept_text`` (remaining words, space-joined).

    A word is removed if it is in a window of ``width`` words that also occurs earlier, either in a
    smaller ``doc_id`` or at an earlier position in the same text. Windows are compared on the original input.

    Null or empty text has no words, and text shorter than a window keeps all of its words. Null ids
    sort last. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by hash. Very long text is processed in overlapping chunks, and
    empty input returns no rows. Other columns are preserved; an existing ``deduplicated`` is replaced.
    """
    spans = F.collect_set(F.struct("start", "length")).alias("deduplicated")
    spans_by_doc = _materialize_and_clean_shuffles(
        find_duplicate_spans(docs, width, bucket_words)
        .groupBy("doc_id", "text_hash")
        .agg(spans)
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    docs_with_spans = attach_findings(
        repartition_if_small(docs), spans_by_doc, "deduplicated"
    )
    return docs_with_spans.withColumn(
        "deduplicated", remove_spans_udf(sanitized_text(), "deduplicated")
    )
