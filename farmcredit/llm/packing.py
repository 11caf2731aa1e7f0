"""Packing documents into training sequences, each filled with the BM25 neighbours of its first document.

The first pass computes term statistics over the whole corpus. The second tokenizes the documents and
assigns each to a shard of bounded size. Each shard builds an inverted index and uses it to retrieve
the unused neighbours of each seed document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.llm.arrays.bm25 import (
    COUNT_BITS,
    MAX_COUNT,
    N_TERMS,
    Bm25Index,
    compute_packing_order,
    build_term_vectors,
)
from farmcredit.llm.arrays.ragged import (
    lengths_to_offsets,
    to_arrow_binary,
    reduce_segments,
    from_arrow_binary,
)
from farmcredit.llm.corpus import find_hot_keys, repartition_if_small, sanitized_text
from farmcredit.llm.tokenizer.vocabulary import read_vocabulary, broadcast_vocabulary

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_TERM_STAT_COLUMNS = ("holders", "uses", "led_documents", "led_bytes")
# Fixed overhead added to each document's text size, which bounds the number of documents per shard.
_DOCUMENT_BYTES = 256


def _min_terms_and_sizes(
    texts: pa.Array, entries: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's minimum hashed term and its size in bytes, including overhead.

    The minimum term is a MinHash: the probability that two texts share it is the Jaccard similarity of their terms.
    """
    return (
        reduce_segments(np.minimum, entries, offsets) >> COUNT_BITS,
        np.diff(from_arrow_binary(texts)[1]) + _DOCUMENT_BYTES,
    )


@dataclass(frozen=True)
class _CorpusStatistics:
    """Fixed-size corpus statistics, with one entry per hashed term.

    With documents ordered by minimum term, those whose minimum term is ``t`` start at byte offset ``layout[t]``.
    """

    idf: np.ndarray
    mean_length: float
    layout: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> "_CorpusStatistics":
        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(_TERM_STAT_COLUMNS), N_TERMS), np.int64)
            for batch in batches:
                entries, offsets = build_term_vectors(batch["text"])
                terms, (min_terms, sizes) = entries >> COUNT_BITS, _min_terms_and_sizes(
                    batch["text"], entries, offsets
                )
                bincount_inputs = (
                    (terms, None),
                    (terms, entries & MAX_COUNT),
                    (min_terms, None),
                    (min_terms, sizes),
                )
                totals += np.array(
                    [
                        np.bincount(keys, weights, N_TERMS)
                        for keys, weights in bincount_inputs
                    ],
                    np.int64,
                )
            seen_terms = np.flatnonzero(totals.any(axis=0))
            yield pa.record_batch(
                {
                    "term": seen_terms,
                    **dict(zip(_TERM_STAT_COLUMNS, totals[:, seen_terms])),
                }
            )

        partial_counts = texts.select("text").mapInArrow(
            count_terms,
            ", ".join(f"{name} long" for name in ("term", *_TERM_STAT_COLUMNS)),
        )
        terms, *sums = (
            column.to_numpy()
            for column in partial_counts.groupBy("term")
            .sum(*_TERM_STAT_COLUMNS)
            .toArrow()
            .columns
        )
        totals = np.zeros((len(_TERM_STAT_COLUMNS), N_TERMS), np.int64)
        totals[:, terms] = sums
        doc_freqs, term_freqs, docs_per_min_term, bytes_per_min_term = totals
        idf = np.log1p(
            (docs_per_min_term.sum() - doc_freqs + 0.5) / (doc_freqs + 0.5)
        ).astype(np.float32)
        return cls(
            idf,
            max(float(term_freqs.sum() / max(docs_per_min_term.sum(), 1)), 1e-9),
            lengths_to_offsets(bytes_per_min_term),
        )

    def shards(
        self, min_terms: np.ndarray, salts: np.ndarray, shard_bytes: int
    ) -> np.ndarray:
        """Assign shards by byte offset in the layout. Salting spreads a frequent minimum term across several shards."""
        starts = self.layout[min_terms]
        ends = self.layout[min_terms + 1]
        return (starts + salts % np.maximum(ends - starts, 1)) // shard_bytes


def _salt(docs: DataFrame) -> Column:
    """Return a hash of each row's id and text. For hot ids only, the hash also includes the partition id."""
    hot_keys = find_hot_keys(
        docs.groupBy(F.xxhash64("doc_id").alias("id")).agg(
            F.count("*").alias("n_rows")
        ),
        "id",
    )
    partition_salt = (
        [F.when(F.xxhash64("doc_id").isin(hot_keys), F.spark_partition_id())]
        if hot_keys
        else []
    )
    return F.xxhash64("doc_id", "text", *partition_salt)


def _split_at_window_boundaries(
    documents: pa.Table, token_dtype: np.dtype, window: int
) -> pa.Table:
    """Concatenate a shard's documents and split the tokens at every document or window boundary."""
    token_ids, doc_offsets = from_arrow_binary(documents["tokens"], token_dtype)
    split_points = np.union1d(doc_offsets, np.arange(0, len(token_ids), window))
    starts = split_points[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(split_points),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": documents["shard"][0].as_py() << 32 | starts // window,
            "offset": starts % window,
            "token_ids": to_arrow_binary(token_ids.astype("<u4"), split_points),
        }
    )


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    window: int = 2048,
    eos_id: int = 1,
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Pack each full ``text``, followed by ``eos_id``, into sequences of ``window`` tokens and return the pieces.

    A piece is a slice of ``length`` tokens beginning at ``start`` in a document of ``doc_tokens`` tokens. It is
    placed at ``offset`` in sequence ``sequence_id``, and ``token_ids`` stores its ids as little-endian 32-bit
    integers. Every sequence is full except the last in each shard, which holds about ``shard_bytes`` of text.

    A null or empty text produces only ``eos_id``. Every row is packed, including duplicates and rows with
    null ids. A long text spans as many sequences as it needs. Score ties go to the smaller id. Empty input
    returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, vocabulary_file)
    token_dtype = np.min_scalar_type(
        max(len(read_vocabulary(vocabulary_file).tokens), eos_id)
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    texts = repartition_if_small(texts).withColumn("salt", _salt(texts))
    statistics = spark.sparkContext.broadcast(_CorpusStatistics.of(texts))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, doc_offsets = vocabulary.value.encode(batch["text"])
            entries, offsets = build_term_vectors(batch["text"])
            min_terms, _ = _min_terms_and_sizes(batch["text"], entries, offsets)
            yield pa.record_batch(
                {
                    "shard": statistics.value.shards(
                        min_terms, batch["salt"].to_numpy(), shard_bytes
                    ),
                    "doc_id": batch["doc_id"],
                    "salt": batch["salt"],
                    "tokens": to_arrow_binary(
                        np.insert(
                            token_ids.astype(token_dtype), doc_offsets[1:], eos_id
                        ),
                        doc_offsets + np.arange(len(doc_offsets)),
                    ),
                    "terms": to_arrow_binary(entries, offsets),
                }
            )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("salt", "ascending")])
        index = Bm25Index(
            *from_arrow_binary(shard["terms"], np.uint32),
            statistics.value.idf,
            statistics.value.mean_length,
        )
        order = compute_packing_order(
            index, np.diff(from_arrow_binary(shard["tokens"], token_dtype)[1]), window
        )
        return _split_at_window_boundaries(
            shard.drop_columns("terms").take(order), token_dtype, window
        )

    sharded = texts.mapInArrow(
        tokenize_batches,
        "shard long, doc_id long, salt long, tokens binary, terms binary",
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids",
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
