"""Byte-level BPE encoding in overlapping chunks, and decoding.

Each text is split into chunks that are pre-tokenised in separate tasks. A chunk that starts inside a
pre-token may split its first characters incorrectly, but is correct from the first boundary it
shares with the previous chunk. The text is re-split at these shared boundaries (seams), and the pieces
are encoded independently. If an overlap has no shared boundary, both chunks are merged into one piece.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmcredit.llm.arrays.ragged import to_arrow_lists, from_arrow_binary
from farmcredit.llm.corpus import digest, repartition_if_small, sanitized_text
from farmcredit.llm.tokenizer.pretokens import (
    SPACE,
    classify_bytes,
    find_pretoken_boundaries,
)
from farmcredit.llm.tokenizer.vocabulary import broadcast_vocabulary

# Spurious boundaries occur within three characters of a chunk edge, so with this overlap two chunks can't share one.
MIN_OVERLAP_BYTES = 32

_TEXT_KEY = ("doc_id", "digest")


def _align_to_char_start(text: bytes, position: int) -> int:
    while position < len(text) and text[position] & 0xC0 == 0x80:
        position -= 1
    return position


def _split_into_chunks(
    texts: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Split texts into overlapping chunks with ``start`` byte offsets, shuffled across partitions.

    Duplicate rows are collapsed and counted in ``copies``.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in enumerate(batch["text"]):
                text = value.as_buffer().to_pybytes()
                starts = [
                    _align_to_char_start(text, start)
                    for start in range(0, len(text), chunk_bytes)
                ]
                ends = [
                    _align_to_char_start(text, start + overlap_bytes)
                    for start in [*starts[1:], len(text)]
                ]
                keys = (
                    batch.select(_TEXT_KEY)
                    .take([row] * len(starts))
                    .append_column("start", pa.array(starts))
                )
                yield keys.append_column(
                    "chunk",
                    pa.array([text[start:end] for start, end in zip(starts, ends)]),
                )

    keyed_texts = texts.withColumn("digest", digest(F.col("text")))
    chunks = keyed_texts.mapInArrow(
        split_texts, "doc_id long, digest binary, start long, chunk binary"
    )
    return chunks.groupBy(*_TEXT_KEY, "start", "chunk").agg(
        F.count("*").alias("copies")
    )


def _with_boundaries(
    chunks: DataFrame, vocabulary: Broadcast, overlap_bytes: int
) -> DataFrame:
    """Add a ``boundaries`` column with the pre-token boundaries in each chunk's leading and trailing overlap.

    Boundaries after whitespace are excluded, because whitespace splits differently at the end of a piece.
    """

    @F.arrow_udf("array<long>")
    def find_overlap_boundaries(texts: pa.Array, starts: pa.Array) -> pa.Array:
        data, offsets = from_arrow_binary(texts)
        byte_classes = classify_bytes(data, vocabulary.value.classes)
        is_boundary = find_pretoken_boundaries(data, offsets, byte_classes)
        is_boundary[1:] &= byte_classes != SPACE
        is_boundary[offsets] = False
        positions = np.flatnonzero(is_boundary)
        chunk_idx = np.searchsorted(offsets, positions) - 1
        in_overlap = (positions - offsets[chunk_idx] <= overlap_bytes) | (
            offsets[chunk_idx + 1] - positions <= overlap_bytes
        )
        positions = positions[in_overlap]
        chunk_idx = chunk_idx[in_overlap]
        return to_arrow_lists(
            positions - offsets[chunk_idx] + starts.to_numpy()[chunk_idx],
            np.searchsorted(positions, offsets),
        )

    return chunks.withColumn("boundaries", find_overlap_boundaries("chunk", "start"))


def _collect_sorted(order: str, value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order, value)))[value]


def _resolve_chunk_overlaps(chunks: DataFrame) -> DataFrame:
    """Re-split chunks at shared boundaries into numbered, non-overlapping pieces that keep pre-tokens intact."""
    text_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    shared_boundary = F.array_min(
        F.array_intersect("boundaries", F.lag("boundaries").over(text_window))
    )
    aligned = chunks.withColumn("seam", shared_boundary).withColumn(
        "own_start", F.coalesce("seam", "start")
    )
    part_end = F.coalesce(
        F.lead("own_start").over(text_window), F.col("start") + F.length("chunk")
    )
    part_bytes = F.substring(
        "chunk", F.col("own_start") - F.col("start") + 1, part_end - F.col("own_start")
    )
    parts = aligned.withColumns(
        {"piece": F.count("seam").over(text_window), "text": part_bytes.cast("string")}
    )
    return parts.groupBy(*_TEXT_KEY, "copies", "piece").agg(
        F.array_join(_collect_sorted("start", "text"), "").alias("text")
    )


def encode_texts(
    docs: DataFrame,
    vocabulary_file: str,
    chunk_bytes: int = 32_768,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Encode each row's full ``text`` and return ``doc_id`` and ``token_ids``. Chunk size doesn't affect the ids.

    A text that fits in one chunk is encoded directly and skips the chunk shuffles. Null or empty text
    yields an empty list. Each input row produces one output row, even with a null or duplicate ``doc_id``.
    Merges of equal rank are applied leftmost first. Empty input yields no rows. Other columns are ignored.
    """
    if not MIN_OVERLAP_BYTES <= overlap_bytes <= chunk_bytes // 2:
        raise ValueError(
            f"the overlap must be from {MIN_OVERLAP_BYTES} bytes to half a chunk"
        )
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    @F.arrow_udf("array<int>")
    def encode(pieces: pa.Array) -> pa.Array:
        return to_arrow_lists(*vocabulary.value.encode(pieces))

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    )
    is_single_chunk = F.octet_length("text") <= chunk_bytes
    chunks = _split_into_chunks(
        texts.filter(~is_single_chunk), chunk_bytes, overlap_bytes
    )
    pieces = _resolve_chunk_overlaps(
        _with_boundaries(chunks, vocabulary, overlap_bytes)
    )
    multi_chunk_docs = (
        pieces.repartition(*_TEXT_KEY, "piece")
        .withColumn("token_ids", encode("text"))
        .groupBy(*_TEXT_KEY, "copies")
        .agg(F.flatten(_collect_sorted("piece", "token_ids")).alias("token_ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    single_chunk_docs = texts.filter(is_single_chunk).select(
        "doc_id", encode("text").alias("token_ids")
    )
    return single_chunk_docs.unionByName(multi_chunk_docs.select("doc_id", "token_ids"))


def decode_tokens(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of the tokens in ``token_ids``.

    The result is binary, because a token sequence may end mid-character. It is null if the list is null
    or contains a null or unknown id. Other columns are preserved; an existing ``decoded`` is replaced.
    """
    vocabulary = broadcast_vocabulary(encoded.sparkSession, vocabulary_file)

    # Pass the ids through: Spark chains this UDF with a directly preceding encode and would otherwise encode twice.
    @F.arrow_udf("token_ids array<int>, content binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        tokens = vocabulary.value.tokens
        ids = id_lists.values
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        token_bytes = pa.ListArray.from_arrays(id_lists.offsets, tokens.take(valid_ids))
        content = pc.if_else(
            id_lists.is_valid(), pc.binary_join(token_bytes, b""), None
        )
        return pa.StructArray.from_arrays([id_lists, content], ["token_ids", "content"])

    decoded = encoded.withColumn("decoded", decode("token_ids"))
    return decoded.withColumns(
        {"token_ids": F.col("decoded.token_ids"), "decoded": F.col("decoded.content")}
    )
