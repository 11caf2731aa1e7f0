"""Term hashing, a per-shard BM25 inverted index, and document ordering for sequence packing."""

import string

import numpy as np
import pyarrow as pa

from farmcredit.llm.arrays.ragged import (
    lengths_to_offsets,
    parent_indices,
    to_arrow_binary,
    ranges,
    reduce_segments,
    from_arrow_binary,
)
from farmcredit.llm.arrays.words import WordBatch

# Each term vector entry is 32 bits: the term hash in the high bits and the term frequency in the low bits.
TERM_BITS, COUNT_BITS = 18, 14
N_TERMS = 2**TERM_BITS
MAX_COUNT = 2**COUNT_BITS - 1

# Standard values for the BM25 parameters k1 and b.
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_DENSE_MIN_DOC_FRACTION = 1 / 16
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def build_term_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Build a ragged array of term vectors, each sorted by term hash. ASCII case and punctuation are ignored."""
    data, offsets = from_arrow_binary(texts)
    words = WordBatch(
        to_arrow_binary(
            np.frombuffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8),
            offsets,
        )
    )
    terms = (words.hashes() >> (64 - TERM_BITS)).view(np.int64)
    doc_term_keys, counts = np.unique(
        parent_indices(words.counts) << TERM_BITS | terms, return_counts=True
    )
    entries = (doc_term_keys << COUNT_BITS | np.minimum(counts, MAX_COUNT)).astype(
        np.uint32
    )
    return entries, np.searchsorted(
        doc_term_keys, np.arange(len(texts) + 1) << TERM_BITS
    )


class Bm25Index:
    """An inverted index mapping each term to the documents that contain it and its BM25 weight in each.

    Postings for terms with a high document frequency are stored as dense rows, which are faster to sum.
    """

    def __init__(
        self,
        entries: np.ndarray,
        offsets: np.ndarray,
        idf: np.ndarray,
        avg_doc_length: float,
    ):
        self._terms = (entries >> COUNT_BITS).astype(np.int64)
        self._offsets = offsets
        self._size = len(offsets) - 1
        doc_indices = parent_indices(np.diff(offsets))
        term_freqs = (entries & MAX_COUNT).astype(np.float32)
        relative_lengths = reduce_segments(np.add, term_freqs, offsets) / avg_doc_length
        length_norms = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_lengths
        )
        weights = (
            idf[self._terms]
            * term_freqs
            * (_SATURATION + 1)
            / (term_freqs + length_norms[doc_indices])
        )

        doc_freqs = np.bincount(self._terms, minlength=N_TERMS)
        is_dense = doc_freqs > max(self._size * _DENSE_MIN_DOC_FRACTION, 1)
        self._dense_row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), self._size), np.float32)
        dense_indices = np.flatnonzero(is_dense[self._terms])
        self._dense[
            self._dense_row[self._terms[dense_indices]], doc_indices[dense_indices]
        ] = weights[dense_indices]

        self._n_postings = np.where(is_dense, 0, doc_freqs)
        self._first_posting = lengths_to_offsets(self._n_postings)
        sparse_indices = np.flatnonzero(~is_dense[self._terms])
        posting_order = (
            np.sort(self._terms[sparse_indices] << 32 | sparse_indices) & 0xFFFFFFFF
        )
        self._documents = doc_indices[posting_order]
        self._weights = weights[posting_order]

    def scores(self, query_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of document ``query_doc`` as the query."""
        terms = self._terms[self._offsets[query_doc] : self._offsets[query_doc + 1]]
        postings = ranges(self._first_posting[terms], self._n_postings[terms])
        dense_rows = self._dense_row[terms]
        sparse_scores = np.bincount(
            self._documents[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)


def compute_packing_order(
    index: Bm25Index, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Return document indices in the order they are concatenated to fill context windows.

    The first document in a window is the seed, followed by its highest-scoring unused neighbours until the
    window is full. If the last document overflows, it seeds the next window. Ties go to the earlier document.
    """
    is_unused = np.ones(len(lengths), bool)
    order = []
    n_tokens = 0
    while len(order) < len(lengths):
        unused = np.flatnonzero(is_unused)
        if remaining_capacity := -n_tokens % window_size:
            neighbours = unused[
                np.argsort(-index.scores(order[-1])[unused], kind="stable")
            ]
            selected = neighbours[
                : np.searchsorted(np.cumsum(lengths[neighbours]), remaining_capacity)
                + 1
            ]
        else:
            selected = unused[:1]
        is_unused[selected] = False
        order += selected.tolist()
        n_tokens += int(lengths[selected].sum())
    return np.array(order, np.int64)
