"""MinHash sketches of word shingles, sequential Bayesian candidate pruning, and exact Jaccard similarity."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from farmcredit.llm.arrays.ragged import (
    changes,
    lengths_to_offsets,
    parent_indices,
    ranges,
    mix64,
)
from farmcredit.llm.arrays.words import WordBatch

_HASHES_PER_ROUND = 32
_SHINGLE_BATCH_SIZE = 4096
# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and false negative budget for near-duplicate detection.

    Each text is represented by its set of shingles of ``shingle_words`` words, after ASCII lowercasing.
    A shorter text is a single shingle. Two texts match if their Jaccard similarity is at least ``threshold``.
    The false negative rate at the threshold is about ``miss_probability``, split evenly between LSH
    banding and pruning. It is much lower for more similar pairs, and there are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    max_hashes: int = 256

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"out of range: {self}")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and the most rows per band that satisfy ``max_hashes`` and ``miss_probability``."""
        for rows in range(self.max_hashes, 0, -1):
            band_match_prob = min(self.threshold**rows, 1 - 1e-12)
            bands = math.ceil(
                math.log(self.miss_probability / 2)
                / math.log1p(-max(band_match_prob, 1e-12))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes are too few for this threshold and miss probability"
        )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning round.

        With fewer matches, the posterior probability that the similarity reaches the threshold, under
        a uniform prior, is below the round's share of the miss probability. This beta distribution
        tail is computed as the equivalent binomial sum.
        """
        n_hashes = math.prod(self.banding)
        starts = range(0, n_hashes, _HASHES_PER_ROUND)
        match_prob = min(
            self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        rounds = []
        for start in starts:
            n_compared = min(start + _HASHES_PER_ROUND, n_hashes)
            matches = np.arange(n_compared)
            log_binom = np.append(
                0, np.cumsum(np.log((n_compared + 2 - matches[1:]) / matches[1:]))
            )
            log_pmf = (
                log_binom
                + matches * math.log(match_prob)
                + (n_compared + 1 - matches) * math.log1p(-match_prob)
            )
            is_pruned = np.cumsum(np.exp(log_pmf)) < self.miss_probability / 2 / len(
                starts
            )
            rounds.append((slice(start, n_compared), int(is_pruned.sum())))
        return rounds

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compare candidate signatures with that of ``row`` and return the candidates that pass every pruning round."""
        matches = np.zeros(len(candidates), np.int64)
        for hash_slice, min_matches in self.looks:
            matches += (
                signatures[candidates, hash_slice] == signatures[row, hash_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def is_reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's Jaccard similarity meets the threshold, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )


def _shingle_spans(
    words: WordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's start index and length in words, and the shingle count per text."""
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    return ranges(words.offsets[:-1], counts), np.repeat(widths, counts), counts


def compute_sketches(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hash count, MinHash signature, and LSH bucket per band."""
    bands, rows = similarity.banding
    words = WordBatch(pc.ascii_lower(texts))
    start_indices, widths, counts = _shingle_spans(words, similarity.shingle_words)
    salts = np.arange(1, bands * rows + 1, dtype=np.uint64) << 32
    multipliers = mix64(salts).astype(np.uint32)[:, None] | 1
    sizes = np.zeros(len(texts), np.int64)
    min_hashes = np.full((len(texts), len(salts)), 2**32 - 1, np.uint32)
    hashes = words.phrase_hashes(start_indices, widths)
    offsets = lengths_to_offsets(counts).tolist()
    odd_hashes = hashes.astype(np.uint32) | 1
    for text_idx in np.flatnonzero(counts).tolist():
        start = offsets[text_idx]
        end = offsets[text_idx + 1]
        sorted_hashes = np.sort(hashes[start:end])
        sizes[text_idx] = 1 + np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1])
        for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
            permuted = (
                multipliers
                * odd_hashes[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
            )
            np.minimum(
                min_hashes[text_idx], permuted.min(axis=1), out=min_hashes[text_idx]
            )
    mixed = mix64(min_hashes + salts)
    return (
        sizes,
        mixed.astype(np.uint8),
        mixed.reshape(-1, bands, rows).sum(axis=2).view(np.int64),
    )


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are dictionary-encoded by their words rather than hashed."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        words = WordBatch(pc.ascii_lower(texts))
        start_indices, widths, counts = _shingle_spans(words, width)
        word_ids = words.numbers() + 1
        shingle_ids = np.zeros(len(start_indices), np.int64)
        for step in range(width):
            next_word_ids = np.where(
                step < widths, word_ids.take(start_indices + step, mode="clip"), 0
            )
            shingle_ids = pd.factorize(shingle_ids << 32 | next_word_ids)[0]
        entries = np.sort(parent_indices(counts) << 32 | shingle_ids)
        entries = entries[changes(entries)]
        self._members = entries & 0xFFFFFFFF
        self._is_marked = np.zeros(len(shingle_ids), bool)
        self._sizes = np.bincount(entries >> 32, minlength=len(counts))
        self._offsets = lengths_to_offsets(self._sizes)

    def overlaps(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``row`` with each candidate. All sets must be non-empty."""
        row_shingles = self._members[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._is_marked[row_shingles] = True
        is_shared = self._is_marked[
            self._members[ranges(self._offsets[candidates], sizes)]
        ]
        self._is_marked[row_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, len(row_shingles) + sizes - intersection_sizes
