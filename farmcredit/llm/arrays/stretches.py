"""Duplicate window detection and super-k-mer splitting for spans of consecutive words."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from farmcredit.llm.arrays.ragged import (
    changes,
    lengths_to_offsets,
    parent_indices,
    portions,
    ranges,
)
from farmcredit.llm.arrays.words import WordBatch

# Columns of a span location matrix. ``start`` and ``length`` are in words; the first three columns are the sort key.
SPAN_COLUMNS = ("doc_id", "text_hash", "start", "length")
START, LENGTH = 2, 3

_WORD_BATCH_SIZE = 2**20
_MAX_WINDOWS_PER_SPAN = 2**16
_WINDOW_BATCH_SIZE = 2**15
_UINT64_MAX = np.iinfo(np.uint64).max


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class Stretches:
    """A batch of spans of at least ``width`` words, and their sliding windows of that width.

    ``places`` has one location row per span. ``texts`` holds the spans' words in order, separated by single spaces.
    """

    def __init__(self, places: np.ndarray, texts: Sequence[bytes], width: int):
        self._places, self._width = places, width
        self._text = b" ".join(texts)
        self._words = WordBatch(pa.array([self._text], pa.large_binary()))
        self._offsets = lengths_to_offsets(places[:, LENGTH])
        self._firsts = ranges(self._offsets[:-1], places[:, LENGTH] - width + 1)
        self._hashes = self._words.phrase_hashes(self._firsts, width)

    @classmethod
    def of_documents(cls, batch: pa.RecordBatch, width: int) -> Iterator["Stretches"]:
        """Yield size-limited span batches that cover every window. Long texts are split into overlapping spans."""
        words = WordBatch(WordBatch(batch["text"]).joined())
        n_spans = -(-np.maximum(words.counts - width + 1, 0) // _MAX_WINDOWS_PER_SPAN)
        rows = parent_indices(n_spans)
        starts = ranges(np.zeros_like(n_spans), n_spans) * _MAX_WINDOWS_PER_SPAN
        lengths = np.minimum(
            words.counts[rows] - starts, _MAX_WINDOWS_PER_SPAN + width - 1
        )
        keys = [batch[name].to_numpy()[rows] for name in SPAN_COLUMNS[:START]]
        locations = np.column_stack([*keys, starts, lengths])
        start_indices = words.offsets[rows] + starts
        texts = [
            words.data[a:b].tobytes()
            for a, b in zip(
                words.starts[start_indices], words.ends[start_indices + lengths - 1]
            )
        ]
        for batch_slice in portions(lengths_to_offsets(lengths), _WORD_BATCH_SIZE):
            yield cls(locations[batch_slice], texts[batch_slice], width)

    def places_of(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return the document location of each word range given by ``start_indices`` and ``lengths``."""
        span_indices = np.searchsorted(self._offsets, start_indices, side="right") - 1
        locations = self._places[span_indices]
        locations[:, START] += start_indices - self._offsets[span_indices]
        locations[:, LENGTH] = lengths
        return locations

    def texts_of(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Return the text of each word range given by ``start_indices`` and ``lengths``."""
        starts = self._words.starts[start_indices].tolist()
        ends = self._words.ends[start_indices + lengths - 1].tolist()
        return [self._text[start:end] for start, end in zip(starts, ends)]

    def _sharing_a_hash(self) -> Iterator[np.ndarray]:
        """Yield batches of candidate duplicate windows, keeping those with the same hash prefix in one batch."""
        index_bits = len(self._hashes).bit_length()
        sorted_keys = np.sort(
            self._hashes >> index_bits << index_bits
            | np.arange(len(self._hashes), dtype=np.uint64)
        )
        is_group_start = changes(sorted_keys >> index_bits)
        is_candidate = ~(is_group_start & np.roll(is_group_start, -1))
        windows = (sorted_keys[is_candidate] & (2**index_bits - 1)).astype(np.int64)
        offsets = np.append(np.flatnonzero(is_group_start[is_candidate]), len(windows))
        for group_slice in portions(offsets, _WINDOW_BATCH_SIZE):
            yield windows[offsets[group_slice.start] : offsets[group_slice.stop]]

    def firsts_and_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two window masks: first occurrences in this batch, and duplicates of an earlier location.

        Hashes only select candidates, which are then sorted by text and location, so the result is
        exact. Extra copies of the first occurrence at the same location are in neither mask.
        """
        is_first = np.ones(len(self._firsts), bool)
        is_duplicate = np.zeros(len(self._firsts), bool)
        for windows in self._sharing_a_hash():
            start_indices = self._firsts[windows]
            window_texts = pa.array(
                self.texts_of(start_indices, self._width), pa.large_binary()
            )
            text_ids = pc.dictionary_encode(window_texts).indices.to_numpy()
            keys = np.vstack(
                [text_ids, self.places_of(start_indices, self._width)[:, :LENGTH].T]
            )
            order = np.lexsort(keys[::-1])
            is_new_text = changes(text_ids[order])
            is_new_location = changes(*keys[:, order])
            is_first[windows[order]] = is_new_text
            is_duplicate[windows[order]] = ~is_new_text[is_new_location][
                np.cumsum(is_new_location) - 1
            ]
        return is_first, is_duplicate

    def minimisers(self, ngram_width: int, frequent_hashes: pd.Index) -> np.ndarray:
        """Return each window's minimum n-gram hash. Identical windows always share it, and adjacent ones often do.

        N-grams in ``frequent_hashes`` are excluded to avoid skew. A window with no other n-grams
        falls back to its own hash.
        """
        ngram_hashes = self._words.phrase_hashes(
            np.arange(len(self._words) - ngram_width + 1), ngram_width
        )
        ngram_hashes[frequent_hashes.get_indexer(ngram_hashes.view(np.int64)) >= 0] = (
            _UINT64_MAX
        )
        min_hashes = _sliding_minimum(ngram_hashes, self._width - ngram_width + 1)[
            self._firsts
        ]
        return np.where(min_hashes == _UINT64_MAX, self._hashes, min_hashes)

    def runs(
        self, mask: np.ndarray, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, word count and label of each run of consecutive same-label windows in ``mask``."""
        start_indices = self._firsts[mask]
        labels = (mask if labels is None else labels)[mask]
        span_indices = parent_indices(self._places[:, LENGTH] - self._width + 1)[mask]
        run_starts = np.flatnonzero(
            changes(start_indices - np.arange(len(start_indices)), span_indices, labels)
        )
        return (
            start_indices[run_starts],
            np.diff(run_starts, append=len(start_indices)) + self._width - 1,
            labels[run_starts],
        )
