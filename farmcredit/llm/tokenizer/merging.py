"""Rank-synchronous BPE: in every round, each sequence of a ragged array merges its lowest-ranked pair."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from farmcredit.llm.arrays.ragged import lengths_to_offsets, ranges

_NO_MERGE = 2**31 - 1
_DELETED = -1
# Vectorized rounds are quadratic in sequence length, so longer sequences use an equivalent heap-based merge.
_MAX_VECTORIZED_LENGTH = 256


class MergeRules:
    """BPE merge table. ``ranks`` gives the rank of each of ``pairs``; ``results`` maps a rank to its merged symbol."""

    def __init__(
        self, pairs: list[tuple[int, int]], ranks: list[int], results: list[int]
    ):
        rank_by_key = {
            left << 32 | right: rank for (left, right), rank in zip(pairs, ranks)
        }
        self._keys = pd.Index(np.fromiter(rank_by_key, np.int64))
        self._ranks = np.array([*rank_by_key.values(), _NO_MERGE], np.int64)
        self._results = np.array(results, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._keys.get_indexer(left << 32 | right)]

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return dict(zip(self._keys.tolist(), self._ranks.tolist()))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge every sequence until no mergeable pair remains. On rank ties, the leftmost pair merges first."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_vectorized = (lengths > 1) & (lengths <= _MAX_VECTORIZED_LENGTH)
        self._merge_in_rounds(
            symbols, offsets[:-1][is_vectorized], lengths[is_vectorized]
        )
        for seq_idx in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            self._merge_from_heap(symbols[offsets[seq_idx] : offsets[seq_idx + 1]])
        keep_mask = symbols != _DELETED
        return (
            symbols[keep_mask].astype(np.int32),
            lengths_to_offsets(keep_mask)[offsets],
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place in vectorized rounds. ``positions`` indexes the remaining symbols of unfinished sequences."""
        positions = ranges(starts, lengths)
        ranks = self._rank(symbols[positions], symbols.take(positions + 1, mode="clip"))
        ranks[lengths_to_offsets(lengths)[1:] - 1] = _NO_MERGE
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            is_merging = best_pairs >> 32 != _NO_MERGE
            idx = best_pairs[is_merging] & 0xFFFFFFFF
            symbols[positions[idx]] = self._results[ranks[idx]]
            symbols[positions[idx + 1]] = _DELETED
            ranks[idx] = _NO_MERGE
            with_left = idx[idx > offsets[:-1][is_merging]]
            with_right = idx[idx + 2 < offsets[1:][is_merging]]
            ranks[with_left - 1] = self._rank(
                symbols[positions[with_left - 1]], symbols[positions[with_left]]
            )
            ranks[with_right] = self._rank(
                symbols[positions[with_right]], symbols[positions[with_right + 2]]
            )
            is_active = np.repeat(is_merging, lengths)
            is_active[idx + 1] = False
            remaining = np.flatnonzero(is_active)
            positions = positions[remaining]
            ranks = ranks[remaining]
            lengths = lengths[is_merging] - 1

    def _merge_from_heap(self, sequence: np.ndarray) -> None:
        """Merge one long sequence in place, using a doubly linked list and a min-heap of pairs ordered by rank."""
        symbols, end = sequence.tolist(), len(sequence)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def make_heap_entry(pos: int) -> int:
            """Pack the rank and position of the pair at ``pos`` into one integer that sorts by rank, then position."""
            is_pair = symbols[pos] != _DELETED and next_pos[pos] < end
            key = symbols[pos] << 32 | symbols[next_pos[pos]] if is_pair else None
            return self._rank_by_key.get(key, _NO_MERGE) << 32 | pos

        heap = sorted(map(make_heap_entry, range(end)))
        while (entry := heapq.heappop(heap)) >> 32 != _NO_MERGE:
            rank, pos = divmod(entry, 2**32)
            if entry == make_heap_entry(pos):
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = int(self._results[rank]), _DELETED
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in {max(prev_pos[pos], 0), pos}:
                    heapq.heappush(heap, make_heap_entry(changed_pos))
        sequence[:] = symbols
