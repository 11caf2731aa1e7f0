"""Whitespace tokenisation and word n-gram hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from farmcredit.llm.arrays.ragged import (
    lengths_to_offsets,
    to_arrow_binary,
    ranges,
    mix64,
    from_arrow_binary,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class WordBatch:
    """A batch of texts split into words on ASCII whitespace (space, and tab through carriage return).

    Words are indexed across the whole batch. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t``
    has ``counts[t]`` words starting at index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, byte_offsets = from_arrow_binary(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        block_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = block_view[starts] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(blocks + remaining_bytes.view(np.uint64) * _HASH_BASE)

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_blocks)
        block_offsets = 8 * ranges(np.ones_like(long_words), n_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_blocks)[:-1]
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, so that two words share an id if and only if they are equal."""
        lengths = self.ends - self.starts
        words = to_arrow_binary(
            self.data[ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes() * _powers(_HASH_BASE, len(self)), out=prefix_sums[1:])
        return prefix_sums, _powers(_HASH_BASE_INVERSE, len(self))

    def phrase_hashes(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``widths`` words at each start index. Hashes are stable across batches."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + widths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by ``mask`` if it is given."""
        word_indices = np.arange(len(self)) if mask is None else np.flatnonzero(mask)
        offsets = np.searchsorted(word_indices, self.offsets)
        has_space = np.ones(len(word_indices), bool)
        has_space[offsets[offsets > 0] - 1] = False
        starts = self.starts[word_indices]
        ends = self.ends[word_indices] + has_space
        deltas = np.zeros(len(self.data) + 1, np.int8)
        deltas[starts] = 1
        deltas[ends] -= 1
        data = self.data[np.cumsum(deltas[:-1], dtype=np.int8).view(bool)]
        byte_offsets = lengths_to_offsets(ends - starts)
        data[byte_offsets[1:][has_space] - 1] = 0x20
        return to_arrow_binary(data, byte_offsets[offsets])
