"""One-bit quantization of randomly rotated vectors, based on Gao and Long, "RaBitQ" (SIGMOD 2024)."""

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

_QUERY_BITS = 4
_ROUNDING_TOLERANCE = 1e-9


@lru_cache(maxsize=4)
def _rotation_matrix(dimension: int) -> np.ndarray:
    """Return a seeded random rotation matrix whose output dimension is rounded up to a multiple of 64."""
    gaussian = np.random.RandomState(dimension).normal(
        size=(dimension + -dimension % 64, dimension)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two to avoid overflow when squaring. Cosine similarity is unchanged."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_l2_norms(vectors), np.finfo(float).tiny)[..., None]


@dataclass(frozen=True)
class CodedBlock:
    """A block of vectors, each quantized to the sign bits of its rotated residual from ``centroid``.

    ``corrections`` holds three values per vector: the residual's norm, the residual's inner product
    with the centroid, and the cosine similarity between the residual and its code.
    """

    vec_ids: np.ndarray
    vectors: np.ndarray
    centroid: np.ndarray
    codes: np.ndarray
    corrections: np.ndarray

    @classmethod
    def encode(cls, vec_ids: np.ndarray, vectors: np.ndarray) -> "CodedBlock":
        unit_vectors = _normalize_vectors(_rescale_vectors(vectors))
        centroid = unit_vectors.mean(axis=0)
        residuals = unit_vectors - centroid
        rotated = _normalize_vectors(residuals) @ _rotation_matrix(vectors.shape[1])
        code_cosines = np.maximum(np.abs(rotated).sum(axis=1), 1) / np.sqrt(
            rotated.shape[1]
        )
        corrections = np.stack(
            [_l2_norms(residuals), residuals @ centroid, code_cosines]
        )
        return cls(vec_ids, vectors, centroid, _pack_bits(rotated > 0), corrections)

    @cached_property
    def _originals(self) -> tuple[np.ndarray, np.ndarray]:
        vectors = _rescale_vectors(self.vectors)
        return vectors, _l2_norms(vectors)

    def _cosines(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact cosine similarities in double precision. Equal vectors score equally regardless of position."""
        (vectors, norms), query = self._originals, _rescale_vectors(query)
        return (vectors[rows] * query).sum(axis=1) / (norms[rows] * _l2_norms(query))

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cosine similarity to the query, estimated from popcounts, and its standard error."""
        unit_query = _normalize_vectors(_rescale_vectors(query))
        rotated = (unit_query - self.centroid) @ _rotation_matrix(len(unit_query))
        min_value = rotated.min()
        step = np.ptp(rotated) / (2**_QUERY_BITS - 1)
        quantized = np.rint((rotated - min_value) / (step or 1)).astype(np.uint8)
        masked_sums = min_value * np.bitwise_count(self.codes).sum(axis=1)
        for bit in range(_QUERY_BITS):
            masked_sums += (
                step
                * 2**bit
                * np.bitwise_count(self.codes & _pack_bits(quantized >> bit & 1)).sum(
                    axis=1
                )
            )
        code_dots = (2 * masked_sums - (min_value + step * quantized).sum()) / np.sqrt(
            len(rotated)
        )
        norms, centroid_dots, code_cosines = self.corrections
        variance = (
            np.maximum(1 - code_cosines**2, 0)
            * (rotated @ rotated)
            / (len(rotated) - 1)
            + step**2 / 12
        )
        return (
            self.centroid @ unit_query
            + centroid_dots
            + norms * code_dots / code_cosines,
            norms * np.sqrt(variance) / code_cosines,
        )

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, z_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and exact cosine similarities of the ``k`` nearest neighbours, excluding ``query_id``.

        Candidates are reranked in batches of increasing size, highest upper bound first. The bound is ``z_score``
        standard errors above the estimate, and a candidate is pruned once ``k`` exact scores exceed its bound.
        """
        estimates, std_errors = self.estimate(query)
        upper_bounds = estimates + z_score * std_errors + _ROUNDING_TOLERANCE
        candidates = np.flatnonzero(self.vec_ids != query_id)
        batch_size = 16 * k
        rows, scores = candidates[:0], np.empty(0)
        while len(candidates):
            candidates = candidates[
                np.argpartition(
                    -upper_bounds[candidates], min(batch_size, len(candidates) - 1)
                )
            ]
            rows = np.append(rows, candidates[:batch_size])
            scores = np.append(scores, self._cosines(candidates[:batch_size], query))
            top_k = np.lexsort([self.vec_ids[rows], -scores])[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            candidates = candidates[batch_size:]
            candidates = candidates[upper_bounds[candidates] >= scores[-1]]
            batch_size = 4 * batch_size
        return self.vec_ids[rows], scores
