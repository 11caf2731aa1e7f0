"""Vectorized, level-by-level traversal of a tree ensemble for batches of rows. This runs inside Spark tasks.

Nodes are stored in flat arrays, so memory is linear in the node count, and a row costs one step per
tree and level. The input is a matrix with one column per feature; NaN goes right at every split.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farmcredit.domain import FIXED_POINT_SCALE

_CELLS_PER_BATCH = 2**16
_LEAVES_PER_BATCH = 256


def round_to_fixed_precision(values: np.ndarray) -> np.ndarray:
    """Round to nine decimals, half away from zero. Adding 0.0 normalizes negative zero."""
    return (
        np.trunc(values * FIXED_POINT_SCALE + np.copysign(0.5, values))
        / FIXED_POINT_SCALE
        + 0.0
    )


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(np.float64, copy=False)


def split_into_batches(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split rows into one or more batches, each small enough to fit in the CPU cache."""
    return np.array_split(
        rows, max(min(len(rows) * cells_per_row // _CELLS_PER_BATCH, len(rows)), 1)
    )


def _shapley_weights(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every feature subset's membership mask and its weight in each feature's Shapley value."""
    masks = np.arange(2**n_features)[:, None] >> np.arange(n_features) & 1 == 1
    size_weights = np.array(
        [1 / n_features / math.comb(n_features - 1, size) for size in range(n_features)]
    )
    return (
        masks,
        np.where(masks, 1, -1) * size_weights[masks.sum(axis=1)[:, None] - masks],
    )


class FlatTrees:
    """A tree ensemble stored as flat node arrays. A leaf is its own left and right child.

    For a forest, the probability is the mean class 1 rate of the leaves a row reaches. For boosted trees,
    whose nodes have a ``margin``, it is the logistic function of the sum of those leaves' margins.
    """

    def __init__(self, nodes: pa.Table, features: Sequence[str]):
        tree_keys = nodes["tree_no"].to_numpy().astype(np.int64) << 32
        keys, unique_idx = np.unique(
            tree_keys + nodes["node_no"].to_numpy(), return_index=True
        )
        nodes = nodes.take(unique_idx)
        tree_keys = tree_keys[unique_idx]
        links = np.column_stack(
            [nodes["left_no"].to_numpy(), nodes["right_no"].to_numpy()]
        )
        self._n_features = len(features)
        self._roots = np.flatnonzero(keys == tree_keys)
        self._is_leaf = links[:, 0] < 0
        self._children = np.searchsorted(
            keys, np.where(links < 0, keys[:, None], tree_keys[:, None] + links)
        )
        self._features = (
            pc.index_in(nodes["feature"], pa.array(features))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        self._thresholds = nodes["threshold"].to_numpy()
        self._cases = (
            nodes["count_0"].to_numpy().astype(np.float64) + nodes["count_1"].to_numpy()
        )
        self.is_boosted = (
            "margin" in nodes.column_names and not nodes["margin"].null_count
        )
        self._values = (
            nodes["margin"].to_numpy()
            if self.is_boosted
            else nodes["count_1"].to_numpy() / self._cases
        )

    def _outcome(self, totals: np.ndarray) -> np.ndarray:
        """Convert sums over the trees to the model output: a probability, or log-odds for boosted trees."""
        return totals if self.is_boosted else totals / len(self._roots)

    def _probability(self, totals: np.ndarray) -> np.ndarray:
        return round_to_fixed_precision(
            (1 + np.tanh(totals / 2)) / 2 if self.is_boosted else self._outcome(totals)
        )

    def _step(
        self, rows: np.ndarray, row_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        values = rows.take(row_idx * self._n_features + self._features.take(nodes))
        goes_left = values <= self._thresholds.take(nodes)
        return self._children.take(2 * nodes + 1 - goes_left)

    def _levels(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a (trees, rows) array of the nodes reached at each level, from the roots until all are leaves."""
        nodes = np.repeat(self._roots[:, None], len(rows), axis=1)
        yield nodes
        while not self._is_leaf.take(nodes).all():
            nodes = self._step(rows, np.arange(len(rows)), nodes)
            yield nodes

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1."""
        totals = []
        for batch in split_into_batches(rows, len(self._roots)):
            *_, leaves = self._levels(batch)
            totals.append(sum(self._values.take(leaves)))
        return self._probability(np.concatenate(totals))

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return a (rows, features) array of contributions to the model output along each row's decision paths."""
        totals = []
        for batch in split_into_batches(rows, len(self._roots)):
            sums = np.zeros(batch.size)
            levels = list(self._levels(batch))
            for parent, child in zip(levels, levels[1:]):
                flat_idx = np.arange(
                    0, batch.size, self._n_features
                ) + self._features.take(parent)
                sums += np.bincount(
                    flat_idx.ravel(),
                    (self._values[child] - self._values[parent]).ravel(),
                    batch.size,
                )
            totals.append(sums.reshape(batch.shape))
        return round_to_fixed_precision(self._outcome(np.concatenate(totals)))

    def _sweep(self, rows: np.ndarray, feature: int, values: np.ndarray) -> np.ndarray:
        """Return a (rows, values) array of probabilities with ``feature`` set to each of the ascending ``values``.

        Each path tracks a range of the values, which a split on that feature divides between its children.
        """
        width = len(values) + 1
        deltas = np.zeros(len(rows) * width)
        row_idx = np.tile(np.arange(len(rows)), len(self._roots))
        nodes = np.repeat(self._roots, len(rows))
        paths = np.stack(
            [row_idx, nodes, np.zeros_like(nodes), np.full_like(nodes, len(values))]
        )
        while paths.size:
            is_leaf = self._is_leaf[paths[1]]
            row_idx, leaves, starts, ends = paths[:, is_leaf]
            deltas += np.bincount(
                row_idx * width + starts, self._values[leaves], len(deltas)
            )
            deltas -= np.bincount(
                row_idx * width + ends, self._values[leaves], len(deltas)
            )
            row_idx, nodes, starts, ends = paths[:, ~is_leaf]
            left, right = self._children[nodes].T
            cuts = np.where(self._step(rows, row_idx, nodes) == left, ends, starts)
            idx = np.flatnonzero(self._features[nodes] == feature)
            cuts[idx] = np.searchsorted(
                values, self._thresholds[nodes[idx]], "right"
            ).clip(starts[idx], ends[idx])
            paths = np.block(
                [[row_idx, row_idx], [left, right], [starts, cuts], [cuts, ends]]
            )
            paths = paths[:, paths[2] < paths[3]]
        return self._probability(deltas.reshape(-1, width)[:, :-1].cumsum(axis=1))

    def passing(
        self, rows: np.ndarray, feature: int, values: np.ndarray, cutoff: float
    ) -> np.ndarray:
        """Return a (rows, values) mask of probabilities above ``cutoff`` with ``feature`` set to each value."""
        thresholds = np.unique(
            self._thresholds[(self._features == feature) & ~self._is_leaf]
        )
        _, indices, inverse = np.unique(
            np.searchsorted(thresholds, values), return_index=True, return_inverse=True
        )
        batches = split_into_batches(
            rows,
            max(len(indices) * len(self._roots) // 16, len(indices), len(self._roots)),
        )
        return np.concatenate(
            [self._sweep(batch, feature, values[indices]) > cutoff for batch in batches]
        )[:, inverse]

    def _leaf_boxes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaves with their bounding boxes, each of shape (3, features).

        The three rows are the exclusive lower and inclusive upper bound of the values that reach the leaf,
        and the fraction of training samples that took the same branches at the splits on that feature.
        """
        unbounded = np.tile(
            [[-np.inf], [np.inf], [1.0]], (len(self._roots), 1, self._n_features)
        )
        stack = [(self._roots, unbounded)]
        while stack:
            nodes, boxes = stack.pop()
            is_leaf = self._is_leaf[nodes]
            yield nodes[is_leaf], boxes[is_leaf]
            nodes = nodes[~is_leaf]
            child_boxes = np.repeat(boxes[~is_leaf, None], 2, axis=1)
            idx = np.arange(len(nodes))
            features = self._features[nodes]
            children = self._children[nodes]
            child_boxes[idx, 0, 1, features] = np.minimum(
                child_boxes[idx, 0, 1, features], self._thresholds[nodes]
            )
            child_boxes[idx, 1, 0, features] = np.maximum(
                child_boxes[idx, 1, 0, features], self._thresholds[nodes]
            )
            child_boxes[idx, :, 2, features] *= (
                self._cases[children] / self._cases[nodes, None]
            )
            for start in range(0, len(nodes), _LEAVES_PER_BATCH):
                batch = slice(start, start + _LEAVES_PER_BATCH)
                stack.append(
                    (
                        children[batch].ravel(),
                        child_boxes[batch].reshape(-1, 3, self._n_features),
                    )
                )

    def base_outcome(self) -> float:
        """Return the expected model output with no feature known, weighting each branch by its training samples."""
        total = sum(
            self._values[leaves] @ boxes[:, 2].prod(axis=1)
            for leaves, boxes in self._leaf_boxes()
        )
        return float(self._outcome(total))

    def shapley_values(self, rows: np.ndarray) -> np.ndarray:
        """Return a (rows, features) array of the exact Shapley values of the model output.

        The cost doubles with every feature. A leaf's contribution depends only on which of a row's features
        lie inside its bounding box, so it is precomputed for each feature subset and then looked up.
        """
        masks, weights = _shapley_weights(self._n_features)
        is_subset = (masks[:, None] <= masks).all(axis=2)
        totals = np.zeros(rows.shape)
        for leaves, boxes in self._leaf_boxes():
            weighted_values = (
                np.where(masks, 1, boxes[:, None, 2]).prod(axis=2)
                * self._values[leaves, None]
            )
            contributions = np.tensordot(
                weighted_values, is_subset[:, :, None] * weights[:, None], 1
            )
            in_bounds_bits = np.zeros((len(leaves), len(rows)), np.uint16)
            for feature, column in enumerate(np.ascontiguousarray(rows.T)):
                lower = boxes[:, 0, feature, None]
                upper = boxes[:, 1, feature, None]
                in_bounds_bits |= ((lower < column) & (column <= upper)).astype(
                    np.uint16
                ) << feature
            for leaf_contributions, subset_idx in zip(contributions, in_bounds_bits):
                totals += leaf_contributions.take(subset_idx, axis=0)
        return round_to_fixed_precision(self._outcome(totals))
