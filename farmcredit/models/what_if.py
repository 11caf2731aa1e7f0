"""What-if simulation of every catalogue action on a batch of farms. This runs inside Spark tasks.

The input is a matrix of each farm's five measures. Farms are processed in small batches, so memory
doesn't grow with the catalogue.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from farmcredit.domain import MIN_SCORE, FIXED_POINT_SCALE
from farmcredit.models.tree_walk import (
    FlatTrees,
    split_into_batches,
    round_to_fixed_precision,
)


def _to_masked_lists(mask: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Group flat ``values``, one per true cell of ``mask``, into one list per farm."""
    return pa.ListArray.from_arrays(
        np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32), values
    )


@dataclass(frozen=True)
class FrozenFarmScorer:
    """Scores farms against fixed population statistics. ``weights`` holds (column index, weight) pairs."""

    weights: tuple[tuple[int, float], ...]
    minima: np.ndarray
    maxima: np.ndarray
    steps: np.ndarray

    def __call__(self, farms: np.ndarray) -> np.ndarray:
        ranges = self.maxima - self.minima
        scaled = np.divide(
            farms - self.minima, ranges, out=np.full(farms.shape, 0.5), where=ranges > 0
        ).clip(0, 1)
        raw = sum(weight * scaled[..., column] for column, weight in self.weights)
        return (
            MIN_SCORE
            + np.searchsorted(
                self.steps, np.floor(raw * FIXED_POINT_SCALE + 0.5), side="right"
            )
        ).astype(np.int32)


@dataclass(frozen=True)
class ActionSimulator:
    """Simulates actions, sorted by id, each with its ``changes`` to the five measures and its ``max_uses`` per plan."""

    score: FrozenFarmScorer
    ids: np.ndarray
    changes: np.ndarray
    max_uses: np.ndarray
    descriptions: pa.Array

    def portions(self, farms: np.ndarray) -> list[np.ndarray]:
        """Split farms into batches small enough for the other methods to process at once."""
        return split_into_batches(farms, len(self.ids))

    def best_gains(self, farms: np.ndarray, top_k: int) -> pa.Array:
        """Return up to ``top_k`` actions that raise each farm's score, ordered by descending score and then by id."""
        scores = self.score(farms[:, None] + self.changes)
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
        scores = np.take_along_axis(scores, top_idx, axis=1)
        gains = scores - self.score(farms)[:, None]
        action_idx = top_idx[gains > 0]
        fields = {
            "action_id": self.ids[action_idx],
            "new_score": scores[gains > 0],
            "score_gain": gains[gains > 0],
            "action": self.descriptions.take(action_idx),
        }
        return _to_masked_lists(
            gains > 0, pa.StructArray.from_arrays(fields.values(), list(fields))
        )

    def risk_drops(self, farms: np.ndarray, trees: FlatTrees) -> pa.Array:
        """Return all actions that lower each farm's default probability, by descending reduction and then by id."""
        scenarios = np.concatenate(
            [farms[:, None], farms[:, None] + self.changes], axis=1
        )
        scores = self.score(scenarios)
        risks = trees.probability(
            np.dstack([scenarios, scores]).reshape(scores.size, -1)
        ).reshape(scores.shape)
        reductions = round_to_fixed_precision(risks[:, :1] - risks)
        order = np.argsort(-reductions, axis=1, kind="stable")
        reduces_risk = np.take_along_axis(reductions, order, axis=1) > 0
        farm_idx = np.nonzero(reduces_risk)[0]
        scenario_idx = order[reduces_risk]
        fields = {
            "action_id": self.ids[scenario_idx - 1],
            "new_score": scores[farm_idx, scenario_idx],
            "score_gain": scores[farm_idx, scenario_idx] - scores[farm_idx, 0],
            "default_probability": risks[farm_idx, 0],
            "new_probability": risks[farm_idx, scenario_idx],
            "risk_drop": reductions[farm_idx, scenario_idx],
        }
        return _to_masked_lists(
            reduces_risk, pa.StructArray.from_arrays(fields.values(), list(fields))
        )

    def plans(self, farms: np.ndarray, target: int) -> pa.Array:
        """Return the ``final_score`` and ``action_ids`` of each farm's greedy plan towards the ``target`` score."""
        farms, scores = farms.copy(), self.score(farms)
        uses_left = np.tile(self.max_uses, (len(farms), 1))
        steps = [np.full(len(farms), -1)]
        active = np.flatnonzero((scores < target) & (len(self.ids) > 0))
        while len(active):
            candidate_scores = np.where(
                uses_left[active] > 0, self.score(farms[active, None] + self.changes), 0
            )
            can_improve = candidate_scores.max(axis=1) > scores[active]
            active = active[can_improve]
            candidate_scores = candidate_scores[can_improve]
            best_actions = candidate_scores.argmax(axis=1)
            farms[active] += self.changes[best_actions]
            scores[active] = candidate_scores.max(axis=1)
            uses_left[active, best_actions] -= 1
            steps.append(np.full(len(farms), -1))
            steps[-1][active] = best_actions
            active = active[scores[active] < target]
        action_idx = np.column_stack(steps)
        action_ids = _to_masked_lists(
            action_idx >= 0, self.ids[action_idx[action_idx >= 0]]
        )
        return pa.StructArray.from_arrays(
            [scores, action_ids], ["final_score", "action_ids"]
        )
