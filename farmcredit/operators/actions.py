"""Recommending actions that would raise a farm's score or lower its risk.

Simulated farms are scored against fixed population statistics, so rows are independent. The actions
are broadcast as data, so the query plan is the same for any number of them. A score gain reflects the
scoring formula only; it is not a harvest forecast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.domain import MEASURES
from farmcredit.functions.wording import format_farm_advice
from farmcredit.models.forest import StoredForest
from farmcredit.models.tree_walk import to_matrix
from farmcredit.models.what_if import ActionSimulator
from farmcredit.operators.population import Population
from farmcredit.sources.workspace import ship_library

MAX_RECOMMENDED_ACTIONS = 3

_GAIN_FIELDS = "action_id: bigint, new_score: int, score_gain: int"
_RISK_FIELDS = "default_probability: double, new_probability: double, risk_drop: double"


@dataclass(frozen=True)
class FarmAction:
    """A change that adds ``amount`` to a measure, and that a plan may apply up to ``max_uses`` times."""

    action_id: int
    measure_name: str
    amount: float
    max_uses: int
    wording: str

    @property
    def description(self) -> str:
        return f"{self.wording} ({self.measure_name.replace('_', ' ')} {self.amount:+.12g})"


def collect_actions(actions: DataFrame) -> list[FarmAction]:
    """Collect and deduplicate the action catalogue. It is maintained by hand, so it doesn't grow with the farms."""
    return list(
        dict.fromkeys(FarmAction(**row) for row in actions.toArrow().to_pylist())
    )


def _simulate_actions(
    farms: DataFrame,
    population: Population,
    actions: Sequence[FarmAction],
    result_type: str,
    simulate: Callable[[ActionSimulator, np.ndarray], pa.Array],
) -> Column:
    """Build an Arrow UDF column that calls ``simulate`` with a broadcast simulator and each batch of farm measures."""
    actions = sorted(actions, key=lambda action: action.action_id)
    changes = [
        action.amount * (action.measure_name == name)
        for action in actions
        for name in MEASURES
    ]
    ship_library(farms.sparkSession)
    sim_bc = farms.sparkSession.sparkContext.broadcast(
        ActionSimulator(
            population.frozen_score(),
            np.array([action.action_id for action in actions], np.int64),
            np.reshape(changes, (-1, len(MEASURES))),
            np.array([action.max_uses for action in actions], np.int64),
            pa.array([action.description for action in actions], pa.string()),
        )
    )

    @F.arrow_udf(result_type)
    def try_actions(*measures: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                simulate(sim_bc.value, batch)
                for batch in sim_bc.value.portions(to_matrix(measures))
            ]
        )

    # Mark the UDF nondeterministic, or the optimizer copies it into filters on its result and evaluates it twice.
    return try_actions.asNondeterministic()(*MEASURES)


def _best_gains(
    farms: DataFrame, population: Population, actions: Sequence[FarmAction], top_k: int
) -> Column:
    result_type = f"array<struct<{_GAIN_FIELDS}, action: string>>"
    return _simulate_actions(
        farms,
        population,
        actions,
        result_type,
        lambda sim, batch: sim.best_gains(batch, top_k),
    )


def _explode_outcomes(farms: DataFrame, outcomes: Column) -> DataFrame:
    exploded = farms.withColumn("outcomes", outcomes).selectExpr(
        "*", "posexplode(outcomes) AS (place, outcome)"
    )
    return exploded.selectExpr(*farms.columns, "place + 1 AS action_rank", "outcome.*")


def rank_actions(
    farms: DataFrame,
    population: Population,
    actions: Sequence[FarmAction],
    top_k: int = MAX_RECOMMENDED_ACTIONS,
) -> DataFrame:
    """Return a row for each of an imputed farm's ``top_k`` score-raising actions, with a 1-based ``action_rank``."""
    return _explode_outcomes(farms, _best_gains(farms, population, actions, top_k))


def rank_actions_by_risk_reduction(
    farms: DataFrame,
    population: Population,
    actions: Sequence[FarmAction],
    forest: StoredForest,
) -> DataFrame:
    """Return a row per action that lowers an imputed farm's default probability, with a 1-based ``action_rank``."""
    trees = forest.trees
    result_type = f"array<struct<{_GAIN_FIELDS}, {_RISK_FIELDS}>>"
    outcomes = _simulate_actions(
        farms,
        population,
        actions,
        result_type,
        lambda sim, batch: sim.risk_drops(batch, trees.value),
    )
    return _explode_outcomes(farms, outcomes)


def with_advice(
    farms: DataFrame, population: Population, actions: Sequence[FarmAction]
) -> DataFrame:
    """Add ``best_action_id``, its ``score_gain`` and the ``advice`` text to imputed farms."""
    advice_cols = {
        "best_action_id": F.expr("get(outcomes, 0).action_id"),
        "score_gain": F.expr("coalesce(get(outcomes, 0).score_gain, 0)"),
        "advice": format_farm_advice("outcomes"),
    }
    simulated = farms.withColumn(
        "outcomes", _best_gains(farms, population, actions, MAX_RECOMMENDED_ACTIONS)
    )
    return simulated.withColumns(advice_cols).drop("outcomes")


def with_greedy_plan(
    farms: DataFrame, population: Population, actions: Sequence[FarmAction], target: int
) -> DataFrame:
    """Add each farm's greedy ``plan`` towards ``target``: a struct of ``final_score`` and ordered ``action_ids``.

    Each step applies the available action with the highest new score, until the target is reached
    or no action improves the score. As farms differ in their number of steps, the loop runs inside the
    tasks on whole Arrow batches, which avoids a pass over the table for every step.
    """
    result_type = "struct<final_score: int, action_ids: array<bigint>>"
    plan = _simulate_actions(
        farms,
        population,
        actions,
        result_type,
        lambda sim, batch: sim.plans(batch, target),
    )
    return farms.withColumn("plan", plan)
