"""Test the farm score distribution, its parameters, and scoring against a frozen population."""

import math
import random
import statistics

import numpy as np
import pytest

from farmcredit.domain import FARM_SCORE, MEASURES, RISK_FEATURES, FIXED_POINT_SCALE
from farmcredit.models.skew_normal import SkewNormal
from farmcredit.operators.ordering import bucketize_columns
from farmcredit.operators.population import Population, rank_raw_scores
from farmcredit.operators.scoring import MeasureScales, ScoreDesign
from farmcredit.plans import inputs
from farmcredit.plans.advice import advise_farmers_with_fallback
from farmcredit.plans.farm_gold import build_farm_gold
from farmcredit.plans.farmer_report import (
    plan_steps_to_target_score,
    publish_farmer_report,
)
from farmcredit.plans.layers import read_gold
from farmcredit.sources.local import create_small_dataframe
from tests.builders import make_report, make_stump, write_tables
from tests.expected import index_by_key, get_reference_rows, collect_rows


def test_percentiles_map_to_expected_scores():
    scores = 300 + np.searchsorted(
        ScoreDesign().cut_points(), [0, 0.01, 0.125, 0.5, 0.875, 0.99, 1], side="right"
    )
    assert scores.tolist() == [300, 545, 649, 735, 792, 833, 900]


@pytest.mark.parametrize("shape", [-20.0, -4.0, 0.0, 1.5])
def test_skew_normal_cdf_matches_integrated_density(shape):
    z = np.linspace(-9, 9, 90_001)
    density = (
        np.exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        * [math.erfc(-shape * x / math.sqrt(2)) for x in z]
    )
    integral = np.append(0, np.cumsum((density[1:] + density[:-1]) / 2)) * (z[1] - z[0])
    assert SkewNormal(3, 2, shape).cdf(3 + 2 * z[::500]) == pytest.approx(
        integral[::500], abs=1e-7
    )


def test_bucketize_counts_duplicate_edges(spark):
    bucketized_df = bucketize_columns(
        spark.range(5), [1, 1, 1, 3, 3], {"reached": "id"}, base=10
    )
    assert [row.reached for row in bucketized_df.orderBy("id").collect()] == [
        10,
        13,
        13,
        15,
        15,
    ]


@pytest.mark.parametrize(
    "members",
    [
        [0],
        [FIXED_POINT_SCALE] * 3,
        [10, 20, 20, 30],
        [7] * 400
        + [8]
        + random.Random(1).choices(range(0, FIXED_POINT_SCALE, 10**6), k=800),
    ],
    ids=["one farm", "all equal", "a tie", "a crowd"],
)
def test_raw_scores_get_exact_percentiles_in_frozen_population(spark, members):
    def make_ticks_df(ticks):
        return create_small_dataframe(
            spark,
            [{"id": i, "raw_ticks": value} for i, value in enumerate(ticks)],
            "id int, raw_ticks bigint",
        )

    ranking_df = rank_raw_scores(make_ticks_df(members))
    design = ScoreDesign()
    population = Population.of(
        make_ticks_df(members), MeasureScales({}, {}, {}), design
    )
    lookup_ticks = [
        0,
        FIXED_POINT_SCALE,
        *(
            min(max(value + offset, 0), FIXED_POINT_SCALE)
            for value in set(members)
            for offset in (-1, 0, 1)
        ),
    ]
    scored_df = population.scores_of(
        make_ticks_df(lookup_ticks), {"score": "raw_ticks"}
    )
    percentile_rows = population.look_up_percentile(
        scored_df, population.percentile_index(ranking_df), "id"
    ).collect()

    assert len(percentile_rows) == len(lookup_ticks)
    assert statistics.mode(members) in population.crowded_ticks
    ticks = np.array(members)
    cut_points = design.cut_points()
    for row in percentile_rows:
        percentile = (
            np.sum(ticks < row.raw_ticks) + np.sum(ticks == row.raw_ticks) / 2
        ) / len(members)
        assert (row.percentile, row.score) == (
            percentile,
            300 + np.sum(cut_points <= percentile),
        )


def test_gold_matches_score_design_and_is_overwritten_on_rerun(
    spark, small_dir, tmp_path
):
    baseline = collect_rows(build_farm_gold(spark, small_dir, str(tmp_path)))
    assert statistics.fmean(row[FARM_SCORE] for row in baseline) == pytest.approx(
        725, abs=0.5
    )

    design = ScoreDesign(
        {name: float(name == "crop_yield_kg_ha") for name in MEASURES},
        mean=600,
        scale=5,
        shape=2,
    )
    build_farm_gold(spark, small_dir, str(tmp_path), design)
    gold = read_gold(spark, str(tmp_path))
    scores = [
        row[FARM_SCORE] for row in gold.farms.orderBy("crop_yield_kg_ha").collect()
    ]
    assert len(scores) == len(baseline) == gold.population.size
    assert scores == sorted(scores)
    assert statistics.fmean(scores) == pytest.approx(600, abs=0.5)
    assert gold.population.design == design
    assert (
        sorted(row[FARM_SCORE] for row in gold.population.score(gold.farms).collect())
        == scores
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": {"farm_size_ha": 1.0}},
        {"weights": dict.fromkeys(MEASURES, 0.3)},
        {"scale": 0},
    ],
)
def test_invalid_score_designs_are_rejected(settings):
    with pytest.raises(ValueError):
        ScoreDesign(**settings)


def test_farms_with_identical_or_missing_measures_get_median_score(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, farm_reports=[make_report(1, 1), make_report(2, 2, fertilizer_kg="?")]
    )
    assert sorted(build_farm_gold(spark, data_dir).collect()) == [
        (1, 1, 0.5, 0.5, 735),
        (2, 1, 0.5, 0.5, 735),
    ]


def test_advice_lists_ranked_actions_with_amount_and_gain(spark, small_dir):
    actions = {
        action.action_id: action for action in inputs.farm_actions(spark, small_dir)
    }
    advice_by_farmer = index_by_key(
        collect_rows(advise_farmers_with_fallback(spark, small_dir, advisor=None)),
        "farmer_id",
    )
    ranked_actions = get_reference_rows("rank_farm_actions", small_dir)
    for row in ranked_actions:
        action, line = (
            actions[row["action_id"]],
            advice_by_farmer[row["farmer_id"]]["advice"].split("\n")[
                row["action_rank"]
            ],
        )
        assert line.startswith(f"{row['action_rank']}. {action.wording}")
        assert f"+{action.amount:g})" in line and f"score +{row['score_gain']}," in line

    feature_text = index_by_key(
        get_reference_rows("top_feature_summary", small_dir), "model_name"
    )["default_risk"]["feature_text"]
    risks = index_by_key(get_reference_rows("farm_risks", small_dir), "farmer_id")
    for farm in get_reference_rows("gold_farms", small_dir):
        row, risk = (
            advice_by_farmer[farm["farmer_id"]],
            risks[farm["farmer_id"]]["default_probability"],
        )
        expected_parts = [
            *(str(farm[name]) for name in RISK_FEATURES),
            f"{risk:.1%}",
            feature_text,
            row["advice"],
            "step-by-step",
        ]
        assert [part for part in expected_parts if part not in row["prompt"]] == []


def test_no_actions_yields_fallback_advice_and_empty_plans(spark, tmp_path):
    reports = [make_report(i, i, crop_yield_kg_ha=str(i)) for i in range(20)]
    data_dir = write_tables(
        tmp_path,
        farm_reports=reports,
        forest_nodes=make_stump("default_risk", "soil_quality", 5),
    )
    (row,) = set(
        publish_farmer_report(spark, data_dir)
        .select("best_action_id", "score_gain", "advice")
        .collect()
    )
    assert row[:2] == (None, 0) and row.advice.startswith("None of")
    plans = plan_steps_to_target_score(spark, data_dir).collect()
    assert [(plan.step_count, plan.action_ids, plan.reached) for plan in plans] == [
        (0, "", False)
    ] * 3
    assert max(plan.final_score for plan in plans) == 649
