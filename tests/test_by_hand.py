"""Small test cases with expected results calculated by hand from each job's business rules."""

import math
from datetime import date, datetime

import pytest

from farmcredit.plans.approval_monitoring import (
    application_feature_drift,
    approval_threshold_sweep,
)
from farmcredit.plans.assessments import assess_thin_file_applicants
from farmcredit.plans.default_monitoring import default_calibration_table
from farmcredit.plans.default_training import backtest_default_model
from farmcredit.plans.experiments import best_run_per_experiment
from farmcredit.plans.farm_gold import district_peer_percentile, farm_score_shift
from farmcredit.plans.farm_silver import farm_yield_history
from farmcredit.plans.farmer_report import (
    explain_default_risk,
    rank_actions_by_default_risk,
)
from farmcredit.plans.weather import (
    district_conditions_from_readings,
    score_farms_on_measured_weather,
)
from tests.builders import (
    NOON,
    action,
    make_application,
    make_decision,
    make_loan,
    make_reading,
    make_report,
    make_stump,
    make_tree,
    write_tables,
)

NEXT_YEAR = datetime(2025, 3, 1)
# Four farms that differ only in yield have percentiles 1/8, 3/8, 5/8 and 7/8, which map to the scores below.
# Yields outside their range are clamped to it.
FOUR_FARMS = [make_report(i, i, crop_yield_kg_ha=str(1000 * i)) for i in (1, 2, 3, 4)]
LOWEST = 649
SECOND = 714
THIRD = 754
HIGHEST = 792
MEDIAN_SCORE = 735


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a job on the given tables and returns sorted tuples, with doubles rounded to six decimals."""

    def run_job(job, **tables):
        rows = job(spark, write_tables(tmp_path, **tables)).collect()
        rounded = (
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )
        return sorted(rounded, key=lambda row: row[:2])

    return run_job


def test_yield_history_uses_latest_valid_yield_per_year(result_of):
    yields = [(2022, "100"), (2023, "999"), (2023, "0"), (2023, "N/A"), (2025, "500")]
    reports = [
        make_report(i, 1, reported_at=datetime(year, 5, 1), crop_yield_kg_ha=raw_yield)
        for i, (year, raw_yield) in enumerate(yields)
    ]
    assert result_of(
        farm_yield_history,
        farm_reports=[*reports, *reports, make_report(8, 2), make_report(9, None)],
    ) == [
        (1, 3, 2025, 500, 200, 0, round(math.sqrt(140_000 / 3), 6), 150),
        (2, 1, 2024, 2000, 2000, 2000, 0, None),
    ]


def test_yearly_conditions_sum_monthly_means_of_current_readings(result_of):
    readings = [
        make_reading(1, 1, rainfall_mm=40.0, soil_quality=4.0),
        make_reading(2, 2, rainfall_mm=60.0, soil_quality=11.0),
        make_reading(
            3, 1, rainfall_mm=0.0, soil_quality=10.0, observed_on=date(2024, 6, 30)
        ),
        make_reading(4, 1, rainfall_mm=70.0, observed_on=date(2024, 7, 31)),
        make_reading(5, 1, rainfall_mm=-999.0, observed_on=date(2024, 7, 30)),
        make_reading(6, 3),
        make_reading(7, 3, district_id=None),
        make_reading(8, 1, rainfall_mm=math.nan, observed_on=date(2025, 1, 31)),
    ]
    expected = [(1, 2024, 2, 2, 50, 7), (1, 2025, 1, 0, None, None)]
    assert (
        result_of(district_conditions_from_readings, station_readings=readings)
        == expected
    )


def test_peers_are_grouped_by_district_and_crop(result_of):
    farms = [(" RICE", "1000"), ("rice\t", "3000"), ("Rice", "3000"), (" ", "2000")]
    reports = [
        make_report(i, i, crop=crop, crop_yield_kg_ha=raw_yield)
        for i, (crop, raw_yield) in enumerate(farms)
    ]
    assert result_of(district_peer_percentile, farm_reports=reports) == [
        (0, 1, "rice", 3, 3, 0.166667, 0.125),
        (1, 1, "rice", 3, 1, 0.666667, 0.75),
        (2, 1, "rice", 3, 1, 0.666667, 0.75),
        (3, 1, None, 1, 1, 0.5, 0.375),
    ]


def test_score_shift_reports_change_reason(result_of):
    old_reports = [make_report(i, i) for i in (1, 2, 3)]
    new_yields = {2: "4000", 4: "1000"}
    new_reports = [
        make_report(10 + i, i, crop_yield_kg_ha=raw_yield, received_at=NEXT_YEAR)
        for i, raw_yield in new_yields.items()
    ]
    assert result_of(farm_score_shift, farm_reports=[*old_reports, *new_reports]) == [
        (1, MEDIAN_SCORE, MEDIAN_SCORE, 0, "unchanged"),
        (2, MEDIAN_SCORE, HIGHEST, 57, "own_report"),
        (3, MEDIAN_SCORE, MEDIAN_SCORE, 0, "unchanged"),
        (4, None, LOWEST, None, "new_farm"),
    ]


def test_feature_drift_equals_ks_statistic(result_of):
    decisions = [
        make_decision(i, 1, cibil_score=score)
        for i, score in enumerate([400, 500, 600, 700])
    ]
    applications = [
        make_application(i, cibil_score=score)
        for i, score in enumerate([600, 800, 100])
    ]
    rows = result_of(
        application_feature_drift,
        past_decisions=[*decisions, make_decision(9, None)],
        loan_applications=applications * 2,
    )
    assert len(rows) == 11
    assert [row for row in rows if row[-1]] == [(2024, "cibil_score", 2, 550, 700, 0.5)]


def test_approval_requires_probability_strictly_above_threshold(result_of):
    decisions = [
        make_decision(1, 1),
        make_decision(2, 0),
        make_decision(3, 1, cibil_score=500),
        make_decision(4, 1),
    ]
    rows = result_of(
        approval_threshold_sweep,
        past_decisions=decisions,
        forest_nodes=make_stump("approval", "cibil_score", 600),
    )
    assert rows == [
        (5, 4, 40_000_000, 3, 0.75, 1, 0.75),
        *(
            (percent, 3, 30_000_000, 2, 0.666667, 0.666667, 0.5)
            for percent in range(10, 95, 5)
        ),
        (95, 0, 0, 0, None, 0, 0.25),
    ]


def test_equal_probabilities_share_a_decile(result_of):
    loans = [
        make_loan(1, 1, 0),
        make_loan(2, 1, 0),
        make_loan(3, 2, 1),
        make_loan(4, 4, 1),
        make_loan(5, 4, None),
        make_loan(6, 99, 1),
    ]
    nodes = make_stump("default_risk", "crop_yield_kg_ha", 2000)
    assert result_of(
        default_calibration_table,
        farm_reports=FOUR_FARMS,
        loan_history=loans,
        forest_nodes=nodes,
    ) == [
        (1, 3, 1, 0.1, 0.1, 0.1, 0.333333),
        (8, 1, 1, 0.95, 0.95, 0.95, 1),
    ]


def test_best_run_must_be_finished_with_finite_score(result_of):
    def make_run_entry(run_id, experiment_id, state, r2, logged_at=NOON):
        metadata = {
            "run_state": state,
            "model_family": "forest",
            "model_path": f"model {run_id}",
            "logged_at": logged_at,
        }
        return {
            "run_id": run_id,
            "experiment_id": experiment_id,
            "metrics": [{"name": "r2", "val": r2}],
            **metadata,
        }

    entries = [
        make_run_entry(1, 1, "FINISHED", 0.9),
        make_run_entry(1, 1, "FAILED", 0.9, NEXT_YEAR),
        make_run_entry(3, 1, "FINISHED", -0.2),
        make_run_entry(2, 1, "FINISHED", -0.2),
        make_run_entry(4, 2, "FINISHED", math.nan),
    ]
    expected = [
        (1, 3, 2, 2, "forest", -0.2, "model 2"),
        (2, 1, 0, None, None, None, None),
    ]
    assert result_of(best_run_per_experiment, experiment_runs=entries) == expected


def test_missing_bureau_score_falls_back_to_farm_score(result_of):
    applications = [
        make_application(i, cibil_score=score)
        for i, score in {1: None, 2: 700, 4: 0, 9: 901}.items()
    ]
    nodes = make_stump("approval", "cibil_score", 700)
    tables = {
        "loan_applications": applications,
        "farm_reports": FOUR_FARMS,
        "forest_nodes": nodes,
    }
    assert result_of(assess_thin_file_applicants, **tables) == [
        (1, 1, LOWEST, "", "Rejected", 0.9, "rejected"),
        (4, 4, HIGHEST, "", "Approved", 0.95, "strong"),
        (9, 9, None, "cibil_score", "Error", 0, "error"),
    ]


def test_measured_rainfall_replaces_baseline_only_for_complete_years(result_of):
    districts = [
        {"district_id": i, "rainfall_mm": str(600 * i), "soil_quality": "5"}
        for i in (1, 2, 3, 4)
    ]
    full_year_readings = [
        make_reading(month, 1, observed_on=date(2024, month, 28), rainfall_mm=200.0)
        for month in range(1, 13)
    ]
    assert result_of(
        score_farms_on_measured_weather,
        farm_reports=[make_report(i, i, district_id=i) for i in (1, 2, 3, 4)],
        district_conditions=districts,
        station_readings=[
            *full_year_readings,
            make_reading(20, 2, district_id=2, soil_quality=9.0),
        ],
    )[:2] == [(1, 1, 2400, 5, LOWEST, HIGHEST, 143), (2, 2, 1200, 9, SECOND, SECOND, 0)]


def test_actions_are_ranked_by_risk_reduction_even_if_score_drops(result_of):
    nodes = make_tree(
        "default_risk",
        0,
        (
            "crop_yield_kg_ha",
            1500,
            (7, 3),
            ("synthetic_agri_cibil", 760, (5, 5), (9, 1)),
        ),
    )
    actions = [
        action(action_id, "crop_yield_kg_ha", amount)
        for action_id, amount in {1: -1000, 2: 2000, 3: 0, 4: 2000}.items()
    ]
    tables = {
        "farm_reports": FOUR_FARMS,
        "forest_nodes": nodes,
        "farm_actions": actions,
    }
    assert result_of(rank_actions_by_default_risk, **tables) == [
        (2, 1, 2, HIGHEST, 78, 0.5, 0.1, 0.4),
        (2, 2, 4, HIGHEST, 78, 0.5, 0.1, 0.4),
        (2, 3, 1, LOWEST, -65, 0.5, 0.3, 0.2),
        (3, 1, 2, HIGHEST, 38, 0.5, 0.1, 0.4),
        (3, 2, 4, HIGHEST, 38, 0.5, 0.1, 0.4),
    ]


def test_risk_attribution_is_split_between_interacting_features(result_of):
    # Half the samples have a low yield and half of those have a small farm. Only samples with both default.
    nodes = make_tree(
        "default_risk",
        0,
        ("crop_yield_kg_ha", 2500, ("farm_size_ha", 3, (0, 1), (1, 0)), (2, 0)),
    )
    rows = result_of(explain_default_risk, farm_reports=FOUR_FARMS, forest_nodes=nodes)
    assert len(rows) == 24 and (1, "synthetic_agri_cibil", LOWEST, 0.25, 0, 6) in rows
    assert [row for row in rows if row[0] in (1, 4) and row[4]] == [
        (1, "crop_yield_kg_ha", 1000, 0.25, 0.375, 2),
        (1, "farm_size_ha", 2, 0.25, 0.375, 1),
        (4, "crop_yield_kg_ha", 4000, 0.25, -0.375, 6),
        (4, "farm_size_ha", 2, 0.25, 0.125, 1),
    ]


def test_backtest_scores_against_farms_known_before_test_year(result_of):
    new_farm_report = make_report(
        5, 5, crop_yield_kg_ha="500", received_at=datetime(2025, 1, 1)
    )
    holdout_loans = [
        make_loan(loan_id, farmer_id, loan_id % 2, issued_on=NEXT_YEAR.date())
        for loan_id, farmer_id in {2: 4, 3: 4, 4: 5}.items()
    ]
    tables = {
        "farm_reports": [*FOUR_FARMS, new_farm_report],
        "loan_history": [make_loan(1, 1, 0), *holdout_loans],
    }
    (row,) = result_of(backtest_default_model, **tables)
    assert row[:7] == (2025, 4, 1, 3, 1, round((2 * HIGHEST + LOWEST) / 3, 6), 0)
