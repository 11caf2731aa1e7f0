"""Tests that approximate jobs stay within their error bounds and numerical fits converge to the optimum."""

import math
from datetime import timedelta

import numpy as np
import pytest

from farmcredit.domain import FARM_SCORE, MEASURES
from farmcredit.models.skew_normal import fit_skew_normal
from farmcredit.operators.scoring import ScoreDesign
from farmcredit.plans.applicant_trends import (
    approx_monthly_applicant_profile,
    fit_bureau_score_shape,
)
from farmcredit.plans.approval_monitoring import shuffled_feature_importance
from farmcredit.plans.default_training import fit_score_weights_to_defaults
from farmcredit.plans.farm_gold import approx_farm_scores
from farmcredit.plans.farm_silver import approx_fill_medians
from tests.builders import NOON, make_application, write_tables
from tests.expected import index_by_key, get_reference_rows, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_monotonic_and_within_tolerance(spark, data_dir):
    exact = {
        row["farmer_id"]: row["raw_score"]
        for row in get_reference_rows("build_farm_gold", data_dir)
    }
    rows = sorted(
        approx_farm_scores(spark, data_dir).collect(),
        key=lambda row: (row.raw_score, -row.percentile),
    )
    assert {row.farmer_id: row.raw_score for row in rows} == exact
    raw_scores, estimates = np.array(
        [(row.raw_score, row.percentile) for row in rows]
    ).T
    assert np.all(np.diff(estimates) >= 0)
    assert np.all(
        estimates
        >= np.searchsorted(raw_scores, raw_scores, side="left") / len(raw_scores)
        - 0.002
    )
    assert np.all(
        estimates
        <= np.searchsorted(raw_scores, raw_scores, side="right") / len(raw_scores)
        + 0.002
    )
    expected_scores = 300 + np.searchsorted(
        ScoreDesign().cut_points(), estimates, side="right"
    )
    assert [row[FARM_SCORE] for row in rows] == expected_scores.tolist()


def test_approx_quantiles_are_observed_values_within_tolerance(spark, data_dir):
    estimated = index_by_key(
        collect_rows(approx_fill_medians(spark, data_dir)), "measure_name"
    )
    for exact in get_reference_rows("present_measure_values", data_dir):
        row = estimated.pop(exact["measure_name"])
        values = np.array(exact["present_values"])
        assert (row["present_count"], row["missing_count"]) == (
            exact["present_count"],
            exact["missing_count"],
        )
        for name, quantile in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert row[name] in values
            assert np.sum(values < row[name]) <= (quantile + 0.002) * len(values) + 1
            assert np.sum(values <= row[name]) >= (quantile - 0.002) * len(values) - 1
    assert not estimated


def test_approx_applicant_profile_is_within_tolerance(spark, data_dir):
    estimated = index_by_key(
        collect_rows(approx_monthly_applicant_profile(spark, data_dir)), "submit_month"
    )
    for exact in get_reference_rows("exact_monthly_applicant_profile", data_dir):
        row = estimated.pop(exact["submit_month"])
        ratios = np.array(exact["ratios"])
        assert row["applications"] == exact["applications"]
        for name in ("applicants", "applicants_to_date"):
            assert row[name] == pytest.approx(exact[name], rel=0.05, abs=3)
        median = row["median_ratio"]
        assert (
            median in ratios
            and max(np.sum(ratios < median), np.sum(ratios > median))
            <= 0.51 * len(ratios) + 1
        )
    assert not estimated


def test_estimation_jobs_handle_empty_input(spark, empty_dir):
    for job in (
        approx_farm_scores,
        approx_monthly_applicant_profile,
        shuffled_feature_importance,
    ):
        assert job(spark, empty_dir).collect() == []
    assert [row[1:] for row in approx_fill_medians(spark, empty_dir).collect()] == [
        (0, 0, None, None, None)
    ] * 5
    assert fit_bureau_score_shape(spark, empty_dir).collect() == [
        (0, None, None, None, None)
    ]


def log_likelihood(values, counts, location, scale, shape):
    z = (values - location) / scale
    tails = np.array([math.erfc(-shape * x / math.sqrt(2)) for x in z])
    return counts @ (np.log(tails + 1e-300) - z * z / 2 - math.log(scale))


@pytest.mark.parametrize("shape", [-4.0, -1.0, 0.0, 2.5, 1000.0])
def test_skew_normal_fit_maximizes_likelihood(shape):
    rng = np.random.default_rng(1)
    delta = shape / math.hypot(1, shape)
    samples = 700 + 60 * (
        delta * np.abs(rng.normal(size=20_000))
        + math.sqrt(1 - delta**2) * rng.normal(size=20_000)
    )
    values, counts = np.unique(samples.round(), return_counts=True)
    fit = fit_skew_normal(values, counts)
    assert abs(fit.shape) <= 20 and fit.mean == pytest.approx(samples.mean(), abs=3)
    fitted_params = np.array([fit.location, fit.scale, fit.shape])
    candidates = [
        (700, 60, shape),
        *(
            fitted_params + rng.normal(size=3) * 10.0 ** rng.integers(-3, 1)
            for _ in range(200)
        ),
    ]
    for location, scale, candidate_shape in candidates:
        candidate_log_likelihood = log_likelihood(
            values, counts, location, scale, np.clip(candidate_shape, -20, 20)
        )
        assert (
            candidate_log_likelihood
            <= log_likelihood(values, counts, *fitted_params) + 1e-7
        )


def test_fit_uses_latest_valid_bureau_score_per_applicant(spark, tmp_path):
    next_day = NOON + timedelta(days=1)
    applications = [
        make_application(9, applicant_id=1, cibil_score=400),
        make_application(2, applicant_id=1, cibil_score=500, submitted_at=next_day),
        make_application(
            3, applicant_id=1, cibil_score=600, submitted_at=next_day, education=None
        ),
        make_application(4, applicant_id=1, cibil_score=901, submitted_at=next_day),
        make_application(5, applicant_id=None, cibil_score=300),
        *[make_application(6, cibil_score=820)] * 2,
        make_application(7, cibil_score=820),
    ]
    two_scores_dir = write_tables(tmp_path / "two", loan_applications=applications)
    assert fit_bureau_score_shape(spark, two_scores_dir).collect() == [
        (3, None, None, None, None)
    ]
    three_scores_dir = write_tables(
        tmp_path / "three",
        loan_applications=[*applications, make_application(8, cibil_score=900)],
    )
    fit = fit_skew_normal(np.array([600.0, 820.0, 900.0]), np.array([1, 2, 1]))
    assert fit_bureau_score_shape(spark, three_scores_dir).collect() == [
        (4, fit.location, fit.scale, fit.shape, fit.mean)
    ]


def test_fitted_weights_minimize_the_penalized_log_loss(spark, data_dir):
    loans = get_reference_rows("build_default_training_set", data_dir)
    farms = get_reference_rows("build_farm_silver", data_dir)
    loan_features, farm_features = (
        np.array([[row[name] for name in MEASURES] for row in rows])
        for rows in (loans, farms)
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(loans)),
            (loan_features - farm_features.min(axis=0)) / np.ptp(farm_features, axis=0),
        ]
    )
    labels = np.array([row["defaulted"] for row in loans])
    ridge = np.diag([0, *[0.0002] * 5])
    optimum = np.zeros(6)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design_matrix @ optimum))
        gradient = (
            design_matrix.T @ (probabilities - labels) / len(loans) + ridge @ optimum
        )
        optimum -= np.linalg.solve(
            design_matrix.T
            * probabilities
            * (1 - probabilities)
            @ design_matrix
            / len(loans)
            + ridge,
            gradient,
        )

    fitted = index_by_key(
        collect_rows(fit_score_weights_to_defaults(spark, data_dir)), "term"
    )
    assert [
        fitted[term]["coefficient"] for term in ("intercept", *MEASURES)
    ] == pytest.approx(optimum, abs=1e-6)
    raw_weights = np.maximum(-optimum[1:], 0)
    weights = (
        raw_weights / raw_weights.sum() if raw_weights.any() else [None] * len(MEASURES)
    )
    assert [fitted[name]["suggested_weight"] for name in MEASURES] == pytest.approx(
        weights, abs=1e-6
    )
    assert fitted["intercept"]["suggested_weight"] is None
