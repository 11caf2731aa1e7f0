"""Tests for model training: holdout performance, data leakage, model persistence and run logging."""

import random
import statistics
import threading
from collections import Counter

import pytest

from farmcredit.domain import APPLICATION_FEATURES, MEASURES, RISK_FEATURES
from farmcredit.models.forest import StoredForest
from farmcredit.models.runs import RunTable
from farmcredit.models.selection import cross_validate, load_best_model, run_trials
from farmcredit.models.trees import (
    BOOSTED_TREES,
    FAMILIES,
    RANDOM_FOREST,
    TrainingSet,
    TreeModel,
    TreeSettings,
    load_model_as_nodes,
    fit_candidate_group,
    group_candidates_by_fit,
)
from farmcredit.plans import inputs
from farmcredit.plans.approval_training import (
    compare_retrained_approval_model,
    cross_validate_approval_models,
    export_forest,
    train_approval_model,
)
from farmcredit.plans.credit_cycle import run_pending_stages, run_farm_credit_cycle
from farmcredit.plans.default_training import (
    backtest_default_model,
    fit_score_weights_to_defaults,
    learned_default_importances,
    select_default_model,
    train_default_boosted,
    train_default_forest,
)
from farmcredit.session import map_concurrently
from farmcredit.sources.local import create_small_dataframe
from farmcredit.sources.tables import Table, VersionedFolder
from tests.builders import make_decision, make_loan, make_report, write_tables
from tests.expected import (
    assert_same_rows,
    index_by_key,
    get_reference_rows,
    run_reference_sql,
    pairwise_auc,
    r_squared,
    collect_rows,
)


def read_logged_metrics(spark, output_dir):
    runs = collect_rows(RunTable(spark, str(output_dir)).read())
    return [
        {metric["name"]: metric["val"] for metric in run["metrics"]} for run in runs
    ]


def assert_predicts_defaults(loans, probabilities):
    labels = [row["defaulted"] for row in loans]
    assert len(loans) >= 800 and all(
        0 <= probability <= 1 for probability in probabilities
    )
    assert pairwise_auc(labels, probabilities) >= 0.65
    assert statistics.fmean(probabilities) == pytest.approx(
        statistics.fmean(labels), abs=0.06
    )


@pytest.fixture(scope="module")
def loans(medium_dir):
    return get_reference_rows("build_default_training_set", medium_dir)


@pytest.fixture(scope="module")
def held_out(loans):
    return [row for row in loans if row["is_holdout"]]


@pytest.fixture
def noisy_cases(spark):
    features = [f"pmod(hash(id, '{name}'), 100) AS {name}" for name in "abcde"]
    df = spark.range(12_000).selectExpr(
        *features, "id % 2 AS fold", "1 + id % 3 AS times", "hash(id) % 60 AS noise"
    )
    return df.selectExpr("*", "int(a + b - c + noise > 60) AS outcome")


@pytest.fixture
def fits(monkeypatch):
    """Record the settings and thread ID of every TreeSettings.fit call."""
    calls, original_fit = [], TreeSettings.fit

    def record_fit(settings, training):
        calls.append((settings, threading.get_ident()))
        return original_fit(settings, training)

    monkeypatch.setattr(TreeSettings, "fit", record_fit)
    return calls


def test_approval_model_is_accurate_on_holdout_and_exports_for_serving(
    spark, medium_dir, tmp_path
):
    labels_by_id = {
        row["decision_id"]: row["approved"]
        for row in get_reference_rows("scored_decisions", medium_dir)
    }
    rows = train_approval_model(spark, medium_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        item for item in labels_by_id.items() if item[0] % 5 == 0
    )
    assert all(row.prediction == (row.p_approved > 0.5) for row in rows)
    accuracy = statistics.fmean(row.prediction == row.approved for row in rows)
    (metrics,) = read_logged_metrics(spark, tmp_path)
    assert accuracy >= 0.85 and (metrics["accuracy"], metrics["train_rows"]) == (
        accuracy,
        len(labels_by_id) - len(rows),
    )

    export_forest(spark, f"{tmp_path}/approval_model", f"{tmp_path}/nodes", "approval")
    forest = StoredForest.load(spark, f"{tmp_path}/nodes", "approval")
    serving_scores = dict(
        inputs.load_labelled_decisions(spark, medium_dir)
        .select("decision_id", forest.probability())
        .collect()
    )
    assert [serving_scores[row.decision_id] for row in rows] == pytest.approx(
        [row.p_approved for row in rows], abs=1e-9
    )


def test_retrained_model_is_compared_on_all_valid_applications(spark, awkward_dir):
    expected_counts = Counter(
        row["tier"]
        for row in get_reference_rows("assess_applications", awkward_dir)
        if row["tier"] != "error"
    )
    tier_counts_df = (
        compare_retrained_approval_model(spark, awkward_dir)
        .groupBy("current_tier")
        .sum("applications")
    )
    assert dict(tier_counts_df.collect()) == expected_counts


def test_cross_validation_groups_folds_by_applicant_and_saves_best_model(
    spark, medium_dir, tmp_path
):
    applicant_ids = {
        row["decision_id"]: row["applicant_id"]
        for row in get_reference_rows("scored_decisions", medium_dir)
    }
    fold_sizes = Counter(
        (decision_id if applicant_id is None else applicant_id) % 3
        for decision_id, applicant_id in applicant_ids.items()
    )
    rows = cross_validate_approval_models(spark, medium_dir, str(tmp_path)).collect()
    candidates = [(family, depth) for family in FAMILIES for depth in (4, 8)]
    expected = [
        (*candidate, fold, len(applicant_ids) - size, size)
        for candidate in candidates
        for fold, size in fold_sizes.items()
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)

    best = max(
        candidates,
        key=lambda candidate: sum(
            row.weighted_f1 for row in rows if row[:2] == candidate
        ),
    )
    assert all(row.is_best == (row[:2] == best) for row in rows)
    assert min(row.accuracy for row in rows if row.is_best) >= 0.85
    saved_model = TreeModel.load(spark, f"{tmp_path}/approval_model")
    assert (
        saved_model.settings.family,
        saved_model.settings.max_depth,
        saved_model.features,
    ) == (*best, APPLICATION_FEATURES)
    assert len(read_logged_metrics(spark, tmp_path)) == 4


def test_cross_validation_with_single_fold_and_label_has_no_metrics(spark, tmp_path):
    rows = cross_validate_approval_models(
        spark, write_tables(tmp_path, past_decisions=[make_decision(3, 0)])
    ).collect()
    assert len(rows) == 12 and sum(row.is_best for row in rows) == 3
    assert {row[2:7] for row in rows} == {
        (0, 0, 1, None, None),
        (1, 1, 0, None, None),
        (2, 1, 0, None, None),
    }


def test_group_fit_matches_individually_fitted_forests(spark, tmp_path, noisy_cases):
    def save_and_describe(model):
        model.save(spark, str(tmp_path))
        reloaded = TreeModel.load(spark, str(tmp_path))
        nodes = load_model_as_nodes(spark, str(tmp_path), "model").collect()
        return (
            sorted(nodes),
            reloaded.settings,
            reloaded.ensemble.getMaxDepth(),
            model.importances(),
        )

    training_set = TrainingSet.of(noisy_cases, list("abcde"), "outcome", weight="times")
    group = [
        TreeSettings(RANDOM_FOREST, depth, num_trees=20, min_leaf_rows=5)
        for depth in (3, 8, 5)
    ]
    for settings, model in zip(
        group, fit_candidate_group(group, training_set), strict=True
    ):
        assert save_and_describe(model) == save_and_describe(settings.fit(training_set))


def test_only_compatible_forests_share_a_fit():
    shallow, deep, oversized = (
        TreeSettings(RANDOM_FOREST, depth, num_trees=20) for depth in (2, 8, 20)
    )
    incompatible = [
        TreeSettings(RANDOM_FOREST, 4, 20, seed=1),
        *(TreeSettings(BOOSTED_TREES, depth, 20) for depth in (2, 8)),
    ]
    groups = group_candidates_by_fit(
        [shallow, oversized, *incompatible, deep], APPLICATION_FEATURES
    )
    assert groups == [
        [shallow, deep],
        [oversized],
        *([settings] for settings in incompatible),
    ]


def test_cross_validation_fits_one_forest_per_fold_sequentially_on_large_data(
    noisy_cases, fits, monkeypatch
):
    monkeypatch.setattr("farmcredit.models.selection._CACHED_CASES_PER_CORE", 1)
    candidates = [TreeSettings(RANDOM_FOREST, depth, num_trees=3) for depth in (1, 5)]
    results = cross_validate(noisy_cases, list("abcde"), "outcome", candidates, 2)
    assert [(row.settings.max_depth, row.fold) for row in results] == [
        (1, 0),
        (1, 1),
        (5, 0),
        (5, 1),
    ]
    assert all(
        shallow.accuracy < deep.accuracy for shallow, deep in zip(results, results[2:])
    )
    fitted_settings, thread_ids = zip(*fits)
    assert fitted_settings == (candidates[1],) * 2 and len(set(thread_ids)) == 1


def test_default_forest_scores_every_farmer(spark, medium_dir, loans, held_out):
    farmers = index_by_key(
        train_default_forest(spark, medium_dir).collect(), "farmer_id"
    )
    assert set(farmers) == {
        row["farmer_id"] for row in get_reference_rows("build_farm_gold", medium_dir)
    }
    training_counts = Counter(
        row["farmer_id"] for row in loans if not row["is_holdout"]
    )
    assert all(
        row.training_loans == training_counts[row.farmer_id] for row in farmers.values()
    )
    assert_predicts_defaults(
        held_out, [farmers[row["farmer_id"]].default_probability for row in held_out]
    )


def test_boosted_trees_score_holdout_loans(spark, medium_dir, tmp_path, held_out):
    rows = train_default_boosted(spark, medium_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (row["loan_id"], row["farmer_id"], row["defaulted"]) for row in held_out
    )
    probabilities = [row.default_probability for row in rows]
    assert_predicts_defaults(rows, probabilities)
    assert read_logged_metrics(spark, tmp_path)[0]["r2"] == pytest.approx(
        r_squared([row.defaulted for row in rows], probabilities)
    )


def test_holdout_labels_and_row_order_do_not_affect_model(spark, tmp_path):
    rng = random.Random(1)
    reports = [
        make_report(i, i, crop_yield_kg_ha=str(rng.randrange(5000))) for i in range(300)
    ]
    history = [make_loan(i, i % 300, int(rng.random() < 0.3)) for i in range(900)]
    flipped = [
        row | {"defaulted": 1 - row["defaulted"]} if row["farmer_id"] % 5 == 0 else row
        for row in history
    ]

    def train_and_score(name, rows):
        data_dir = write_tables(
            tmp_path / name, farm_reports=reports, loan_history=rows
        )
        return sorted(train_default_forest(spark, data_dir).collect())

    baseline_scores = train_and_score("plain", history)
    flipped_scores = train_and_score("flipped", flipped[::-1])
    assert (
        baseline_scores == flipped_scores
        and len({row.default_probability for row in baseline_scores}) > 1
    )


@pytest.mark.parametrize("family", FAMILIES)
def test_reloaded_model_matches_fitted_model_scores(spark, tmp_path, family):
    df = spark.range(200).selectExpr(
        "id % 7 AS b", "id AS a", "int(id > 80 AND id % 11 > 0) AS outcome"
    )
    fitted = TreeSettings(family, max_depth=2, num_trees=2).fit(
        TrainingSet.of(df, ["a", "b"], "outcome")
    )
    fitted.save(spark, str(tmp_path))
    reloaded = TreeModel.load(spark, str(tmp_path))
    assert reloaded.score(df, "p").collect() == fitted.score(df, "p").collect()
    assert (
        VersionedFolder(spark, str(tmp_path)).current().notes()["importances"]
        == fitted.importances()
    )


def test_model_selection_flags_best_trial_and_skips_completed_trials_on_restart(
    spark, medium_dir, tmp_path, loans, held_out, monkeypatch
):
    rows = select_default_model(spark, medium_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (family, depth) for family in FAMILIES for depth in (3, 5, 8)
    )
    assert {row[2:4] for row in rows} == {(len(loans) - len(held_out), len(held_out))}
    (best,) = (row for row in rows if row.is_best)
    assert best.r2 == max(row.r2 for row in rows) >= 0.04 and best.auc >= 0.65

    holdout_df = create_small_dataframe(
        spark,
        held_out,
        f"{', '.join(f'{name} double' for name in RISK_FEATURES)}, defaulted int",
    )
    labels, probabilities = zip(
        *load_best_model(spark, str(tmp_path))
        .score(holdout_df, "p")
        .select("defaulted", "p")
        .collect()
    )
    assert (
        r_squared(labels, probabilities),
        pairwise_auc(labels, probabilities),
    ) == pytest.approx((best.r2, best.auc))

    monkeypatch.delattr(TreeSettings, "fit")
    rerun_rows = select_default_model(spark, medium_dir, str(tmp_path)).collect()
    assert [row.r2 for row in rerun_rows] == pytest.approx([row.r2 for row in rows])
    assert len(read_logged_metrics(spark, tmp_path)) == 6


def test_model_selection_fits_one_forest_for_all_unsaved_depths(
    tmp_path, noisy_cases, fits
):
    features = [f"{source} AS {name}" for source, name in zip("abcdee", RISK_FEATURES)]
    outcomes_df = noisy_cases.selectExpr(
        *features, "d AS farmer_id", "times AS loans", "times * outcome AS defaults"
    )
    candidates = [
        TreeSettings(RANDOM_FOREST, depth, num_trees=3) for depth in (1, 3, 5)
    ]
    run_trials(outcomes_df, candidates[2:], str(tmp_path))
    trials = run_trials(outcomes_df, candidates, str(tmp_path))
    assert [settings.max_depth for settings, _ in fits] == [5, 3]
    assert [trial.settings.max_depth for trial in trials] == [5, 3, 1]
    assert all(
        TreeModel.load(outcomes_df.sparkSession, trial.model_path).settings
        == trial.settings
        for trial in trials
    )


def test_learned_importances_are_ranked_and_normalized(spark, medium_dir, loans):
    rows = learned_default_importances(spark, medium_dir).collect()
    for family in FAMILIES:
        ranked = sorted(
            (row for row in rows if row.model_family == family),
            key=lambda row: -row.importance,
        )
        assert [row.importance_rank for row in ranked] == [1, 2, 3, 4, 5, 6]
        assert all(
            RISK_FEATURES[row.feature_no] == row.feature
            and row.train_rows == len(loans)
            for row in ranked
        )
        assert sum(row.importance for row in ranked) == pytest.approx(1)
        assert "crop_yield_kg_ha" in [row.feature for row in ranked[:2]]


def test_training_with_empty_or_single_class_data(spark, tmp_path, empty_dir):
    single_class_dir = write_tables(
        tmp_path,
        farm_reports=[make_report(1, 1), make_report(2, 2)],
        loan_history=[make_loan(1, 1, 0)],
    )
    assert learned_default_importances(spark, single_class_dir).collect() == []
    assert fit_score_weights_to_defaults(spark, single_class_dir).collect() == []
    assert backtest_default_model(spark, single_class_dir).collect() == []
    assert sorted(train_default_forest(spark, single_class_dir).collect()) == [
        (1, 1, 0.0),
        (2, 0, 0.0),
    ]
    with pytest.raises(ValueError, match="no labelled cases"):
        train_default_forest(spark, empty_dir)
    assert (
        train_approval_model(spark, empty_dir).collect()
        == train_default_boosted(spark, empty_dir).collect()
        == []
    )


def test_training_set_partitioning_is_independent_of_core_count(spark, monkeypatch):
    monkeypatch.delattr(type(spark.sparkContext), "defaultParallelism")
    df = spark.range(40_000, numPartitions=3).selectExpr("id", "id % 2 AS outcome")
    assert (
        TrainingSet.of(df, ["id"], "outcome")
        .examples.selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 4
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_backtest_trains_on_earlier_years_only(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = backtest_default_model(spark, data_dir).toArrow()
    expected = run_reference_sql("backtest_cohorts", data_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    for row in result.to_pylist():
        assert 0 <= row["mean_probability"] <= 1
        assert min(row["train_rows"], row["test_rows"]) < 1000 or row["auc"] >= 0.6


def test_cycle_skips_completed_stages_and_reruns_uncommitted_stage(
    spark, medium_dir, tmp_path, loans, held_out
):
    assert run_pending_stages(
        spark, medium_dir, str(tmp_path), until="farms_silver"
    ) == ["farms_silver"]
    # Simulate the uncommitted output of a job that crashed while writing the gold table.
    spark.range(3).write.parquet(
        Table(spark, f"{tmp_path}/farmers_scored_gold").draft().path
    )

    result = run_farm_credit_cycle(spark, medium_dir, str(tmp_path)).toArrow()
    assert len(list((tmp_path / "farms_silver").iterdir())) == 1
    assert run_pending_stages(spark, medium_dir, str(tmp_path)) == []

    expected = run_reference_sql("farmer_report_figures", medium_dir).drop_columns(
        "default_probability"
    )
    assert_same_rows(result.select(expected.column_names), expected)
    farmers = index_by_key(result.to_pylist(), "farmer_id")
    assert {farmer_id for farmer_id, row in farmers.items() if row["trained_on"]} == {
        row["farmer_id"] for row in loans if not row["is_holdout"]
    }
    importances = load_best_model(spark, str(tmp_path)).importances()
    assert {row["top_feature"] for row in farmers.values()} == {
        max(importances, key=importances.get)
    }
    assert_predicts_defaults(
        held_out, [farmers[row["farmer_id"]]["default_probability"] for row in held_out]
    )


def test_training_jobs_have_correct_row_counts_on_edge_case_data(spark, awkward_dir):
    training_jobs = [
        train_approval_model,
        cross_validate_approval_models,
        train_default_boosted,
        learned_default_importances,
        run_farm_credit_cycle,
    ]
    approvals, folds, boosted, importances, report_rows = map_concurrently(
        spark, lambda job: job(spark, awkward_dir).collect(), training_jobs
    )
    decision_ids = {
        row["decision_id"]
        for row in get_reference_rows("scored_decisions", awkward_dir)
    }
    assert sorted(row.decision_id for row in approvals) == sorted(
        decision_id for decision_id in decision_ids if decision_id % 5 == 0
    )
    assert {row.train_rows + row.test_rows for row in folds} == {len(decision_ids)}
    assert sum(row.test_rows for row in folds if row.is_best) == len(decision_ids)

    labelled_loans = get_reference_rows("build_default_training_set", awkward_dir)
    assert sorted(row.loan_id for row in boosted) == sorted(
        row["loan_id"] for row in labelled_loans if row["is_holdout"]
    )
    assert [row.train_rows for row in importances] == [len(labelled_loans)] * 12
    assert all(0 <= row.default_probability <= 1 for row in [*boosted, *report_rows])

    farms = index_by_key(
        get_reference_rows("build_farm_silver", awkward_dir), "farmer_id"
    )
    scored_features = {
        (*(farms[row.farmer_id][name] for name in MEASURES), row.default_probability)
        for row in report_rows
    }
    assert (
        len(report_rows)
        == len(farms)
        > len(scored_features)
        == len({values[:-1] for values in scored_features})
    )
