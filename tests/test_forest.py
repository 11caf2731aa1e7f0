"""Test stored forests against a reference tree traversal."""

import itertools
import math
import random
import statistics
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from farmcredit.domain import APPLICATION_FEATURES
from farmcredit.models.forest import ModelNotFoundError, StoredForest
from farmcredit.models.tree_walk import FlatTrees
from farmcredit.operators.assessment import score_forms
from farmcredit.operators.importances import (
    feature_text,
    rank_importances,
    summarize_importances,
)
from farmcredit.plans.approval_monitoring import shuffled_feature_importance
from farmcredit.plans.assessments import (
    assess_applications,
    explain_assessments,
    upsert_latest_assessment,
)
from farmcredit.plans.farmer_report import publish_farmer_report
from farmcredit.sources.local import create_small_dataframe
from tests.builders import (
    make_application,
    make_decision,
    append_parquet_file,
    make_raw_df,
    make_stump,
    make_tree,
    write_tables,
)
from tests.expected import index_by_key, collect_rows


def predict_by_traversal(nodes, features):
    """Return the probability of class 1 by traversing each tree node by node."""
    leaf_probabilities = []
    for tree_no in {tree_no for tree_no, _ in nodes}:
        node = nodes[tree_no, 0]
        while node["left_no"] >= 0:
            node = nodes[
                tree_no,
                node[
                    (
                        "left_no"
                        if features[node["feature"]] <= node["threshold"]
                        else "right_no"
                    )
                ],
            ]
        leaf_probabilities.append(node["count_1"] / (node["count_0"] + node["count_1"]))
    return round(statistics.fmean(leaf_probabilities), 9)


def index_nodes(nodes, model_name):
    return {
        (node["tree_no"], node["node_no"]): node
        for node in nodes
        if node["model_name"] == model_name
    }


def test_deep_and_single_leaf_trees_match_reference_traversal(spark):
    deep_tree = (1, 0)
    for level in range(25):
        deep_tree = ("ab"[level % 2], 24 - level, (level + 1, 3), deep_tree)
    nodes = [
        *make_tree("m", 0, deep_tree),
        *make_tree("m", 5, (1, 3)),
        *make_tree("m", 9, ("a", 3, ("a", 8, (1, 1), (9, 0)), (0, 1))),
    ]
    grid = [{"a": a / 2, "b": b} for a in range(-2, 54) for b in range(-1, 27)]
    forest = StoredForest(make_raw_df(spark, "forest_nodes", nodes), "m", ["a", "b"])
    for row in collect_rows(
        create_small_dataframe(spark, grid, "a double, b int").withColumn(
            "p", forest.probability()
        )
    ):
        assert row["p"] == pytest.approx(
            predict_by_traversal(index_nodes(nodes, "m"), row), abs=1e-12
        )


def random_forest(rng, n_trees, depth):
    def build_subtree(levels):
        if not levels:
            return rng.randrange(9), rng.randrange(1, 9)
        return (
            rng.choice("abc"),
            rng.randrange(100),
            build_subtree(levels - 1),
            build_subtree(levels - 1),
        )

    return [
        node
        for tree_no in range(n_trees)
        for node in make_tree("m", tree_no, build_subtree(depth))
    ]


def test_forest_with_200000_nodes_matches_reference_traversal(spark):
    rng = random.Random(2)
    nodes = random_forest(rng, 25, 12)
    forest = StoredForest(make_raw_df(spark, "forest_nodes", nodes), "m", "abc")
    node_index = index_nodes(nodes, "m")
    df = create_small_dataframe(
        spark,
        [{name: rng.randrange(100) for name in "abc"} for _ in range(30)],
        "a int, b int, c int",
    )
    assert len(nodes) > 200_000
    for row in collect_rows(df.withColumn("p", forest.probability())):
        assert row["p"] == pytest.approx(
            predict_by_traversal(node_index, row), abs=1e-12
        )


def test_single_feature_sweep_matches_reference_traversal():
    nodes = random_forest(random.Random(3), 4, 5)
    values = np.arange(105, -5, -3)
    rows = np.random.default_rng(3).integers(100, size=(20, 3)).astype(float)
    above_threshold = FlatTrees(pa.Table.from_pylist(nodes), ["a", "b", "c"]).passing(
        rows, 1, values, 0.55
    )
    node_index = index_nodes(nodes, "m")
    assert above_threshold.tolist() == [
        [
            predict_by_traversal(node_index, {"a": a, "b": b, "c": c}) > 0.55
            for b in values
        ]
        for a, _, c in rows
    ]


def test_shapley_values_match_mean_contribution_over_all_permutations():
    nodes = random_forest(random.Random(4), 2, 10)
    node_index = index_nodes(nodes, "m")
    trees = FlatTrees(pa.Table.from_pylist(nodes), ["a", "b", "c"])

    def predict_subtree(node, known_features):
        if node["left_no"] < 0:
            return node["count_1"] / (node["count_0"] + node["count_1"])
        children = [
            node_index[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        ]
        if node["feature"] in known_features:
            return predict_subtree(
                children[known_features[node["feature"]] > node["threshold"]],
                known_features,
            )
        weights = [child["count_0"] + child["count_1"] for child in children]
        return statistics.fmean(
            [predict_subtree(child, known_features) for child in children], weights
        )

    def predict_risk(row, feature_names):
        return statistics.fmean(
            predict_subtree(
                node_index[tree_no, 0], {name: row[name] for name in feature_names}
            )
            for tree_no in range(2)
        )

    assert trees.base_outcome() == pytest.approx(predict_risk({}, ""))
    for row in ({"a": 10, "b": 50, "c": 90}, {"a": 77, "b": 3, "c": 41}):
        coalitions = {
            name: [
                order[: order.index(name)] for order in itertools.permutations("abc")
            ]
            for name in "abc"
        }
        contributions = [
            [
                predict_risk(row, (*coalition, name)) - predict_risk(row, coalition)
                for coalition in coalitions[name]
            ]
            for name in "abc"
        ]
        actual = trees.shapley_values(np.array([list(row.values())], float))[0]
        assert actual == pytest.approx(np.mean(contributions, axis=1), abs=1e-9)


def test_invalid_forms_never_reach_the_model(spark):
    forest = StoredForest(
        make_raw_df(spark, "forest_nodes", make_stump("approval", "loan_term", 9)),
        "approval",
    )
    forest.trees = SimpleNamespace(
        value=SimpleNamespace(
            probability=lambda rows: np.full(len(rows), float(len(rows)))
        )
    )
    applications = [
        make_application(1),
        make_application(2, loan_term=7),
        make_application(3, education=None),
    ]
    forms_df = make_raw_df(spark, "loan_applications", applications)
    assert [
        row.p_approved for row in score_forms(forms_df.coalesce(1), forest).collect()
    ] == [1, None, None]


def test_shuffled_accuracy_is_independent_of_partitioning(spark, tmp_path, settings):
    decisions = [
        make_decision(i, i % 2, cibil_score=500 + 200 * (i % 2)) for i in range(64)
    ]
    data_dir = write_tables(
        tmp_path,
        forest_nodes=make_stump("approval", "cibil_score", 600),
        past_decisions=decisions,
    )
    baseline = index_by_key(
        collect_rows(shuffled_feature_importance(spark, data_dir)), "feature"
    )
    settings(
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        index_by_key(
            collect_rows(shuffled_feature_importance(spark, data_dir)), "feature"
        )
        == baseline
    )
    assert baseline["cibil_score"]["shuffled_accuracy"] == pytest.approx(
        0.5, abs=2 / math.sqrt(64)
    )


def test_shuffled_accuracy_approximates_all_pairs_accuracy(spark, tmp_path):
    rng = random.Random(1)
    tree_spec = ("cibil_score", 600, (9, 1), ("loan_term", 60, (1, 9), (6, 4)))
    # Scores increase with the IDs, so permuting values only among adjacent rows would have no effect.
    forms = [
        {"cibil_score": 300 + i // 500 * 200, "loan_term": rng.choice([12, 12, 360])}
        for i in range(2000)
    ]
    nodes = make_tree("approval", 0, tree_spec)
    cases = [
        (
            form,
            int(
                (predict_by_traversal(index_nodes(nodes, "approval"), form) > 0.5)
                != (rng.random() < 0.1)
            ),
        )
        for form in forms
    ]
    decisions = [
        make_decision(i, label, no_of_dependents=i % 4, **form)
        for i, (form, label) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path,
        forest_nodes=nodes,
        past_decisions=[*decisions, *decisions[:50], make_decision(-1, None)],
    )
    result = index_by_key(
        collect_rows(shuffled_feature_importance(spark, data_dir)), "feature"
    )

    def compute_accuracy(**overrides):
        node_index = index_nodes(nodes, "approval")
        return statistics.fmean(
            (predict_by_traversal(node_index, form | overrides) > 0.5) == label
            for form, label in cases
        )

    assert set(result) == set(APPLICATION_FEATURES)
    for name, row in result.items():
        assert (row["cases"], row["accuracy"]) == (2000, compute_accuracy())
        if name in forms[0]:
            counts = Counter(form[name] for form in forms)
            expected = (
                sum(
                    compute_accuracy(**{name: value}) * count
                    for value, count in counts.items()
                )
                / 2000
            )
            assert row["shuffled_accuracy"] == pytest.approx(
                expected, abs=2 / math.sqrt(2000)
            )
        else:
            assert row["accuracy_drop"] == 0


def test_importance_text_rounds_ties_to_even_and_keeps_feature_order(spark):
    rows = [
        {
            "model": "m",
            "feature": name,
            "feature_no": i,
            "importance": 0.8125 if name == "cibil_score" else 0.01875,
        }
        for i, name in enumerate(APPLICATION_FEATURES)
    ]
    importances_df = create_small_dataframe(
        spark, rows, "model string, feature string, feature_no int, importance double"
    )
    summary = summarize_importances(
        rank_importances(importances_df, "model"), "model"
    ).first()
    assert (
        summary.top_features
        == "cibil_score,education,self_employed,no_of_dependents,income_annum"
    )
    assert summary.feature_text.split("\n")[::3] == [
        "1. Cibil Score: 0.812",
        "4. No Of Dependents: 0.019",
    ]


def test_model_with_zero_split_gain_has_no_importances(spark):
    nodes_df = make_raw_df(
        spark,
        "forest_nodes",
        make_tree("approval", 0, ("loan_term", 60, (1, 6), (3, 18))),
    )
    assert feature_text(nodes_df) == "Feature importance not available"


@pytest.mark.parametrize("scoring_job", [assess_applications, publish_farmer_report])
def test_job_fails_before_writing_when_model_is_missing(spark, tmp_path, scoring_job):
    data_dir = write_tables(tmp_path / "raw", loan_applications=[make_application(1)])
    output_dir = tmp_path / "out"
    with pytest.raises(ModelNotFoundError, match="none named"):
        scoring_job(spark, data_dir, str(output_dir))
    with pytest.raises(ModelNotFoundError, match="nowhere"):
        scoring_job(
            spark, data_dir, str(output_dir), model_path=str(tmp_path / "nowhere")
        )
    assert not output_dir.exists()


def test_model_with_unknown_feature_is_rejected(spark):
    with pytest.raises(ValueError, match="shoe_size"):
        StoredForest(
            make_raw_df(spark, "forest_nodes", make_stump("approval", "shoe_size", 9)),
            "approval",
        )


@pytest.mark.parametrize(
    "scoring_job", [assess_applications, explain_assessments, upsert_latest_assessment]
)
def test_scoring_jobs_use_model_path_override(spark, tmp_path, scoring_job):
    lenient_nodes, strict_nodes = (
        make_stump("approval", "cibil_score", threshold) for threshold in (600, 800)
    )
    data_dir = write_tables(
        tmp_path / "raw",
        loan_applications=[make_application(1)],
        forest_nodes=lenient_nodes,
    )
    append_parquet_file(tmp_path / "strict", "forest_nodes", strict_nodes)
    assert (
        scoring_job(spark, data_dir, model_path=str(tmp_path / "strict")).first().tier
        == "rejected"
    )
