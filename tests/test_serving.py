"""Test that every scoring job can serve a model trained by this project, regardless of model family."""

from datetime import datetime

import pytest

from farmcredit.domain import RISK_FEATURES
from farmcredit.models.forest import StoredForest
from farmcredit.models.selection import load_best_model
from farmcredit.models.trees import BOOSTED_TREES, NoTrainingCasesError, TreeSettings
from farmcredit.plans.approval_cycle import run_loan_approval_cycle
from farmcredit.plans.approval_training import export_forest
from farmcredit.plans.credit_cycle import advise_farmers_from_selected_model
from farmcredit.plans.farmer_report import publish_farmer_report
from farmcredit.plans.layers import read_gold
from farmcredit.sources.tables import Table
from farmcredit.streaming.farms import roll_out_selected_default_model
from tests.builders import (
    NOON,
    make_application,
    make_decision,
    make_loan,
    make_report,
    stand_in,
    make_stump,
    write_tables,
)
from tests.expected import index_by_key, collect_rows

BOOSTED = TreeSettings(BOOSTED_TREES, max_depth=2, num_trees=3)
REPORTS = [
    make_report(
        i,
        i,
        crop_yield_kg_ha=str(30 * i),
        received_at=NOON if i % 2 else datetime(2025, 1, 1),
    )
    for i in range(100)
]
LOANS = [make_loan(i, i % 100, int(i % 100 < 40 and i % 7 > 0)) for i in range(300)]
STORED_MODEL_NODES = make_stump("default_risk", "soil_quality", 5)


@pytest.fixture(autouse=True)
def only_boosted_candidates(monkeypatch):
    monkeypatch.setattr("farmcredit.plans.default_training.RISK_CANDIDATES", [BOOSTED])
    monkeypatch.setattr(
        "farmcredit.plans.approval_training.APPROVAL_CANDIDATES", [BOOSTED]
    )


def predict_risks_with_spark_ml(spark, output_dir):
    scored_df = load_best_model(spark, output_dir).score(
        read_gold(spark, output_dir).farms, "risk"
    )
    return dict(scored_df.select("farmer_id", "risk").collect())


def test_stream_and_report_use_selected_boosted_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        farm_reports=REPORTS * 2,
        loan_history=LOANS,
        forest_nodes=STORED_MODEL_NODES,
    )
    predictions = index_by_key(
        roll_out_selected_default_model(spark, data_dir, str(tmp_path)).collect(),
        "farmer_id",
    )
    risks = predict_risks_with_spark_ml(spark, str(tmp_path))
    assert predictions.keys() == risks.keys() and len(set(risks.values())) > 1
    for farmer_id, prediction in predictions.items():
        expected_selected = (
            "selected",
            BOOSTED_TREES,
            2,
            pytest.approx(risks[farmer_id], abs=1e-9),
        )
        assert prediction[3:] == (
            ("stored", None, None, 0.1) if farmer_id % 2 else expected_selected
        )

    serving_model_path = f"{tmp_path}/default_model_in_service"
    report_df = publish_farmer_report(
        spark, data_dir, gold_dir=str(tmp_path), model_path=serving_model_path
    )
    assert dict(
        report_df.select("farmer_id", "default_probability").collect()
    ) == pytest.approx(risks, abs=1e-9)
    export_forest(spark, serving_model_path, f"{tmp_path}/nodes", "default_risk")
    exported_forest = StoredForest.load(spark, f"{tmp_path}/nodes", "default_risk")
    assert (
        exported_forest.trees.value.is_boosted
        and tuple(exported_forest.importances) == RISK_FEATURES
    )


def test_rollout_keeps_stored_model_without_loan_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, farm_reports=REPORTS[:2], forest_nodes=STORED_MODEL_NODES
    )
    predictions_df = roll_out_selected_default_model(spark, data_dir)
    assert [prediction[3:] for prediction in predictions_df.collect()] == [
        ("stored", None, None, 0.1)
    ] * 2


def test_prompts_include_selected_model_probability_and_importances(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", farm_reports=REPORTS, loan_history=LOANS)
    advice_rows = collect_rows(
        advise_farmers_from_selected_model(
            spark, data_dir, str(tmp_path), stand_in("{prompt}")
        )
    )
    risks = predict_risks_with_spark_ml(spark, str(tmp_path))
    assert len(advice_rows) == 100
    for row in advice_rows:
        assert (
            row["model_family"] == BOOSTED_TREES
            and row["feature_text"].count("\n") == 4
        )
        assert (
            f"{risks[row['farmer_id']]:.1%}" in row["prompt"]
            and row["feature_text"] in row["prompt"]
        )
        assert row["reply"] == (row["prompt"] if row["farmer_id"] % 7 else None)
    failure_counts_df = (
        Table(spark, f"{tmp_path}/farmer_advice")
        .read()
        .groupBy("failure_reason")
        .count()
    )
    assert dict(failure_counts_df.collect()) == {None: 85, "ConnectionError": 15}


def test_approval_cycle_uses_selected_boosted_model(spark, tmp_path, empty_dir):
    decisions = [
        make_decision(i, int(i > 30), cibil_score=300 + 10 * i) for i in range(60)
    ]
    forms = [
        make_application(1, cibil_score=850),
        make_application(2, cibil_score=400),
        make_application(3, loan_term=7),
    ]
    data_dir = write_tables(
        tmp_path, past_decisions=decisions, loan_applications=forms * 2
    )
    rows = run_loan_approval_cycle(spark, data_dir).orderBy("application_id").collect()
    assert [(row.violations, row.loan_status, row.reasons) for row in rows] == [
        ("", "Approved", None),
        ("", "Rejected", "low_score"),
        ("loan_term", "Error", None),
    ]
    assert all(
        row[1:3] == (BOOSTED_TREES, 2)
        and (row.p_approved is None) == bool(row.violations)
        for row in rows
    )
    with pytest.raises(NoTrainingCasesError):
        run_loan_approval_cycle(spark, empty_dir)
