"""End-to-end loan approval pipeline: tune a model on historical decisions, then assess and explain applications."""

from pyspark.sql import DataFrame, SparkSession

from farmcredit.catalog import job
from farmcredit.domain import APPROVAL_MODEL
from farmcredit.functions.form import violations
from farmcredit.models.forest import StoredForest
from farmcredit.models.trees import NoTrainingCasesError
from farmcredit.operators.assessment import DECISION_COLUMNS, explain
from farmcredit.plans import inputs
from farmcredit.plans.approval_training import (
    APPROVAL_MODEL_FOLDER,
    cross_validate_approval_models,
)
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import resolve_output_dir


@job
def run_loan_approval_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune models on historical decisions, then assess and explain every application with the saved best model.

    Returns one row per application, identifying the selected model (random forest or boosted trees). Invalid
    forms get an error outcome. Writes the outputs of ``cross_validate_approval_models`` and overwrites
    ``explained_assessments``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if (
        cross_validate_approval_models(spark, data_dir, output_dir)
        .filter("test_rows > 0")
        .isEmpty()
    ):
        raise NoTrainingCasesError
    best_model = StoredForest.load(
        spark, f"{output_dir}/{APPROVAL_MODEL_FOLDER}", APPROVAL_MODEL
    )
    assessed_df = inputs.load_assessed_applications(
        spark, data_dir, best_model, derived=[violations().alias("violations")]
    )
    explained_df = explain(assessed_df).select(
        "application_id",
        *best_model.headline(),
        "violations",
        "p_approved",
        *DECISION_COLUMNS,
        "reasons",
        "explanation",
    )
    return Table(spark, f"{output_dir}/explained_assessments").replace(explained_df)
