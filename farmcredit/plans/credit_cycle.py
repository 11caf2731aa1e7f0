"""End-to-end farm credit pipeline, from raw reports to a newly trained model and the farmer report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import FARM_SCORE, RISK_MODEL
from farmcredit.models.forest import StoredForest
from farmcredit.models.selection import BEST_MODEL_ALIAS
from farmcredit.operators.actions import with_advice
from farmcredit.operators.advice import Advisor
from farmcredit.operators.outcomes import join_loan_outcomes, is_held_out
from farmcredit.operators.scoring import STANDARD_DESIGN
from farmcredit.plans import inputs
from farmcredit.plans.advice import FARMER_ADVICE_TABLE, farmer_advice
from farmcredit.plans.default_training import select_default_model
from farmcredit.plans.farm_silver import build_farm_silver
from farmcredit.plans.farmer_report import REPORT_TABLE
from farmcredit.plans.layers import (
    GOLD_TABLE,
    SILVER_TABLE,
    publish_gold_from_silver,
    read_gold,
)
from farmcredit.sources.tables import Table, VersionedFolder
from farmcredit.sources.workspace import resolve_output_dir


def _run_gold_stage(spark: SparkSession, _data_dir: str, output_dir: str) -> None:
    publish_gold_from_silver(spark, output_dir, STANDARD_DESIGN)


def _run_model_selection_stage(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    select_default_model(spark, data_dir, output_dir, gold_dir=output_dir)


def _run_report_stage(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    gold = read_gold(spark, output_dir)
    model = StoredForest.load(spark, f"{output_dir}/{BEST_MODEL_ALIAS}", RISK_MODEL)
    training_loans_df = inputs.load_finished_loans(spark, data_dir).filter(
        ~is_held_out("farmer_id")
    )
    scored_df = join_loan_outcomes(
        gold.farms, training_loans_df, how="left"
    ).withColumn("default_probability", model.probability())
    report_df = with_advice(
        scored_df, gold.population, inputs.farm_actions(spark, data_dir)
    ).select(
        "farmer_id",
        FARM_SCORE,
        F.isnotnull("loans").alias("trained_on"),
        "default_probability",
        F.lit(max(model.importances, key=model.importances.get)).alias("top_feature"),
        "best_action_id",
        "score_gain",
        "advice",
    )
    Table(spark, f"{output_dir}/{REPORT_TABLE}").replace(report_df)


# Each stage is keyed by the last output it commits, which serves as its completion marker.
STAGES = {
    SILVER_TABLE: build_farm_silver,
    GOLD_TABLE: _run_gold_stage,
    BEST_MODEL_ALIAS: _run_model_selection_stage,
    REPORT_TABLE: _run_report_stage,
}


def run_pending_stages(
    spark: SparkSession, data_dir: str, output_dir: str, until: str = REPORT_TABLE
) -> list[str]:
    """Run the pending stages up to and including ``until``, and return their names.

    Stages share state only through ``output_dir``, so any process can resume an interrupted
    run. A partially written stage has no commit and is rerun.
    """
    executed_stages = []
    for name, stage in STAGES.items():
        if not VersionedFolder(spark, f"{output_dir}/{name}").exists():
            stage(spark, data_dir, output_dir)
            executed_stages.append(name)
        if name == until:
            break
    return executed_stages


@job
def run_farm_credit_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the silver and gold layers, select a default-risk model, and publish the farmer report scored by it.

    The pipeline stops once gold is published, then resumes from the persisted outputs. Use a new
    ``output_dir`` for each run, or reuse one to resume an interrupted run.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    run_pending_stages(spark, data_dir, output_dir, until=GOLD_TABLE)
    run_pending_stages(spark, data_dir, output_dir)
    return Table(spark, f"{output_dir}/{REPORT_TABLE}").read().drop("advice")


@job
def advise_farmers_from_selected_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    advisor: Advisor | None = None,
) -> DataFrame:
    """Complete the credit pipeline in ``output_dir``, then generate each farmer's plan using the selected model.

    Each prompt includes the model's predicted probability and saved feature importances, regardless of model family.
    Uses the same generator, fallback and tables as ``advise_farmers_with_fallback``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    run_pending_stages(spark, data_dir, output_dir)
    advice_df = farmer_advice(
        spark,
        data_dir,
        output_dir,
        output_dir,
        f"{output_dir}/{BEST_MODEL_ALIAS}",
        advisor,
    )
    return (
        Table(spark, f"{output_dir}/{FARMER_ADVICE_TABLE}")
        .replace(advice_df)
        .drop("failure_reason")
    )
