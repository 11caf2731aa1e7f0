"""Loaders for the cleaned input data shared by jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from farmcredit.domain import CATEGORICAL_FIELDS, REPORTED_MEASURES
from farmcredit.functions.form import encode_features, is_valid_form
from farmcredit.models.forest import StoredForest
from farmcredit.operators.actions import FarmAction, collect_actions
from farmcredit.operators.assessment import add_decision_columns, score_forms
from farmcredit.operators.farms import (
    REPORT_ORDER,
    join_district_conditions,
    current_reports,
    parse_conditions,
    parse_reports,
)
from farmcredit.operators.joins import as_of_join
from farmcredit.operators.keyed import deduplicate
from farmcredit.operators.population import ScoredFarms, score_farms
from farmcredit.plans.layers import read_gold
from farmcredit.sources.raw import raw_path, read_raw

REPORT_COLUMNS = ("farmer_id", *REPORT_ORDER, "district_id", *REPORTED_MEASURES)
IS_FINISHED = "defaulted IN (0, 1) AND farmer_id IS NOT NULL"


def resolve_model_path(data_dir: str, model_path: str | None) -> str:
    """Return ``model_path`` if given, otherwise the path of the raw ``forest_nodes`` table."""
    return model_path or raw_path(data_dir, "forest_nodes")


def load_stored_forest(
    spark: SparkSession, data_dir: str, model_name: str, model_path: str | None
) -> StoredForest:
    """Load the named model from the path returned by ``resolve_model_path``."""
    return StoredForest.load(
        spark, resolve_model_path(data_dir, model_path), model_name
    )


def load_raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw loan applications, including duplicates, without the free-text ``remarks`` column."""
    return read_raw(spark, data_dir, "loan_applications").drop("remarks")


def load_valid_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated loan applications that pass form validation, with encoded features."""
    valid_df = load_raw_applications(spark, data_dir).filter(is_valid_form())
    return deduplicate(valid_df.withColumns(encode_features()), "application_id")


def load_assessed_applications(
    spark: SparkSession,
    data_dir: str,
    forest: StoredForest,
    categories: bool = False,
    derived: Sequence[Column] = (),
) -> DataFrame:
    """Load deduplicated applications with decisions, keeping the two categorical fields if ``categories`` is set.

    Scores and ``derived`` columns are computed before deduplication, so that only the columns
    needed downstream are shuffled.
    """
    scored_df = score_forms(load_raw_applications(spark, data_dir), forest).select(
        "*", *derived
    )
    return add_decision_columns(
        deduplicate(
            scored_df if categories else scored_df.drop(*CATEGORICAL_FIELDS),
            "application_id",
        )
    )


def load_labelled_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated past decisions that are valid and labelled, with encoded features."""
    labelled_df = (
        read_raw(spark, data_dir, "past_decisions")
        .filter(is_valid_form())
        .filter("approved IN (0, 1)")
    )
    return deduplicate(labelled_df.withColumns(encode_features()), "decision_id")


def load_finished_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated repaid or defaulted loans with a non-null ``farmer_id``."""
    return deduplicate(
        read_raw(spark, data_dir, "loan_history").filter(IS_FINISHED), "loan_id"
    )


def farm_actions(spark: SparkSession, data_dir: str) -> list[FarmAction]:
    """Load the farm actions available for recommendations."""
    return collect_actions(read_raw(spark, data_dir, "farm_actions"))


def district_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed rainfall and soil quality for each district."""
    return parse_conditions(read_raw(spark, data_dir, "district_conditions"))


def build_unfilled_farms(
    reports_df: DataFrame, conditions_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each farmer's current report with the five parsed measures, leaving missing values null."""
    current_df = current_reports(
        reports_df.select(*REPORT_COLUMNS, *extra_columns)
    ).drop("reported_at")
    return join_district_conditions(
        parse_reports(current_df), conditions_df, "farmer_id"
    )


def current_farms(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load all raw farm reports and apply ``build_unfilled_farms``."""
    reports_df = read_raw(spark, data_dir, "farm_reports")
    return build_unfilled_farms(
        reports_df, district_conditions(spark, data_dir), *extra_columns
    )


def load_scored_farms(
    spark: SparkSession, data_dir: str, gold_dir: str | None
) -> ScoredFarms:
    """Read scored farms from ``gold_dir`` if given, otherwise compute them from the raw reports."""
    return (
        read_gold(spark, gold_dir)
        if gold_dir
        else score_farms(current_farms(spark, data_dir))
    )


def load_farms_as_of_issue(
    spark: SparkSession, data_dir: str, loans_df: DataFrame
) -> DataFrame:
    """Load parsed, unimputed farm data per farmer and ``issued_on`` in ``loans_df``, as of the start of that day."""
    reports_df = read_raw(spark, data_dir, "farm_reports")
    history_df = reports_df.selectExpr(
        *REPORT_COLUMNS, "date(received_at) + 1 AS issued_on"
    )
    as_of_df = parse_reports(
        as_of_join(loans_df, history_df, "farmer_id", "issued_on", REPORT_ORDER)
    )
    return join_district_conditions(
        as_of_df, district_conditions(spark, data_dir), "report_id"
    )
