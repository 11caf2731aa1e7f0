"""Loan application intake jobs: parsing, validation, feature encoding and key metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import APPLICATION_FEATURES, CATEGORICAL_FIELDS
from farmcredit.functions import form
from farmcredit.functions.formatting import format_money, format_ratio
from farmcredit.operators.keyed import deduplicate
from farmcredit.operators.payloads import parse_payloads
from farmcredit.plans import inputs
from farmcredit.session import map_concurrently
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import (
    resolve_output_dir,
    scratch_folder,
    materialize_as_parquet,
)


@job
def parse_application_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON requests into typed form fields, flagging malformed payloads without failing the job.

    Returns one row per request. If a payload is not exactly one JSON object, ``is_malformed`` is set and its
    fields are null. Allowed values and ranges are not validated here.
    """
    requests_df = read_raw(spark, data_dir, "application_requests").select(
        "request_id", "payload"
    )
    return deduplicate(parse_payloads(requests_df), "request_id")


@job
def validate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each application against the form rules and list the invalid fields.

    Returns one row per application. Nulls are always invalid, strings must match exactly, and ``violations`` is
    empty for a valid form.

    Writes valid rows to ``applications_valid``, and invalid rows with their violations
    to ``applications_quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    deduplicated_df = read_raw(spark, data_dir, "loan_applications").dropDuplicates(
        ["application_id"]
    )
    with scratch_folder(spark) as scratch_dir:
        validated_df = materialize_as_parquet(
            deduplicated_df.withColumn("violations", form.violations()), scratch_dir
        )
        tables = {
            "applications_valid": validated_df.filter("violations = ''").drop(
                "violations"
            ),
            "applications_quarantine": validated_df.filter("violations != ''"),
        }
        valid_df, quarantine_df = map_concurrently(
            spark,
            lambda name: Table(spark, f"{output_dir}/{name}").replace(tables[name]),
            tables,
        )
    return valid_df.selectExpr(
        "application_id", "true AS is_valid", "'' AS violations"
    ).union(
        quarantine_df.selectExpr("application_id", "false AS is_valid", "violations")
    )


@job
def encode_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each application's eleven model features and flag whether all are non-null.

    Returns one row per application, including invalid ones. Numeric features are neither scaled nor imputed, so
    the output matches the model input exactly.
    """
    forms_df = read_raw(spark, data_dir, "loan_applications").select(
        "application_id", *APPLICATION_FEATURES
    )
    is_complete_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in APPLICATION_FEATURES
    )
    encoded_df = deduplicate(
        forms_df.withColumns(form.encode_features()), "application_id"
    )
    return encoded_df.withColumn("is_complete", F.expr(is_complete_sql))


@job
def application_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's loan-to-income ratio and total assets, with formatted display strings.

    Returns one row per application, including invalid ones. The ratio is 999 when income is 0 or less, and null
    values have no display string.
    """
    amounts_df = inputs.load_raw_applications(spark, data_dir).drop(*CATEGORICAL_FIELDS)
    metrics = {
        "loan_to_income": form.loan_to_income(),
        "total_assets": form.total_assets(),
    }
    return deduplicate(amounts_df.withColumns(metrics), "application_id").select(
        "application_id",
        *metrics,
        format_ratio("loan_to_income").alias("ratio_text"),
        format_money("income_annum").alias("income_text"),
        format_money("loan_amount").alias("loan_text"),
        format_money("total_assets").alias("assets_text"),
    )
