"""Streaming jobs for loan applications and scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farmcredit.catalog import job
from farmcredit.domain import APPROVAL_MODEL
from farmcredit.functions import form
from farmcredit.models.forest import StoredForest
from farmcredit.operators.assessment import (
    DECISION_COLUMNS,
    assess_forms,
    explain,
    latest_applications,
    add_reason_codes,
)
from farmcredit.operators.keyed import deduplicate_stream
from farmcredit.operators.payloads import parse_payloads
from farmcredit.plans import inputs
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import KeyedTable, Table
from farmcredit.sources.workspace import resolve_output_dir
from farmcredit.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing,
    replay_history,
    start,
)

RESPONSES_TABLE = "responses"
RESPONSES_SCHEMA = """request_id bigint, applicant_id bigint, violations string, loan_status string, confidence double,
                      tier string, reasons string, explanation string"""
LATEST_TABLE = "live_assessments"
LATEST_COLUMNS = (
    "applicant_id",
    "application_id",
    "submitted_at",
    *DECISION_COLUMNS,
    "total_assets",
    "reasons",
)
DAILY_TABLE = "daily_decisions"
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def process_requests(requests_df: DataFrame, forest: StoredForest) -> DataFrame:
    """Parse, validate, assess and explain raw requests. Malformed requests get the single violation ``payload``."""
    violations = (
        F.when(F.col("is_malformed"), "payload")
        .otherwise(form.violations())
        .alias("violations")
    )
    return explain(assess_forms(parse_payloads(requests_df), forest)).select(
        "request_id",
        "applicant_id",
        violations,
        *DECISION_COLUMNS,
        "reasons",
        "explanation",
    )


@job
def start_request_service(
    spark: SparkSession,
    landing_dir: str,
    model_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Process each incoming request exactly once, appending to the ``responses`` Parquet directory."""
    forest = StoredForest.load(spark, model_path, APPROVAL_MODEL)
    requests_df = deduplicate_stream(
        read_landing(spark, landing_dir, "application_requests", pace), "request_id"
    )
    responses_df = process_requests(requests_df, forest)
    writer = responses_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{RESPONSES_TABLE}"
    )
    return start(spark, writer, output_dir, RESPONSES_TABLE, pace)


@job
def serve_application_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Replay all raw requests through the request service and return its responses.

    Returns one row per request, even with late or duplicate delivery, with the same decision and explanation
    as a batch run. Malformed payloads get an error response.
    """
    output_dir, model_path = resolve_output_dir(
        spark, output_dir
    ), inputs.resolve_model_path(data_dir, model_path)
    replay_history(
        read_raw(spark, data_dir, "application_requests"),
        f"{output_dir}/landing/{RESPONSES_TABLE}",
        lambda landing_dir: start_request_service(
            spark, landing_dir, model_path, output_dir
        ),
    )
    return spark.read.schema(RESPONSES_SCHEMA).parquet(
        f"{output_dir}/{RESPONSES_TABLE}"
    )


def live_assessments(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table in which the stream maintains each applicant's latest assessment."""
    return KeyedTable(
        spark, f"{output_dir}/{LATEST_TABLE}", ["applicant_id"], latest_applications
    )


@job
def start_latest_assessments(
    spark: SparkSession,
    landing_dir: str,
    model_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert into ``live_assessments``, scoring only the latest application per applicant in each micro-batch."""
    forest = StoredForest.load(spark, model_path, APPROVAL_MODEL)
    table = live_assessments(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            add_reason_codes(
                assess_forms(latest_applications(batch_df), forest)
            ).select(*LATEST_COLUMNS)
        )
        table.expire(pace.keep_versions)

    writer = read_landing(
        spark, landing_dir, "loan_applications", pace
    ).writeStream.foreachBatch(upsert_batch)
    return start(spark, writer, output_dir, LATEST_TABLE, pace)


@job
def stream_latest_assessment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Replay all applications through the latest-assessment stream and return its output table.

    Returns one row per applicant for their most recently submitted application, even if it is invalid.
    Applicants never expire, and older applications that arrive late are ignored.
    """
    output_dir, model_path = resolve_output_dir(
        spark, output_dir
    ), inputs.resolve_model_path(data_dir, model_path)
    replay_history(
        read_raw(spark, data_dir, "loan_applications"),
        f"{output_dir}/landing/{LATEST_TABLE}",
        lambda landing_dir: start_latest_assessments(
            spark, landing_dir, model_path, output_dir
        ),
    )
    return live_assessments(spark, output_dir).read()


def aggregate_daily_totals(assessments_df: DataFrame) -> DataFrame:
    """Aggregate by submission date and tier. Amounts on invalid forms are meaningless, so the error tier's are null."""
    return assessments_df.groupBy(
        F.expr("date(submitted_at) AS submit_day"), "tier"
    ).agg(
        F.expr("count(*) AS applications"),
        F.expr(
            f"count_if(received_at > submitted_at + {LATENESS_THRESHOLD}) AS late_applications"
        ),
        F.expr("sum(if(tier = 'error', NULL, loan_amount)) AS total_amount"),
        F.expr("avg(if(tier = 'error', NULL, confidence)) AS mean_confidence"),
    )


@job
def start_daily_decisions(
    spark: SparkSession,
    landing_dir: str,
    model_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate applications and republish ``daily_decisions`` (at most four rows per day) after each micro-batch."""
    forest = StoredForest.load(spark, model_path, APPROVAL_MODEL)
    table = Table(spark, f"{output_dir}/{DAILY_TABLE}")
    applications_df = deduplicate_stream(
        read_landing(spark, landing_dir, "loan_applications", pace), "application_id"
    )
    totals_df = aggregate_daily_totals(assess_forms(applications_df, forest))

    def publish_totals(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)
        table.expire(pace.keep_versions)

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(publish_totals)
    return start(spark, writer, output_dir, DAILY_TABLE, pace)


@job
def stream_daily_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Replay all applications through the daily-totals stream and return its output table.

    Returns one row per submission date and tier, for a dashboard. Each application is counted once under its
    submission date regardless of arrival time, and is late if received more than 24 hours after submission.
    """
    output_dir, model_path = resolve_output_dir(
        spark, output_dir
    ), inputs.resolve_model_path(data_dir, model_path)
    replay_history(
        read_raw(spark, data_dir, "loan_applications"),
        f"{output_dir}/landing/{DAILY_TABLE}",
        lambda landing_dir: start_daily_decisions(
            spark, landing_dir, model_path, output_dir
        ),
    )
    return Table(spark, f"{output_dir}/{DAILY_TABLE}").read()
