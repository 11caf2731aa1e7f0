"""Streaming jobs for farm reports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farmcredit.catalog import job
from farmcredit.domain import FARM_SCORE, RISK_MODEL
from farmcredit.models.selection import (
    BEST_MODEL_ALIAS,
    DEPLOYED_MODEL_ALIAS,
    deploy_model,
)
from farmcredit.models.trees import NoTrainingCasesError
from farmcredit.operators.farms import (
    join_district_conditions,
    current_reports,
    parse_reports,
)
from farmcredit.operators.keyed import deduplicate_stream
from farmcredit.operators.scoring import STANDARD_DESIGN, MeasuredFarms, ScoreDesign
from farmcredit.plans import inputs
from farmcredit.plans.default_training import select_default_model
from farmcredit.plans.farm_gold import build_farm_gold
from farmcredit.plans.layers import GOLD_TABLE, PublishedGold, publish_gold, read_gold
from farmcredit.sources.deliveries import split_at_cutoffs
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import KeyedTable, Table, VersionedFolder
from farmcredit.sources.workspace import resolve_output_dir
from farmcredit.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    land_rows,
    read_landing,
    replay_history,
    start,
)

SCORES_TABLE = "report_scores"
SCORES_SCHEMA = f"""report_id bigint, farmer_id bigint, percentile double, {FARM_SCORE} int, served_by string,
                    model_family string, max_depth int, default_probability double"""
LIVE_FARMS_TABLE = "live_farms"


def _read_report_stream(
    spark: SparkSession, landing_dir: str, pace: TriggerConfig
) -> DataFrame:
    return parse_reports(
        read_landing(spark, landing_dir, "farm_reports", pace).select(
            *inputs.REPORT_COLUMNS
        )
    )


def _get_or_build_percentile_index(
    gold: PublishedGold, index_table: Table
) -> DataFrame:
    """Return the percentile index for a gold version, persisting it to avoid a rebuild on every restart."""
    if index_table.exists() and index_table.current().notes()["gold"] == gold.path:
        return index_table.read()
    return index_table.replace(
        gold.population.percentile_index(gold.ranking), {"gold": gold.path}
    )


@job
def start_farm_service(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    gold_dir: str,
    output_dir: str,
    model_path: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean, deduplicate and score incoming reports, predict default risk, and append to ``report_scores`` as Parquet.

    Reports are scored against the population published in ``gold_dir`` at stream startup. District
    conditions are read from ``data_dir``. Each prediction records which model produced it and whether that
    model was trained externally (``stored``) or by this pipeline (``selected``).
    """
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    gold = read_gold(spark, gold_dir)
    population = gold.population
    index_df = _get_or_build_percentile_index(
        gold, Table(spark, f"{output_dir}/percentile_index")
    )

    reports_df = deduplicate_stream(
        _read_report_stream(spark, landing_dir, pace), "report_id"
    )
    farms_df = join_district_conditions(
        reports_df, inputs.district_conditions(spark, data_dir), "report_id"
    )
    scored_df = population.look_up_percentile(
        population.score(population.fill(farms_df)), index_df, "report_id"
    )
    predictions_df = scored_df.select(
        "report_id",
        "farmer_id",
        "percentile",
        FARM_SCORE,
        F.lit("selected" if forest.settings else "stored").alias("served_by"),
        *forest.headline(),
        forest.probability().alias("default_probability"),
    )
    writer = predictions_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{SCORES_TABLE}"
    )
    return start(spark, writer, output_dir, SCORES_TABLE, pace)


def _read_report_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{output_dir}/{SCORES_TABLE}")


@job
def serve_farm_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gold_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Replay all farm reports through the farm service and return a score and default probability for each.

    If ``gold_dir`` is omitted, the gold table is built in ``output_dir`` first.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if gold_dir is None:
        gold_dir = output_dir
        build_farm_gold(spark, data_dir, gold_dir)
    replay_history(
        read_raw(spark, data_dir, "farm_reports"),
        f"{output_dir}/landing/{SCORES_TABLE}",
        lambda landing_dir: start_farm_service(
            spark, landing_dir, data_dir, gold_dir, output_dir, model_path
        ),
    )
    return _read_report_scores(spark, output_dir).drop(
        "served_by", "model_family", "max_depth"
    )


@job
def roll_out_selected_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    switch_at: str = "2025-01-01",
) -> DataFrame:
    """Score farm reports before ``switch_at`` with the stored default-risk model and the rest with a newly selected one.

    Returns one row per report, identifying the model that scored it. Earlier predictions are never rewritten, and
    the stored model stays deployed if there are no loans to train on. ``<output_dir>/default_model_in_service``
    points to the deployed model and can be passed to any job as ``model_path``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    landing_dir = f"{output_dir}/landing/{SCORES_TABLE}"

    def score_reports(reports_df: DataFrame) -> None:
        land_rows(reports_df, landing_dir)
        start_farm_service(
            spark, landing_dir, data_dir, output_dir, output_dir, deployed_model_path
        ).awaitTermination()

    build_farm_gold(spark, data_dir, output_dir)
    pre_cutover_df, post_cutover_df = split_at_cutoffs(
        read_raw(spark, data_dir, "farm_reports"), "received_at", [switch_at]
    )
    deployed_model_path = f"{output_dir}/{DEPLOYED_MODEL_ALIAS}"
    if not VersionedFolder(spark, deployed_model_path).exists():
        deploy_model(spark, output_dir, inputs.resolve_model_path(data_dir, None))
    score_reports(pre_cutover_df)
    with suppress(NoTrainingCasesError):
        select_default_model(spark, data_dir, output_dir, gold_dir=output_dir)
        deploy_model(spark, output_dir, f"{output_dir}/{BEST_MODEL_ALIAS}")
    score_reports(post_cutover_df)
    return _read_report_scores(spark, output_dir).drop("percentile")


@job
def start_gold_refresh(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    design: ScoreDesign = STANDARD_DESIGN,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each micro-batch of reports into ``live_farms``, then rescore all farms and republish the gold table.

    Scores are rank-based, so one new report can change all of them. District conditions are read from ``data_dir``.
    """
    live_farms_table = KeyedTable(
        spark, f"{output_dir}/{LIVE_FARMS_TABLE}", ["farmer_id"], current_reports
    )

    def refresh_gold(batch_df: DataFrame, _batch_id: int) -> None:
        live_farms_table.upsert(batch_df)
        conditions = inputs.district_conditions(spark, data_dir)
        measured_farms = MeasuredFarms.of(
            join_district_conditions(
                live_farms_table.read().drop("reported_at"), conditions, "farmer_id"
            )
        )
        publish_gold(measured_farms.filled(), measured_farms.scales, output_dir, design)
        for table in (live_farms_table, Table(spark, f"{output_dir}/{GOLD_TABLE}")):
            table.expire(pace.keep_versions)

    writer = _read_report_stream(spark, landing_dir, pace).writeStream.foreachBatch(
        refresh_gold
    )
    return start(spark, writer, output_dir, GOLD_TABLE, pace)


@job
def stream_farm_gold_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all farm reports through the gold refresh stream and return the latest published gold table.

    Returns one row per farmer, matching a batch run of ``build_farm_gold`` over all reports.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    replay_history(
        read_raw(spark, data_dir, "farm_reports"),
        f"{output_dir}/landing/{GOLD_TABLE}",
        lambda landing_dir: start_gold_refresh(
            spark, landing_dir, data_dir, output_dir
        ),
    )
    return read_gold(spark, output_dir).farms.select(
        "farmer_id", "report_id", "filled_count", "raw_score", FARM_SCORE
    )
