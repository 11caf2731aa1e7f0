"""Read and write the silver and gold farm tables."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farmcredit.domain import MEASURES
from farmcredit.operators.population import (
    RANKING_SCHEMA,
    Population,
    ScoredFarms,
    rank_raw_scores,
)
from farmcredit.operators.scoring import MeasuredFarms, MeasureScales, ScoreDesign
from farmcredit.sources.tables import Table, Version, read_versions, write_version

SILVER_TABLE = "farms_silver"
GOLD_TABLE = "farmers_scored_gold"
MEASURES_SCHEMA = (
    ", ".join(f"{name} double" for name in MEASURES) + ", filled_count int"
)
SILVER_SCHEMA = (
    f"farmer_id bigint, report_id bigint, district_id bigint, {MEASURES_SCHEMA}"
)


def publish_silver(
    farms_df: DataFrame, output_dir: str, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Impute missing measures with medians and write the silver table, with fill values and bounds as metadata."""
    measured_farms = MeasuredFarms.of(farms_df)
    table = Table(farms_df.sparkSession, f"{output_dir}/{SILVER_TABLE}")
    return table.replace(
        measured_farms.filled().to(StructType.fromDDL(schema)),
        {"scales": asdict(measured_farms.scales)},
    )


@dataclass(frozen=True)
class PublishedGold(ScoredFarms):
    """A published version of the gold table and its raw score ranking."""

    ranking: DataFrame
    path: str


def _ranking_path(gold_version: Version) -> str:
    """Return the ranking path. The leading underscore makes Spark skip it when reading the gold table."""
    return f"{gold_version.path}/_ranking/rows"


def _read_ranking(gold_version: Version) -> DataFrame:
    return gold_version.spark.read.schema(RANKING_SCHEMA).parquet(
        _ranking_path(gold_version)
    )


def publish_gold(
    imputed_df: DataFrame,
    scales: MeasureScales,
    output_dir: str,
    design: ScoreDesign,
    row_id: str = "farmer_id",
) -> DataFrame:
    """Score imputed farms and commit the rows, ranking and population snapshot as a single version."""
    version = Table(imputed_df.sparkSession, f"{output_dir}/{GOLD_TABLE}").draft()
    raw_scores_df = imputed_df.withColumn("raw_ticks", scales.raw_ticks(design.weights))
    rank_raw_scores(raw_scores_df).write.parquet(_ranking_path(version))
    ranking_df = _read_ranking(version)
    population = Population.of(ranking_df, scales, design, farms="farms")
    gold_df = population.with_percentile(
        population.score(imputed_df), ranking_df, row_id
    ).drop("raw_ticks")
    return write_version(
        version, gold_df, {"key": row_id, "population": population.to_notes()}
    )


def publish_gold_from_silver(
    spark: SparkSession, output_dir: str, design: ScoreDesign, row_id: str = "farmer_id"
) -> DataFrame:
    """Publish the gold table from the current silver table in ``output_dir``."""
    silver_version = Table(spark, f"{output_dir}/{SILVER_TABLE}").current()
    return publish_gold(
        read_versions(silver_version),
        MeasureScales(**silver_version.notes()["scales"]),
        output_dir,
        design,
        row_id,
    )


def read_gold(spark: SparkSession, gold_dir: str) -> PublishedGold:
    """Read the latest gold table version in ``gold_dir`` and the population it was scored against."""
    version = Table(spark, f"{gold_dir}/{GOLD_TABLE}").current()
    metadata = version.notes()
    if metadata.get("key", "farmer_id") != "farmer_id":
        raise ValueError(
            f"the gold table in {gold_dir} has a row per {metadata['key']}, not per farmer"
        )
    population = Population.from_notes(metadata["population"])
    return PublishedGold(
        read_versions(version), population, _read_ranking(version), version.path
    )
