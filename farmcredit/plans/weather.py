"""Jobs that derive district conditions from weather station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import DISTRICT_MEASURES, FARM_SCORE
from farmcredit.operators.farms import join_district_conditions
from farmcredit.operators.weather import (
    clean_readings,
    get_latest_readings,
    yearly_conditions,
)
from farmcredit.plans import inputs
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import materialize, resolve_output_dir


def _load_yearly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_conditions(
        get_latest_readings(
            clean_readings(read_raw(spark, data_dir, "station_readings"))
        )
    )


@job
def district_conditions_from_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate station readings into yearly district rainfall and soil quality, handling corrections and gaps.

    Returns one row per district and year. Only the latest reading received per station and month is used, even if
    its values are invalid. ``months_covered`` shows how complete a year's rainfall data is.

    Overwrites the table ``yearly_conditions``.
    """
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/yearly_conditions")
    return table.replace(_load_yearly_conditions(spark, data_dir))


@job
def score_farms_on_measured_weather(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rescore each farm using its district's latest measured conditions instead of the long-run values.

    Rainfall comes from the latest year with all twelve months, and soil quality from the latest
    year with a sample. Each falls back to its long-run value if no such measurement exists.
    """
    yearly_df = _load_yearly_conditions(spark, data_dir)
    measured_df = yearly_df.groupBy("district_id").agg(
        F.expr(
            "max_by(rainfall_mm, if(months_covered = 12, observed_year, NULL)) AS measured_rainfall_mm"
        ),
        F.expr(
            "max_by(soil_quality, if(soil_quality IS NULL, NULL, observed_year)) AS measured_soil_quality"
        ),
    )
    gold = inputs.load_scored_farms(spark, data_dir, gold_dir)
    updated_df = (
        join_district_conditions(gold.farms, materialize(measured_df), "farmer_id")
        .withColumnRenamed(FARM_SCORE, "long_run_score")
        .withColumns(
            {name: F.coalesce(f"measured_{name}", name) for name in DISTRICT_MEASURES}
        )
    )
    return gold.population.score(updated_df).selectExpr(
        "farmer_id",
        "district_id",
        *DISTRICT_MEASURES,
        "long_run_score",
        f"{FARM_SCORE} AS measured_score",
        f"{FARM_SCORE} - long_run_score AS score_shift",
    )
