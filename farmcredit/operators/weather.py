"""Clean weather station readings and aggregate them by district."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.functions.times import truncate_to_month
from farmcredit.operators.keyed import get_latest_per_key

READING_KEYS = ("observed_month", "station_id")


def sanitized_measure_columns() -> dict[str, Column]:
    """Return rainfall and soil quality expressions that replace out-of-range values with null."""
    return {
        "rainfall_mm": F.expr(
            "if(rainfall_mm >= 0 AND rainfall_mm < double('inf'), rainfall_mm, NULL)"
        ),
        "soil_quality": F.expr(
            "if(soil_quality >= 1 AND soil_quality <= 10, soil_quality, NULL)"
        ),
    }


def clean_readings(readings: DataFrame) -> DataFrame:
    """Replace ``observed_on`` with ``observed_month`` and set out-of-range measurements to null."""
    return readings.withColumns(
        {
            "observed_month": truncate_to_month("observed_on"),
            **sanitized_measure_columns(),
        }
    ).drop("observed_on")


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate cleaned readings, keeping the entire most recently received row per station and month."""
    return get_latest_per_key(readings, READING_KEYS, ["received_at", "reading_id"])


def aggregate_monthly_rainfall(readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings by district and month."""
    district_readings = readings.filter("district_id IS NOT NULL")
    return district_readings.groupBy("district_id", "observed_month").agg(
        F.expr("count(*) AS stations"),
        F.expr("count(rainfall_mm) AS usable_stations"),
        F.expr("avg(rainfall_mm) AS mean_rainfall_mm"),
        F.expr("max(rainfall_mm) AS max_rainfall_mm"),
    )


def yearly_conditions(readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings by district and year.

    Annual rainfall is the sum of the monthly means across the district's stations. Missing months
    are not imputed; ``months_covered`` counts the months with data.
    """
    # One filtered average per calendar month computes monthly and yearly metrics in a single aggregation.
    monthly_means_sql = ", ".join(
        f"avg(rainfall_mm) FILTER (WHERE month_no = {month})" for month in range(1, 13)
    )
    yearly_df = (
        readings.filter("district_id IS NOT NULL")
        .withColumn("month_no", F.month("observed_month"))
        .groupBy("district_id", F.year("observed_month").alias("observed_year"))
        .agg(
            F.expr("count(DISTINCT station_id) AS stations"),
            F.expr(f"array({monthly_means_sql}) AS monthly"),
            F.expr("avg(soil_quality) AS soil_quality"),
        )
        .withColumn("monthly", F.array_compact("monthly"))
    )
    return yearly_df.selectExpr(
        "district_id",
        "observed_year",
        "stations",
        "size(monthly) AS months_covered",
        "if(size(monthly) > 0, aggregate(monthly, 0D, (total, rain) -> total + rain), NULL) AS rainfall_mm",
        "soil_quality",
    )
