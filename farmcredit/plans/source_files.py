"""Ingest rainfall, soil and loan history CSV files into bronze and typed silver tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farmcredit.catalog import job
from farmcredit.domain import DISTRICT_MEASURES
from farmcredit.functions.parsing import parse_measure
from farmcredit.operators.weather import sanitized_measure_columns
from farmcredit.plans.uploads import publish_bronze
from farmcredit.session import map_concurrently
from farmcredit.sources.raw import SCHEMAS
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import resolve_output_dir

SOURCES = ("district_conditions", "station_readings", "loan_history")

_RECORD_COLUMNS = """source_name record_id bronze_rows district_id district_name station_id observed_on received_at
    rainfall_mm soil_quality farmer_id issued_on principal term_months defaulted""".split()


def _cast_to_schema(bronze_df: DataFrame, source: str, schema: StructType) -> DataFrame:
    typed_df = bronze_df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in schema)
    )
    if source == "district_conditions":
        return typed_df.withColumns(
            {name: parse_measure(name) for name in DISTRICT_MEASURES}
        )
    return (
        typed_df.withColumns(sanitized_measure_columns())
        if source == "station_readings"
        else typed_df
    )


def _load_source(
    spark: SparkSession, landing_dir: str, output_dir: str, source: str
) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[source])
    key, *value_columns = schema.names
    bronze_df = publish_bronze(
        spark, f"{landing_dir}/{source}", f"{output_dir}/{source}", schema.names
    )
    grouped = _cast_to_schema(bronze_df, source, schema).groupBy(key)
    silver_df = grouped.agg(
        F.count("*").alias("bronze_rows"),
        F.max(F.struct(*value_columns)).alias("record"),
    )
    published_df = Table(spark, f"{output_dir}/{source}_silver").replace(
        silver_df.select(key, "record.*", "bronze_rows")
    )
    return published_df.withColumns(
        {"source_name": F.lit(source), "record_id": F.col(key)}
    )


@job
def load_source_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files of district conditions, station readings and loans into bronze and typed silver tables.

    Each source is read from ``<landing_dir>/<source>``; column order may vary between files.
    Returns one row per source and record, keyed by the first column of the source's schema. ``bronze_rows`` counts
    the record's rows before deduplication. Values that fail to cast and out-of-range rainfall or soil values
    become null; nothing is imputed.

    Overwrites the tables ``<source>_bronze``, ``<source>_quarantine`` and ``<source>_silver``.
    """
    load = partial(
        _load_source, spark, landing_dir, resolve_output_dir(spark, output_dir)
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, map_concurrently(spark, load, SOURCES)).select(_RECORD_COLUMNS)
