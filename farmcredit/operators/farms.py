"""Parsing farm reports into typed records and enriching them with district conditions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmcredit.domain import DISTRICT_MEASURES, REPORTED_MEASURES
from farmcredit.functions.parsing import parse_measure
from farmcredit.operators.joins import lookup_join
from farmcredit.operators.keyed import get_latest_per_key

# A correction has the same timestamp as the report it corrects, and a higher id.
REPORT_ORDER = ("reported_at", "report_id")
RECORD_FIELDS = ("district_id", *REPORTED_MEASURES)


def current_reports(reports: DataFrame) -> DataFrame:
    """Return each farmer's latest report, dropping reports with a null ``farmer_id``."""
    return get_latest_per_key(
        reports.filter("farmer_id IS NOT NULL"), ["farmer_id"], REPORT_ORDER
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse the three measures that farmers report; unparseable values become null."""
    return reports.withColumns(
        {name: parse_measure(name) for name in REPORTED_MEASURES}
    )


def parse_conditions(conditions: DataFrame) -> DataFrame:
    """Return ``district_id`` with its parsed rainfall and soil quality."""
    return conditions.select(
        "district_id", *(parse_measure(name).alias(name) for name in DISTRICT_MEASURES)
    )


def join_district_conditions(
    farms: DataFrame, conditions: DataFrame, row_id: str
) -> DataFrame:
    """Left join parsed district conditions onto farms, keeping unmatched farms."""
    return lookup_join(farms, conditions, "district_id", row_id=row_id)


def reconcile_farm_records(forms: DataFrame, uploads: DataFrame) -> DataFrame:
    """Merge each farmer's parsed report and parsed upload into one record. Either may be missing.

    The upload takes precedence as the ``lead_source`` if it landed after the report was made. ``borrowed_count``
    counts the fields filled from the secondary record, and ``conflict_count`` those where the two differ.
    """
    form = forms.select(
        "farmer_id", *REPORT_ORDER, F.struct(*RECORD_FIELDS).alias("form")
    )
    upload = uploads.select(
        "farmer_id", "landed_at", F.struct(*RECORD_FIELDS).alias("upload")
    )
    prefer_upload = F.expr("form IS NULL OR landed_at > reported_at")
    primary = F.when(prefer_upload, F.col("upload")).otherwise(F.col("form"))
    secondary = F.when(prefer_upload, F.col("form")).otherwise(F.col("upload"))
    pairs = [(primary[name], secondary[name]) for name in RECORD_FIELDS]
    return form.join(upload, "farmer_id", "full").select(
        "farmer_id",
        "report_id",
        F.when(prefer_upload, "upload").otherwise("form").alias("lead_source"),
        *(F.coalesce(*pair).alias(name) for name, pair in zip(RECORD_FIELDS, pairs)),
        sum(
            (value.isNull() & fallback.isNotNull()).cast("int")
            for value, fallback in pairs
        ).alias("borrowed_count"),
        sum(
            F.when(value != fallback, 1).otherwise(0) for value, fallback in pairs
        ).alias("conflict_count"),
    )
