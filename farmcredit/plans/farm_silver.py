"""Silver layer: clean farm reports and compute data quality metrics."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import MEASURES, REPORTED_MEASURES
from farmcredit.functions.parsing import is_blank, parse_measure
from farmcredit.functions.times import truncate_to_month
from farmcredit.operators.changes import mark_initial_load, latest_with_change_kind
from farmcredit.operators.farms import REPORT_ORDER, current_reports, parse_reports
from farmcredit.operators.keyed import deduplicate, get_latest_per_key
from farmcredit.operators.missing import DROP, MEAN, MEDIAN, handle_missing
from farmcredit.plans import inputs
from farmcredit.plans.layers import publish_silver
from farmcredit.sources.deliveries import split_at_cutoffs
from farmcredit.sources.raw import read_raw
from farmcredit.sources.tables import KeyedTable
from farmcredit.sources.workspace import materialize, resolve_output_dir

BATCH_CUTOFFS = ("2025-01-01", "2025-07-01")
DEFAULT_STRATEGIES = {
    "crop_yield_kg_ha": DROP,
    "farm_size_ha": MEAN,
    "fertilizer_kg": 0.0,
    "rainfall_mm": MEDIAN,
    "soil_quality": MEDIAN,
}
_QUANTILE_ACCURACY = 2000


@job
def build_farm_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean reports into one typed row per farmer, with district conditions joined and missing measures imputed.

    Uses each farmer's latest report by event time, regardless of arrival time. A measure that is not a plain
    number is treated as missing and imputed with the median over all farms, with no fallback to older reports.
    ``filled_count`` is the number of imputed measures in the row.

    Overwrites the ``farms_silver`` table.
    """
    return publish_silver(
        inputs.current_farms(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


@job
def fill_missing_by_strategy(
    spark: SparkSession,
    data_dir: str,
    strategies: Mapping[str, str | float] | None = None,
) -> DataFrame:
    """Handle missing values with a per-measure strategy: ``drop``, ``mean``, ``median`` or a constant.

    An alternative to the silver layer's median imputation. Returns one row per retained farmer. By default, drops
    farms without a yield and imputes size with the mean, fertilizer with 0, and rainfall and soil with medians.
    """
    farms = materialize(
        inputs.current_farms(spark, data_dir).select("farmer_id", *MEASURES)
    )
    return handle_missing(farms, strategies or DEFAULT_STRATEGIES)


@job
def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's 1st, 50th and 99th percentiles and count its nulls in a single pass.

    Returns one row per measure, computed over current farms before imputation. Each estimate is an observed
    value within 0.05% of the target rank.
    """

    def build_summary_sql(name: str) -> str:
        quantiles = (
            f"percentile_approx({name}, array(0.01, 0.5, 0.99), {_QUANTILE_ACCURACY})"
        )
        return f"struct(count({name}) AS present, count_if({name} IS NULL) AS missing, {quantiles} AS quantiles)"

    summaries = inputs.current_farms(spark, data_dir).selectExpr(
        *(f"{build_summary_sql(name)} AS {name}" for name in MEASURES)
    )
    return summaries.unpivot([], list(MEASURES), "measure_name", "summary").selectExpr(
        "measure_name",
        "summary.present AS present_count",
        "summary.missing AS missing_count",
        "summary.quantiles[0] AS p01",
        "summary.quantiles[1] AS p50",
        "summary.quantiles[2] AS p99",
    )


@job
def farm_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, unparseable and valid raw values per month and measure.

    Profiles the raw data because imputation masks bad input. Each report is counted once in the month it was
    received, including superseded reports and those without a farmer id.
    """
    reports = read_raw(spark, data_dir, "farm_reports").withColumn(
        "received_month", truncate_to_month("received_at")
    )
    measure_values = (
        deduplicate(
            reports.select("report_id", "received_month", *REPORTED_MEASURES),
            "report_id",
        )
        .unpivot("received_month", list(REPORTED_MEASURES), "measure_name", "text")
        .withColumns({"blank": is_blank("text"), "value": parse_measure("text")})
    )
    return measure_values.groupBy("received_month", "measure_name").agg(
        F.expr("count(*) AS reports"),
        F.expr("count_if(text IS NULL) AS null_count"),
        F.expr("count_if(blank) AS blank_count"),
        F.expr("count_if(NOT blank AND value IS NULL) AS unreadable_count"),
        F.expr("count(value) AS usable_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )


def current_farms(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``merge_farm_updates``."""
    merge_fn = partial(latest_with_change_kind, key="farmer_id", order=REPORT_ORDER)
    return KeyedTable(spark, f"{output_dir}/current_farms", ["farmer_id"], merge_fn)


@job
def merge_farm_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[str] = BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert each farmer's latest report into the ``current_farms`` table, one batch at a time.

    A newer report replaces the entire row; a late-arriving older report is ignored. Measures are parsed but not
    imputed, and ``change_kind`` compares each row with the initial load.

    The ascending ``cut_offs`` split reports into batches by arrival time. A new table is initialized
    from the first batch, and all other batches are upserted. Once the table exists, ``data_dir``
    only needs to contain new reports, and only those are written.
    """
    table = current_farms(spark, resolve_output_dir(spark, output_dir))
    reports = read_raw(spark, data_dir, "farm_reports").filter("farmer_id IS NOT NULL")
    batches = [
        batch.select(*inputs.REPORT_COLUMNS)
        for batch in split_at_cutoffs(reports, "received_at", cut_offs)
    ]
    if not table.exists():
        table.merge(
            mark_initial_load(
                parse_reports(current_reports(batches.pop(0))), "report_id"
            )
        )
    for batch in batches:
        table.upsert(parse_reports(batch))
    merged = table.read()
    return merged.select(
        "farmer_id",
        "report_id",
        "district_id",
        "reported_at",
        *REPORTED_MEASURES,
        "change_kind",
    )


@job
def farm_yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each farmer's yearly yields into credit features: latest, mean, minimum, stddev and trend.

    Each year uses the latest report with a parseable yield. Returns one row per farmer with at least one such
    year. The trend is the least-squares slope in kg/ha per year, or null if there is only one year.
    """
    yield_reports = (
        read_raw(spark, data_dir, "farm_reports")
        .withColumns(
            {
                "year": F.year("reported_at"),
                "harvest": parse_measure("crop_yield_kg_ha"),
            }
        )
        .filter("farmer_id IS NOT NULL AND harvest IS NOT NULL")
        .select("farmer_id", "year", *REPORT_ORDER, "harvest")
    )
    yearly_yields = get_latest_per_key(
        yield_reports, ["farmer_id", "year"], REPORT_ORDER
    )
    return yearly_yields.groupBy("farmer_id").agg(
        F.expr("int(count(*)) AS years_reported"),
        F.expr("max(year) AS last_year"),
        F.expr("max_by(harvest, year) AS last_yield"),
        F.expr("avg(harvest) AS mean_yield"),
        F.expr("min(harvest) AS worst_yield"),
        F.expr("round(stddev_pop(harvest), 6) AS yield_spread"),
        F.expr("round(regr_slope(harvest, year), 6) AS yield_trend"),
    )
