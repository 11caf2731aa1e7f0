"""Raw input tables, each stored as Parquet at ``<data_dir>/<name>.parquet`` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from farmcredit.domain import FORM_FIELDS

_FORM_SCHEMA = ", ".join(f"{field.name} {field.sql_type}" for field in FORM_FIELDS)

SCHEMAS = {
    "loan_applications": f"""
        application_id bigint, applicant_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz,
        {_FORM_SCHEMA}, remarks string""",
    "application_requests": """
        request_id bigint, applicant_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz,
        payload string""",
    "past_decisions": f"decision_id bigint, applicant_id bigint, decided_on date, {_FORM_SCHEMA}, approved int",
    "farm_reports": """
        report_id bigint, farmer_id bigint, district_id bigint, reported_at timestamp_ntz,
        received_at timestamp_ntz, crop string, farm_size_ha string, fertilizer_kg string,
        crop_yield_kg_ha string, remarks string""",
    "crop_yield_files": "file_name string, landed_at timestamp_ntz, csv_text string",
    "district_conditions": "district_id bigint, district_name string, rainfall_mm string, soil_quality string",
    "station_readings": """
        reading_id bigint, station_id bigint, district_id bigint, observed_on date,
        received_at timestamp_ntz, rainfall_mm double, soil_quality double""",
    "loan_history": """
        loan_id bigint, farmer_id bigint, issued_on date, principal bigint, term_months int, defaulted int""",
    "forest_nodes": """
        node_id bigint, model_name string, tree_no int, node_no int, feature string, threshold double,
        left_no int, right_no int, count_0 bigint, count_1 bigint""",
    "experiment_runs": """
        run_id bigint, experiment_id bigint, logged_at timestamp_ntz, run_state string, model_family string,
        params array<struct<name: string, val: string>>, metrics array<struct<name: string, val: double>>,
        model_path string""",
    "farm_actions": "action_id bigint, measure_name string, amount double, max_uses int, wording string",
}


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table without cleaning or deduplication."""
    return spark.read.schema(SCHEMAS[name]).parquet(raw_path(data_dir, name))
