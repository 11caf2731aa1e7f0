"""Builders for synthetic raw rows with sensible defaults, and helpers that write them to Parquet."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farmcredit.operators.advice import Advisor
from farmcredit.sources.local import create_small_dataframe
from farmcredit.sources.raw import SCHEMAS, raw_path

NOON = datetime(2024, 6, 1, 12)
FORM = {
    "education": "Graduate",
    "self_employed": "Salaried",
    "no_of_dependents": 2,
    "income_annum": 5_000_000,
    "loan_amount": 10_000_000,
    "loan_term": 12,
    "cibil_score": 700,
    "residential_assets_value": 5_000_000,
    "commercial_assets_value": 0,
    "luxury_assets_value": 0,
    "bank_asset_value": 0,
}


def make_application(application_id, **overrides):
    ids = {"application_id": application_id, "applicant_id": application_id}
    return {**ids, "submitted_at": NOON, "received_at": NOON, **FORM, **overrides}


def make_decision(decision_id, approved, **overrides):
    return {
        "decision_id": decision_id,
        "applicant_id": decision_id,
        **FORM,
        "approved": approved,
        **overrides,
    }


def request(request_id, payload, **overrides):
    ids = {"request_id": request_id, "applicant_id": request_id}
    return {
        **ids,
        "submitted_at": NOON,
        "received_at": NOON,
        "payload": payload,
        **overrides,
    }


def make_report(report_id, farmer_id, **overrides):
    measures = {"farm_size_ha": "2", "fertilizer_kg": "100", "crop_yield_kg_ha": "2000"}
    ids = {"report_id": report_id, "farmer_id": farmer_id, "district_id": 1}
    return {
        **ids,
        "reported_at": NOON,
        "received_at": NOON,
        "crop": "rice",
        **measures,
        **overrides,
    }


def make_reading(reading_id, station_id, **overrides):
    ids = {"reading_id": reading_id, "station_id": station_id, "district_id": 1}
    return {
        **ids,
        "observed_on": date(2024, 5, 31),
        "received_at": NOON,
        "rainfall_mm": 50.0,
        **overrides,
    }


def make_loan(loan_id, farmer_id, defaulted, **overrides):
    terms = {"issued_on": date(2024, 7, 1), "principal": 100_000, "term_months": 12}
    return {
        "loan_id": loan_id,
        "farmer_id": farmer_id,
        **terms,
        "defaulted": defaulted,
        **overrides,
    }


def action(action_id, measure_name, amount):
    return {
        "action_id": action_id,
        "measure_name": measure_name,
        "amount": amount,
        "max_uses": 2,
        "wording": "Try",
    }


def stand_in(template):
    """Return a stub advisor that formats a template with the request's fields and fails for keys divisible by 7."""

    def generate(advice_request):
        if advice_request.key % 7 == 0:
            raise ConnectionError
        return template.format_map(advice_request._asdict())

    return Advisor("stand-in", lambda: generate)


def make_tree(model_name, tree_no, spec, node_no=0):
    """Build node rows from nested tuples: a leaf is (count_0, count_1), a split (feature, threshold, left, right)."""
    ids = {
        "node_id": tree_no * 10_000 + node_no,
        "model_name": model_name,
        "tree_no": tree_no,
        "node_no": node_no,
    }
    if len(spec) == 2:
        split = {"feature": "", "threshold": 0.0, "left_no": -1, "right_no": -1}
        return [{**ids, **split, "count_0": spec[0], "count_1": spec[1]}]
    left, right = (
        make_tree(model_name, tree_no, spec[1 + side], 2 * node_no + side)
        for side in (1, 2)
    )
    split = {
        "feature": spec[0],
        "threshold": float(spec[1]),
        "left_no": 2 * node_no + 1,
        "right_no": 2 * node_no + 2,
    }
    counts = {name: left[0][name] + right[0][name] for name in ("count_0", "count_1")}
    return [{**ids, **split, **counts}, *left, *right]


def make_stump(model_name, feature, threshold):
    """Build a single-split forest that predicts 0.1 at or below the threshold and 0.95 above it."""
    return make_tree(model_name, 0, (feature, threshold, (9, 1), (1, 19)))


def make_raw_df(spark, table, rows):
    return create_small_dataframe(spark, rows, SCHEMAS[table])


def append_parquet_file(table_dir, table, rows):
    """Write a raw table's rows to a new Parquet file in the directory."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    staging_path = Path(table_dir, ".arriving")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), staging_path)
    staging_path.rename(Path(table_dir, f"{uuid.uuid4().hex}.parquet"))


def write_tables(data_dir, **tables):
    """Write all raw tables, empty where no rows are given, and return the data directory."""
    for name in SCHEMAS:
        append_parquet_file(raw_path(data_dir, name), name, tables.get(name, []))
    return str(data_dir)
