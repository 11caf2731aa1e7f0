"""Helpers for running the reference SQL and comparing its results with Spark's."""

import math
import os

import duckdb
import numpy as np

from farmcredit import definitions
from farmcredit.sources.raw import SCHEMAS, raw_path


def run_reference_sql(name, data_dir):
    """Run a reference SQL query on the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = raw_path(data_dir, table)
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        return connection.sql(definitions.sql(name)).to_arrow_table()


def get_reference_rows(name, data_dir):
    return run_reference_sql(name, data_dir).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def index_by_key(rows, key):
    """Index rows by a key column, asserting that the key is unique."""
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _sort_key(row):
    """Return a sort key with non-float values first, so floating-point error can't change the order."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _approx_equal(first, second):
    """Compare values, letting doubles differ by one in the ninth decimal, as summation order affects rounding ties."""
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-11, abs_tol=1.1e-9)
    return first == second


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        assert all(
            map(_approx_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def pairwise_auc(labels, risks):
    """Compute AUC by brute force, as the fraction of correctly ranked positive-negative pairs."""
    labels, risks = np.array(labels), np.array(risks)
    return (np.sign(risks[labels == 1][:, None] - risks[labels == 0]).mean() + 1) / 2


def r_squared(labels, risks):
    return 1 - np.mean((np.array(labels) - np.array(risks)) ** 2) / np.var(labels)
