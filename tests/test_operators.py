"""Test the generic operators against brute-force implementations on generated data."""

import random
import statistics
from datetime import date

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farmcredit.operators.joins import (
    find_hot_keys,
    as_of_join,
    lookup_join,
    salted_join,
)
from farmcredit.operators.medians import profile_columns
from farmcredit.operators.metrics import risk_metrics
from farmcredit.operators.missing import handle_missing
from farmcredit.operators.ordering import add_running_totals, with_next_row
from farmcredit.operators.quantiles import exact_quantiles
from farmcredit.sources.local import create_small_dataframe
from tests.expected import pairwise_auc, r_squared

examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
keys = st.sampled_from([None, 1, 1, 1, 2, -3])
measures = (
    st.none()
    | st.floats(-1e9, 1e9)
    | st.sampled_from([0.0, 5.0, 5.000000001, 5.000000002])
)


@examples
@given(st.lists(st.tuples(measures, measures), max_size=30))
@example(
    [(1e8 + step * 2e-8, float(step % 2)) for step in range(10)]
    + [(1e8 + 1, None), (1e8 - 1e-4, None)]
)
@example([(None, 3.0)])
def test_column_profiles_are_exact(spark, pairs):
    df = create_small_dataframe(
        spark, [{"a": a, "b": b} for a, b in pairs], "a double, b double"
    )
    for column_index, profile in enumerate(profile_columns(df, ["a", "b"]).values()):
        non_null_values = [
            pair[column_index] for pair in pairs if pair[column_index] is not None
        ] or [0.0]
        assert (profile.minimum, profile.maximum) == (
            min(non_null_values),
            max(non_null_values),
        )
        assert profile.median == statistics.median(non_null_values)
        assert profile.mean == pytest.approx(
            statistics.fmean(non_null_values), abs=1e-6
        )


@pytest.mark.parametrize("max_cells", [8, 2**16])
def test_quantiles_are_exact_regardless_of_pass_count(spark, monkeypatch, max_cells):
    monkeypatch.setattr("farmcredit.operators.quantiles._MAX_CELLS", max_cells)
    rng = random.Random(1)
    max_value = 2**20
    probabilities = np.array([1e-9, 0.25, 0.5, 0.501, 1.0])
    values = np.sort(
        [
            0,
            max_value,
            *[777] * 300,
            *rng.choices(range(700, 900), k=400),
            *rng.sample(range(max_value), 298),
        ]
    )
    df = create_small_dataframe(
        spark, [{"value": value} for value in values], "value bigint"
    )
    quantiles = exact_quantiles(df, "value", probabilities, max_value)
    assert (
        quantiles.values.tolist()
        == np.unique(np.quantile(values, probabilities, method="inverted_cdf")).tolist()
    )
    assert quantiles.below.tolist() == [
        np.sum(values < value) for value in quantiles.values
    ]
    assert quantiles.equal.tolist() == [
        np.sum(values == value) for value in quantiles.values
    ]


@examples
@given(
    st.dictionaries(
        st.tuples(keys, st.integers(-40, 40)),
        st.integers(0, 9),
        min_size=10,
        max_size=60,
    )
)
def test_running_totals_carry_across_blocks(spark, counts):
    rows = [
        {"key": key, "value": value, "size": size}
        for (key, value), size in counts.items()
    ]
    df = create_small_dataframe(spark, rows, "key int, value int, size bigint")
    totals = add_running_totals(df, "value", ["size"], 7, ["key"]).collect()
    assert len(totals) == len(counts)
    for row in totals:
        group = {value: size for (key, value), size in counts.items() if key == row.key}
        assert row.size_below == sum(
            size for value, size in group.items() if value < row.value
        )
        assert row.size_total == sum(group.values())


def test_next_row_is_found_across_hot_key_blocks(spark):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice([0, rng.randrange(900)]),
            "day": rng.choice([5, rng.randrange(9)]),
            "id": i,
        }
        for i in range(3000)
    ]
    result_df = with_next_row(
        create_small_dataframe(spark, rows, "key int, day int, id int"),
        "key",
        ["day", "id"],
        "next",
    )
    sorted_rows = sorted(rows, key=lambda row: tuple(row.values()))
    expected = [
        (row["id"], next_row["id"] if next_row.get("key") == row["key"] else None)
        for row, next_row in zip(sorted_rows, [*sorted_rows[1:], {}])
    ]
    assert sorted(result_df.select("id", "next.id").collect()) == sorted(expected)


@examples
@given(
    st.lists(
        st.tuples(keys, st.integers(1, 6), st.integers(0, 3)), min_size=5, max_size=25
    )
)
def test_as_of_join_ignores_future_records(spark, entries):
    history = [
        {"key": key, "day": date(2024, 1, day), "made": event_time, "id": i}
        for i, (key, day, event_time) in enumerate(entries)
    ]
    requests = [
        {"key": key, "day": date(2024, 1, day)}
        for key in (None, 1, 1, 2, 4)
        for day in (1, 3, 7)
    ]
    expected = set()
    for key, day in (request.values() for request in requests):
        candidates = [
            (row["made"], row["id"])
            for row in history
            if key is not None and row["key"] == key and row["day"] <= day
        ]
        expected |= {(key, day, *max(candidates))} if candidates else set()
    requests_df = create_small_dataframe(spark, requests, "key int, day date")
    joined_df = as_of_join(
        requests_df,
        create_small_dataframe(spark, history, "key int, day date, made int, id int"),
        "key",
        "day",
        ["made", "id"],
    )
    assert sorted(joined_df.collect()) == sorted(expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_and_broadcast_joins_match_plain_join(spark, monkeypatch, how):
    facts_df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 200 THEN 1 WHEN id < 500 THEN id END AS key"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "id * 2 AS value")
    expected = sorted(
        facts_df.join(lookup_df, "key", how).select("id", "key", "value").collect()
    )
    joined_dfs = [
        salted_join(facts_df, lookup_df, "key", hot=hot_keys, row_id="id", how=how)
        for hot_keys in ([], [1, 250, 999])
    ]
    joined_dfs.append(lookup_join(facts_df, lookup_df, "key", row_id="id", how=how))
    monkeypatch.setattr("farmcredit.operators.joins.MAX_BROADCAST_BYTES", 0)
    joined_dfs.append(lookup_join(facts_df, lookup_df, "key", row_id="id", how=how))
    assert 1 in find_hot_keys(facts_df, "key")
    for joined_df in joined_dfs:
        assert sorted(joined_df.select("id", "key", "value").collect()) == expected


@examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.floats(0, 1) | st.sampled_from([0.2, 0.20001, 1.0])
        ),
        max_size=40,
    )
)
@example([(1, 0.3), (1, 0.6)])
@example([(1, 0.2), (0, 0.2), (0, 0.20001), (1, 0.20002), (0, 0.0), (1, 1.0)])
def test_risk_metrics_match_brute_force(spark, loans):
    rows = [{"loans": 1, "defaults": label, "p": risk} for label, risk in loans]
    metrics = risk_metrics(
        create_small_dataframe(spark, rows, "loans int, defaults int, p double"), "p"
    ).first()
    labels = [label for label, _ in loans]
    risks = [risk for _, risk in loans]
    assert (metrics.loans, metrics.defaults) == (len(labels), sum(labels))
    if len(set(labels)) < 2:
        assert (metrics.r2, metrics.auc) == (None, None)
    else:
        assert (metrics.r2, metrics.auc) == pytest.approx(
            (r_squared(labels, risks), pairwise_auc(labels, risks))
        )


def test_handle_missing_applies_per_column_strategy(spark):
    values = [
        (1.0, 1.0, 1.0, 1.0),
        (1.0, 2.0, 2.0, 2.0),
        (1.0, 9.0, 9.0, 9.0),
        (1.0, None, None, None),
        (None, 99.0, 99.0, 99.0),
    ]
    df = create_small_dataframe(
        spark,
        [dict(zip("abcd", row)) for row in values],
        "a double, b double, c double, d double",
    )
    result_df = handle_missing(df, {"a": "drop", "b": "mean", "c": "median", "d": -7})
    assert result_df.collect() == [
        *((*row, 0) for row in values[:3]),
        (1.0, 4.0, 2.0, -7.0, 3),
    ]
    with pytest.raises(ValueError, match="mode"):
        handle_missing(df, {"a": "mode"})
