"""Test the query plan properties that keep the jobs fast on large and skewed data."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farmcredit.domain import FARM_SCORE, MEASURES, REPORTED_MEASURES
from farmcredit.functions.form import violations
from farmcredit.operators import assessment
from farmcredit.operators.actions import FarmAction, rank_actions
from farmcredit.operators.joins import find_hot_keys, as_of_join, salted_join
from farmcredit.operators.keyed import get_top_k_per_key
from farmcredit.operators.ordering import with_next_row
from farmcredit.operators.population import (
    RANGES_PER_PAGE,
    rank_raw_scores,
    score_farms,
)
from farmcredit.plans import inputs
from farmcredit.plans.applicant_trends import monthly_rejection_reasons
from farmcredit.plans.default_monitoring import (
    default_model_metrics,
    default_risk_response_curves,
)
from farmcredit.plans.farm_gold import build_farm_gold
from farmcredit.plans.farmer_report import plan_steps_to_target_score, rank_farm_actions
from farmcredit.plans.layers import read_gold
from farmcredit.plans.lending import (
    drought_stress_test,
    score_at_loan_issue,
    shortlist_thin_file_farms,
)
from farmcredit.sources.raw import read_raw
from farmcredit.sources.workspace import materialize_as_parquet
from farmcredit.streaming.applications import process_requests
from tests.builders import action, make_raw_df
from tests.expected import assert_same_rows, run_reference_sql

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def longest_method_of(capsys, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def get_max_method_size(df):
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    return get_max_method_size


@pytest.fixture(scope="module")
def gold_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("gold"))
    build_farm_gold(spark, awkward_dir, output_dir)
    return output_dir


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_forms_are_scored_once_and_unused_columns_are_pruned(spark, small_dir, plan_of):
    plan = plan_of(monthly_rejection_reasons(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "remarks" not in plan
    assert "first(luxury_assets_value" not in plan


def test_payload_is_not_reparsed_per_field(spark, small_dir, plan_of):
    forest = inputs.load_stored_forest(spark, small_dir, "approval", None)
    plan = plan_of(
        process_requests(read_raw(spark, small_dir, "application_requests"), forest)
    )
    assert (plan.count("sha2"), plan.count("from_json")) == (1, 3)


def test_form_validation_filters_are_pushed_down(spark, small_dir, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*)ReadSchema",
        plan_of(inputs.load_labelled_decisions(spark, small_dir)),
    )[1]
    assert "GreaterThanOrEqual(income_annum,100000)" in pushed_filters


@pytest.mark.parametrize("what_if", [rank_farm_actions, plan_steps_to_target_score])
def test_what_if_scenarios_are_scored_without_shuffle(
    spark, awkward_dir, gold_dir, plan_of, what_if
):
    assert "Exchange" not in plan_of(what_if(spark, awkward_dir, gold_dir))


@pytest.mark.parametrize(
    "analysis",
    [
        rank_farm_actions,
        drought_stress_test,
        default_risk_response_curves,
        default_model_metrics,
        score_at_loan_issue,
    ],
)
def test_analyses_on_published_gold_match_reference_sql(
    spark, awkward_dir, gold_dir, analysis
):
    result_df = analysis(spark, awkward_dir, gold_dir=gold_dir)
    assert_same_rows(
        result_df.toArrow(), run_reference_sql(analysis.__name__, awkward_dir)
    )


def test_shortlist_applies_partial_window_group_limit_before_shuffle(
    spark, awkward_dir, gold_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(shortlist_thin_file_farms(spark, awkward_dir, gold_dir)),
    )


def test_hot_key_is_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "0 AS moment"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS value")
    assert largest_task_share(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_task_share(
            salted_join(
                skewed_df,
                lookup_df,
                "key",
                hot=find_hot_keys(skewed_df, "key"),
                row_id="id",
            )
        )
        < 0.15
    )
    assert (
        largest_task_share(
            with_next_row(skewed_df.fillna(2), "key", ["moment", "id"], "next").dropna()
        )
        < 0.15
    )


def make_dated_rows(spark, key):
    return spark.range(30_000).selectExpr(
        f"{key} AS key", "DATE '2024-01-01' + int(id % 10) AS day", "id"
    )


def test_as_of_join_without_skew_has_one_shuffle_and_no_hot_key_branch(spark, plan_of):
    df = make_dated_rows(spark, "id DIV 3")
    plan = plan_of(as_of_join(df, df, "key", "day", ["id"]))
    assert (plan.count("Range"), plan.count("Exchange")) == (2, 1)


def test_as_of_join_preaggregates_hot_keys_by_day(spark, plan_of):
    df = make_dated_rows(spark, "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    joined_df = as_of_join(df, df, "key", "day", ["id"])
    assert (
        len(re.findall(r"Exchange hashpartitioning\(key#\w+, day#", plan_of(joined_df)))
        == 2
    )
    assert joined_df.selectExpr("count_if(key = 0)", "count(*)").first() == (10, 10_010)


def test_ranking_1000_actions_matches_scoring_expression_with_constant_plan_size(
    spark, gold_dir, plan_of
):
    gold = read_gold(spark, gold_dir)
    actions = [
        action(i, MEASURES[i % 5], (i * 37 % 1000 - 200) / 8) for i in range(1000)
    ]
    few_actions_df, many_actions_df = (
        rank_actions(
            gold.farms, gold.population, [FarmAction(**row) for row in actions[:count]]
        )
        for count in (2, 1000)
    )
    assert len(re.sub(r"\d", "", plan_of(many_actions_df))) == len(
        re.sub(r"\d", "", plan_of(few_actions_df))
    )

    pairs_df = gold.farms.withColumnRenamed(FARM_SCORE, "own").join(
        make_raw_df(spark, "farm_actions", actions)
    )
    adjusted_df = pairs_df.withColumns(
        {
            name: F.expr(f"{name} + if(measure_name = '{name}', amount, 0)")
            for name in MEASURES
        }
    )
    improved_df = (
        gold.population.score(adjusted_df)
        .withColumnRenamed(FARM_SCORE, "new_score")
        .filter("new_score > own")
    )
    expected_df = get_top_k_per_key(
        improved_df, ["farmer_id"], [F.desc("new_score"), "action_id"], 3, "action_rank"
    )
    columns = ["farmer_id", "action_rank", "action_id", "new_score"]
    assert_same_rows(
        many_actions_df.select(columns).toArrow(), expected_df.select(columns).toArrow()
    )


def test_percentile_pages_stay_small_and_partitions_balanced_with_outlier_and_skew(
    spark, settings
):
    rng, size = np.random.default_rng(5), 60_000
    measures = {name: np.full(size, 5.0) for name in MEASURES}
    for name in REPORTED_MEASURES:
        measures[name][size // 3 :] = [
            *rng.uniform(0, 1e6, 2 * size // 3 - 1),
            999_999_999,
        ]
    gold = score_farms(
        spark.createDataFrame(pa.table({"id": np.arange(size), **measures}))
    )
    index_df = materialize_as_parquet(
        gold.population.percentile_index(rank_raw_scores(gold.farms))
    )
    page_sizes_df = index_df.groupBy("level", "page").count()
    assert page_sizes_df.agg(F.max("level"), F.max("count")).first() == (
        1,
        RANGES_PER_PAGE,
    )

    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings({"spark.sql.shuffle.partitions": "32"})
    percentiles_df = gold.population.look_up_percentile(gold.farms, index_df, "id")
    assert largest_task_share(percentiles_df) < 0.15
    ticks, percentiles = (
        column.to_numpy()
        for column in percentiles_df.select("raw_ticks", "percentile").toArrow().columns
    )
    count_below, count_at_or_below = (
        np.searchsorted(np.sort(ticks), ticks, side) for side in ("left", "right")
    )
    assert (
        len(ticks) == size
        and (percentiles == (count_below + count_at_or_below) / 2 / size).all()
    )


def test_explanation_codegen_stays_within_jit_limit(
    spark, awkward_dir, longest_method_of
):
    forest = inputs.load_stored_forest(spark, awkward_dir, "approval", None)
    explained_df = assessment.explain(
        inputs.load_assessed_applications(spark, awkward_dir, forest, categories=True)
    )
    outcome_columns = (
        "p_approved",
        *assessment.DECISION_COLUMNS,
        "reasons",
        "explanation",
    )
    output_df = explained_df.select(
        "application_id", *forest.headline(), violations(), *outcome_columns
    )
    assert longest_method_of(output_df) <= MAX_JIT_METHOD_BYTES


def test_percentile_lookup_codegen_stays_within_jit_limit(
    spark, awkward_dir, longest_method_of
):
    farms_df = materialize_as_parquet(inputs.current_farms(spark, awkward_dir))
    gold = score_farms(farms_df)
    population = gold.population
    index_df = materialize_as_parquet(
        population.percentile_index(rank_raw_scores(gold.farms))
    )
    percentiles_df = population.look_up_percentile(
        population.score(population.fill(farms_df)), index_df, "report_id"
    )
    assert longest_method_of(percentiles_df) <= MAX_JIT_METHOD_BYTES
