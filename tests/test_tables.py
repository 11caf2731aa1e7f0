"""Tests for stored tables: atomic writes, idempotent reruns and persisted job output."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from farmcredit.operators.keyed import get_latest_per_key
from farmcredit.plans.assessments import assess_applications, upsert_latest_assessment
from farmcredit.plans.experiments import log_experiment_runs
from farmcredit.plans.farm_silver import build_farm_silver, merge_farm_updates
from farmcredit.plans.intake import validate_applications
from farmcredit.plans.uploads import score_csv_to_gold
from farmcredit.sources.tables import KeyedTable, Table
from farmcredit.sources.workspace import materialize, resolve_output_dir, get_shared_dir
from tests.builders import make_application, make_report, make_stump, write_tables
from tests.expected import assert_same_rows, run_reference_sql, collect_rows


def ids(table):
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_batches_append_idempotently_to_latest_snapshot(spark, tmp_path, file_format):
    table = Table(spark, str(tmp_path / "table"), file_format)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(90, 99), 0)
    table.replace(spark.range(2))
    for batch_id in (1, 2, 2):
        table.append(spark.range(10 * batch_id, 10 * batch_id + 1), batch_id)
    assert ids(Table(spark, table.path)) == [0, 1, 10, 20]
    assert table.superseded() == [
        f"{table.path}/{name}" for name in ("00000001-batch-0", "00000004-batch-2")
    ]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], lambda df: df)
    table.merge(spark.range(3))
    with pytest.raises(PySparkException, match="executor lost"):
        table.merge(
            spark.range(3, 99).selectExpr(
                "if(id < 98, id, raise_error('executor lost')) AS id"
            )
        )
    assert ids(table) == [0, 1, 2]
    table.merge(spark.range(3, 4))
    assert ids(table) == [0, 1, 2, 3]


def test_upserts_are_consistent_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        lambda df: get_latest_per_key(df, ["key"], ["id"]),
        max_batches=2,
    )
    for new_id, expected_ids, num_versions in (
        (4, [4], 1),
        (2, [4], 2),
        (7, [4, 7], 1),
        (6, [6, 7], 2),
    ):
        table.upsert(spark.range(new_id, new_id + 1).selectExpr("id % 2 AS key", "id"))
        assert (ids(table), len(Table(spark, str(tmp_path)).live_versions())) == (
            expected_ids,
            num_versions,
        )


def test_small_upsert_does_not_rewrite_or_shuffle_table(spark, tmp_path):
    input_counts = []

    def deduplicate(df):
        input_counts.append(df.count())
        return get_latest_per_key(df, ["key"], ["id"])

    table = KeyedTable(spark, str(tmp_path), ["key"], deduplicate)
    table.merge(spark.range(1000).selectExpr("nullif(id, 0) AS key", "id"))
    assert (
        table.upsert(spark.sql("SELECT bigint(NULL) AS key, 1000L AS id")).count() == 1
    )
    assert ids(table) == list(range(1, 1001)) and input_counts == [1000, 1, 2]


def test_last_batch_can_be_replayed_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 4):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert ids(table) == [0, 1, 2, 3, 4]
    assert [version.depth for version in table.live_versions()] == [0, 2]


def test_expire_removes_only_old_versions_from_current_run(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    # Simulate a version left behind by an earlier run.
    (tmp_path / "00000001-whole").mkdir()
    for size in range(4):
        table.replace(spark.range(size, numPartitions=1))
    for num_to_keep, expected_versions in (
        (9, [1, 2, 3, 4, 5]),
        (1, [1, 4, 5]),
        (0, [1, 5]),
    ):
        table.expire(num_to_keep)
        assert (
            sorted(int(version_dir.name[:8]) for version_dir in tmp_path.iterdir())
            == expected_versions
        )
    assert ids(table) == [0, 1, 2]


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert materialize(spark.range(5)).count() == 5
    assert list(tmp_path.glob("*/rdd-*")) and str(tmp_path) in resolve_output_dir(
        spark, None
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


@pytest.mark.parametrize(
    "storing_job",
    [
        assess_applications,
        upsert_latest_assessment,
        merge_farm_updates,
        log_experiment_runs,
        score_csv_to_gold,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, storing_job):
    storing_job(spark, awkward_dir, str(tmp_path))
    rerun_df = storing_job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        rerun_df.toArrow(), run_reference_sql(storing_job.__name__, awkward_dir)
    )


def test_later_batch_is_fully_merged_regardless_of_received_time(spark, tmp_path):
    nodes = make_stump("approval", "cibil_score", 600)
    for name, person_ids in (("first", {1: 1, 2: 2}), ("second", {3: 2, 4: 3})):
        reports = [
            make_report(row_id, person_id) for row_id, person_id in person_ids.items()
        ]
        applications = [
            make_application(row_id, applicant_id=person_id)
            for row_id, person_id in person_ids.items()
        ]
        data_dir = write_tables(
            tmp_path / name,
            farm_reports=reports,
            loan_applications=applications,
            forest_nodes=nodes,
        )
        merged_dfs = [
            job(spark, data_dir, str(tmp_path))
            for job in (merge_farm_updates, upsert_latest_assessment)
        ]
    for df in merged_dfs:
        changes = sorted((*row[:2], row.change_kind) for row in df.collect())
        assert changes == [(1, 1, "kept"), (2, 3, "updated"), (3, 4, "inserted")]


def test_invalid_applications_are_quarantined_with_original_values(spark, tmp_path):
    invalid = make_application(
        2, education="graduate", cibil_score=250, remarks="by post"
    )
    validate_applications(
        spark,
        write_tables(tmp_path, loan_applications=[make_application(1), invalid] * 2),
        str(tmp_path),
    )
    assert collect_rows(Table(spark, f"{tmp_path}/applications_valid").read()) == [
        make_application(1, remarks=None)
    ]
    assert collect_rows(Table(spark, f"{tmp_path}/applications_quarantine").read()) == [
        invalid | {"violations": "education,cibil_score"}
    ]


def test_silver_stores_its_fill_values(spark, tmp_path):
    reports = [
        make_report(i, i, farm_size_ha=size)
        for i, size in enumerate(["1", "2.5", "4 ha", "8", "100"])
    ]
    build_farm_silver(
        spark, write_tables(tmp_path, farm_reports=reports), str(tmp_path)
    )
    fill_values = (
        Table(spark, f"{tmp_path}/farms_silver")
        .current()
        .notes()["scales"]["fill_values"]
    )
    assert (fill_values["farm_size_ha"], fill_values["rainfall_mm"]) == (5.25, 0.0)
