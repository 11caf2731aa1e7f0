"""Test that corpus jobs expressible in SQL match their reference queries."""

import duckdb
import pytest

from farmcredit import definitions
from farmcredit.llm import jobs
from farmcredit.sources.raw import raw_path
from tests.expected import assert_same_rows


@pytest.mark.parametrize(
    "job", [jobs.dedup_lines, jobs.dedup_passages, jobs.group_near_duplicates]
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(raw_path(medium_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(definitions.sql(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, medium_dir).toArrow(), expected)
