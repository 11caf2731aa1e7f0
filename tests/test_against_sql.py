"""Tests that every job expressible in SQL matches its reference query on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farmcredit import definitions
from farmcredit.catalog import get_jobs
from tests.builders import stand_in
from tests.expected import assert_same_rows, run_reference_sql

FULL_SQL_REFERENCE_JOBS = sorted(get_jobs().keys() & definitions.names())
# Maps each job with free-text columns to the reference query for its remaining columns.
PARTIAL_SQL_REFERENCES = {
    "explain_assessments": "assessment_codes",
    "build_applicant_prompts": "applicant_prompt_details",
    "advise_applicants_with_fallback": "applicant_dry_run_replies",
    "advise_farmers_with_fallback": "farmer_dry_run_replies",
    "publish_farmer_report": "farmer_report_figures",
    "serve_application_stream": "request_decisions",
}
OPTIONS = {
    "advise_applicants_with_fallback": {
        "advisor": stand_in("{key}|{temperature}|{max_tokens}")
    },
    "advise_farmers_with_fallback": {"advisor": stand_in("plan {key}")},
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected jobs, keyed by name. Small jobs are latency-bound, so they run concurrently."""
    job_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run, get_jobs()[name], spark, data_dir)
            for name in dict.fromkeys(job_names)
        }
        pool.shutdown(cancel_futures=True)


def run(function, spark, data_dir):
    return function(spark, data_dir, **OPTIONS.get(function.__name__, {})).toArrow()


@pytest.mark.parametrize("name", FULL_SQL_REFERENCE_JOBS)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_reference_sql(name, data_dir))


@pytest.mark.parametrize("name", PARTIAL_SQL_REFERENCES)
def test_job_matches_reference_sql_and_populates_text_columns(results, data_dir, name):
    actual = results[name].result()
    expected = run_reference_sql(PARTIAL_SQL_REFERENCES[name], data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert all(
        text
        for row in actual.drop_columns(expected.column_names).to_pylist()
        for text in row.values()
    )
