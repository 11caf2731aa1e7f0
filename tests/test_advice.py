"""Tests for text generators, the rule-based fallback and response caching."""

import io
import json
import os
import urllib.error
from unittest import mock

import pytest

from farmcredit.models.generators import (
    ACCESS_KEY_ENV_VAR,
    ChatEndpoint,
    EndpointDownError,
    TextRequest,
)
from farmcredit.operators.advice import Advisor, generate_advice
from farmcredit.plans.advice import (
    advise_applicants_with_fallback,
    get_hosted_advisor,
    write_applicant_advice,
    write_farmer_action_plans,
)
from farmcredit.plans.assessments import explain_assessments
from farmcredit.sources.local import create_small_dataframe
from farmcredit.sources.raw import raw_path
from farmcredit.sources.tables import Table
from tests.builders import (
    make_application,
    append_parquet_file,
    make_report,
    stand_in,
    make_stump,
)
from tests.expected import get_reference_rows

# The URL and key are fake; these tests make no network calls.
URL = "https://advice.invalid/chat/completions"
ACCESS_KEY = "not-a-real-key"


def make_stub_client_factory(text, failing=()):
    def factory():
        return lambda request: 1 / 0 if request.key in failing else text

    return factory


def collect_advice(spark, cache_dir, advisor, prompts):
    rows = [
        {"id": key, "prompt": prompt, "fallback": "by rule"}
        for key, prompt in prompts.items()
    ]
    requests_df = create_small_dataframe(
        spark, rows, "id bigint, prompt string, fallback string"
    )
    advice = (
        generate_advice(requests_df, "id", advisor, Table(spark, str(cache_dir)))
        .orderBy("id")
        .collect()
    )
    assert all(
        (row.advice_source == "rules")
        == (row.reply is None)
        == (row.advice == "by rule")
        for row in advice
    )
    return [row.advice for row in advice]


def test_rerun_requests_only_failed_changed_or_new_prompts(spark, tmp_path):
    prompts = {1: "a", -2: "b", 3: "c"}
    first_advisor = Advisor(
        "small",
        make_stub_client_factory("first", failing={-2}),
        threads=2,
        instalments=2,
    )
    assert collect_advice(spark, tmp_path, first_advisor, prompts) == [
        "by rule",
        "first",
        "first",
    ]
    second_advisor = Advisor("small", make_stub_client_factory("second"))
    updated_prompts = prompts | {3: "new figures", 4: "d"}
    assert collect_advice(spark, tmp_path, second_advisor, updated_prompts) == [
        "second",
        "first",
        "second",
        "second",
    ]


def test_cached_responses_are_isolated_per_generator(spark, tmp_path):
    assert collect_advice(
        spark, tmp_path, stand_in("plan {key}"), {1: "a", 7: "b"}
    ) == ["plan 1", "by rule"]
    assert (
        collect_advice(
            spark,
            tmp_path,
            Advisor("small", make_stub_client_factory("real")),
            {1: "a", 7: "b"},
        )
        == ["real"] * 2
    )
    assert collect_advice(spark, tmp_path, None, {1: "a", 7: "b"}) == ["by rule"] * 2


@pytest.mark.parametrize(
    "factory",
    [
        lambda: 1 / 0,
        make_stub_client_factory(" \n"),
        make_stub_client_factory(None),
        make_stub_client_factory("\ud800"),
    ],
    ids=["cannot be set up", "blank", "no text", "broken text"],
)
def test_falls_back_to_rules_on_setup_failure_or_invalid_response(
    spark, tmp_path, factory
):
    assert (
        collect_advice(spark, tmp_path, Advisor("small", factory), {1: "a", 2: "b"})
        == ["by rule"] * 2
    )


def test_applicant_advice_falls_back_to_assessment_explanation(spark, awkward_dir):
    explanations = {
        row.application_id: row.explanation
        for row in explain_assessments(spark, awkward_dir).collect()
        if row.tier != "error"
    }
    for row in advise_applicants_with_fallback(
        spark, awkward_dir, advisor=stand_in("{key}")
    ).collect():
        assert row.advice == (row.reply or explanations[row.application_id])
    assert (
        advise_applicants_with_fallback(spark, awkward_dir)
        .filter("advice_source != 'rules'")
        .isEmpty()
    )
    fallback_rows = write_applicant_advice(spark, awkward_dir).collect()
    assert {row.application_id: row.advice for row in fallback_rows} == explanations
    assert all(
        row.advice_source == "rules" and len(row.advice.split()) < 200
        for row in fallback_rows
    )


def test_falls_back_to_rules_when_access_key_is_missing(
    spark, awkward_dir, settings, caplog
):
    assert get_hosted_advisor(spark) is None
    settings(
        {
            "spark.farmcredit.generator.url": URL,
            "spark.farmcredit.generator.model": "small",
        }
    )
    assert get_hosted_advisor(spark).factory == ChatEndpoint(URL, "small")
    plans = write_farmer_action_plans(spark, awkward_dir).collect()
    assert len(plans) == len(get_reference_rows("build_farm_gold", awkward_dir))
    assert all(row.advice_source == "rules" and row.advice for row in plans)
    assert {row.failure_reason for row in plans} == {
        "not set up: MissingAccessKeyError"
    }
    assert f"MissingAccessKeyError': {len(plans)}" in caplog.text


def mock_hosted_client(response):
    """Build an advisor whose mock transport returns the given text, or raises HTTPError if given a status code."""

    def transport(request, timeout):
        if isinstance(response, int):
            raise urllib.error.HTTPError(
                request.full_url, response, "refused", {}, None
            )
        return {"choices": [{"message": {"content": response}}]}

    def create_client():
        with mock.patch.dict(os.environ, {ACCESS_KEY_ENV_VAR: ACCESS_KEY}):
            return ChatEndpoint(URL, "small", transport)()

    return Advisor("small", create_client)


@pytest.mark.parametrize(
    "writing_job", [write_applicant_advice, write_farmer_action_plans]
)
def test_hosted_responses_are_cached_regardless_of_length(spark, tmp_path, writing_job):
    tables = {
        "loan_applications": [make_application(1)],
        "farm_reports": [make_report(1, 1)],
        "district_conditions": [],
        "forest_nodes": [
            *make_stump("approval", "cibil_score", 600),
            *make_stump("default_risk", "soil_quality", 5),
        ],
    }
    for name, rows in tables.items():
        append_parquet_file(raw_path(tmp_path, name), name, rows)
    long_response = "word " * 250
    runs = [
        (401, "rules", "HTTP 401"),
        (long_response, "generator", None),
        (401, "generator", None),
    ]
    for response, source, reason in runs:
        (row,) = writing_job(
            spark, str(tmp_path), str(tmp_path), advisor=mock_hosted_client(response)
        ).collect()
        assert (row.advice_source, row.failure_reason, row.advice == long_response) == (
            source,
            reason,
            reason is None,
        )
    assert row.asDict().get("is_too_long", True)


@pytest.fixture
def endpoint(monkeypatch):
    """Mock urlopen with a queue of responses (text, HTTP status code or exception) and record the requests."""
    responses, calls = [], []

    def mock_urlopen(request, timeout):
        calls.append(request)
        response = responses.pop(0)
        if isinstance(response, int):
            raise urllib.error.HTTPError(URL, response, "refused", {}, None)
        if isinstance(response, OSError):
            raise response
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": response}}]})
        )

    monkeypatch.setenv(ACCESS_KEY_ENV_VAR, ACCESS_KEY)
    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen)
    return ChatEndpoint(URL, "small", backoff_seconds=0, patience=2)(), responses, calls


def test_endpoint_sends_expected_request_and_retries_transient_errors(endpoint):
    generate, responses, calls = endpoint
    responses += [429, TimeoutError(), "Borrow a little"]
    assert generate(TextRequest(15, "Why?")) == "Borrow a little"
    message = {"role": "user", "content": "Why?"}
    assert json.loads(calls[-1].data) == {
        "model": "small",
        "messages": [message],
        "temperature": 0.7,
        "max_tokens": 400,
    }
    assert calls[-1].get_header("Authorization") == f"Bearer {ACCESS_KEY}"


@pytest.mark.parametrize("answers", [[401], [500, 500, 500]])
def test_endpoint_raises_on_non_retryable_error_or_exhausted_retries(endpoint, answers):
    generate, responses, calls = endpoint
    responses += answers
    with pytest.raises(urllib.error.HTTPError):
        generate(TextRequest(15, "Why?"))
    assert len(calls) == len(answers)


def test_circuit_breaker_opens_after_repeated_timeouts(endpoint):
    generate, responses, calls = endpoint
    responses += [TimeoutError()] * 6
    for expected_error in (TimeoutError, TimeoutError, EndpointDownError):
        with pytest.raises(expected_error):
            generate(TextRequest(15, "Why?"))
    assert len(calls) == 6
