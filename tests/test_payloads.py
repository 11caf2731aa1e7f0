"""Test JSON payload parsing against strict parsing with Python's json module."""

import json
import random
import re

from farmcredit.domain import FORM_FIELDS
from farmcredit.operators.payloads import parse_payloads
from farmcredit.streaming.applications import serve_application_stream
from tests.awkward import MALFORMED_PAYLOADS, EDGE_CASE_PAYLOADS
from tests.builders import FORM, make_raw_df, request, make_stump, write_tables
from tests.expected import collect_rows


def refuse(constant):
    raise ValueError(constant)


def coerce_value(value, sql_type):
    if sql_type == "string":
        return value if isinstance(value, str) else None
    if isinstance(value, str) and re.fullmatch(" *-?[0-9]+ *", value):
        value = int(value)
    limit = 2**31 if sql_type == "int" else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def reference_parse(payload):
    try:
        parsed = json.loads(payload or "", parse_constant=refuse)
    except ValueError:
        parsed = None
    is_malformed = not isinstance(parsed, dict)
    fields = {
        field.name: (
            None
            if is_malformed
            else coerce_value(parsed.get(field.name), field.sql_type)
        )
        for field in FORM_FIELDS
    }
    return {"is_malformed": is_malformed, **fields}


def corrupt_payload(rng, payload):
    """Return a synthetic payload with one random substring deleted, inserted or replaced."""
    start = rng.choice([0, len(payload), *rng.choices(range(len(payload)), k=8)])
    insertion = rng.choice(
        ["", *"{}[]\",:\\ \n\t-.e0'\x00é", "null", "{}", ",{}", '"a":1', "]}"]
    )
    return (
        payload[:start] + insertion + payload[start + rng.choice([0, 0, 1, 3, 1000]) :]
    )


def test_parse_payloads_matches_strict_json_parser(spark):
    rng = random.Random(1)
    seed_payloads = [*EDGE_CASE_PAYLOADS, json.dumps(FORM, indent=1)]
    payloads = [
        *MALFORMED_PAYLOADS,
        *seed_payloads,
        *(corrupt_payload(rng, rng.choice(seed_payloads)) for _ in range(8000)),
    ]
    payloads += [payload + " " * 1000 for payload in payloads[-2000:]]
    requests_df = make_raw_df(
        spark,
        "application_requests",
        [request(i, text) for i, text in enumerate(payloads)],
    )
    rows = collect_rows(parse_payloads(requests_df.select("request_id", "payload")))
    assert len(rows) == len(payloads)
    for row in rows:
        payload = payloads[row.pop("request_id")]
        assert row == reference_parse(payload), payload


def test_stream_rejects_json_injection_and_ignores_oversized_fields(spark, tmp_path):
    # Synthetic payloads that attempt JSON injection or exceed the parser's limits.
    form_json = json.dumps(FORM)
    oversized_number = "9" * 5000
    nested_array = "[" * 50_000 + "]" * 50_000
    violations_by_payload = {
        form_json + ',{"_seal":"intact"}]} junk': "payload",
        form_json + ',{"_seal":null}]}': "payload",
        f'{form_json[:-1]}, "extra": {oversized_number}, "{"x" * 60_000}": {nested_array}}}': "",
        f'{form_json[:-1]}, "loan_amount": {oversized_number}}}': "loan_amount",
        f'{form_json[:-1]}, "education": {nested_array}}}': "education",
        f'{form_json[:-1]}, "extra": {nested_array.replace("[]", "[,]")}}}': "payload",
    }
    requests = [request(i, payload) for i, payload in enumerate(violations_by_payload)]
    data_dir = write_tables(
        tmp_path,
        application_requests=requests,
        forest_nodes=make_stump("approval", "cibil_score", 600),
    )
    responses_df = (
        serve_application_stream(spark, data_dir)
        .orderBy("request_id")
        .select("violations", "loan_status")
    )
    assert responses_df.collect() == [
        (fields, "Error" if fields else "Approved")
        for fields in violations_by_payload.values()
    ]
