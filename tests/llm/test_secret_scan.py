"""Tests that the trigram-indexed secret scan misses no matches. All credentials here are fake."""

import hashlib
import random
import re

import pytest

from farmcredit.llm import jobs
from farmcredit.llm.secret_scan import (
    PLACEHOLDER,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from farmcredit.llm.trigrams import (
    build_index,
    posting_key,
    search_index,
    build_trigram_query,
)
from farmcredit.operators import joins
from farmcredit.sources.workspace import materialize_as_parquet
from tests.expected import index_by_key, collect_rows
from tests.llm.samples import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)

FAKE_SECRETS = {
    "assign": "API_Key' : \"made-up.value",
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 12,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nmade+up\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "made-up-" * 2 + "x",
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": "eyJ{0}.eyJ{0}.{0}".format("x" * 8),
    "bearer": "Bearer " + "x" * 24,
    "url_login": "https://made:up@",
}
BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def reference_spans(text):
    """Match every base rule against the full text and return the spans sorted by start offset."""
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "pattern, clauses",
    [
        ("AKIA[A-Z0-9]+", [{b"akia"}]),
        ("(?i)api_?key", [{b"apikey", b"api_key"}]),
        (r"foo\d+(bar|baz)", [{b"foo"}, {b"bar", b"baz"}]),
        (r"(one\w+|x.*three)+", [{b"one", b"three"}]),
        ("(foo|x)", []),
        ("(foo)*", []),
        ("[^a]bc", []),
        ("[0-9a-f]{24,}", []),
    ],
)
def test_trigram_query_contains_required_literals(pattern, clauses):
    assert build_trigram_query(pattern) == clauses


def test_trigram_query_has_no_false_negatives_for_random_patterns():
    rng = random.Random(3)

    def make_pattern(depth):
        if not depth:
            return rng.choice(
                [
                    "a",
                    "b",
                    "aB",
                    "abé",
                    "bab",
                    "[ab]",
                    "[^a]",
                    "[a-b]",
                    ".",
                    r"\b",
                    "(?=a)",
                ]
            )
        template = rng.choice(
            [
                "{}{}",
                "{}{}",
                "(?:{}|{})",
                "({})?{}",
                "(?:{})+{}",
                "(?:{}){{2}}{}",
                "(?i:{}){}",
            ]
        )
        return template.format(make_pattern(depth - 1), make_pattern(depth - 1))

    texts = [
        "".join(rng.choices(["a", "b", "A", "B", "é", "bab"], k=8)) for _ in range(200)
    ]
    for pattern in (make_pattern(3) for _ in range(300)):
        query = build_trigram_query(pattern)
        for text in filter(re.compile(pattern, re.ASCII).search, texts):
            assert all(
                any(literal in text.encode().lower() for literal in clause)
                for clause in query
            ), (pattern, text)


def test_indexed_scan_matches_full_scan(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWd",
        "ſecret",
        "apikey",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCD1234",
        "abcdef01",
        "abc",
        " ",
        "🌾",
    ]
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id % 50, "".join(rng.choices(fragments, k=40)))
            for doc_id in range(400)
        ),
    ]
    actual = collect_rows(find_secrets(with_clashing_columns(documents(spark, rows))))
    assert len(actual) == len(rows)
    assert {span["kind"] for row in actual for span in row["secrets"]} == {
        "assign",
        "access",
        "hex",
    }
    for row in actual:
        assert [tuple(span.values()) for span in row["secrets"]] == reference_spans(
            row["text"]
        )
    assert_other_columns_preserved(actual, "secrets")


def test_detects_and_redacts_every_secret_kind(spark):
    assert FAKE_SECRETS.keys() == {rule.kind for rule in RULES}
    texts = [f"🌾 {secret} rest" for secret in FAKE_SECRETS.values()]
    docs_df = documents(
        spark, list(enumerate([*texts, "🌾 token=" + "0f" * 12 + " rest", None]))
    )
    actual = index_by_key(collect_rows(find_secrets(docs_df)), "doc_id")
    for doc_id, (kind, secret) in enumerate(FAKE_SECRETS.items()):
        assert actual[doc_id]["secrets"] == [
            {"kind": kind, "start": 2, "end": 2 + len(secret)}
        ]
    redacted = collect_rows(
        redact_secrets(with_clashing_columns(docs_df).selectExpr("*", "0L AS n_chars"))
    )
    assert {(row["text"], row["n_chars"]) for row in redacted} == {
        (f"🌾 {PLACEHOLDER} rest", 17),
        (None, None),
    }
    assert_other_columns_preserved(redacted)


def test_persisted_index_prunes_candidates_for_new_rule(spark):
    docs_df = documents(
        spark,
        [
            (0, "see Vault-7 here"),
            (1, "vau aul ult"),
            (2, "va"),
            (3, "ult-"),
            (4, make_prose(0, 50)),
        ],
    )
    index_df = materialize_as_parquet(build_index(docs_df))
    rule = SecretRule("vault", r"Vault-\d+")
    candidates_df = docs_df.withColumn("key", posting_key()).join(
        search_index(index_df, [build_trigram_query(rule.pattern)]), "key"
    )
    assert [row["doc_id"] for row in collect_rows(candidates_df)] == [0]
    assert [
        row["doc_id"]
        for row in collect_rows(find_secrets(docs_df, [rule], index_df))
        if row["secrets"]
    ] == [0]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_secrets(documents(spark, []))) == []


def test_scan_job_reports_base_spans_with_digest_and_counts(spark, medium_dir):
    actual = collect_rows(
        jobs.scan_secrets(spark, medium_dir).join(
            jobs.read_documents(spark, medium_dir), "doc_id", "full"
        )
    )
    assert any(row["spans"] for row in actual)
    for row in actual:
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in jobs.BASE_SECRET_KINDS
        )


def test_scans_all_duplicate_rows_when_candidates_exceed_broadcast_limit(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        *make_edge_case_rows(),
        (9, FAKE_SECRETS["access"]),
        *[(None, FAKE_SECRETS["assign"])] * 300,
    ]
    actual = collect_rows(find_secrets(with_clashing_columns(documents(spark, rows))))
    assert len(actual) == len(rows)
    assert all(
        [tuple(span.values()) for span in row["secrets"]]
        == reference_spans(row["text"])
        for row in actual
    )
    assert_other_columns_preserved(actual, "secrets")
