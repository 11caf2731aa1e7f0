"""Test end to end that the packed sequences reflect every pipeline stage."""

from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from farmcredit.llm.secret_scan import PLACEHOLDER
from farmcredit.sources.raw import raw_path
from farmcredit.sources.workspace import materialize_as_parquet
from tests.expected import collect_rows
from tests.llm.samples import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def make_full_documents(spark, rows):
    columns = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    return documents(spark, rows).selectExpr("*", *columns)


def test_removes_spam_boilerplate_duplicates_and_secrets(spark, tmp_path, ids_by_json):
    footer = make_prose("footer", 12)
    original = make_prose("original", 200)
    rows = [
        *((doc_id, f"{make_prose(doc_id, 50)}\n{footer}") for doc_id in (1, 2, 3)),
        (0, footer),
        (4, "buy now " * 40),
        (5, original),
        (6, original + " again"),
        # Dummy password, not a real credential.
        (7, make_prose(7, 50) + " password=made-up-word"),
    ]
    make_full_documents(spark, rows).write.parquet(raw_path(str(tmp_path), "documents"))
    token_ids_by_doc = defaultdict(list)
    for chunk in collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")
    ):
        token_ids_by_doc[chunk["doc_id"]] += np.frombuffer(
            chunk["token_ids"], "<u4"
        ).tolist()
    expected_texts = {
        1: make_prose(1, 50),
        2: make_prose(2, 50),
        3: rows[2][1],
        5: original,
        7: f"{make_prose(7, 50)} {PLACEHOLDER}",
    }
    assert token_ids_by_doc == {
        doc_id: [*ids_by_json(text), 1] for doc_id, text in expected_texts.items()
    }


def test_each_stage_handles_edge_cases_and_preserves_schema(spark):
    docs_df = materialize_as_parquet(
        with_clashing_columns(make_full_documents(spark, make_edge_case_rows()))
    )
    id_counts = Counter(doc_id for doc_id, _ in make_edge_case_rows())
    dropped_ids_by_stage = {
        "quality_rules": [1, 2, 3, 7, None, -(2**62)],
        "line_dedup": [4, 4, None],
        "near_dedup": [4, None],
        "secret_scan": [],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "")
        results = collect_rows(result_df)
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(row["doc_id"] for row in results) == id_counts - Counter(
            dropped_ids_by_stage[name]
        )
        assert all(
            row["n_chars"] == (None if row["text"] is None else len(row["text"]))
            for row in results
        )
        assert_other_columns_preserved(results)
    chunks = collect_rows(corpus_pipeline.pack_for_training(spark, docs_df, ""))
    assert (
        Counter(chunk["doc_id"] for chunk in chunks if chunk["start"] == 0) == id_counts
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    make_full_documents(spark, []).write.parquet(raw_path(str(tmp_path), "documents"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
