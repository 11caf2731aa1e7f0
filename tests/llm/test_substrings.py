"""Tests that substring deduplication matches a sequential sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farmcredit.llm.arrays.stretches import Stretches
from farmcredit.llm.arrays.words import WordBatch
from farmcredit.llm.substrings import drop_repeated_passages
from tests.expected import collect_rows
from tests.llm.samples import (
    WORD,
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def reference_dedup(docs_df, width):
    """Scan distinct rows in the documented order, removing words covered by a previously seen window."""
    distinct_df = (
        docs_df.groupBy("doc_id", "text")
        .count()
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    )
    seen, results = set(), Counter()
    for doc_id, text, row_count in distinct_df.collect():
        words, removed = WORD.findall(text or ""), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, len(words), len(removed), deduped_text] += row_count
    return results


def deduplicated(rows):
    return Counter((row["doc_id"], *row["deduplicated"].values()) for row in rows)


@pytest.mark.parametrize("width, bucket_words", [(20, 400_000), (6, 40)])
def test_dedup_matches_sequential_reference(spark, width, bucket_words):
    rng = random.Random(6)
    source_words = make_prose("source", 300).split()

    def sample_excerpt():
        start = rng.randrange(270)
        return rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.choice([5, 19, 20, 21, 45])]
        )

    overlapping_texts = [
        f"{make_prose(seed, 8)} {sample_excerpt()} {sample_excerpt()}"
        for seed in range(80)
    ]
    repetitive_texts = [" ".join(rng.choices("ab", k=200)) for _ in range(20)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*overlapping_texts, *repetitive_texts, "la " * 100, "la " * 20], 100
        ),
    ]
    docs_df = documents(spark, rows)
    actual = collect_rows(
        drop_repeated_passages(with_clashing_columns(docs_df), width, bucket_words)
    )
    assert deduplicated(actual) == reference_dedup(docs_df, width)
    assert_other_columns_preserved(actual, "deduplicated")


def test_deduplicates_hot_passage_and_repeat_across_chunk_boundary(spark):
    hot_passage = make_prose("hot", 30)
    long_doc_words = make_prose("long", 70_000).split()
    long_doc_words[65_520:65_560] = long_doc_words[:40]
    rows = [
        (doc_id, f"{make_prose(doc_id, 6)} {hot_passage} end{doc_id}")
        for doc_id in range(1500)
    ]
    docs_df = documents(spark, [*rows, (1500, " ".join(long_doc_words))])
    assert deduplicated(
        collect_rows(drop_repeated_passages(docs_df))
    ) == reference_dedup(docs_df, 20)


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    batch = pa.record_batch(
        {"doc_id": [2, 1], "text_hash": [0, 0], "text": ["a b c d", "x b c d"]}
    )
    (chunks,) = Stretches.of_documents(batch, 3)
    assert chunks.firsts_and_repeats()[1].tolist() == [False, True, False, False]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_repeated_passages(documents(spark, []))) == []
