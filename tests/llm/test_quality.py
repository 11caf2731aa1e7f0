"""Tests that the quality rules match a Python reference and separate low-quality text from prose."""

import random
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from farmcredit.llm import jobs
from farmcredit.llm.quality import (
    Threshold,
    drop_low_quality_documents,
    with_quality_report,
)
from farmcredit.sources.raw import raw_path
from tests.expected import index_by_key, collect_rows
from tests.llm.samples import (
    WORD,
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    make_prose,
    with_clashing_columns,
)


def reference_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "a\n", "#🌾\t", "\r\n", "\xa0 ", "<b>\x0b"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, "a a a a a", "a a a a a a"], 100),
    ]
    actual = collect_rows(
        with_quality_report(with_clashing_columns(documents(spark, rows)))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert reference_counts(row["text"]).items() <= row["quality"]["counts"].items()
    assert_other_columns_preserved(actual, "quality")


def test_counts_unicode_letters_and_capitals(spark):
    texts = ["Ab1 ÉÇ\tß\u0301-\x0bΩω 漢字\xa0🌾 #Z", "plain words", "12 !?", ""]
    for row in collect_rows(
        with_quality_report(documents(spark, list(enumerate(texts))))
    ):
        categories, counts = (
            list(map(unicodedata.category, row["text"])),
            row["quality"]["counts"],
        )
        assert counts["n_letters"] == sum(
            category[0] in "LM" for category in categories
        )
        assert counts["n_capitals"] == categories.count("Lu")


def test_hash_collisions_do_not_count_as_repeated_ngrams(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: F.lit(-1).cast("long"))
    texts = [make_prose(1, 30), f"{make_prose(2, 30)} {make_prose(2, 7)}"]
    actual = collect_rows(
        with_quality_report(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    )
    assert [row["quality"]["counts"]["n_repeat_words"] for row in actual] == [0, 14]


def test_report_lists_only_the_failed_rule(spark):
    clean = make_prose(0, 120, line_words=10)
    texts = {
        "n_words": make_prose(1, 9),
        "repeat_word_share": make_prose(2, 30) + " " + make_prose(2, 30),
        "mean_word_length": " ".join(
            word * 4 if len(word) > 3 else word for word in clean.split()
        ),
        "symbols_per_word": clean.replace(" ", " | ", 30),
        "letter_share": " ".join(
            f"{word} {10**9 + i}" for i, word in enumerate(clean.split())
        ),
        "capital_share": clean.upper(),
        "stop_word_share": " ".join(word for word in clean.split() if len(word) > 3),
        "dup_line_share": clean.replace("\n", "\nmore\nless\n"),
        "bullet_line_share": "- " + clean.replace("\n", "\n- "),
        "ellipsis_line_share": clean.replace("\n", "...\n"),
    }
    actual = index_by_key(
        collect_rows(
            with_quality_report(
                documents(spark, [(0, text) for text in [clean, *texts.values()]])
            )
        ),
        "text",
    )
    assert actual[clean]["quality"]["kept"]
    assert {
        rule: actual[text]["quality"]["failed"] for rule, text in texts.items()
    } == {rule: [rule] for rule in texts}


def test_thresholds_are_inclusive_and_configurable(spark):
    docs_df = documents(
        spark, [(n_words, make_prose(3, n_words)) for n_words in (2, 3, 4, 5)]
    )
    filtered_df = drop_low_quality_documents(
        docs_df, [Threshold("n_words", lowest=3, highest=4)]
    )
    assert sorted(row["doc_id"] for row in collect_rows(filtered_df)) == [3, 4]
    assert drop_low_quality_documents(docs_df, []).count() == 4
    assert collect_rows(with_quality_report(documents(spark, []))) == []


def test_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_executed_plan(
        drop_low_quality_documents(jobs.read_documents(spark, small_dir))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_quality_decisions_match_labels(spark, medium_dir):
    labels_df = spark.read.parquet(raw_path(medium_dir, "labels"))
    rated_df = jobs.rate_documents(spark, medium_dir).join(
        jobs.read_documents(spark, medium_dir), "doc_id"
    )
    actual = collect_rows(rated_df.join(labels_df, "doc_id", "left"))
    for row in actual:
        assert reference_counts(row["text"]).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    high_quality_kept = [
        row["kept"] for row in actual if row["quality"] == 1 and not row["base_failed"]
    ]
    low_quality_kept = [row["kept"] for row in actual if row["quality"] == 0]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
