"""Test that line deduplication matches a naive document-frequency count, regardless of batching."""

import random
from collections import Counter, defaultdict

import pytest

from farmcredit.llm.line_index import LineIndex
from farmcredit.llm.lines import (
    deduplicate_lines_incremental,
    deduplicate_lines,
    hash_lines,
)
from tests.expected import collect_rows
from tests.llm.samples import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    make_prose,
    count_by_columns,
    with_clashing_columns,
)


def reference_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    split_docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    return Counter(
        (
            doc_id,
            len(lines),
            "\n".join(line for line in lines if should_keep(doc_id, line)),
        )
        for doc_id, lines in split_docs
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_reference_implementation(spark, batches):
    rng = random.Random(5)
    line_pool = [
        *(make_prose(seed, 5) for seed in range(150)),
        "🌾" * 19,
        "🌾" * 20,
        "É" * 20,
        "é" * 20,
        "\xa0" + "é" * 20,
        "",
    ]
    formatters = [str, str.upper, " {}\r".format, "\t\x0b{}\x0c".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(line_pool, k=6))
        for _ in range(70)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, *["\n".join(line_pool[-6:] * 2)] * 3], 100),
    ]
    result_df = deduplicate_lines(
        with_clashing_columns(documents(spark, rows)), batches=batches
    )
    results = collect_rows(result_df)
    assert count_by_columns(
        results, "doc_id", "n_lines", "kept_text"
    ) == reference_dedup(rows)
    assert_other_columns_preserved(results, "dropped_lines", "n_lines", "kept_text")
    assert "Python" not in get_executed_plan(
        result_df
    ) and not spark.catalog.listTables(pattern="line_run_*")


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(deduplicate_lines(documents(spark, []))) == []


def test_persistent_index_is_compacted_and_can_be_reopened(spark, tmp_path, settings):
    path = str(tmp_path / "it's an index")
    footer = make_prose("footer", 6)
    batches = [
        documents(spark, [(doc_id, f"{make_prose(doc_id, 6)}\n{footer}")], 1)
        for doc_id in range(4)
    ]
    for batch_df in batches[:3]:
        LineIndex(spark, path).add(hash_lines(batch_df, 20))
    settings({"spark.sql.shuffle.partitions": "3"})
    index = LineIndex(spark, path)
    for _ in range(2):
        assert [
            row["kept_text"]
            for row in collect_rows(deduplicate_lines_incremental(batches[3], index))
        ] == [make_prose(3, 6)]
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert spark.read.parquet(index.levels[2][0]).count() == 5
