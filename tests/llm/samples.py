"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    *"key doc found digest text_hash n_rows node label home findings queries leads salt shard bucket".split(),
    *"n_tokens quality secrets notices deduplicated dropped_lines n_lines kept_text token_ids".split(),
    *"_salt _copy _key start length component_id".split(),
    "odd.name",
)


def make_prose(seed, n_words, line_words=None):
    """Generate text that passes as clean prose and shares no word trigrams with text from other seeds."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if i % 4 == 0
            else "".join(rng.choices("ghiklmnoprstu", k=7))
        )
        for i in range(n_words)
    ]
    step = line_words or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    shared_text = make_prose("shared", 60, line_words=12)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, shared_text),
        (4, shared_text),
        (5, make_prose("one text of an id", 40)),
        (5, shared_text + "\n" + make_prose("another text of it", 30)),
        (None, shared_text),
        (None, make_prose("no id", 25)),
        (None, None),
        (-(2**62), "Ünï cödé 漢字 🌾 İ\x00x"),
        (2**62, make_prose("very long", 40_000, line_words=50) + "\n" + shared_text),
        (7, "x" * 5000),
    ]


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from (``doc_id``, ``text``) pairs."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_clashing_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_other_columns_preserved(rows, *replaced_columns):
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CLASHING_NAMES
        if name not in replaced_columns
    )


def count_by_columns(rows, *columns):
    """Count the rows for each combination of values in the given columns."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
