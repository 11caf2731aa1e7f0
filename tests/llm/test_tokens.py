"""Tests that encoding, decoding and token counts match the reference tokenizer libraries."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farmcredit.llm import jobs
from farmcredit.llm.arrays.ragged import to_arrow_lists
from farmcredit.llm.encoding import decode_tokens, encode_texts
from farmcredit.llm.token_counts import count_tokens, count_bpe_tokens
from farmcredit.llm.tokenizer.vocabulary import read_vocabulary, vocabulary_path
from tests.expected import index_by_key, collect_rows
from tests.llm.samples import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    count_by_columns,
    with_clashing_columns,
)

FRAGMENTS = [
    *[
        "'",
        "'s",
        "'re",
        "'ll",
        "'ve",
        "'d",
        "'m",
        "'t",
        "'S",
        "r",
        "e",
        "l",
        "the",
        "é",
        "漢",
        "किसान",
        "𝐀",
        "🌾",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x85",
        "\xa0",
        " ",
        "\x1c",
        "\x00",
        "7",
        "٣",
        "½",
        "!",
        "...",
        "<|endoftext|>",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
        "".join
    ),
    max_size=6,
)
LONG_PRETOKENS = [
    "a" * 1001,
    " " * 700 + "x",
    "\n" * 513,
    "ab" * 400,
    "0123456789" * 60,
    "漢字" * 200,
    "=" * 256 + "-",
]


def encoded(path, texts):
    return to_arrow_lists(
        *read_vocabulary(path).encode(pa.array(texts, pa.string()))
    ).to_pylist()


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_batch_encoding_matches_reference_tokenizers(
    rank_file, json_file, ids_by_ranks, ids_by_json, texts
):
    assert encoded(rank_file, texts) == [ids_by_ranks(text) for text in texts]
    assert encoded(json_file, texts) == [ids_by_json(text) for text in texts]
    counts = count_bpe_tokens(read_vocabulary(json_file), pa.array(texts, pa.string()))
    assert counts.tolist() == [len(ids_by_json(text)) for text in texts]


def test_long_pretoken_encoding_matches_reference_tokenizers(
    rank_file, json_file, ids_by_ranks, ids_by_json
):
    texts = [*LONG_PRETOKENS, "".join(random.Random(0).choices("etaoinshr", k=3000))]
    assert encoded(rank_file, texts) == [ids_by_ranks(text) for text in texts]
    assert encoded(json_file, texts) == [ids_by_json(text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("chunk_bytes, overlap_bytes", [(64, 32), (32_768, 256)])
def test_chunked_encoding_matches_full_text_encoding(
    spark, rank_file, ids_by_ranks, chunk_bytes, overlap_bytes
):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=400)) for _ in range(60)]
    repetitive_texts = [
        "".join(
            fragment * rng.choice([1, 1, 40])
            for fragment in rng.choices(FRAGMENTS, k=60)
        )
        for _ in range(60)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, *repetitive_texts, *LONG_PRETOKENS], 100),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = collect_rows(
        decode_tokens(
            encode_texts(docs_df, rank_file, chunk_bytes, overlap_bytes), rank_file
        )
    )
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (doc_id, tuple(ids_by_ranks(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(
    spark, rank_file, ids_by_ranks
):
    truncated_ids = ids_by_ranks("𐍈")[:1]
    rows = [
        (0, truncated_ids),
        (1, []),
        (2, None),
        (3, [5, None]),
        (4, [-1]),
        (5, [10**6]),
    ]
    tokens_df = spark.createDataFrame(rows, "no int, token_ids array<int>")
    decoded = index_by_key(collect_rows(decode_tokens(tokens_df, rank_file)), "no")
    assert 0 < len(decoded[0]["decoded"]) < 4 and "𐍈".encode().startswith(
        decoded[0]["decoded"]
    )
    assert [decoded[row_id]["decoded"] for row_id in range(1, 6)] == [
        b"",
        None,
        None,
        None,
        None,
    ]


def test_counts_tokens_for_each_edge_case_row(spark, json_file, ids_by_json):
    rows = [*make_edge_case_rows(), (8, "before <|endoftext|> after")]
    actual = collect_rows(
        count_tokens(with_clashing_columns(documents(spark, rows)), json_file)
    )
    expected = Counter((doc_id, len(ids_by_json(text or ""))) for doc_id, text in rows)
    assert count_by_columns(actual, "doc_id", "n_tokens") == expected
    assert_other_columns_preserved(actual, "n_tokens")


def test_empty_input_returns_no_rows(spark, rank_file):
    empty_df = documents(spark, [])
    assert (
        collect_rows(decode_tokens(encode_texts(empty_df, rank_file), rank_file)) == []
    )
    assert collect_rows(count_tokens(empty_df, rank_file)) == []


def test_jobs_report_digests_and_token_counts_for_every_document(
    spark, small_dir, ids_by_ranks, ids_by_json
):
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_rows(jobs.read_documents(spark, small_dir))
    }
    encodings = index_by_key(
        collect_rows(jobs.encode_documents(spark, small_dir)), "doc_id"
    )
    counts = index_by_key(
        collect_rows(jobs.count_document_tokens(spark, small_dir)), "doc_id"
    )
    assert encodings.keys() == counts.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, n_tokens = ids_by_ranks(text), len(ids_by_json(text))
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        ]
        assert list(encodings[doc_id].values()) == [doc_id, len(ids), *digests]
        assert list(counts[doc_id].values()) == [
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 1024,
        ]


def test_round_trip_plan_encodes_each_text_once(spark, small_dir):
    encode_calls = get_executed_plan(jobs.encode_documents(spark, small_dir)).count(
        "encode("
    )
    assert encode_calls == len(["texts of one chunk", "stitched pieces"])
