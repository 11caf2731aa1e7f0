"""Test that sequence packing preserves every token id, leaves no gaps and groups related documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from farmcredit.llm import jobs
from farmcredit.llm.arrays.bm25 import (
    COUNT_BITS,
    N_TERMS,
    Bm25Index,
    build_term_vectors,
)
from farmcredit.llm.packing import assemble_sequences, pack_documents
from tests.expected import collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def unpack_token_ids(row):
    return np.frombuffer(row["token_ids"], "<u4").tolist()


def group_and_check_sequences(chunks, window):
    """Group chunks by sequence in offset order, asserting no gaps and that only a shard's last sequence is short."""
    sequences = defaultdict(list)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        assert chunk["offset"] == sum(
            previous["length"] for previous in sequences[chunk["sequence_id"]]
        )
        sequences[chunk["sequence_id"]].append(chunk)
    for sequence_id, sequence in sequences.items():
        length = sum(chunk["length"] for chunk in sequence)
        assert length == window or (
            length < window and sequence_id + 1 not in sequences
        )
    return sequences


def test_packing_round_trips_every_row(spark, json_file, ids_by_json):
    variable_length_rows = [
        (doc_id, make_prose(doc_id, doc_id % 70 + 1)) for doc_id in range(100, 300)
    ]
    rows = [*make_edge_case_rows(), *variable_length_rows, *[(9, "same")] * 1200]
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, rows)),
        json_file,
        window=64,
        shard_bytes=30_000,
    )
    sequences = group_and_check_sequences(collect_rows(packed_df), 64)
    unpacked = []
    for chunk in (chunk for sequence in sequences.values() for chunk in sequence):
        if not chunk["start"]:
            unpacked.append([chunk["doc_id"], chunk["doc_tokens"]])
        assert chunk["start"] == len(unpacked[-1]) - 2
        unpacked[-1] += unpack_token_ids(chunk)
    expected = ((doc_id, [*ids_by_json(text or ""), 1]) for doc_id, text in rows)
    assert Counter(map(tuple, unpacked)) == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in expected
    )
    assert (
        len(
            {
                sequence_id >> 32
                for sequence_id, sequence in sequences.items()
                if sequence[0]["doc_id"] == 9
            }
        )
        > 1
    )
    for row in collect_rows(assemble_sequences(packed_df)):
        assert unpack_token_ids(row) == [
            token_id
            for chunk in sequences[row["sequence_id"]]
            for token_id in unpack_token_ids(chunk)
        ]


def test_packs_documents_by_topic(spark, json_file):
    rng = random.Random(10)
    topics = [make_prose(topic, 40).split()[1::2] for topic in range(6)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 6], k=12)))
        for doc_id in range(300)
    ]
    sequences = group_and_check_sequences(
        collect_rows(pack_documents(documents(spark, rows), json_file, window=128)), 128
    )
    mixed_sequences = [
        sequence
        for sequence in sequences.values()
        if len({chunk["doc_id"] % 6 for chunk in sequence}) > 1
    ]
    assert len(sequences) > 60 and len(mixed_sequences) < len(topics)


def test_scores_match_bm25_formula():
    rng = random.Random(11)
    corpus = [
        [f"w{int(rng.paretovariate(0.5)) % 150}" for _ in range(rng.randrange(30))]
        for _ in range(80)
    ]
    entries, offsets = build_term_vectors(
        pa.array([", ".join(words).upper() for words in corpus])
    )
    doc_freqs = np.bincount(entries >> COUNT_BITS, minlength=N_TERMS)
    mean_length = sum(map(len, corpus)) / 80
    index = Bm25Index(
        entries,
        offsets,
        np.log1p((80 - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        mean_length,
    )

    def score_term(term, words):
        doc_freq = sum(term in doc for doc in corpus)
        term_freq = words.count(term)
        length_norm = 1.2 * (0.25 + 0.75 * len(words) / mean_length)
        return (
            math.log(1 + (80 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
        )

    for query_idx in range(10):
        expected = [
            sum(score_term(term, words) for term in set(corpus[query_idx]))
            for words in corpus
        ]
        assert np.allclose(index.scores(query_idx), expected)


def test_handles_empty_input_and_empty_documents(spark, json_file):
    assert collect_rows(pack_documents(documents(spark, []), json_file)) == []
    chunks = collect_rows(
        pack_documents(documents(spark, [(2, None), (1, "")]), json_file)
    )
    assert [
        (chunk["doc_id"], chunk["offset"], unpack_token_ids(chunk)) for chunk in chunks
    ] == [(1, 0, [1]), (2, 1, [1])]


def test_job_returns_checksum_for_every_chunk(spark, small_dir, ids_by_json):
    token_ids_by_doc = {
        row["doc_id"]: [*ids_by_json(row["text"]), 1]
        for row in collect_rows(jobs.read_documents(spark, small_dir))
    }
    chunks = collect_rows(jobs.pack_sequences(spark, small_dir))
    assert len(group_and_check_sequences(chunks, 2048)) == math.ceil(
        sum(map(len, token_ids_by_doc.values())) / 2048
    )
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(token_ids, "<u4").tobytes())
