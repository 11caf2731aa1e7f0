"""Test that binary-quantized vector search finds the brute-force neighbours and returns exact scores."""

import math

import numpy as np
import pyarrow as pa

from farmcredit.llm import jobs
from farmcredit.llm.arrays.bit_codes import CodedBlock
from farmcredit.llm.neighbours import build_vector_index, find_nearest_neighbours
from farmcredit.sources.raw import raw_path
from tests.expected import collect_rows
from tests.llm.samples import with_clashing_columns


def cosine_similarities(vectors, query):
    vectors = np.asarray(vectors, float)
    query = np.asarray(query, float)
    return vectors @ query / np.linalg.norm(vectors, axis=1) / np.linalg.norm(query)


def recall(results, vectors, query_ids):
    """Check ranks and scores, and return the mean recall@5. Vector ids are positions in ``vectors``."""
    hits = 0
    for query_id in query_ids:
        cosines = cosine_similarities(vectors, vectors[query_id])
        neighbours = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: row["rank"],
        )
        ids = [row["vec_id"] for row in neighbours]
        scores = [row["score"] for row in neighbours]
        assert [row["rank"] for row in neighbours] == [
            1,
            2,
            3,
            4,
            5,
        ] and query_id not in ids
        assert scores == sorted(scores, reverse=True) and np.allclose(
            scores, cosines[ids], rtol=0, atol=1e-14
        )
        hits += len(set(ids) & set(np.argsort(-cosines)[1:6].tolist()))
    return hits / 5 / len(query_ids)


def test_recall_across_blocks_of_uncentred_vectors(spark):
    vectors = (np.random.default_rng(12).normal(size=(3000, 100)) + 2).astype(
        np.float32
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(3000), "embedding": list(vectors)})
    )
    index_df = build_vector_index(embeddings_df, block_values=80_000)
    results = collect_rows(
        find_nearest_neighbours(
            index_df, embeddings_df.filter("vec_id % 20 = 0"), block_values=5000
        )
    )
    assert (
        index_df.count() == 4 and recall(results, vectors, range(0, 3000, 20)) >= 0.98
    )


def test_error_bounds_hold_and_prune_most_vectors():
    vectors = np.random.default_rng(13).normal(size=(5000, 64))
    estimates, errors = CodedBlock.encode(np.arange(5000), vectors).estimate(vectors[0])
    cosines = cosine_similarities(vectors, vectors[0])
    assert np.mean(np.abs(estimates - cosines) <= 2.5 * errors) > 0.98
    assert np.mean(estimates + 2.5 * errors >= np.sort(cosines)[-6]) < 0.25


def test_handles_edge_case_vectors_ties_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (4, [-1e-300, 0.0]),
    ]
    rows = [
        *valid_rows,
        (4, [1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    index_df = build_vector_index(
        embeddings_df.selectExpr("*", "7 AS dimension", "7 AS block")
    )
    results = collect_rows(
        find_nearest_neighbours(index_df, embeddings_df).orderBy("query_id", "rank")
    )
    assert {row["query_id"] for row in results} == {0, 2, 3, 4} and len(results) == 12
    assert [(row["vec_id"], round(row["score"], 6)) for row in results[:3]] == [
        (2, 0.707107),
        (3, 0.707107),
        (4, -1),
    ]
    assert (
        collect_rows(find_nearest_neighbours(index_df, embeddings_df.filter("false")))
        == []
    )
    assert (
        collect_rows(
            find_nearest_neighbours(
                build_vector_index(embeddings_df.filter("false")), embeddings_df
            )
        )
        == []
    )


def test_breaks_ties_between_duplicates_by_id():
    vectors = np.random.default_rng(14).normal(size=(900, 64))
    vectors[::3] = vectors[0]
    for block in (
        CodedBlock.encode(np.arange(900), vectors),
        CodedBlock.encode(np.arange(0, 900, 3), vectors[::3]),
    ):
        assert block.nearest(6, vectors[6], 5, 2.5)[0].tolist() == [0, 3, 9, 12, 15]


def test_search_job_recall(spark, medium_dir):
    rows = collect_rows(
        spark.read.parquet(raw_path(medium_dir, "embeddings")).orderBy("vec_id")
    )
    results = collect_rows(jobs.search_embeddings(spark, medium_dir))
    assert (
        recall(results, [row["embedding"] for row in rows], range(0, len(rows), 50))
        >= 0.95
    )
