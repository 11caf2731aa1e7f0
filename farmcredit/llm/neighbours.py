"""Approximate nearest neighbour search by cosine similarity, using random rotation and one-bit quantization.

The index is a table with one row per block of encoded vectors. A search pairs every query block with
every index block, so a task holds at most one of each, and then merges the per-block top-k results.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.llm.arrays.bit_codes import CodedBlock
from farmcredit.llm.corpus import prepare_workers
from farmcredit.operators.keyed import get_top_k_per_key
from farmcredit.sources.workspace import materialize


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimension`` for the rows that are valid for search.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite component.
    Valid vectors that share an id are deduplicated by keeping the smallest in array order.
    """
    embedding_type = (
        "array<float>"
        if rows.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type)
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimension", F.size("embedding"))


def _aggregate_by_dimension(rows: DataFrame, aggregate: Column) -> Column:
    """Collect an aggregate per dimension and return it as a literal map lookup. There is usually only one dimension."""
    entries = [
        F.lit(value)
        for row in rows.groupBy("dimension").agg(aggregate).collect()
        for value in row
    ]
    return F.try_element_at(F.create_map(*entries).cast("map<int, long>"), "dimension")


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _encode_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    encoded = CodedBlock.encode(rows["vec_id"].to_numpy(), _to_embedding_matrix(rows))
    arrays = vars(encoded) | {"codes": encoded.codes.view(np.int64)}
    flat_columns = {name: pa.array([values.ravel()]) for name, values in arrays.items()}
    return pa.table(
        {"dimension": rows["dimension"][:1], "block": rows["block"][:1], **flat_columns}
    )


def _decode_block(row: pa.Table) -> CodedBlock:
    vec_ids, vectors, centroid, codes, corrections = (
        row[name][0].values.to_numpy()
        for name in ("vec_ids", "vectors", "centroid", "codes", "corrections")
    )
    n_vectors = len(vec_ids)
    codes = codes.view(np.uint64).reshape(n_vectors, -1)
    return CodedBlock(
        vec_ids,
        vectors.reshape(n_vectors, -1),
        centroid,
        codes,
        corrections.reshape(-1, n_vectors),
    )


def build_vector_index(rows: DataFrame, block_values: int = 2**19) -> DataFrame:
    """Encode all vectors that pass ``filter_valid_vectors``, in blocks of about ``block_values`` components.

    No training sample is used.
    """
    prepare_workers(rows.sparkSession)
    vectors = filter_valid_vectors(rows)
    n_blocks = _aggregate_by_dimension(
        vectors, F.ceil(F.sum("dimension") / block_values)
    )
    blocks = vectors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
    ).groupBy("dimension", "block")
    schema = f"""dimension int, block long, vec_ids array<long>, vectors {dict(vectors.dtypes)["embedding"]},
        centroid array<double>, codes array<long>, corrections array<double>"""
    return materialize(blocks.applyInArrow(_encode_block, schema))


def _make_block_search(
    k: int, confidence: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(index_rows: pa.Table, queries: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(index_rows) and len(queries):
            block = _decode_block(index_rows)
            for query_id, query in zip(
                queries["vec_id"].to_numpy(), _to_embedding_matrix(queries)
            ):
                vec_ids, scores = block.nearest(query_id, query, k, confidence)
                results.append((np.full(len(vec_ids), query_id), vec_ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    return search


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 2.5,
    block_values: int = 2**17,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The columns are ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity.

    Queries are filtered with ``filter_valid_vectors``. Candidates are all indexed vectors of the same
    dimension, excluding the query's own id; if there are fewer than ``k``, all are returned. Ties go to the
    smaller id. A neighbour is missed only if its similarity is underestimated by more than ``confidence``
    standard errors. Other columns are ignored, and no rows are returned if either input is empty.
    """
    prepare_workers(index.sparkSession)
    queries = filter_valid_vectors(queries)
    n_query_blocks = _aggregate_by_dimension(
        queries, F.ceil(F.sum("dimension") / block_values)
    )
    replicated_queries = queries.withColumn(
        "query_block", F.pmod(F.xxhash64("vec_id"), n_query_blocks)
    ).withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), _aggregate_by_dimension(index, F.max("block")))),
    )
    replicated_index = index.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), n_query_blocks - 1))
    )
    tile_keys = ("dimension", "block", "query_block")
    tiles = replicated_index.groupBy(*tile_keys).cogroup(
        replicated_queries.groupBy(*tile_keys)
    )
    candidates = tiles.applyInArrow(
        _make_block_search(k, confidence), "query_id long, vec_id long, score double"
    )
    return get_top_k_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    ).select("query_id", "rank", "vec_id", "score")
