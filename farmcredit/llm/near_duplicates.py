"""Near-duplicate clustering using MinHash LSH banding with sequential Bayesian verification.

Identical texts are collapsed into one node. Nodes that share an LSH bucket are candidates, but candidate
pairs are never materialized. Instead, nodes are partitioned into blocks of bounded size, and each task
processes a tile: one block compared with itself or with one other block. It skips pairs that are already
connected, prunes the rest by signature, verifies the remaining pairs on their full shingle sets, and
returns only edges that merge components.

The first pass compares each node with its most likely matches within a single block. After that, tiles
are needed only for buckets whose members have been neither connected nor compared. The cost of a large
near-duplicate cluster is therefore linear in its size, while every candidate pair is still covered.
Only texts that share buckets but remain unconnected need cross-block comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.llm.arrays.minhash import ShingleSets, Similarity, compute_sketches
from farmcredit.llm.arrays.ragged import (
    to_arrow_lists,
    to_arrow_binary,
    from_arrow_binary,
)
from farmcredit.llm.components import find_connected_components, merge_stars
from farmcredit.llm.corpus import (
    WORD_PATTERN,
    digest,
    join_with_key_counts,
    repartition_if_small,
    prepare_workers,
    sanitized_text,
)
from farmcredit.sources.workspace import scratch_folder, materialize_as_parquet

BLOCK_BYTES = 2 * 2**20
# Fixed overhead added to each node's text size, which bounds the number of nodes per block.
_NODE_BYTES = 1024
_SKETCH_SCHEMA = "doc_id long, digest binary, weight long, n_shingles long, signature binary, buckets array<long>"


def _row_key(text_digest: Column | str, id_column: str) -> Column:
    return (
        F.struct(text_digest, F.col(id_column))
        .cast("struct<digest: binary, doc_id: long>")
        .alias("key")
    )


def _sketch_distinct_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one ``node`` per distinct text, with its sketch, row count and smallest id (``first_id``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_counts, signatures, buckets = compute_sketches(
                batch["text"], similarity
            )
            row_offsets = np.arange(len(shingle_counts) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "weight": pc.add(
                        pc.binary_length(batch["text"]).cast(pa.int64()), _NODE_BYTES
                    ),
                    "n_shingles": shingle_counts,
                    "signature": to_arrow_binary(
                        signatures.ravel(), row_offsets * signatures.shape[1]
                    ),
                    "buckets": to_arrow_lists(
                        buckets.ravel(), row_offsets * buckets.shape[1]
                    ),
                }
            )

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    )
    sketches = texts.withColumn("digest", digest(F.col("text"))).mapInArrow(
        sketch_batches, _SKETCH_SCHEMA
    )
    grouped_by_text = sketches.groupBy(*sketches.drop("doc_id").columns)
    distinct_texts = grouped_by_text.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _link_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare the nodes in a tile and return an edge from each merged ``label`` to its smaller parent label.

    Nodes are compared with those on the opposite ``side``: -1 and 1 mark the two blocks, and 0 marks a block
    compared with itself. Candidates are verified in batches, because one match makes it unnecessary to
    check the rest of that component.
    """
    initial_labels = tile["label"].to_numpy()
    sides = tile["side"].to_numpy()
    signatures = from_arrow_binary(tile["signature"])[0].reshape(len(tile), -1)
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
    labels, shingle_sets = initial_labels.copy(), None
    for row in range(1, len(tile)):
        unconnected = np.flatnonzero(
            (labels[:row] != labels[row]) & (sides[:row] == -sides[row])
        )
        candidates = unconnected[(buckets[unconnected] == buckets[row]).any(axis=1)]
        pending = similarity.survivors(signatures, row, candidates)
        if len(pending):
            shingle_sets = shingle_sets or ShingleSets(
                tile["text"], similarity.shingle_words
            )
        batch_size = 4
        while len(pending):
            matches = pending[:batch_size][
                similarity.is_reached(*shingle_sets.overlaps(row, pending[:batch_size]))
            ]
            merged_labels = np.append(labels[matches], labels[row])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
            pending = pending[batch_size:][labels[pending[batch_size:]] != labels[row]]
            batch_size = 8 * batch_size
    edges = np.unique(
        np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
    )
    return pa.table({"child": edges[:, 0], "parent": edges[:, 1]})


class _CandidateLinker:
    """Links near-duplicate candidates among sketched texts, materializing intermediate results in ``scratch``."""

    def __init__(
        self,
        docs: DataFrame,
        texts: DataFrame,
        similarity: Similarity,
        block_bytes: int,
        scratch: str,
    ):
        self._similarity = similarity
        self._block_bytes = block_bytes
        self._scratch = scratch
        node_buckets = texts.filter("n_shingles > 0").select(
            "node", F.explode("buckets").alias("bucket")
        )
        shared_buckets = self._summary(
            node_buckets, ["bucket"], "n_rows > 1", pivot=F.min("node")
        )
        self._members = self._store(
            join_with_key_counts(node_buckets, shared_buckets, "bucket", "node")
        )
        blocking_keys = self._members.groupBy("node").agg(F.min("pivot").alias("home"))
        candidate_sketches = texts.join(blocking_keys, "node").select(
            _row_key("digest", "first_id"),
            "node",
            "home",
            "weight",
            "signature",
            "buckets",
        )
        keyed_texts = docs.select(
            _row_key(digest(sanitized_text()), "doc_id"), sanitized_text().alias("text")
        )
        self._candidates = self._store(
            keyed_texts.join(candidate_sketches, "key")
            .drop("key")
            .dropDuplicates(["node"])
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize_as_parquet(df, self._scratch)

    def _summary(
        self, df: DataFrame, keys: list[str], condition: str, **aggregates: Column
    ) -> DataFrame:
        agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self._store(
            df.groupBy(*keys)
            .agg(F.count("*").alias("n_rows"), *agg_columns)
            .filter(condition)
        )

    def _with_parts(self, nodes: DataFrame, key: str) -> DataFrame:
        """Add ``parts``, the number of blocks needed for each key, and ``part``, each node's block index."""
        n_blocks = F.least(F.ceil(F.sum("weight") / self._block_bytes), F.count("*"))
        multi_block_keys = self._summary(nodes, [key], "parts > 1", parts=n_blocks)
        with_block_counts = join_with_key_counts(
            nodes, multi_block_keys, key, "node", "left"
        ).withColumn("parts", F.coalesce("parts", F.lit(1)))
        return with_block_counts.withColumn(
            "part", F.expr("pmod(xxhash64(node, parts), parts)")
        )

    def _link(self, assignments: DataFrame) -> DataFrame:
        """Group nodes into tiles by their assigned block pair, compare the two sides, and return the edges."""
        own_block = F.array("team", "part")
        other_block = F.array("other_team", "other_part")
        tile_members = assignments.select(
            "node",
            "label",
            F.concat(
                F.least(own_block, other_block), F.greatest(own_block, other_block)
            ).alias("tile"),
            F.when(own_block < other_block, -1)
            .when(own_block > other_block, 1)
            .otherwise(0)
            .alias("side"),
        )
        tiles = tile_members.join(
            self._candidates.select("node", "signature", "buckets", "text"), "node"
        ).groupBy("tile")
        similarity = self._similarity
        return self._store(
            tiles.applyInArrow(
                lambda tile: _link_tile(tile, similarity), "child long, parent long"
            )
        )

    def _link_at_home(self) -> tuple[DataFrame, DataFrame]:
        """Link nodes that share the blocking key ``home``, the smallest node in any of their buckets.

        When a key spans several blocks, its component roots are compared again in fewer blocks, as long as
        each round at least halves the node count. Returns the star edges and each node's initial block.
        """
        assignments = initial_assignments = self._with_parts(
            self._candidates.select("node", "home", "weight"), "home"
        )
        same_block_exprs = (
            "node",
            "node AS label",
            "home AS team",
            "part",
            "home AS other_team",
            "part AS other_part",
        )
        stars = new_edges = self._link(assignments.selectExpr(*same_block_exprs))
        while n_split_nodes := (
            split_nodes := assignments.filter("parts > 1").drop("part", "parts")
        ).count():
            roots = self._store(
                split_nodes.join(new_edges, F.expr("node = child"), "left_anti")
            )
            if 2 * roots.count() > n_split_nodes:
                break
            assignments = self._with_parts(roots, "home")
            new_edges = self._link(assignments.selectExpr(*same_block_exprs))
            stars = self._store(merge_stars(stars, new_edges))
        return stars, initial_assignments

    def _unsettled_members(
        self, stars: DataFrame, initial_assignments: DataFrame
    ) -> DataFrame:
        """Return the members of buckets that span both multiple components and multiple initial blocks."""
        nodes = initial_assignments.join(
            stars.toDF("node", "label"), "node", "left"
        ).selectExpr("node", "home", "weight", "part", "coalesce(label, node) AS label")
        members = self._members.select("bucket", "node").join(nodes, "node")
        mismatch_flags = {
            f"{name}s_vary": F.min(name) != F.max(name)
            for name in ("label", "home", "part")
        }
        unresolved_buckets = self._summary(
            members,
            ["bucket"],
            "labels_vary AND (homes_vary OR parts_vary)",
            **mismatch_flags,
        )
        return self._store(
            join_with_key_counts(
                members.drop("part"),
                unresolved_buckets.drop(*mismatch_flags),
                "bucket",
                "node",
            )
        )

    def _visits(self, members: DataFrame) -> DataFrame:
        """Pair each node with every block of each group (``team``) that has a different label in a shared bucket.

        A component that spans several blocks forms its own group, so its blocks are never compared with
        each other. Smaller components with the same ``home`` share one group.
        """
        nodes = self._with_parts(members.drop("bucket").distinct(), "label")
        node_groups = self._store(
            nodes.selectExpr(
                "node", "weight", "if(parts > 1, label, -1 - home) AS team"
            )
        )
        assignments = members.select("bucket", "node", "label").join(
            self._with_parts(node_groups, "team"), "node"
        )
        targets = assignments.selectExpr(
            "bucket", "team AS other_team", "parts AS other_parts", "label"
        )
        label_ranges = self._summary(
            targets,
            targets.columns[:-1],
            "true",
            lowest=F.min("label"),
            highest=F.max("label"),
        )
        unconnected = join_with_key_counts(
            assignments, label_ranges, "bucket", "node"
        ).filter("lowest <> label OR highest <> label")
        node_targets = unconnected.select(
            "node", "label", "team", "part", "other_team", "other_parts"
        ).distinct()
        return node_targets.withColumn(
            "other_part", F.expr("explode(sequence(0, other_parts - 1))")
        )

    def stars(self) -> DataFrame:
        """Return an edge from each connected node to the smallest node in its component."""
        stars, initial_assignments = self._link_at_home()
        members = self._unsettled_members(stars, initial_assignments)
        if members.isEmpty():
            return stars
        return self._store(
            merge_stars(
                stars,
                find_connected_components(
                    self._link(self._visits(members)), self._scratch
                ),
            )
        )


def _cluster_texts(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return each distinct text with its ``component_id`` and a ``leads`` flag marking the cluster representative."""
    prepare_workers(docs.sparkSession)
    with scratch_folder(docs.sparkSession) as scratch:
        texts = materialize_as_parquet(
            _sketch_distinct_texts(docs, similarity), scratch
        )
        stars = _CandidateLinker(docs, texts, similarity, block_bytes, scratch).stars()
        with_roots = texts.join(stars.toDF("node", "root"), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        representatives = with_roots.groupBy("root").agg(
            F.count("*").alias("n_rows"),
            F.min(
                F.struct(F.isnull("first_id").alias("no_id"), "first_id", "digest")
            ).alias("leader"),
        )
        with_representatives = join_with_key_counts(
            with_roots,
            materialize_as_parquet(representatives.filter("n_rows > 1"), scratch),
            "root",
            "node",
            "left",
        )
        return materialize_as_parquet(
            with_representatives.selectExpr(
                "digest",
                "n_rows",
                "n_shingles",
                "coalesce(leader.first_id, first_id) AS component_id",
                "leader IS NULL OR leader.digest = digest AS leads",
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is
    the row's own id. A text that is null or has no words has no shingles and is never linked. Each row is
    compared on its own full text, even if ids are duplicated. Null ids sort last, so ``component_id`` is
    null only if every id in the component is null. The similarity threshold is inclusive. Empty input
    returns no rows, and other columns are ignored.

    ``block_bytes`` limits the amount of text per task and doesn't affect the result.
    """
    clusters = _cluster_texts(docs, similarity, block_bytes)
    doc_digests = docs.select(
        F.col("doc_id").cast("long"), digest(sanitized_text()).alias("digest")
    )
    clustered_docs = join_with_key_counts(
        doc_digests, clusters, "digest", "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, component_id) AS component_id",
    )
    return clustered_docs.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, preserving all columns.

    The retained row has the cluster's smallest id. Texts without words are kept, deduplicated by id and text.
    """
    clusters = _cluster_texts(docs, similarity, block_bytes)
    representatives = clusters.filter("leads").select(
        _row_key("digest", "component_id"), "leads"
    )
    keyed_docs = docs.select(
        _row_key(digest(sanitized_text()), "doc_id"), F.struct("*").alias("doc")
    ).dropDuplicates(["key"])
    has_words = F.coalesce(F.col("doc.text").rlike(WORD_PATTERN), F.lit(False))
    return (
        keyed_docs.join(representatives, "key", "left")
        .filter(F.isnotnull("leads") | ~has_words)
        .select("doc.*")
    )
