"""Distributed connected components for graphs that don't fit on one machine.

A graph is a materialized table of edges, each from a ``child`` to a ``parent`` with a smaller id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmcredit.operators.joins import find_hot_keys, salted_join
from farmcredit.sources.workspace import materialize_as_parquet


def _with_grandparent(
    edges: DataFrame, parents: DataFrame, hot_keys: list
) -> DataFrame:
    """Add a ``grandparent`` column, falling back to the parent when the parent is a root."""
    joined = salted_join(
        edges,
        parents.toDF("parent", "grandparent"),
        "parent",
        hot=hot_keys,
        row_id="child",
    )
    return joined.withColumn("grandparent", F.coalesce("grandparent", "parent"))


def merge_stars(stars: DataFrame, root_stars: DataFrame) -> DataFrame:
    """Merge star graphs whose roots are themselves nodes of the star graphs in ``root_stars``."""
    joined = _with_grandparent(stars, root_stars, find_hot_keys(stars, "parent"))
    return joined.select("child", F.col("grandparent").alias("parent")).unionByName(
        root_stars
    )


def find_connected_components(
    edges: DataFrame, staging_dir: str | None = None
) -> DataFrame:
    """Return each component as a star graph, with an edge to its smallest node from every other node.

    Each iteration points every child past its smallest parent and moves its other edges to that parent.
    This halves path lengths, so it converges quickly. Each result is written to ``staging_dir`` to truncate lineage.
    """
    while True:
        min_parents = edges.groupBy("child").agg(F.min("parent").alias("smallest"))
        with_min_parent = salted_join(
            edges,
            min_parents,
            "child",
            hot=find_hot_keys(edges, "child"),
            row_id="parent",
        )
        endpoints = _with_grandparent(
            with_min_parent, min_parents, find_hot_keys(edges, "parent")
        ).selectExpr(
            "if(parent = smallest, child, smallest) AS near_end",
            "grandparent",
            "parent <> smallest OR parent <> grandparent AS moved",
        )
        grouped_edges = endpoints.filter("near_end <> grandparent").groupBy(
            F.greatest("near_end", "grandparent").alias("child"),
            F.least("near_end", "grandparent").alias("parent"),
        )
        materialized = materialize_as_parquet(
            grouped_edges.agg(F.max("moved").alias("moved")), staging_dir
        )
        edges = materialized.drop("moved")
        if not materialized.filter("moved").count():
            return edges
