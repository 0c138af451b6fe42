"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.sources.sinks import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of undirected ``edges`` (a, b).

    Returns ``node`` and ``component``, with a row for each node that has an edge to
    another one.  Every step hangs nodes under the smallest neighbour they know, first
    for larger and then for smaller neighbours, until all edges point at the smallest
    node of their component.  Edges stay distributed, their number never grows, and
    each step is written to the checkpoint folder.
    """
    edges = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct())
    before = None
    while True:
        edges = cut_lineage(_hang_smaller(_hang_larger(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    heads = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(heads)


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    return (both.join(smallest, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
