"""Connected components of a graph given as a table of edges.

Alternating large and small stars: a node hands its larger neighbours, then its smaller ones,
to the smallest node it knows.  The number of edges never grows and no node's neighbours are
gathered in one place: minima are aggregated before the shuffle, and the joins that hand
them back can be split where a node has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainsilo.sources.sinks import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")


def _star(near: DataFrame, larger: bool) -> DataFrame:
    """Link the (larger or smaller) neighbours of each node ``a`` to the smallest of them and ``a``."""
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    handed = near.join(least, "a")
    if larger:
        out = handed.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = handed.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); component is the smallest node reachable.

    Loops, repeated edges and either direction are fine; nodes without an edge to another do not appear.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = cut_lineage(_star(_star(_both_ways(edges), larger=True), larger=False))
