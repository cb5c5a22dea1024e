"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuepulse.session import cut_lineage


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low.select("a", F.least("a", "low").alias("low")), "a")


def _spread(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_smallest_neighbour(both).where("b > a and b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _gather(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    linked = _smallest_neighbour(edges)
    return (linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) for the nodes of ``edges`` (a, b).

    Stars are contracted in turns: each turn links nodes to the smallest node
    they know, until nothing changes (a number of turns that grows with the
    logarithm of the longest chain).  Edges stay distributed; every turn is a
    reliable checkpoint.  Loops and repeated edges are allowed; a null end is
    ignored, and an empty table gives an empty result.
    """
    edges = cut_lineage(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        edges = cut_lineage(_gather(_spread(edges)))
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
