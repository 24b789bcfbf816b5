"""Connected components of an edge list, without gathering any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorona.llm.common import written


def _to_least(edges: DataFrame, keep: str) -> DataFrame:
    """Point the neighbours of each node ``a`` (and itself) at the least of them all."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).withColumn("low", F.least("node", "low"))
    joined = edges.join(least, F.col("a") == F.col("node"))
    moved = joined.where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(least.select(F.col("node").alias("a"), F.col("low").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its least node.

    ``edges`` has columns a and b, in any direction, with repeats.  Each round
    points every node's larger neighbours, then its smaller ones, at the least
    neighbour, until all point at the root; the number of rounds grows with
    the logarithm of the longest chain.  Edges live in written tables.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_to_least(_to_least(both, "b > a"), "true"), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
