"""Connected components of a large graph, and joins of texts with keys found in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import stage


# Keys that may go to every task: about 24 bytes each in memory.
SMALL_KEYS = 1 << 21


def small_if_few(keys: DataFrame, most: int = SMALL_KEYS) -> DataFrame:
    """``keys``, to be sent to every task if there are at most ``most``, so that the texts they are joined with stay where they are.

    With more keys, Spark shuffles both sides.
    """
    return F.broadcast(keys) if keys.limit(most + 1).count() <= most else keys


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Links neighbours of each node to the smallest node among them and it.

    ``upwards`` does so for the larger neighbours in both directions, else for the
    smaller ones that the edges ``(a, b)`` with a > b lead to.
    """
    if upwards:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = edges.join(smallest, "a")
    if upwards:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges`` (a, b).

    Edges are drawn towards smaller nodes in turn until every component is a star;
    the number of turns grows with the logarithm of the longest path.  Nulls and
    edges from a node to itself are ignored.
    """
    edges = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        edges = stage(_to_smallest(_to_smallest(edges, True).distinct(), False).where("a <> b").distinct(), "edges")
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
