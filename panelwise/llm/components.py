"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for edges ``a``, ``b``.

    Alternates two star steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones.  Paths shorten to
    stars in a number of rounds that grows with the logarithm of their length.
    Each round is checkpointed, so a lost executor costs no earlier round.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, both.where("b > a"))
        edges = _star(edges, edges).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())


def _star(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Links ``moved`` neighbours of each node, and the node itself, to its smallest neighbour."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    handed = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.unionAll(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
