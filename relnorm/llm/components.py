"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relnorm.llm.support import stored


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """One step of star contraction: hang each node's larger (or smaller) neighbours on its least neighbour."""
    if larger:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
    return moved.where("a != b")


def _tangled(edges: DataFrame) -> int:
    """How many nodes keep the edges from being stars: those with two smaller neighbours, or with a smaller and a larger one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR (up = 1 AND down = 1)").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of the edges ``a``, ``b``.

    The edges are contracted step by step until every component is a star
    around its least node. Nodes and edges stay in Spark; the driver only sees
    how many nodes are not in place yet. ``edges`` is read more than once; pass
    a stored table. Edges from a node to itself are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while _tangled(edges):
        edges = stored(_hang(_hang(edges, True), False).distinct(), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
