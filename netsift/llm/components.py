"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest one around it."""
    near = _both_ways(edges)
    low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return near.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(low, "a").where("b != low").select(F.col("low").alias("a"), "b")
    return moved.unionByName(low.select(F.col("low").alias("a"), F.col("a").alias("b"))).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node is either a centre or tied to one centre alone."""
    ends = edges.select(F.col("a").alias("node"), F.lit(0).alias("ties")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("ties"))
    )
    nodes = ends.groupBy("node").agg(F.min("ties").alias("low"), F.sum("ties").alias("ties"))
    return nodes.where("ties > 1 or (ties = 1 and low = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b).

    The component is its smallest node. Edges may repeat, point either way
    or join a node to itself. Each step's edges are stored in the shared
    folder; the loop ends when they are stars around the smallest nodes,
    after a number of steps that grows with the logarithm of the longest chain.
    """
    ordered = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    now = stored(ordered.distinct(), "edges")
    while not _is_settled(now):
        now = stored(_small_star(_large_star(now)), "edges")
    members = now.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return members.unionByName(roots)
