"""Groups of nodes that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.group_joins import join_groups
from netsift.session import checkpointed


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """Links (node, other) with ``least``, the smallest other of each node."""
    nodes = links.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
    return join_groups(links, nodes, "node", "n", total)


def _summary(links: DataFrame) -> tuple:
    """Number of links and two sums of their hashes, equal only for equal links."""
    hashes = [F.xxhash64(F.lit(seed), "node", "other") for seed in (1, 2)]
    return tuple(links.agg(F.count("*"), *[F.bit_xor(h) for h in hashes]).first())


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (node, other); the group is its smallest node.

    Links may repeat, point either way, or join a node to itself. In each round
    all neighbours of a node are tied to the smallest of them: first the larger
    ones, then the smaller ones. Rounds end when every node hangs on its group's
    smallest alone; their number grows with the logarithm of the longest chain.
    Links of a node with very many neighbours stay spread over the tasks.
    """
    own = links.select("node", F.col("node").alias("other")).unionByName(links.select(F.col("other").alias("node"), "other"))
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    now = checkpointed(down.unionByName(own).distinct())
    seen = _summary(now)
    while True:
        # Every node keeps a link to itself, so the smallest may be the node.
        both = now.unionByName(now.where("node != other").select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _with_least(both, 2 * seen[0]).where("other >= node")
        tied = larger.select(F.col("other").alias("node"), F.col("least").alias("other"))
        tied = checkpointed(tied.unionByName(now.where("node = other")).distinct())
        smaller = _with_least(tied, tied.count())
        moved = smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
        after = checkpointed(
            moved.unionByName(smaller.select("node", F.col("least").alias("other"))).unionByName(now.where("node = other")).distinct()
        )
        before, seen, now = seen, _summary(after), after
        if seen == before:
            return now.groupBy("node").agg(F.min("other").alias("group"))
