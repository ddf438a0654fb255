"""Gaps between the events of a group, and how regular they are.

A group may hold a large share of all events, so none is sorted or counted in
one task: events are ordered within an hour, and gaps within about a second of
length, where at most :data:`BLOCK` different ones exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
BLOCK = 1 << 20


def gaps(events: DataFrame, key: str, time: str) -> DataFrame:
    """(``key``, gap) between successive events of each group.

    ``time`` is in whole microseconds. Equal times give gap 0.
    """
    timed = events.select(key, F.col(time).alias("_at"), F.expr(f"`{time}` div {HOUR}").alias("_hour"))
    within = timed.select(key, (F.col("_at") - F.lag("_at").over(Window.partitionBy(key, "_hour").orderBy("_at"))).alias("gap"))
    hours = timed.groupBy(key, "_hour").agg(F.min("_at").alias("first"), F.max("_at").alias("last"))
    between = hours.select(key, (F.col("first") - F.lag("last").over(Window.partitionBy(key).orderBy("_hour"))).alias("gap"))
    return within.unionByName(between).where("gap is not null")


def gap_regularity(found: DataFrame, key: str, least: int, tolerance_percent: int) -> DataFrame:
    """(``key``, gaps, twice_median, regular) of each group with at least ``least`` gaps.

    ``twice_median`` is twice the exact median gap, a whole number. ``regular``
    counts the gaps that differ from the median by at most ``tolerance_percent`` of it.
    """
    values = found.groupBy(key, F.expr(f"gap div {BLOCK}").alias("block"), "gap").agg(F.count("*").alias("n"))
    blocks = values.groupBy(key, "block").agg(F.sum("n").alias("n_block"))
    group = Window.partitionBy(key)
    up_to = F.sum("n_block").over(group.orderBy("block"))
    placed = blocks.select(
        key, "block", (up_to - F.col("n_block")).alias("before"), F.sum("n_block").over(group).alias("gaps")
    ).where(F.col("gaps") >= least)
    last = F.col("before") + F.sum("n").over(Window.partitionBy(key, "block").orderBy("gap"))
    ranked = values.join(placed, [key, "block"]).select(key, "gap", "n", "gaps", last.alias("last"))

    def at(position: str):
        """The gap at a 1-based position of the group's sorted gaps."""
        return F.max(F.when(F.expr(f"{position} between last - n + 1 and last"), F.col("gap")))

    medians = ranked.groupBy(key).agg((at("(gaps + 1) div 2") + at("gaps div 2 + 1")).alias("twice_median"))
    judged = values.join(placed.join(medians, key), [key, "block"])
    is_regular = F.abs(2 * F.col("gap") - F.col("twice_median")) * 100 <= F.col("twice_median") * tolerance_percent
    return judged.groupBy(key).agg(
        F.max("gaps").alias("gaps"),
        F.max("twice_median").alias("twice_median"),
        F.sum(F.when(is_regular, F.col("n")).otherwise(0)).alias("regular"),
    )
