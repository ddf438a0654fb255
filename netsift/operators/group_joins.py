"""Joins of rows with one row per group, safe when a group is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 10_000  # a group with at least one row in so many is frequent; there are at most as many


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group; null where there is none.

    ``groups`` has one row per ``key`` and the group's number of rows in
    ``size``, out of ``total``. Frequent groups are broadcast: their number is
    bounded by :data:`FREQUENT`, however large they are. Only rows of the other
    groups are shuffled, so no key is hot there. Rows with a null key are kept.
    """
    is_frequent = F.col(size) * FREQUENT >= total
    added = [F.col(c) for c in groups.columns if c not in (key, size)]
    few = groups.where(is_frequent).select(key, *added, F.lit(True).alias("_found"))
    met = rows.join(F.broadcast(few), key, "left")
    done = met.where(F.col("_found") | F.col(key).isNull()).drop("_found")
    rest = met.where(F.col("_found").isNull() & F.col(key).isNotNull()).select(*rows.columns)
    return done.unionByName(rest.join(groups.where(~is_frequent).select(key, *added), key, "left"))
