"""Upserts keyed by an id: keep each key's latest delivered version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.columns import col


def upsert_latest(target: DataFrame | None, deliveries: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` among the
    target's rows and the deliveries. Rows equal in key and order must be
    equal, so ties do not matter; applying the same deliveries again changes
    nothing.

    ``max_by`` is combined map-side, so a key delivered many times costs one
    row per task in the exchange.
    """
    rows = deliveries if target is None else target.unionByName(deliveries)
    cols = rows.columns
    latest = rows.groupBy(col(key).alias("_key")).agg(
        F.max_by(F.struct(*[col(c) for c in cols]), col(order)).alias("_row")
    )
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def first_arrivals(deliveries: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the version with the smallest ``order``, so that
    records delivered again change nothing."""
    cols = deliveries.columns
    first = deliveries.groupBy(col(key).alias("_key")).agg(F.min_by(F.struct(*[col(c) for c in cols]), col(order)).alias("_row"))
    return first.select(*[F.col("_row").getField(c).alias(c) for c in cols])
