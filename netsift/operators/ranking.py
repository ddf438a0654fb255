"""Ranks over whole tables without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order_by, name: str = "rank") -> DataFrame:
    """Adds a 1-based row number in ``order_by`` order over the whole table.

    The sort is range-partitioned across tasks; each row's number is the count
    of rows in earlier partitions plus its position in its own partition. The
    sorted rows are stored once (a reliable checkpoint), so the per-partition
    counts and the numbered rows come from the same partitions; the counts
    are one small aggregate (one row per partition), broadcast back.
    ``order_by`` should be a total order (end with a unique key) so the
    numbering is repeatable.
    """
    from netsift.session import checkpointed

    sorted_df = checkpointed(df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    ))
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = sorted_df.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in sorted_df.columns if c not in ("_part", "_pos")],
        (
            F.coalesce(F.col("_off"), F.lit(0))
            + F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
            + 1
        ).cast("int").alias(name),
    )
    return ranked


def top_k_per_group(df: DataFrame, group_cols, order_by, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered from 1.

    ``row_number() <= k`` lets Spark cut each group to k rows before the
    shuffle (a per-partition group limit), so a large group costs no more
    than k rows in the exchange.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
