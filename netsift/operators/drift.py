"""How far a day's values have moved from those of all earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.columns import col


def daily_drift(rows: DataFrame, day: str, features) -> DataFrame:
    """(day, feature, n, n_before, distance) for each day but the first.

    distance is half the sum, over all values, of the difference between a value's
    share of the day's rows and its share of all earlier rows: 0 for equal
    shares, 1 if no value is shared. NULL is a value of its own. Rows without a
    day are left out.

    Rows are counted once; all else works on these counts. A value that is
    missing on a day adds its earlier share. As the earlier shares add up to 1,
    that needs no row for it: only values of the day are looked at.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("value")) for c in features])
    counts = (
        rows.where(col(day).isNotNull()).select(col(day).alias("day"), F.inline(pairs))
        .groupBy("day", "feature", "value").agg(F.count("*").alias("n"))
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.col("day_rows").cast("decimal(38,0)"), F.col("n_before").cast("decimal(38,0)")
    before = counts.select("*", F.coalesce(F.sum("n").over(earlier.partitionBy("feature", "value")), F.lit(0)).alias("value_before"))
    totals = counts.groupBy("feature", "day").agg(F.sum("n").alias("day_rows")).select(
        "*", F.sum("day_rows").over(earlier.partitionBy("feature")).alias("n_before")
    )
    # Shares as whole numbers over day_rows * n_before, so equal shares give exactly 0.
    known = F.col("value_before") * whole[0]
    moved = F.abs(F.col("n") * whole[1] - known) - known
    return before.join(totals, ["feature", "day"]).where("n_before is not null").groupBy("day", "feature").agg(
        F.max("day_rows").alias("n"),
        F.max("n_before").alias("n_before"),
        ((F.sum(moved) + F.max(whole[0] * whole[1])).cast("double") / F.max(whole[0] * whole[1]).cast("double") / 2).alias("distance"),
    ).withColumnRenamed("day", day)
