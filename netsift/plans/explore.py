"""Exploration of a labelled table: shape and class balance before and after
making the label binary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.operators.columns import col


def explore_counts(df: DataFrame, label: str, benign, by=()) -> DataFrame:
    """Rows (by..., section, value, n) for three sections.

    'shape': value NULL, n = rows. 'class': one row per exact label text, the
    NULL group reporting 0 (a count of the column). 'binary': '0' where the
    label equals ``benign`` exactly, '1' for everything else, NULL included.
    All three come from one aggregate by (label, benign flag).
    """
    by = list(by)
    benign = F.lit(benign) if isinstance(benign, str) else benign
    is_benign = F.coalesce(col(label) == benign, F.lit(False))
    base = df.groupBy(*[col(b) for b in by], col(label).alias("_label"), is_benign.alias("_benign")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    shape = base.groupBy(*by).agg(F.sum("_n").alias("n")).select(
        *by, F.lit("shape").alias("section"), F.lit(None).cast("string").alias("value"), "n"
    )
    klass = base.groupBy(*by, "_label").agg(
        F.sum(F.when(F.col("_label").isNotNull(), F.col("_n")).otherwise(0)).alias("n")
    ).select(*by, F.lit("class").alias("section"), F.col("_label").alias("value"), "n")
    binary = base.groupBy(*by, "_benign").agg(F.sum("_n").alias("n")).select(
        *by,
        F.lit("binary").alias("section"),
        F.when(F.col("_benign"), "0").otherwise("1").alias("value"),
        "n",
    )
    out = shape.unionByName(klass).unionByName(binary)
    return out.withColumn("n", F.col("n").cast("bigint"))


def binary_label(c, benign: str) -> Column:
    """0 where the text equals ``benign`` exactly, else 1 (NULL included)."""
    c = col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(benign), 0).otherwise(1).cast("int")
