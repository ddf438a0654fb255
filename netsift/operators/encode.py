"""Categorical encoding: learned category order and integer indicators.

The order of each text column's labels is learned from one histogram of all
text columns (one scan, map-side combined); applying it is one projection of
``(c = label)`` tests, so no vectors or Python run per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.columns import col
from netsift.session import local_table


def label_histogram(df: DataFrame, cols) -> DataFrame:
    """(column_name, value, n) for every listed text column, one aggregate."""
    cols = list(cols)
    if not cols:
        return local_table(df.sparkSession, [], "column_name string, value string, n bigint")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in cols])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_order(df: DataFrame, cols) -> DataFrame:
    """(column_name, value, n, idx): idx from 0 by n descending, ties by
    ascending case-sensitive text."""
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return label_histogram(df, cols).withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def one_hot_slots(order: DataFrame) -> DataFrame:
    """(column_name, value, slots, slot): k-1 slots for k labels, the last
    label has none (all zeros)."""
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    return order.select(
        "column_name",
        "value",
        (k - 1).cast("int").alias("slots"),
        F.when(F.col("idx") < k - 1, F.col("idx")).cast("int").alias("slot"),
    )


@dataclass(frozen=True)
class CategoryModel:
    """Labels of each encoded column, most frequent first."""

    columns: tuple  # ((name, (label, ...)), ...)

    def labels(self, name: str) -> tuple:
        return dict(self.columns)[name]

    def indicators(self, name: str, prefix: str | None = None) -> list[Column]:
        """``<prefix>_category_<i>`` = 1 where the value is label i, for all
        labels but the last; a one-label column gets none."""
        prefix = prefix or name
        labels = self.labels(name)
        return [
            (col(name) == F.lit(lab)).cast("int").alias(f"{prefix}_category_{i}")
            for i, lab in enumerate(labels[:-1])
        ]


def index_strings(df: DataFrame, model: CategoryModel, cols=None) -> DataFrame:
    """Adds ``<col>_indexed``: the label's position in the learned order
    (0 for the most frequent), as a double like a string indexer's output;
    an unseen label or NULL raises."""
    cols = [c for c, _ in model.columns] if cols is None else list(cols)
    out = df
    for c in cols:
        expr = None
        for i, lab in enumerate(model.labels(c)):
            cond = col(c) == F.lit(lab)
            expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
        fail = F.raise_error(F.concat(F.lit(f"unseen label in {c}: "), F.coalesce(col(c), F.lit("NULL"))))
        out = out.withColumn(f"{c}_indexed", (expr.otherwise(fail) if expr is not None else fail).cast("double"))
    return out


def flatten_vector(df: DataFrame, c: str, prefix: str, size: int) -> DataFrame:
    """One int column ``<prefix>_category_<i>`` per slot of vector column
    ``c`` (``size`` slots); a slot past the vector's end gives 0."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(col(c))
    return df.select(
        "*", *[F.coalesce(F.get(arr, i), F.lit(0.0)).cast("int").alias(f"{prefix}_category_{i}") for i in range(size)]
    )


def fit_categories(df: DataFrame, cols, max_labels: int | None = None) -> CategoryModel:
    """Learn each column's label order from its histogram.

    Each label becomes an output column, so the labels reach the driver. With
    ``max_labels``, a column with more labels is an error.
    """
    cols = list(cols)
    per: dict = {c: [] for c in cols}
    for r in label_histogram(df, cols).collect():
        per[r["column_name"]].append((r["value"], r["n"]))
    for c, labels in per.items():
        if max_labels is not None and len(labels) > max_labels:
            raise ValueError(f"column {c} has more than {max_labels} labels to encode")
    ordered = []
    for c in cols:
        labels = sorted(per[c], key=lambda vn: (-vn[1], _text_key(vn[0])))
        ordered.append((c, tuple(v for v, _ in labels)))
    return CategoryModel(tuple(ordered))


def _text_key(v):
    # Binary (UTF-8 byte) order, as Spark compares strings.
    return (v is None, (v or "").encode("utf-8"))
