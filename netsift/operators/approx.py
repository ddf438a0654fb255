"""Approximate profiling for large tables."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.columns import col
from netsift.session import local_table


def approx_distinct(df: DataFrame, cols, lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """(column_name, approx_distinct): distinct non-NULL values per column.

    One pass builds a HyperLogLog sketch per column (2**lg_k registers, a
    relative standard error near 1.04 / 2**(lg_k/2), 0.8 % for 14); sketches
    merge across tasks, so the exchange holds one sketch per column per task.
    A second pass counts exactly only the columns estimated below
    ``exact_below``, which are cheap to count and where a sketch's small
    error matters most.
    """
    cols = list(cols)
    spark = df.sparkSession
    if not cols:
        return local_table(spark, [], "column_name string, approx_distinct bigint")
    est = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(col(c), lg_k)).alias(f"v{i}") for i, c in enumerate(cols)]
    ).first()
    values = {c: int(est[f"v{i}"]) for i, c in enumerate(cols)}
    small = [c for c in cols if values[c] < exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(col(c)).alias(f"v{i}") for i, c in enumerate(small)]).first()
        values.update({c: int(exact[f"v{i}"]) for i, c in enumerate(small)})
    return local_table(spark, [(c, values[c]) for c in cols], "column_name string, approx_distinct bigint")


def _reduce(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: keep at most k counters by subtracting the
    (k+1)-th largest count from all of them."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {v: n - cut for v, n in counts.items() if n > cut}


def frequent_items(df: DataFrame, c: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """(value, approx_n) for every non-NULL value of ``c`` with a count of at
    least ``support`` of all rows.

    Each task folds its rows into a Misra-Gries summary of k = 1/error
    counters, so each task sends at most k rows to the exchange whatever the
    number of distinct values. Merged summaries undercount by at most
    rows/(k+1) < error * rows: every value at ``support`` is reported, none
    below ``support - error``, and counts are within ``error * rows``.
    """
    k = math.ceil(1 / error)

    def summarize(batches):
        counts: dict = {}
        rows = 0
        for pdf in batches:
            s = pdf["value"]
            rows += len(s)
            for v, n in s.dropna().value_counts().items():
                counts[v] = counts.get(v, 0) + int(n)
            counts = _reduce(counts, k)
        out = pd.DataFrame({"value": list(counts.keys()) + [None], "n": list(counts.values()) + [rows]})
        yield out

    summaries = df.select(col(c).alias("value")).mapInPandas(summarize, "value string, n long")
    merged = summaries.groupBy("value").agg(F.sum("n").alias("n"))
    # The row without a value holds the number of rows; it comes first.
    first, *top = merged.orderBy(F.col("value").isNotNull(), F.col("n").desc()).limit(k + 2).collect() or [None]
    total = int(first["n"]) if first else 0
    cut = int(top[k]["n"]) if len(top) > k else 0
    floor = (support - error) * total
    rows = [(r["value"], int(r["n"]) - cut) for r in top[:k] if int(r["n"]) - cut >= floor and int(r["n"]) - cut > 0]
    return local_table(df.sparkSession, rows, "value string, approx_n bigint")
