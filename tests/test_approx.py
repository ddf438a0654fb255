"""Approximate profiling against exact counts."""

from __future__ import annotations

import random
from collections import Counter

from netsift.operators.approx import approx_distinct, frequent_items


def test_frequent_items_guarantees(spark):
    rnd = random.Random(4)
    values = [f"v{int(rnd.paretovariate(1.2))}" for _ in range(30000)] + [None] * 500
    df = spark.createDataFrame([(v,) for v in values], "h string").repartition(6)
    got = {r["value"]: r["approx_n"] for r in frequent_items(df, "h", support=0.01, error=0.001).collect()}
    n = len(values)
    true = Counter(v for v in values if v is not None)
    for v, c in true.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.009 * n:
            assert v not in got
    for v, approx in got.items():
        assert abs(true[v] - approx) <= 0.001 * n


def test_approx_distinct_exact_when_small(spark):
    rows = [(f"a{i % 37}", f"b{i}", None) for i in range(5000)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = {r["column_name"]: r["approx_distinct"] for r in approx_distinct(df, df.columns).collect()}
    assert got["a"] == 37 and got["c"] == 0
    assert abs(got["b"] - 5000) <= 0.05 * 5000


def test_landed_distinct_counts_within_bounds(spark, data_root):
    import duckdb

    from netsift.plans.ingest_jobs import approx_distinct_counts

    for folder in ("sf0.001", "odd"):
        tables = str(data_root / folder)
        got = {r["column_name"]: r["approx_distinct"] for r in approx_distinct_counts(spark, tables).collect()}
        con = duckdb.connect()
        for column, approx in got.items():
            exact = con.execute(
                f"SELECT count(DISTINCT {column}) FROM read_parquet('{tables}/conn_raw.parquet')"
            ).fetchone()[0]
            if exact <= 100:
                assert approx == exact, column
            else:
                assert abs(approx - exact) <= 0.05 * exact, column


def test_frequent_histories_guarantees_on_landed_tables(spark, data_root):
    import duckdb

    from netsift.plans.ingest_jobs import approx_frequent_histories

    for folder in ("sf0.001", "odd"):
        tables = str(data_root / folder)
        got = {r["history"]: r["approx_n"] for r in approx_frequent_histories(spark, tables).collect()}
        con = duckdb.connect()
        path = f"read_parquet('{tables}/conn_raw.parquet')"
        n = con.execute(f"SELECT count(*) FROM {path}").fetchone()[0]
        true = dict(con.execute(f"SELECT history, count(*) FROM {path} WHERE history IS NOT NULL GROUP BY 1").fetchall())
        for value, count in true.items():
            if count >= 0.01 * n:
                assert value in got
            if count < 0.009 * n:
                assert value not in got
        for value, approx in got.items():
            assert abs(true[value] - approx) <= 0.001 * n
