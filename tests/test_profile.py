"""Profiling, pruning and checks on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netsift.operators import profile
from netsift.operators.columns import drop_matching, union_checked
from netsift.operators.prune import profile_for_pruning
from netsift.operators.validate import check_model_ready


def test_class_counts_report_zero_for_null_group(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,)], "c string")
    assert {tuple(r) for r in profile.class_counts(df, "c").collect()} == {("x", 2), (None, 0)}


def test_frequency_table_counts_null_group(spark):
    df = spark.createDataFrame([("x",), ("x",), ("x",), (None,)], "c string")
    got = {tuple(r) for r in profile.frequency_table(df, "c").collect()}
    assert got == {("x", 3, 75.0), (None, 1, 25.0)}


def test_distinct_counts_count_null_as_value(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), (None, None)], "s string, i int")
    got = {r["column_name"]: r["n_distinct"] for r in profile.distinct_counts(df).collect()}
    assert got == {"s": 3, "i": 2}


def _verdicts(df, **kw):
    return {v.column_name: v for v in profile_for_pruning(df, **kw).verdicts}


def test_constant_rule(spark):
    df = spark.createDataFrame([("x", None, "x", 0), ("x", None, None, 1)], "a string, b string, c string, label int")
    v = _verdicts(df)
    assert v["a"].constant and v["b"].constant and not v["c"].constant
    empty = spark.createDataFrame([], "a string, label int")
    assert not _verdicts(empty)["a"].constant


def test_placeholder_rule_is_strict(spark):
    rows = [("-" if i < 90 else "v", "-" if i < 91 else "v", i % 2) for i in range(100)]
    v = _verdicts(spark.createDataFrame(rows, "keep string, go string, label int"))
    assert not v["keep"].sentinel_heavy and v["go"].sentinel_heavy


def test_benign_null_rule_only_counts_benign_rows(spark):
    rows = [(None if i < 8 else 1, None if i < 9 else 1, 0) for i in range(10)] + [(None, None, 1)] * 50
    v = _verdicts(spark.createDataFrame(rows, "keep int, go int, label int"))
    assert not v["keep"].benign_null_heavy and v["go"].benign_null_heavy
    no_benign = spark.createDataFrame([(None, 1)] * 5, "a int, label int")
    assert not _verdicts(no_benign)["a"].benign_null_heavy


def test_label_is_never_dropped(spark):
    df = spark.createDataFrame([(0, "a"), (0, "b")], "label int, c string")
    v = _verdicts(df)
    assert v["label"].constant and not v["label"].dropped


def test_union_requires_same_names_in_same_order(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(1, 2)], "y int, x int")
    with pytest.raises(ValueError):
        union_checked([a, b])
    assert union_checked([a, a]).count() == 2


def test_drop_matching_is_case_sensitive_search(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "arp_x int, ARP_y int, icmp_z int, zarp_w int")
    assert drop_matching(df, r"^(arp|icmp)_").columns == ["ARP_y", "zarp_w"]
    assert drop_matching(df, "nomatch").columns == df.columns


def test_missing_counts_include_nan_in_floating_columns(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, 2)], "d double, i int")
    got = {r["column_name"]: r["n_missing"] for r in profile.missing_counts(df).collect()}
    assert got == {"d": 1, "i": 1}


def test_model_ready_check_rejects_bigint_and_nulls(spark):
    df = spark.createDataFrame([(1, 1), (2, None)], "big bigint, small int").withColumn("big", F.col("big").cast("bigint"))
    rows = {r[0]: r[-1] for r in check_model_ready(df)}
    assert rows == {"big": False, "small": False}
