"""Library operators used outside the registered jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from netsift.config import RAW_CONN_COLUMNS
from netsift.operators import profile
from netsift.operators.columns import columns_by_type, fill_missing, rename_positional, split_metadata
from netsift.operators.prune import drop_constant, drop_null_heavy, drop_sentinel_heavy
from netsift.plans.stages import merge_capture_frames, merge_landed
from netsift.sources.files import read_csv_inferred, read_csv_typed, write_csv
from netsift.sources.landing import LOG_RECORD_COLUMNS, land_dataset, read_landing


def test_positional_rename_needs_equal_counts(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_positional(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        rename_positional(df, ["x"])


def test_columns_by_type_and_fill(spark):
    df = spark.createDataFrame([(1, 2.0, "s", True, None)], "i int, d double, s string, b boolean, h string")
    assert columns_by_type(df) == (["i", "d"], ["s", "h"])
    assert fill_missing(df, {"h": "NA"}).first()["h"] == "NA"
    meta, rest = split_metadata(df, ["i", "s"])
    assert meta.columns == ["i", "s"] and rest.columns == ["d", "b", "h"]


def test_shape_bounded_distinct_and_ordering(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "c string")
    assert tuple(profile.table_shape(df).first()) == (4, 1)
    assert profile.has_n_distinct(df, "c", 3) and not profile.has_n_distinct(df, "c", 2)
    counts = df.groupBy("c").count()
    assert [r["c"] for r in profile.order_by_count(counts).collect()] == ["b", "a", None]
    top = profile.preview(df, 2, [F.col("c").asc_nulls_last()]).collect()
    assert [r["c"] for r in top] == ["a", "b"]


def test_single_rule_drops(spark):
    rows = [("k", "-", None, i % 2, "v") for i in range(10)]
    df = spark.createDataFrame(rows, "const string, tok string, nul int, label int, ok string")
    assert "const" not in drop_constant(df).columns and "label" in drop_constant(df).columns
    assert "tok" not in drop_sentinel_heavy(df).columns
    assert "nul" not in drop_null_heavy(df).columns and "ok" in drop_null_heavy(df).columns


def _raw(spark, label, n=2):
    values = [tuple(f"{c}{i}" for c in RAW_CONN_COLUMNS[:-2]) + (label, "-") for i in range(n)]
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in RAW_CONN_COLUMNS))


def test_per_capture_merge_equals_registry_merge(spark):
    a = _raw(spark, "Benign").withColumn("capture_id", F.lit(1).cast("bigint"))
    b = _raw(spark, "Malicious").withColumn("capture_id", F.lit(2).cast("bigint"))
    frames = merge_capture_frames([(a.drop("capture_id"), "Benign", 1), (b.drop("capture_id"), "Benign", 2)])
    captures = spark.createDataFrame([(1, "Benign", 1), (2, "Benign", 2)], "capture_id bigint, benign_value string, class_code int")
    joined = merge_landed(a.unionByName(b), captures)
    assert frames.columns == joined.columns
    assert sorted(map(tuple, frames.collect())) == sorted(map(tuple, joined.collect()))
    assert sorted(r["label"] for r in joined.collect()) == [0, 0, 2, 2]


def test_typed_and_inferred_csv_reads(spark, scratch_dir):
    df = spark.createDataFrame([("7", "1.5", "x"), ("-", "2", "y")], "a string, b string, c string")
    write_csv(df, scratch_dir + "/t")
    typed = read_csv_typed(spark, scratch_dir + "/t", [("n", "int"), ("d", "double"), ("s", "string")])
    assert sorted(map(tuple, typed.collect()), key=str) == [(7, 1.5, "x"), (None, 2.0, "y")]
    inferred = read_csv_inferred(spark, scratch_dir + "/t")
    assert dict(inferred.dtypes)["b"] == "double"


def test_land_dataset_by_format(spark, scratch_dir):
    log = os.path.join(scratch_dir, "c.log")
    record = "\t".join(f"f{i}" for i in range(21)) + "   Benign   -"
    with open(log, "w") as fh:
        fh.write("#fields\tts\n" + record + "\n" + "short\tline\n")
    land_dataset(spark, log, "labeled_conn_log", scratch_dir + "/land", scratch_dir + "/bad", capture_id=9)
    landed = read_landing(spark, scratch_dir + "/land", LOG_RECORD_COLUMNS).collect()
    assert len(landed) == 1 and landed[0]["label"] == "Benign" and landed[0]["capture_id"] == 9
    assert spark.read.parquet(scratch_dir + "/bad").count() == 1
    csv = scratch_dir + "/in"
    write_csv(spark.createDataFrame([("a", " b ")], "x string, y string"), csv)
    land_dataset(spark, csv, "csv_headered", scratch_dir + "/csvland", capture_id=6)
    row = spark.read.parquet(scratch_dir + "/csvland").first()
    assert (row["x"], row["y"]) == ("a", " b ")
