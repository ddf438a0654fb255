"""Category order and indicator encoding."""

from __future__ import annotations

from netsift.operators.encode import category_order, fit_categories
from netsift.plans.stages import serve_features


def test_order_by_count_then_binary_text(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), ("B",)], "c string")
    model = fit_categories(df, ["c"])
    assert model.labels("c") == ("z", "B", "a", "b")
    got = {r["value"]: r["idx"] for r in category_order(df, ["c"]).collect()}
    assert got == {"z": 0, "B": 1, "a": 2, "b": 3}


def test_indicators_leave_last_label_all_zero_and_skip_one_label_columns(spark):
    df = spark.createDataFrame(
        [(0, "z", "only"), (1, "z", "only"), (0, "b", "only"), (1, "a", "only"), (0, "B", "only")],
        "label int, c string, one string",
    )
    served = serve_features(df, dedupe=False).table
    assert served.columns == ["label", "c_category_0", "c_category_1", "c_category_2"]
    rows = {(r["label"], tuple(r[1:])) for r in served.collect()}
    assert (0, (0, 0, 0)) in rows  # 'b' is the last label
    assert (0, (0, 1, 0)) in rows  # 'B'


def test_rows_with_null_are_not_served(spark):
    df = spark.createDataFrame([(0, "x", 1), (1, None, 2), (1, "y", None)], "label int, c string, n int")
    assert serve_features(df).table.count() == 1


def test_indicators_equal_index_then_one_hot_then_flatten(spark):
    from pyspark.ml.feature import OneHotEncoder

    from netsift.operators.encode import flatten_vector, index_strings

    rows = [("tcp", "S0"), ("tcp", "RST"), ("udp", "S0"), ("icmp", "OTH"), ("tcp", "S0"), ("udp", "N")]
    df = spark.createDataFrame(rows, "proto string, state string")
    model = fit_categories(df, ["proto", "state"])
    direct = df.select(*[e for c in ("proto", "state") for e in model.indicators(c)])
    indexed = index_strings(df, model)
    enc = OneHotEncoder(inputCols=["proto_indexed", "state_indexed"], outputCols=["proto_vec", "state_vec"],
                        dropLast=True).fit(indexed).transform(indexed)
    for c in ("proto", "state"):
        enc = flatten_vector(enc, f"{c}_vec", c, len(model.labels(c)) - 1)
    staged = enc.select(*direct.columns)
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, direct.collect()))


def test_unseen_label_fails_indexing(spark):
    import pytest

    from netsift.operators.encode import index_strings

    model = fit_categories(spark.createDataFrame([("a",), ("b",)], "c string"), ["c"])
    with pytest.raises(Exception):
        index_strings(spark.createDataFrame([("z",)], "c string"), model).collect()


def test_excluded_rows_are_counted(spark):
    df = spark.createDataFrame([(0, "x", 1), (1, None, 2), (1, "y", None), (0, "x", 1)], "label int, c string, n int")
    served = serve_features(df)
    assert (served.input_rows, served.excluded_null_rows) == (4, 2)
    assert served.table.count() == 1


def test_any_number_of_text_labels_is_served(spark):
    numbers = spark.range(1001).selectExpr("CAST(id % 3 AS INT) AS label", "CAST(id AS INT) AS n")
    none = serve_features(numbers)
    assert none.input_rows == 1001 and none.table.columns == ["label", "n"]
    one = serve_features(numbers.selectExpr("*", "'x' AS state"))
    assert one.table.columns == ["label", "n"]
    many = serve_features(numbers.selectExpr("*", "CAST(n AS STRING) AS state"))
    assert len(many.table.columns) == 2 + 1000
