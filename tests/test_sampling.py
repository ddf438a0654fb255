"""Exact, repeatable detector sets and whole-table ranks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from netsift.operators.ranking import global_rank, top_k_per_group
from netsift.operators.sampling import SampleSizeError, detector_sets, seeded_rank


def served_rows(spark, n_benign=203, n1=150, n2=90):
    rows = [(0, i, i % 7) for i in range(n_benign)] + [(1, i, 1) for i in range(n1)] + [(2, i, 2) for i in range(n2)]
    return spark.createDataFrame(rows, "label int, a int, b int")


def as_multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_sets_have_exact_sizes_and_are_disjoint(spark):
    sets = detector_sets(served_rows(spark), seed=3)
    by = {s: [tuple(r)[1:] for r in sets.where(F.col("set") == s).collect()] for s in
          ("train", "holdout", "train_mixed", "test_1", "test_2")}
    assert len(by["train"]) == 162 and len(by["holdout"]) == 41
    assert not set(by["train"]) & set(by["holdout"])
    assert len(by["train_mixed"]) == 162 + 16
    assert Counter(r[0] for r in by["train_mixed"]) == {0: 162, 1: 16}
    for f in (1, 2):
        test = by[f"test_{f}"]
        assert Counter(r[0] for r in test) == {0: 41, f: 41}
        assert not {r for r in test if r[0] == f} & set(by["train_mixed"])


def test_sets_do_not_depend_on_partitioning(spark):
    base = served_rows(spark)
    one = as_multiset(detector_sets(base.coalesce(1), seed=5))
    many = as_multiset(detector_sets(base.repartition(7, "a"), seed=5))
    assert one == many
    assert one != as_multiset(detector_sets(base, seed=6))


def test_too_few_family_rows_fail(spark):
    with pytest.raises(SampleSizeError):
        detector_sets(served_rows(spark, n_benign=400, n1=20, n2=200), seed=1).count()


def test_seeded_rank_is_a_permutation(spark):
    ranked, sizes = seeded_rank(served_rows(spark), 9, group_col="label")
    got = ranked.groupBy("label").agg(F.min("_rank"), F.max("_rank"), F.count_distinct("_rank")).collect()
    assert {tuple(r) for r in got} == {(0, 1, 203, 203), (1, 1, 150, 150), (2, 1, 90, 90)}
    assert sizes == {0: 203, 1: 150, 2: 90}


def test_seeded_rank_reads_the_rows_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    ranked, _ = seeded_rank(spark.range(100).mapInPandas(counted, "id bigint"), 9)
    assert len(ranked.collect()) == 100
    assert read.value == 200


def test_global_rank_matches_a_sort(spark):
    df = spark.range(5000).selectExpr("id", "(id * 7919) % 101 AS k").repartition(9)
    ranked = global_rank(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    expected = sorted(((r["k"], r["id"]) for r in ranked), key=lambda t: (-t[0], t[1]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["k"], r["id"]) for r in by_rank] == expected
    assert [r["rank"] for r in by_rank] == list(range(1, 5001))


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(g, v) for g in range(3) for v in range(20)], "g int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r["g"], r["v"], r["rank"]) for r in got) == sorted(
        (g, 19 - i, i + 1) for g in range(3) for i in range(3)
    )
