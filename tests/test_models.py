"""Anomaly detectors on planted outliers."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from netsift.models.isolation_forest import ROWS_AT_ONCE, average_path, fit_isolation_forest, grow_tree, path_lengths
from netsift.models.one_class_svm import fit_one_class_svm

FEATURES = ["a", "b", "c"]


def normal_rows(spark, n=3000, seed=1):
    rnd = random.Random(seed)
    rows = [(int(rnd.gauss(50, 5)), int(rnd.gauss(20, 3)), rnd.choice([0, 1])) for _ in range(n)]
    return spark.createDataFrame(rows, "a int, b int, c int")


def outliers(spark):
    rows = [(200 + i, -40 - i, 7) for i in range(50)]
    return spark.createDataFrame(rows, "a int, b int, c int")


def test_forest_flags_planted_outliers_repeatably(spark):
    train = normal_rows(spark)
    model = fit_isolation_forest(train, FEATURES, n_trees=50, contamination=0.1, seed=3)
    flagged = model.predict(train).where(F.col("prediction") == -1).count()
    assert flagged <= 0.12 * 3000
    out = model.predict(outliers(spark))
    assert out.where(F.col("prediction") == -1).count() == 50
    scores = [r["score"] for r in out.collect()]
    again = fit_isolation_forest(train.repartition(5), FEATURES, n_trees=50, contamination=0.1, seed=3)
    assert [r["score"] for r in again.predict(outliers(spark)).collect()] == scores
    assert all(0.0 <= s <= 1.0 for s in scores)


def test_svm_keeps_about_nu_outside_and_rejects_outliers(spark):
    train = normal_rows(spark)
    model = fit_one_class_svm(train, FEATURES, nu=0.1, components=128, seed=5)
    outside = model.predict(train).where(F.col("prediction") == -1).count() / 3000
    assert outside <= 0.13
    assert model.predict(outliers(spark)).where(F.col("prediction") == -1).count() == 50


def test_forest_draws_full_samples_from_a_large_training_set(spark):
    train = spark.range(200000).selectExpr("CAST(id % 997 AS INT) AS a", "CAST(id % 13 AS INT) AS b", "CAST(id % 2 AS INT) AS c")
    model = fit_isolation_forest(train, FEATURES, n_trees=20, sample_size=256, seed=2)
    assert len(model.trees) == 20
    assert all(t[4][0] == 256 for t in model.trees)  # root nodes hold the whole sample


def test_svm_does_not_depend_on_partitioning(spark):
    probe = outliers(spark).unionByName(normal_rows(spark, seed=4)).coalesce(1)
    found = []
    for parts in (2, 7, 7):
        model = fit_one_class_svm(normal_rows(spark).repartition(parts), FEATURES, nu=0.1, components=64, seed=9)
        found.append([r["prediction"] for r in model.predict(probe).collect()])
    assert found[0] == found[1] == found[2]
    assert 1 in found[0] and -1 in found[0]


def test_models_round_trip_through_storage(spark, scratch_dir):
    from netsift.models.isolation_forest import IsolationForestModel
    from netsift.models.one_class_svm import OneClassSVMModel

    train = normal_rows(spark, n=800)
    forest = fit_isolation_forest(train, FEATURES, n_trees=10, seed=1)
    forest.save(spark, scratch_dir + "/forest")
    again = IsolationForestModel.load(spark, scratch_dir + "/forest")
    probe = outliers(spark)
    assert [r["score"] for r in again.predict(probe).collect()] == [r["score"] for r in forest.predict(probe).collect()]
    svm = fit_one_class_svm(train, FEATURES, components=32, seed=1)
    svm.save(spark, scratch_dir + "/svm")
    back = OneClassSVMModel.load(spark, scratch_dir + "/svm")
    assert [r["decision"] for r in back.predict(probe).collect()] == [r["decision"] for r in svm.predict(probe).collect()]


def test_path_lengths_equal_a_walk_down_each_tree():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 9, (ROWS_AT_ONCE + 50, 4)).astype(float)
    grown = [grow_tree(rows[: 64 * k], rng, 6) for k in range(1, 4)] + [grow_tree(rows[:1], rng, 6)]

    def walk(nodes, row) -> float:
        at, steps = nodes[0], 0
        while at[3] >= 0:
            at, steps = nodes[at[3] if row @ np.array(at[1]) < at[2] else at[4]], steps + 1
        return steps + average_path([at[5]])[0]

    trees = [tuple(np.array([n[i] for n in g], dtype=t) for i, t in ((1, float), (2, float), (3, int), (4, int), (5, float))) for g in grown]
    expected = [np.mean([walk(g, row) for g in grown]) for row in rows]
    assert np.allclose(path_lengths(trees, rows), expected)
    assert len(path_lengths(trees, rows[:0])) == 0
