"""Detector jobs over the smallest tables: shapes and laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from netsift.plans import detect_jobs


def test_tuning_ranks_by_recall_among_precise_settings(spark, data_root):
    out = detect_jobs.tune_detector_recall(spark, str(data_root / "sf0.001")).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    keys = [(not r["meets_precision"], -r["recall"], -r["precision"]) for r in out]
    assert keys == sorted(keys)
    assert all(r["meets_precision"] == (r["precision"] >= 0.8) for r in out)


def test_detectors_label_every_test_row(spark, data_root):
    tables = str(data_root / "sf0.001")
    sets = detect_jobs.build_detector_sets(spark, tables)
    n_test = sets.where(F.col("set").startswith("test_")).count()
    forest = detect_jobs.isolation_forest_detect(spark, tables)
    assert forest.count() == n_test
    assert forest.where(~F.col("prediction").isin(1, -1) | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    transfer = {r["metric"] for r in detect_jobs.iiot_transfer_check(spark, tables).collect()}
    assert transfer == {"-1", "1", "accuracy", "macro avg", "weighted avg"}


def test_detector_set_laws_on_served_rows(spark, data_root):
    from collections import Counter

    from netsift.plans.transform_jobs import serve_features

    tables = str(data_root / "sf0.001")
    served = serve_features(spark, tables)
    b = served.where(F.col("label") == 0).count()
    sets = detect_jobs.build_detector_sets(spark, tables)
    rows = {s: [tuple(r)[1:] for r in sets.where(F.col("set") == s).collect()]
            for s in ("train", "holdout", "train_mixed", "test_1", "test_2")}
    n_train = int(b * 0.8)
    assert len(rows["train"]) == n_train and len(rows["holdout"]) == b - n_train
    assert not set(rows["train"]) & set(rows["holdout"])
    assert Counter(r[0] for r in rows["train_mixed"]) == {0: n_train, 1: n_train // 10}
    for f in (1, 2):
        labels = Counter(r[0] for r in rows[f"test_{f}"])
        assert labels == {0: b - n_train, f: b - n_train}
        assert not {r for r in rows[f"test_{f}"] if r[0] == f} & set(rows["train_mixed"])


def test_svm_leaves_about_nu_of_training_rows_outside(spark, data_root):
    from netsift.models.one_class_svm import fit_one_class_svm

    sets = detect_jobs.build_detector_sets(spark, str(data_root / "sf0.001"))
    train = sets.where(F.col("set") == "train").drop("set")
    feats = [c for c in train.columns if c != "label"]
    model = fit_one_class_svm(train, feats, nu=0.1, components=64)
    outside = model.predict(train).where(F.col("prediction") == -1).count() / train.count()
    assert outside <= 0.13


def test_svm_job_flags_malicious_rows(spark, data_root):
    from netsift.plans.detect_jobs import one_class_svm_detect

    found = one_class_svm_detect(spark, str(data_root / "sf0.001"))
    assert found.columns == ["set", "truth", "prediction", "decision"]
    rows = found.collect()
    flagged = [r["prediction"] == -1 for r in rows if r["truth"] == -1]
    assert flagged and sum(flagged) >= 0.9 * len(flagged)
    assert all((r["decision"] >= 0) == (r["prediction"] == 1) for r in rows)
