"""Confusion matrix and classification report on counts built here."""

from __future__ import annotations

from netsift.operators.metrics import classification_report, confusion_matrix


def r2(v):
    return round(v, 2)


def test_report_reproduces_published_figures(spark):
    # 1,000 malicious rows all flagged; 1,000 benign rows, 376 of them flagged
    rows = [(-1, -1)] * 1000 + [(1, -1)] * 376 + [(1, 1)] * 624
    df = spark.createDataFrame(rows, "truth int, prediction int")
    rep = {r["metric"]: r for r in classification_report(confusion_matrix(df)).collect()}
    assert (r2(rep["-1"]["precision"]), r2(rep["-1"]["recall"]), r2(rep["-1"]["f1"])) == (0.73, 1.0, 0.84)
    assert (r2(rep["1"]["precision"]), r2(rep["1"]["recall"]), r2(rep["1"]["f1"])) == (1.0, 0.62, 0.77)
    assert r2(rep["accuracy"]["f1"]) == 0.81 and rep["accuracy"]["support"] == 2000
    for avg in ("macro avg", "weighted avg"):
        assert (r2(rep[avg]["precision"]), r2(rep[avg]["recall"]), r2(rep[avg]["f1"])) == (0.86, 0.81, 0.81)


def test_zero_over_zero_is_zero(spark):
    df = spark.createDataFrame([(1, 1)] * 3, "truth int, prediction int")
    rep = {r["metric"]: r for r in classification_report(confusion_matrix(df)).collect()}
    assert rep["-1"]["precision"] == 0.0 and rep["-1"]["recall"] == 0.0 and rep["-1"]["f1"] == 0.0
