"""History collapsing and rare-label reduction against a brute-force model."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from netsift.config import BENIGN_HISTORY_FLAGS, MALICIOUS_HISTORY_FLAGS, RARE_THRESHOLDS_PERCENT
from netsift.operators.history import CardinalityError, FlagRules, fit_collapse, fit_reduction, rare_round


def first(v, flags):
    if v is None:
        return None
    for f in flags:
        if f in v:
            return f
    return v


def group(v):
    if v in BENIGN_HISTORY_FLAGS:
        return "B"
    if v in MALICIOUS_HISTORY_FLAGS:
        return "M"
    return None


def brute_force(values, limit=5):
    """Rounds applied to every row, as the rules read."""
    p1 = [first(v, MALICIOUS_HISTORY_FLAGS) for v in values]
    labels = [first(v, BENIGN_HISTORY_FLAGS) for v in p1] if len(set(p1)) > limit else p1
    n = len(labels)
    rounds = 0
    for i, t in enumerate(RARE_THRESHOLDS_PERCENT):
        if i > 0 and len(set(labels)) <= limit:
            break
        counts = Counter(labels)
        labels = [group(v) if counts[v] / n * 100 < t else v for v in labels]
        rounds += 1
    if len(set(labels)) > limit:
        raise CardinalityError("too many")
    return labels, rounds


def hist_of(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return df, df.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def test_both_passes(spark):
    raw = ["S", "Dd", "ShADadFf", "Sr", "ShAR", "^d", "R^", "ShA", "DA", "C", "-"]
    _, hist = hist_of(spark, raw)
    model, total = fit_collapse(hist)
    assert model.second_pass and total == len(raw)
    got = dict(hist.select("value", model.pass2(F.col("value"))).collect())
    assert [got[v] for v in raw] == ["S", "d", "a", "r", "R", "^", "^", "S", "A", "C", "-"]


def test_one_round_merges_rare_labels_strictly_below(spark):
    # 10,000 rows: each rare label once (0.01 % is exactly at the threshold)
    rows = [("a", 1), ("r", 1), ("C", 1), ("B", 1), ("M", 1), ("S", 9995)]
    hist = spark.createDataFrame(rows, "label string, n bigint")
    got = {r["label"]: r["new_label"] for r in rare_round(hist, 0.01, 10000, FlagRules()).collect()}
    assert all(got[k] == k for k in "arCBMS")
    got = {r["label"]: r["new_label"] for r in rare_round(hist, 0.02, 10000, FlagRules()).collect()}
    assert got == {"a": "B", "r": "M", "C": None, "B": None, "M": None, "S": "S"}


def test_six_equal_labels_fail(spark):
    _, hist = hist_of(spark, ["h", "c", "g", "t", "w", "x"] * 10)
    with pytest.raises(CardinalityError):
        fit_reduction(hist)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reduction_equals_repeated_rounds(spark, seed):
    import random

    rnd = random.Random(seed)
    pool = ["S", "D", "Dd", "ShADadFf", "F", "Sr", "ShAR", "^d", "I", "-", "C", "hh", "W", None]
    weights = [700, 200, 3, 3, 2, 3, 2, 2, 1, 3, 2, 1, 1, 2]
    values = rnd.choices(pool, weights, k=4000)
    df, hist = hist_of(spark, values)
    expected, rounds = brute_force(values)
    model = fit_reduction(hist)
    assert model.rounds == rounds
    got = dict(model.apply(hist, "value", "final").select("value", "final").collect())
    assert [got[v] for v in values] == expected
