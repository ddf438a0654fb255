"""Statistics that grow day by day or capture by capture."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from netsift.operators.drift import daily_drift
from netsift.operators.prune import column_statistics, judge_statistics, profile_for_pruning
from netsift.plans import pipeline, transform_jobs
from netsift.sources import landing
from netsift.sources.tables import read_table


def day(k: int) -> datetime.date:
    return datetime.date(2026, 2, k)


def test_drift_of_known_days(spark):
    rows = [(day(1), "a"), (day(1), None), (day(2), "a"), (day(2), None), (day(4), "b"), (day(5), "a"), (day(5), "a"), (None, "z")]
    found = daily_drift(spark.createDataFrame(rows, "day date, v string"), "day", ["v"])
    assert sorted(tuple(r) for r in found.collect()) == [
        (day(2), "v", 2, 2, 0.0), (day(4), "v", 1, 4, 1.0), (day(5), "v", 2, 5, pytest.approx(0.6)),
    ]


def test_drift_equals_a_plain_sum_over_all_values(spark):
    rng = random.Random(2)
    rows = [(day(rng.randint(1, 9)), rng.choice("abcdef"), rng.randint(1, 3)) for _ in range(400)]
    found = {(r["day"], r["feature"]): r for r in daily_drift(spark.createDataFrame(rows, "day date, v string, w int"), "day", ["v", "w"]).collect()}
    assert len(found) == 16
    for (at, feature), r in found.items():
        k = ["day", "v", "w"].index(feature)
        now, old = (Counter(x[k] for x in rows if keep(x[0])) for keep in (lambda d: d == at, lambda d: d < at))
        shares = [abs(now[v] / sum(now.values()) - old[v] / sum(old.values())) for v in now | old]
        assert (r["n"], r["n_before"]) == (sum(now.values()), sum(old.values())) and r["distance"] == pytest.approx(sum(shares) / 2)


# Invented parts: "own" has one value in each part, but not the same in all.
PARTS = {
    1: [(0, "x", "p", None, "-"), (1, "x", "p", 0.0, "-")],
    2: [(0, "x", "q", None, "-"), (0, "x", "q", -0.0, "-")],
    3: [(1, "x", "p", 2.0, "v")],
}
SCHEMA = "label int, same string, own string, number double, mark string"


def test_statistics_of_parts_judge_like_a_full_scan(spark, scratch_dir):
    added = []
    for capture in (2, 1, 3, 1):
        transform_jobs.add_to_profile(spark.createDataFrame(PARTS[capture], SCHEMA), capture, scratch_dir)
        added = sorted({*added, capture})
        whole = profile_for_pruning(spark.createDataFrame([r for c in added for r in PARTS[c]], SCHEMA))
        rows, verdicts = judge_statistics(landing.read_landing(spark, scratch_dir))
        assert rows == whole.rows and tuple(verdicts) == whole.verdicts


def test_no_parts_give_no_verdicts(spark):
    assert judge_statistics(column_statistics(spark.createDataFrame([], SCHEMA)).limit(0)) == (0, [])


def test_verdicts_after_the_last_capture_equal_the_report(spark, data_root):
    tables = str(data_root / "odd")
    expected = [tuple(r) for r in transform_jobs.prune_columns_report(spark, tables).collect()]
    found = transform_jobs.extend_pruning_profile(spark, tables).collect()
    assert [(r["column_name"], *r[3:]) for r in found[-len(expected) :]] == expected


def test_run_reports_add_up_and_are_kept(spark, data_root, scratch_dir):
    tables = str(data_root / "odd")
    captures = read_table(spark, tables, "captures").where("capture_id != 2")
    history = f"{scratch_dir}/history"
    for k in range(2):
        landed = read_table(spark, tables, "conn_raw")
        rows = pipeline.report_run(spark, landed, captures, f"{scratch_dir}/run{k}", history).orderBy("position").collect()
    assert [r["stage"] for r in rows] == ["merge", "clean", "features", "serve"]
    assert (rows[0]["rows_in"], rows[0]["columns_in"]) == (landed.count(), 25)
    assert rows[0]["excluded"] == landed.where("capture_id = 2").count() and rows[3]["null_values"] == 0
    for before, after in zip(rows, rows[1:]):
        assert (after["rows_in"], after["columns_in"]) == (before["rows_out"], before["columns_out"])
    assert all(r["rows_in"] == r["rows_out"] + r["duplicates"] + r["excluded"] for r in rows)
    assert pipeline.run_history(spark, history).groupBy("run").count().collect()[0]["count"] == 4
    assert pipeline.run_history(spark, history).count() == 8
