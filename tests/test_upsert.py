"""Upserts keyed by an id keep the latest delivery and are idempotent."""

from __future__ import annotations

from collections import Counter

from netsift.operators.upsert import upsert_latest


def test_latest_delivery_wins_and_reruns_change_nothing(spark):
    rows = [
        ("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"),  # a repeated latest delivery
        ("b", 2, None), ("c", 5, "only"),
    ]
    deliveries = spark.createDataFrame(rows, "uid string, arrived int, v string")
    once = upsert_latest(None, deliveries, "uid", "arrived")
    assert sorted(map(tuple, once.collect())) == [("a", 3, "new"), ("b", 2, None), ("c", 5, "only")]
    twice = upsert_latest(once, deliveries, "uid", "arrived")
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, once.collect()))
    later = spark.createDataFrame([("b", 9, "fixed")], "uid string, arrived int, v string")
    assert dict((r["uid"], r["v"]) for r in upsert_latest(once, later, "uid", "arrived").collect())["b"] == "fixed"


def test_deliveries_merge_into_the_stored_table(spark, scratch_dir):
    from netsift.plans.ingest_jobs import upsert_into

    def deliver(*rows):
        return sorted(map(tuple, upsert_into(spark.createDataFrame(rows, "uid string, arrived_at int, v string"), scratch_dir + "/t").collect()))

    assert deliver(("a", 1, "old"), ("b", 1, "kept")) == [("a", 1, "old"), ("b", 1, "kept")]
    merged = [("a", 2, "new"), ("b", 1, "kept"), ("c", 2, "first")]
    assert deliver(("a", 2, "new"), ("c", 2, "first")) == merged
    assert deliver(("a", 2, "new"), ("a", 1, "old")) == merged
