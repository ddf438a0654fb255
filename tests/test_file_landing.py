"""Log files that are delivered again, in one run and in several."""

from __future__ import annotations

import pytest

from netsift.sources import file_landing

LINES = "delivery_id long, file_name string, line_no long, line string, capture_id long"


def record(uid: str) -> str:
    return "\t".join(["1.5", uid, *["-"] * 18, "-   Benign   -"])


def delivery(delivery_id: int, name: str, lines: list[str]) -> list[tuple]:
    return [(delivery_id, name, k + 1, line, 4) for k, line in enumerate(lines)]


# Invented deliveries: file a is repaired, b shortened, c withdrawn, d comes once.
DELIVERIES = [
    delivery(1, "a", ["#fields", record("a1"), "broken", record("a3") + "\r"]),
    delivery(2, "b", [record("b1"), record("b2"), record("b2")]),
    delivery(3, "c", [record("c1"), "broken"]),
    delivery(5, "a", ["#fields", record("a1"), record("a2"), record("a3")]),
    delivery(6, "b", [record("b2"), "too\tshort"]),
    delivery(8, "c", ["#closed", ""]),
    delivery(9, "d", [record("d1"), record("d1")]),
]
LANDED = [(5, "a", 2, "a1"), (5, "a", 3, "a2"), (5, "a", 4, "a3"), (6, "b", 1, "b2"), (9, "d", 1, "d1"), (9, "d", 2, "d1")]


@pytest.mark.parametrize("runs", [[range(7)], [range(3), range(3, 7)], [[3], [0, 1], [6], [2, 4], [5], [1]]])
def test_last_deliveries_replace_earlier_ones(spark, scratch_dir, runs):
    for run in runs:
        file_landing.apply_deliveries(spark.createDataFrame([r for k in run for r in DELIVERIES[k]], LINES), scratch_dir)
    found = file_landing.read_records(spark, scratch_dir).select("delivery_id", "file_name", "line_no", "uid")
    assert sorted(tuple(r) for r in found.collect()) == LANDED
    bad = file_landing.read_quarantine(spark, scratch_dir).select("file_name", "line_no", "reason")
    assert [tuple(r) for r in bad.collect()] == [("b", 2, "too_few")]


def test_a_delivery_applied_again_writes_nothing(spark, scratch_dir):
    lines = spark.createDataFrame(DELIVERIES[0] + DELIVERIES[1], LINES)
    assert file_landing.apply_deliveries(lines, scratch_dir) == 2
    assert file_landing.apply_deliveries(lines, scratch_dir) == 0
    assert file_landing.read_records(spark, scratch_dir).count() == 5


def test_a_run_without_its_marker_is_not_read(spark, scratch_dir, monkeypatch):
    file_landing.apply_deliveries(spark.createDataFrame(DELIVERIES[0], LINES), scratch_dir)
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(file_landing, "create_marker", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        file_landing.apply_deliveries(spark.createDataFrame(DELIVERIES[3], LINES), scratch_dir)
    assert {r["delivery_id"] for r in file_landing.read_records(spark, scratch_dir).collect()} == {1}


def test_an_empty_landing_has_no_rows(spark, scratch_dir):
    assert file_landing.apply_deliveries(spark.createDataFrame([], LINES), scratch_dir) == 0
    assert file_landing.read_records(spark, scratch_dir).collect() == []
