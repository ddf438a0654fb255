"""Merging deliveries into a stored table of latest versions."""

from __future__ import annotations

import pytest

from netsift.sources import keyed_table
from netsift.sources.keyed_table import KeyedTable, Merge

SCHEMA = "uid string, at int, note string"


@pytest.fixture()
def table(spark, scratch_dir):
    return KeyedTable(scratch_dir, spark.createDataFrame([], SCHEMA).schema, "uid", "at", buckets=4)


def rows(table, spark):
    return sorted(tuple(r) for r in table.read(spark).collect())


def test_merges_insert_update_and_keep_the_latest(spark, table):
    first = spark.createDataFrame([("a", 1, "x"), ("b", 1, "x"), ("b", 3, "y"), ("b", 3, "y")], SCHEMA)
    assert rows(table, spark) == []
    assert table.merge(first) == Merge(2, 0, 2)
    assert table.merge(first) == Merge(0, 2, 2)
    assert table.merge(spark.createDataFrame([("b", 2, "old"), ("c", 2, None), ("a", 5, "z")], SCHEMA)) == Merge(1, 2, 3)
    assert rows(table, spark) == [("a", 5, "z"), ("b", 3, "y"), ("c", 2, None)]
    assert table.merge(spark.createDataFrame([], SCHEMA)) == Merge(0, 0, 3)


def test_only_touched_buckets_are_rewritten(spark, table):
    table.merge(spark.createDataFrame([(f"k{k}", 1, None) for k in range(40)], SCHEMA))
    before, _ = table._manifest(spark)
    table.merge(spark.createDataFrame([("k7", 2, "new")], SCHEMA))
    after, stored = table._manifest(spark)
    assert len(before) == 4 and stored == 40
    assert sum(before[b] != after[b] for b in before) == 1


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, table, monkeypatch):
    table.merge(spark.createDataFrame([("a", 1, "x")], SCHEMA))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(keyed_table, "create_marker", stop)
        table.merge(spark.createDataFrame([("a", 2, "y"), ("b", 2, "y")], SCHEMA))
    assert rows(table, spark) == [("a", 1, "x")]
    later = KeyedTable(table.root, table.schema, "uid", "at", buckets=4)  # as another session opens it
    assert later.merge(spark.createDataFrame([("b", 2, "y")], SCHEMA)) == Merge(1, 0, 2)


def test_a_merge_writes_only_the_rows_it_was_given(spark, table):
    def written() -> int:
        return spark.read.parquet(f"{table.root}/rows").count()

    table.merge(spark.createDataFrame([(f"k{k}", 1, None) for k in range(200)], SCHEMA))
    assert table.merge(spark.createDataFrame([("k7", 2, "new"), ("n", 1, None)], SCHEMA)) == Merge(1, 1, 201)
    assert written() == 202
    assert len(rows(table, spark)) == 201 and ("k7", 2, "new") in rows(table, spark)


def test_a_bucket_of_mostly_replaced_rows_is_rewritten(spark, table):
    for at in range(1, 5):
        table.merge(spark.createDataFrame([(f"k{k}", at, None) for k in range(40)], SCHEMA))
    versions, stored = table._manifest(spark)
    assert stored == 40 and max(v.count(",") for v in versions.values()) <= 2
    assert rows(table, spark) == sorted((f"k{k}", 4, None) for k in range(40))


def test_deliveries_merged_together_do_what_single_merges_do(spark, table, scratch_dir):
    given = [
        [("a", 1, "x"), ("b", 1, "x"), (None, 1, "x")],
        [("b", 2, "y"), ("b", 2, "y"), ("c", 2, None)],
        [],
        [("a", 0, "late"), (None, 4, "z"), ("d", 4, "z"), ("c", 4, "z")],
    ]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in given]
    single = KeyedTable(f"{scratch_dir}/single", table.schema, "uid", "at", buckets=4)
    for t in (table, single):
        t.merge(spark.createDataFrame([("d", 1, "first")], SCHEMA))
    assert table.merge_each(frames) == [single.merge(f) for f in frames] == [Merge(3, 0, 4), Merge(1, 1, 5), Merge(0, 0, 5), Merge(0, 4, 5)]
    assert sorted(map(str, table.read(spark).collect())) == sorted(map(str, single.read(spark).collect()))
    assert table.merge_each([]) == []


def test_stored_keys_are_read_once_for_deliveries_merged_together(spark, table, monkeypatch):
    reads, read = [], KeyedTable._rows
    monkeypatch.setattr(KeyedTable, "_rows", lambda self, *given: reads.append(given) or read(self, *given))
    frames = [spark.createDataFrame([(f"k{day}-{k}", day, None) for k in range(9)], SCHEMA) for day in range(4)]
    assert table.merge_each(frames)[-1] == Merge(9, 0, 36)
    assert len(reads) == 1


def test_a_stop_between_deliveries_leaves_the_earlier_ones(spark, table, monkeypatch):
    made = []

    def second_stops(session, path):
        if made:
            raise KeyboardInterrupt
        made.append(path)
        create(session, path)

    create = keyed_table.create_marker
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(keyed_table, "create_marker", second_stops)
        table.merge_each([spark.createDataFrame([(uid, 1, None)], SCHEMA) for uid in "ab"])
    assert rows(table, spark) == [("a", 1, None)]
    assert table.merge(spark.createDataFrame([("b", 1, None)], SCHEMA)) == Merge(1, 0, 2)
