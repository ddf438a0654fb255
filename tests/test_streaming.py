"""Streaming jobs: restarts give the one-run result."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from netsift.streaming import jobs
from netsift.streaming.sinks import batch_paths, latest_per_key
from netsift.streaming.sources import file_stream, run_to_end


def deliver(spark, data_root, inbox, parts):
    """Write the landed records as delivery files, in arrival order."""
    raw = spark.read.parquet(str(data_root / "sf0.001" / "conn_raw.parquet"))
    cuts = raw.select(F.percentile_approx("arrived_at", [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    bounds = [None] + list(cuts) + [None]
    for i in range(parts):
        part = raw
        if bounds[i] is not None:
            part = part.where(F.col("arrived_at") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("arrived_at") <= F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{inbox}/part{i:03d}")
    return raw


def test_landing_survives_a_restart(spark, data_root, scratch_dir):
    inbox = scratch_dir + "/inbox"
    raw = deliver(spark, data_root, inbox, 4)
    schema = raw.schema
    first = file_stream(spark, inbox, "part00[01]", schema)
    run_to_end(jobs.land_records(first, scratch_dir + "/table", scratch_dir + "/cp"))
    rest = file_stream(spark, inbox, "part*", schema)
    run_to_end(jobs.land_records(rest, scratch_dir + "/table", scratch_dir + "/cp"))
    landed = jobs.read_landed(spark, scratch_dir + "/table")
    expected = raw.groupBy(*jobs.RECORD_COLUMNS).agg(F.min("arrived_at").alias("first_arrived_at"))
    assert Counter(map(tuple, landed.collect())) == Counter(map(tuple, expected.collect()))


def test_running_counts_survive_a_restart(spark, data_root, scratch_dir):
    inbox = scratch_dir + "/inbox"
    raw = deliver(spark, data_root, inbox, 3)
    for pattern in ("part000", "part*"):
        stream = file_stream(spark, inbox, pattern, raw.schema)
        run_to_end(jobs.updated_counts(jobs.class_counts(stream), scratch_dir + "/table", scratch_dir + "/cp"))
    got = latest_per_key(spark, scratch_dir + "/table", ["capture_id", "label"], ["n"])
    expected = raw.groupBy("capture_id", "label").agg(F.count(F.lit(1)).alias("n"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_a_replayed_batch_is_read_once(spark, scratch_dir):
    from netsift.streaming.sinks import read_batches, write_batch

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, scratch_dir + "/t", 0)
    write_batch(df, scratch_dir + "/t", 0)  # the same batch again after a restart
    write_batch(df.limit(1), scratch_dir + "/t", 1)
    assert read_batches(spark, scratch_dir + "/t").count() == 3
    assert read_batches(spark, scratch_dir + "/t", before=1).count() == 2


def test_streamed_encoding_equals_batch_encoding(spark, data_root):
    from netsift.plans import stages
    from netsift.sources.tables import read_table

    tables = str(data_root / "sf0.001")
    state = jobs.fitted_serving(spark, tables)
    batch_rows = jobs.served_stream(read_table(spark, tables, "conn_raw"), state)
    captures = read_table(spark, tables, "captures")
    cleaned = stages.clean(stages.merge_landed(read_table(spark, tables, "conn_raw"), captures))
    feats = stages.engineer_features(cleaned.table)
    expected = stages.serve_features(feats.table).encoded
    assert batch_rows.columns == expected.columns
    assert Counter(map(tuple, batch_rows.collect())) == Counter(map(tuple, expected.collect()))
    streamed = jobs.stream_encode_connections(spark, tables)
    assert Counter(map(tuple, streamed.select(*expected.columns).collect())) == Counter(map(tuple, expected.collect()))


def test_a_batch_looks_for_its_own_days_only(spark, scratch_dir):
    names = ", ".join(f"{c} string" for c in jobs.RECORD_COLUMNS[:-1])
    schema = spark.createDataFrame([], f"{names}, capture_id long, arrived_at long").schema

    def record(uid: str, ts: str | None, arrived: int) -> tuple:
        return (ts, uid, *["-"] * (len(jobs.RECORD_COLUMNS) - 3), 1, arrived)

    # Invented records: each comes again in a later batch; one has no start time.
    batches = [
        [record("a", "10", 1), record("b", "-", 1), record("c", "200000", 1)],
        [record("a", "10", 2), record("d", "90000", 2)],
        [record("b", "-", 3), record("e", None, 3)],
        [record("e", None, 4), record("c", "200000", 4), record("d", "90000", 4), record("a", "10.0", 4)],
    ]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/in/part{k}")
        stream = file_stream(spark, f"{scratch_dir}/in", "part*", schema)
        run_to_end(jobs.land_records(stream, f"{scratch_dir}/table", f"{scratch_dir}/cp"))
    landed = jobs.read_landed(spark, f"{scratch_dir}/table").select("uid", "ts", "first_arrived_at").collect()
    assert sorted(map(tuple, landed), key=str) == [
        ("a", "10", 1), ("a", "10.0", 4), ("b", "-", 1), ("c", "200000", 1), ("d", "90000", 2), ("e", None, 3)
    ]


def test_a_backlog_of_small_files_is_one_batch(spark, data_root, scratch_dir):
    inbox = scratch_dir + "/inbox"
    raw = deliver(spark, data_root, inbox, 3)

    def batches(name: str, **limit) -> int:
        stream = file_stream(spark, inbox, "part*", raw.schema, **limit)
        run_to_end(jobs.updated_counts(jobs.class_counts(stream), f"{scratch_dir}/{name}", f"{scratch_dir}/cp-{name}"))
        got = latest_per_key(spark, f"{scratch_dir}/{name}", ["capture_id", "label"], ["n"])
        assert got.agg(F.sum("n")).first()[0] == raw.count()
        return len(batch_paths(spark, f"{scratch_dir}/{name}"))

    assert batches("together") == 1
    assert batches("apart", max_bytes_per_trigger=1) == 3
