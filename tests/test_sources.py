"""Log parsing, CSV round trips and landing, on files written here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from netsift.config import RAW_CONN_COLUMNS
from netsift.sources import conn_log, files, landing
from netsift.sources.files import read_csv_raw, read_written_csv, write_csv, write_single_csv

# A made-up labelled log: header comments, three records, one truncated
# record, a record with an extra field, a blank line and a closing comment.
RECORD = "\t".join(["1.5", "Cabc", "10.0.0.1", "80", "10.0.0.2", "23", "tcp", "-", "-", "-", "-", "S0", "-", "-",
                    "0", "S", "1", "40", "0", "0", "-"]) + "   Malicious   PortScan"
LOG = "\n".join(
    ["#separator \\x09", "#set_separator\t,", "#empty_field\t(empty)", "#unset_field\t-", "#path\tconn",
     "#open\t2026-02-02", "#fields\tts\tuid", "#types\ttime\tstring",
     RECORD, RECORD + "\r", RECORD.replace("\t80\t", "\t 8080\t"), "1.5\tCabc\t10.0", "", RECORD + "\textra",
     "#close\t2026-02-03"]
) + "\n"


def test_log_file_parses_records_and_quarantines_the_rest(spark, scratch_dir):
    path = os.path.join(scratch_dir, "conn.log.labeled")
    with open(path, "w") as fh:
        fh.write(LOG)
    lines = conn_log.read_log_files(spark, path).withColumn("capture_id", F.lit(4).cast("bigint"))
    assert lines.count() == 15
    records = conn_log.parse_records(lines).orderBy("line_no").collect()
    assert [r["line_no"] for r in records] == [9, 10, 11]
    assert records[0]["label"] == "Malicious" and records[0]["detailed_label"] == "PortScan"
    assert records[1]["detailed_label"] == "PortScan"  # carriage return removed
    assert records[2]["id_orig_p"] == "8080"  # tab then spaces is one separator
    assert len(RAW_CONN_COLUMNS) == 23
    bad = {r["line_no"]: (r["fields"], r["reason"]) for r in conn_log.quarantine(lines).collect()}
    assert bad == {12: (3, "too_few"), 14: (24, "too_many")}
    quality = conn_log.parse_quality(lines).first()
    assert (quality["comment"], quality["blank"], quality["valid"], quality["malformed"]) == (9, 1, 3, 2)


def test_csv_round_trip_keeps_text_exact(spark, scratch_dir):
    rows = [("-", " 8080", "Benign "), (None, "", "a,b"), ('say "hi"', "x", None),
            ("two\nlines\r", "\\N", "C:\\new\\b")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df, scratch_dir + "/t")
    back = read_written_csv(spark, scratch_dir + "/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert read_csv_raw(spark, scratch_dir + "/t").columns == ["a", "b", "c"]


def test_single_csv_writes_one_data_file_and_overwrites(spark, scratch_dir):
    df = spark.range(100).repartition(5).selectExpr("CAST(id AS INT) AS id")
    for _ in range(2):
        write_single_csv(df, scratch_dir + "/one")
    files = [f for f in os.listdir(scratch_dir + "/one") if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(scratch_dir, "one", files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "id" and len(lines) == 101


def test_landing_again_replaces_only_that_capture(spark, scratch_dir):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "capture_id bigint, v string")
    landing.land_table(a, scratch_dir + "/land")
    landing.land_table(a.where("capture_id = 1"), scratch_dir + "/land")
    back = landing.read_landing(spark, scratch_dir + "/land", ["v", "capture_id"])
    assert sorted(tuple(r) for r in back.collect()) == [("x", 1), ("y", 1), ("z", 2)]


def log_table(spark, *lines):
    """Log lines of capture 3, made up for the test."""
    rows = [("conn.log", n, 3, line) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, capture_id bigint, line string")


def test_log_landing_again_replaces_records_and_quarantine(spark, scratch_dir, monkeypatch):
    records, bad = scratch_dir + "/records", scratch_dir + "/bad"
    whole = "\t".join(f"v{i}" for i in range(23))

    def landed(*lines):
        monkeypatch.setattr("netsift.session._CREATED", set())  # as in a new process
        landing.land_log_lines(log_table(spark, *lines), records, bad)
        return tuple(landing.read_landing(spark, path).count() for path in (records, bad))

    assert landed("#fields", whole, "broken line") == (1, 1)
    assert landed("#fields", whole, whole) == (2, 0)  # the line was repaired
    assert landed("#fields") == (0, 0)
    assert landing.read_landing(spark, records, landing.LOG_RECORD_COLUMNS).columns == list(landing.LOG_RECORD_COLUMNS)


def test_landing_without_rows_keeps_its_columns(spark, scratch_dir):
    landing.land_log_lines(log_table(spark, "x").limit(0), scratch_dir + "/records", scratch_dir + "/bad")
    assert landing.read_landing(spark, scratch_dir + "/bad", landing.QUARANTINE_COLUMNS).count() == 0


def test_writers_never_replace_a_folder_they_did_not_make(spark, scratch_dir):
    import pytest

    existing = os.path.join(scratch_dir, "theirs")
    os.makedirs(existing)
    with open(os.path.join(existing, "keep.txt"), "w") as fh:
        fh.write("not ours")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(3), existing)
    assert os.path.exists(os.path.join(existing, "keep.txt"))


def test_line_numbers_are_exact_across_splits(spark, scratch_dir):
    paths = []
    for k in range(2):
        path = os.path.join(scratch_dir, f"big{k}.log")
        with open(path, "w") as fh:
            fh.write("".join(f"{k}-line-{i:05d}\n" for i in range(1, 3001)))
        paths.append(path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = conn_log.read_log_files(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(lines) == 6000
    for r in lines:
        k, _, i = r["line"].split("-")
        assert r["file_name"].endswith(f"big{k}.log") and r["line_no"] == int(i)


def test_the_task_that_writes_a_single_csv_reads_no_shuffled_rows(spark, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(files, "write_csv", lambda df, path: written.append(df))
    write_single_csv(spark.range(100).repartition(5), scratch_dir + "/one")
    assert written[0].rdd.getNumPartitions() == 1 and written[0].count() == 100
    assert "Exchange" not in written[0]._jdf.queryExecution().executedPlan().toString()


def test_a_stored_table_is_not_copied_for_a_single_csv(spark, scratch_dir, monkeypatch):
    rows = spark.range(100).selectExpr("CAST(id % 3 AS INT) AS label", "CAST(id AS INT) AS n", "IF(id > 5, id, NULL) AS m")
    rows.write.partitionBy("label").parquet(scratch_dir + "/t")
    table = spark.read.parquet(scratch_dir + "/t")
    selected = table.select(table["label"].cast("int").alias("label"), "m", "n")
    copies, write = [], files.write_parquet
    monkeypatch.setattr(files, "write_parquet", lambda df, path, *by: copies.append(path) or write(df, path, *by))
    write_single_csv(selected, scratch_dir + "/one")
    assert not copies and len([f for f in os.listdir(scratch_dir + "/one") if f.startswith("part-")]) == 1
    back = files.read_csv_schema(spark, scratch_dir + "/one", selected.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.select("label", "m", "n").collect()))
    for k, other in enumerate((table.where("n > 5"), table.selectExpr("n + 1 AS n"), table.distinct(), back)):
        write_single_csv(other, f"{scratch_dir}/other{k}")
        assert len(copies) == k + 1
