"""A lasting landing of log files that are delivered again when they change.

A delivery brings one whole file. Each run writes the files it takes over to new
folders, with a manifest that names the delivery of every file, and then a
marker. Readers take each file from its last delivery in the marked runs, so a
repaired, shortened or withdrawn file replaces all it had landed or quarantined
before, a run that stopped half-way leaves no trace, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.config import RAW_CONN_COLUMNS
from netsift.operators.group_joins import join_groups
from netsift.session import create_marker, list_files, path_exists
from netsift.sources import conn_log
from netsift.sources.files import write_parquet

RUN = "landing_run"
LINE = ("delivery_id", "file_name", "line_no", "capture_id")
_LINE_TYPES = "delivery_id bigint, file_name string, line_no bigint, capture_id bigint"
RECORDS = f"{_LINE_TYPES}, " + ", ".join(f"{c} string" for c in RAW_CONN_COLUMNS)
QUARANTINE = f"{_LINE_TYPES}, fields int, reason string, line string"
FILES = "file_name string, delivery_id bigint, lines bigint"


def _read(spark: SparkSession, dest: str, table: str, schema: str) -> DataFrame:
    """Rows of all finished runs, with the run they came from."""
    schema = f"{schema}, {RUN} string"
    finished = list_files(spark, f"{dest}/_landed") if path_exists(spark, f"{dest}/_landed") else []
    if not finished:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{dest}/{table}").where(F.col(RUN).isin(finished))


def landed_files(spark: SparkSession, dest: str) -> DataFrame:
    """file_name, delivery_id, lines, landing_run: the delivery that counts for each file."""
    rows = _read(spark, dest, "files", FILES)
    last = F.max_by(F.struct("lines", RUN), F.struct("delivery_id", RUN))
    return rows.groupBy("file_name").agg(F.max("delivery_id").alias("delivery_id"), last.alias("last")).select(
        "file_name", "delivery_id", "last.*"
    )


def apply_deliveries(lines: DataFrame, dest: str) -> int:
    """Take over delivered files into the landing ``dest``; returns their number.

    ``lines`` holds deliveries line by line (:data:`LINE` and ``line``). Of each
    file only the greatest delivery_id counts, here and among those landed
    before: an older delivery, or the same one again, changes nothing.
    """
    spark = lines.sparkSession
    given = lines.groupBy("delivery_id").agg(F.max("file_name").alias("file_name"), F.count("*").alias("lines"))
    newest = given.groupBy("file_name").agg(F.max("delivery_id").alias("newest"))
    before = landed_files(spark, dest).select("file_name", F.col("delivery_id").alias("landed"))
    judged = given.join(newest, "file_name").join(before, "file_name", "left").select(
        "delivery_id", "file_name", "lines",
        (F.col("delivery_id").eqNullSafe(F.col("newest")) & (F.col("landed").isNull() | (F.col("newest") > F.col("landed")))).alias("taken"),
    ).persist()
    try:
        files, total = judged.agg(F.count_if("taken"), F.sum("lines")).first()
        if not files:
            return 0
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        taken = join_groups(lines, judged.select("delivery_id", "lines", "taken"), "delivery_id", "lines", total).where("taken")
        write_parquet(conn_log.parse_records(taken, LINE), f"{dest}/records/{RUN}={run}")
        write_parquet(conn_log.quarantine(taken, LINE), f"{dest}/quarantine/{RUN}={run}")
        write_parquet(judged.where("taken").select("file_name", "delivery_id", "lines"), f"{dest}/files/{RUN}={run}")
        create_marker(spark, f"{dest}/_landed/{run}")
        return files
    finally:
        judged.unpersist()


def _current(spark: SparkSession, dest: str, table: str, schema: str) -> DataFrame:
    """Rows of each file's last delivery."""
    rows = _read(spark, dest, table, schema)
    landed = _read(spark, dest, "files", FILES)
    last = landed_files(spark, dest).select(F.col("delivery_id"), F.col(RUN).alias("last_run"))
    sizes = landed.groupBy("delivery_id").agg(F.sum("lines").alias("lines")).join(last, "delivery_id", "left")
    total = landed.agg(F.sum("lines")).first()[0] or 0
    found = join_groups(rows, sizes, "delivery_id", "lines", total)
    return found.where(F.col("last_run") == F.col(RUN)).select(*[c for c in rows.columns if c != RUN])


def read_records(spark: SparkSession, dest: str) -> DataFrame:
    """The records in the last delivery of every file."""
    return _current(spark, dest, "records", RECORDS)


def read_quarantine(spark: SparkSession, dest: str) -> DataFrame:
    """The malformed lines in the last delivery of every file."""
    return _current(spark, dest, "quarantine", QUARANTINE)
