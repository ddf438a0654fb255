"""Landing: turning delivered sources into named landing tables.

Every landing is a new attempt in the table's folder, with Parquet parts per
capture (``<dest>/landing_attempt=<id>/capture_id=<id>``) and, once all rows are
stored, a marker for each capture it covers. Readers take the newest marked
attempt of every capture. So landing a capture again replaces all its earlier
rows, also from another session or with no rows left, and deletes nothing.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.config import RAW_CONN_COLUMNS
from netsift.session import create_marker, list_files, path_exists
from netsift.sources import conn_log
from netsift.sources.files import read_csv_raw, write_parquet

CAPTURE = "capture_id"
ATTEMPT = "landing_attempt"
WHOLE = "table"  # marks a landing that is not divided by capture


def captures_of(df: DataFrame) -> list[int | None]:
    """The captures that have rows in ``df``; a deployment registers few."""
    return [row[0] for row in df.select(CAPTURE).distinct().collect()]


def land_table(df: DataFrame, dest: str, by_capture: bool = True, captures: list[int | None] | None = None) -> None:
    """Land a frame as is; by capture when it has a capture column.

    ``captures`` names the captures that this landing replaces, including
    those without rows; by default they are the ones with rows in ``df``.
    """
    spark = df.sparkSession
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    by_capture = by_capture and CAPTURE in df.columns
    if by_capture and captures is None:
        captures = captures_of(df)
    # An empty table keeps the columns, which a partitioned write without rows does not.
    write_parquet(df.limit(0), f"{dest}/_columns/{attempt}")
    write_parquet(df, f"{dest}/{ATTEMPT}={attempt}", [CAPTURE] if by_capture else None)
    for name in captures if by_capture else [WHOLE]:
        create_marker(spark, f"{dest}/_landed/{attempt}.{name}")


def has_landing(spark: SparkSession, dest: str) -> bool:
    """Whether a landing into ``dest`` was completed."""
    return path_exists(spark, f"{dest}/_landed")


def read_landing(spark: SparkSession, dest: str, columns=None) -> DataFrame:
    """The newest rows of every capture, with ``columns`` or all of them."""
    newest = {}
    for marker in sorted(list_files(spark, f"{dest}/_landed")) if has_landing(spark, dest) else []:
        attempt, _, name = marker.partition(".")
        newest[name] = attempt
    last = sorted(list_files(spark, f"{dest}/_columns"))[-1]
    schema = spark.read.parquet(f"{dest}/_columns/{last}").schema
    columns = list(columns or schema.names)
    rows = spark.read.schema(schema.add(ATTEMPT, "string")).parquet(dest)

    def landed(name: str, attempt: str):
        same = F.col(ATTEMPT) == attempt
        if name == WHOLE:
            return same
        return same & F.col(CAPTURE).eqNullSafe(F.lit(None if name == "None" else int(name)))

    chosen = reduce(lambda a, b: a | b, [landed(*item) for item in newest.items()], F.lit(False))
    return rows.where(chosen).select(*[F.col(f"`{c}`") for c in columns])


def land_log_lines(lines: DataFrame, dest: str, quarantine_dest: str, captures: list[int | None] | None = None) -> None:
    """Parse log lines of one or more captures into landing records and
    quarantined lines, each divided by capture. Both are replaced for every
    capture in ``captures``, by default those with lines."""
    captures = captures_of(lines) if captures is None else captures
    land_table(conn_log.parse_records(lines), dest, captures=captures)
    land_table(conn_log.quarantine(lines), quarantine_dest, captures=captures)


def land_csv(spark: SparkSession, source: str, dest: str, capture_id: int | None = None) -> DataFrame:
    """Land a headered CSV as all-text columns, unchanged."""
    df = read_csv_raw(spark, source)
    if capture_id is not None:
        df = df.withColumn(CAPTURE, F.lit(capture_id).cast("bigint"))
    land_table(df, dest, captures=None if capture_id is None else [capture_id])
    return df


def land_dataset(spark: SparkSession, source: str, source_format: str, dest: str, quarantine_dest: str | None = None,
                 capture_id: int | None = None) -> None:
    """Land one source by format: 'labeled_conn_log' (log text files),
    'csv_headered' (a headered CSV) or 'landed_conn' (Parquet records)."""
    if source_format == "labeled_conn_log":
        lines = conn_log.read_log_files(spark, source).withColumn(CAPTURE, F.lit(capture_id).cast("bigint"))
        land_log_lines(lines, dest, quarantine_dest or dest.rstrip("/") + "_quarantine", [capture_id])
    elif source_format == "csv_headered":
        land_csv(spark, source, dest, capture_id)
    elif source_format == "landed_conn":
        land_table(spark.read.parquet(source), dest)
    else:
        raise ValueError(f"unknown source format {source_format!r}")


LOG_RECORD_COLUMNS = ("file_name", "line_no", CAPTURE) + RAW_CONN_COLUMNS
QUARANTINE_COLUMNS = ("file_name", "line_no", CAPTURE, "fields", "reason", "line")
