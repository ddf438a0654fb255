"""Parsing labelled connection-log text into records.

A log line is read by executors as text (``spark.read.text`` or a table of
lines). After one trailing carriage return is removed, a line starting with
'#' is a comment (header blocks may sit mid-file), an empty line is blank,
and any other line is a record candidate: it is split at each tab and each
run of spaces, empty pieces are discarded, and exactly 23 pieces make a valid
record. Other piece counts are quarantined with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.config import RAW_CONN_COLUMNS

FIELD_SEPARATOR = "\t| +"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def log_pieces(line: Column) -> Column:
    """Fields of a record line: split at tabs and space runs, empties dropped."""
    return F.filter(F.split(line, FIELD_SEPARATOR), lambda p: p != F.lit(""))


def line_kind(text: Column, pieces: Column, n_fields: int = len(RAW_CONN_COLUMNS)) -> Column:
    """'comment', 'blank', 'valid' or 'malformed'."""
    return (
        F.when(text.startswith("#"), "comment")
        .when(text == "", "blank")
        .when(F.size(pieces) == n_fields, "valid")
        .otherwise("malformed")
    )


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_text`` (line without CR), ``_pieces`` and ``kind`` to each line."""
    text = strip_carriage_return(F.col(line_col))
    with_text = lines.withColumn("_text", text)
    with_pieces = with_text.withColumn("_pieces", log_pieces(F.col("_text")))
    return with_pieces.withColumn("kind", line_kind(F.col("_text"), F.col("_pieces")))


def parse_records(lines: DataFrame, carry=("file_name", "line_no", "capture_id"), names=RAW_CONN_COLUMNS) -> DataFrame:
    """Valid record lines as rows of ``names`` (text, unchanged), with the
    ``carry`` columns first."""
    c = classify_lines(lines)
    return c.where(F.col("kind") == "valid").select(
        *[F.col(k) for k in carry],
        *[F.get(F.col("_pieces"), i).alias(name) for i, name in enumerate(names)],
    )


def quarantine(lines: DataFrame, carry=("file_name", "line_no", "capture_id"), n_fields: int = len(RAW_CONN_COLUMNS)) -> DataFrame:
    """Malformed record lines with their piece count and reason."""
    c = classify_lines(lines)
    fields = F.size(F.col("_pieces"))
    return c.where(F.col("kind") == "malformed").select(
        *[F.col(k) for k in carry],
        fields.cast("int").alias("fields"),
        F.when(fields < n_fields, "too_few").otherwise("too_many").alias("reason"),
        F.col("line"),
    )


def parse_quality(lines: DataFrame, by=("file_name",), carry=("capture_id",)) -> DataFrame:
    """Per file: comment, blank, valid and malformed line counts."""
    c = classify_lines(lines)
    return c.groupBy(*by).agg(
        *[F.first(k, ignorenulls=True).alias(k) for k in carry],
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("comment", "blank", "valid", "malformed")],
    )


def read_log_files(spark: SparkSession, paths) -> DataFrame:
    """Lines of log files as (file_name, line_no, line), split across tasks.

    Files are read line by line (only '\\n' ends a line, so a carriage
    return stays for the parser to remove) in splits of bounded size. A
    line's number is the count of lines in the earlier splits of its file
    plus its position in its own split. The per-split counts are one small
    aggregate, and no file is ever held whole by one task. Splits and row
    positions are fixed by the file listing, so the two reads of the files
    (counts and lines) agree without storing a copy of the lines.
    """
    from pyspark.sql import Window

    from netsift.session import bounded_broadcast

    raw = spark.read.text(paths, lineSep="\n").select(
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return raw.join(bounded_broadcast(offsets), ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint").alias("line_no"),
        "line",
    )
