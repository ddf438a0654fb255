r"""CSV and Parquet sources and sinks.

CSV written here keeps text exact: no trimming of leading or trailing spaces,
NULL written as \N and the empty string as "", quotes doubled.
Backslashes and line breaks in text are written as \b, \n and \r, so every
record stays one line and no text looks like NULL; ``read_written_csv`` undoes
this, and a table survives a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.operators.columns import col, type_by_position
from netsift.session import replace_mode, work_dir

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Text as it stands in the file. Backslashes come first when writing and last
# when reading, so that each code is read once.
TEXT_CODES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _recoded(df: DataFrame, codes) -> DataFrame:
    """``df`` with the first of each pair replaced by the second in every text column."""
    out = []
    for field in df.schema.fields:
        value = col(field.name)
        if isinstance(field.dataType, T.StringType):
            for old, new in codes:
                value = F.replace(value, F.lit(old), F.lit(new))
        out.append(value.alias(field.name))
    return df.select(*out)


def read_csv_raw(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headered CSV with every column as text, names from the header."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", multiline).csv(path)


def read_csv_schema(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = False) -> DataFrame:
    """Headered CSV read with a given schema (header names are ignored);
    a field that does not parse becomes NULL and the row is kept."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that :func:`write_csv` wrote, with every text as it was."""
    return _recoded(read_csv_schema(spark, path, schema), [(new, old) for old, new in reversed(TEXT_CODES)])


def read_csv_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Headered CSV typed by position with strict number parsing: names and
    types come from ``schema`` ((name, type) pairs), not from the header."""
    return type_by_position(read_csv_raw(spark, path), schema)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with types inferred from the values (an extra pass)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of headered CSV parts; writing the same folder again in
    this run replaces it (see :func:`netsift.session.replace_mode`)."""
    mode = replace_mode(df.sparkSession, path)
    _recoded(df, TEXT_CODES).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a folder holding exactly one headered CSV file (replaced when
    written again in this run).

    Only the final write is one task. Everything before it stays parallel and is
    stored as Parquet first, in which that task has far less to read than in
    shuffled rows; a table that is stored like that already isn't copied.
    """
    write_csv(stored(df, "single-csv", copy=False).coalesce(1), path)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    """Write Parquet files to ``path``. Writing a folder again in this run
    replaces it."""
    writer = df.write.mode(replace_mode(df.sparkSession, path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_stored(df: DataFrame) -> bool:
    """Whether ``df`` is all rows of stored Parquet files, with nothing to compute."""
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return (
        source.nodeName() == "LogicalRelation"
        and source.relation().toString() == "parquet"
        and plan.outputSet().subsetOf(source.outputSet())
    )


def stored(df: DataFrame, name: str, copy: bool = True) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read back, for wide
    tables that several passes read: each reads only the columns that it needs.
    Without ``copy``, a table that is stored already is returned as it is."""
    if not copy and is_stored(df):
        return df
    spark = df.sparkSession
    path = work_dir(spark, name)
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def store_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``column`` and return the stored
    table with the original column order and types. Readers filtering on
    the column then open only the matching partitions."""
    write_parquet(df, path, [column])
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*[
        stored[c].cast(df.schema[c].dataType).alias(c) if c == column else stored[c] for c in df.columns
    ])
