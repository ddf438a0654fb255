"""Reading the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer splits than slots.

    A table stored as a few large row groups is read by a few tasks, and
    every step before the first shuffle would run on those alone. Many-file
    tables already have enough splits and are left as they are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_scan: bool = False) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``); with
    ``spread_scan`` the rows are spread over all task slots if needed."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if spread_scan else df
