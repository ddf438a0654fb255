"""Streaming sources: landed connection records arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, base: str, pattern: str, schema: T.StructType,
                max_bytes_per_trigger: int = 2_000_000_000) -> DataFrame:
    """Parquet files under ``base`` matching ``pattern`` (a path glob below
    it), read as a stream with a fixed schema, oldest files first.

    A micro-batch takes files up to ``max_bytes_per_trigger`` together (at least
    one), so a backlog of many small files is read by all task slots and pays
    the fixed cost of a batch only a few times."""
    return (
        spark.readStream.schema(schema)
        .option("basePath", base)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", "false")
        .parquet(f"{base.rstrip('/')}/{pattern}")
    )


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
