"""Micro-batch sinks that survive replays without deleting anything.

Each micro-batch writes a new attempt folder
``<dest>/batch_id=<id>/attempt=<time>-<random>``. A batch replayed after a
restart adds another attempt; readers take, per batch, the newest attempt
whose write committed (it holds ``_SUCCESS``), so the table never holds a
batch twice and no folder is ever overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.operators.columns import col
from netsift.session import list_files, path_exists

BATCH = "batch_id"
ATTEMPT = "attempt"


def write_batch(df: DataFrame, dest: str, batch_id: int) -> None:
    """Write one attempt of batch ``batch_id`` of the table at ``dest``."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{dest.rstrip('/')}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")


def batch_paths(spark: SparkSession, dest: str, before: int | None = None) -> list[str]:
    """Folder of the newest committed attempt of every batch (below ``before``)."""
    dest = dest.rstrip("/")
    if not path_exists(spark, dest):
        return []
    paths = []
    for entry in list_files(spark, dest):
        if not entry.startswith(f"{BATCH}="):
            continue
        if before is not None and int(entry.split("=", 1)[1]) >= before:
            continue
        folder = f"{dest}/{entry}"
        done = [a for a in sorted(list_files(spark, folder), reverse=True)
                if a.startswith(f"{ATTEMPT}=") and path_exists(spark, f"{folder}/{a}/_SUCCESS")]
        if done:
            paths.append(f"{folder}/{done[0]}")
    return paths


def has_batches(spark: SparkSession, dest: str, before: int | None = None) -> bool:
    return bool(batch_paths(spark, dest, before))


def read_batches(spark: SparkSession, dest: str, before: int | None = None) -> DataFrame:
    """The table's rows with their batch id, one committed attempt per batch."""
    paths = batch_paths(spark, dest, before)
    if not paths:
        raise FileNotFoundError(f"no committed batches under {dest}")
    return spark.read.option("basePath", dest.rstrip("/")).parquet(*paths).drop(ATTEMPT)


def latest_per_key(spark: SparkSession, dest: str, keys, value_cols) -> DataFrame:
    """For tables of updated aggregates: each key's row from its newest batch."""
    t = read_batches(spark, dest)
    newest = t.groupBy(*[col(k) for k in keys]).agg(
        F.max_by(F.struct(*[col(v) for v in value_cols]), F.col(BATCH)).alias("_v")
    )
    return newest.select(*[col(k) for k in keys], *[F.col("_v").getField(v).alias(v) for v in value_cols])
