"""Streaming jobs over landed connection records.

Records are read as a stream of Parquet files from the tables folder and
processed with Structured Streaming: checkpointed offsets and state, and
sinks that stay correct when a batch is replayed. Each job runs its stream
to the end of the available files (an available-now trigger, resumable from
its checkpoint) and returns the resulting table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift import config as C
from netsift.functions.parse import strict_double
from netsift.functions.time import epoch_seconds, utc_date, utc_hour_start
from netsift.operators.columns import col
from netsift.plans import stages
from netsift.session import bounded_broadcast, work_dir
from netsift.sources.files import store_partitioned, stored
from netsift.sources.tables import read_table, table_path
from netsift.streaming.sinks import has_batches, latest_per_key, read_batches, write_batch
from netsift.streaming.sources import file_stream, run_to_end

log = logging.getLogger(__name__)

RECORD_COLUMNS = C.RAW_CONN_COLUMNS + ("capture_id",)
LATE_SECONDS = 7200
EVENT_DAY = "_event_day"  # stored with landed records, so that files of other days can be skipped


def connection_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed connection records of the tables folder, as a stream."""
    schema = spark.read.parquet(table_path(tables_dir, "conn_raw")).schema
    return file_stream(spark, tables_dir, "conn_raw*.parquet", schema)


def land_records(stream: DataFrame, dest: str, checkpoint: str, arrival: str = "arrived_at",
                 record_cols=RECORD_COLUMNS):
    """Append each distinct record once to the table at ``dest``.

    Per micro-batch: repeats collapse to one row with the earliest arrival;
    records already landed by earlier batches are found by comparing the
    batch's records (broadcast after a size check; a hash of the record plus
    null-safe equality of every field) with the landed ones of the same days,
    so the landed table is never shuffled and files of other days are skipped;
    the rest is written as the batch's own attempt. Late records are never
    dropped.
    """
    record_cols = list(record_cols)
    event_day = utc_date(strict_double("ts"))

    def same_record(left: str, right: str):
        """Join condition between columns prefixed ``left`` and ``right``."""
        cond = F.col(f"{left}_key") == F.col(f"{right}_key")
        for c in record_cols:
            cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
        return cond

    def prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(F.col("_key").alias(f"{prefix}_key"), *[col(c).alias(f"{prefix}{c}") for c in record_cols])

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.groupBy(*[col(c) for c in record_cols]).agg(F.min(col(arrival)).alias("first_arrived_at"))
        fresh = fresh.withColumn("_key", F.xxhash64(*[col(c) for c in record_cols])).withColumn(EVENT_DAY, event_day).persist()
        kept = [fresh]
        try:
            if has_batches(spark, dest, before=batch_id):
                first, last, undated = fresh.agg(F.min(EVENT_DAY), F.max(EVENT_DAY), F.count_if(F.col(EVENT_DAY).isNull())).first()
                same_days = F.col(EVENT_DAY).between(first, last)
                same_days = same_days | F.col(EVENT_DAY).isNull() if undated else same_days
                prior = prefixed(read_batches(spark, dest, before=batch_id).where(same_days), "p_")
                seen = prior.join(bounded_broadcast(prefixed(fresh, "f_")), same_record("p_", "f_"), "left_semi")
                seen = seen.persist()
                kept.append(seen)
                unseen = F.col("_key") == F.col("p__key")
                for c in record_cols:
                    unseen = unseen & col(c).eqNullSafe(F.col(f"p_{c}"))
                write_batch(fresh.join(bounded_broadcast(seen), unseen, "left_anti"), dest, batch_id)
            else:
                write_batch(fresh, dest, batch_id)
        finally:
            for df in kept:
                df.unpersist()

    return (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_landed(spark: SparkSession, dest: str, record_cols=RECORD_COLUMNS) -> DataFrame:
    return read_batches(spark, dest).select(*[col(c) for c in record_cols], "first_arrived_at")


def stream_land_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land streamed records with each record once, restart-safe."""
    root = work_dir(spark, "stream-land")
    run_to_end(land_records(connection_stream(spark, tables_dir), f"{root}/table", f"{root}/checkpoint"))
    return read_landed(spark, f"{root}/table")


def updated_counts(stream_agg: DataFrame, dest: str, checkpoint: str):
    """Write the rows each micro-batch updated to the batch's partition."""
    return (
        stream_agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, dest, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def class_counts(stream: DataFrame) -> DataFrame:
    """Running connection counts per capture and exact label text."""
    return stream.groupBy("capture_id", "label").agg(F.count(F.lit(1)).alias("n"))


def stream_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts per capture and label text, kept in checkpointed state."""
    root = work_dir(spark, "stream-class-counts")
    run_to_end(updated_counts(class_counts(connection_stream(spark, tables_dir)), f"{root}/table", f"{root}/checkpoint"))
    return latest_per_key(spark, f"{root}/table", ["capture_id", "label"], ["n"])


def hourly_counts(stream: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Counts per event hour and label text, split by whether the record
    arrived more than ``late_seconds`` after its start time; rows without a
    parseable start time are left out."""
    ts = strict_double(F.col("ts"))
    delay = epoch_seconds(F.col("arrived_at"), stream.schema["arrived_at"].dataType) - ts
    rows = stream.select(
        ts.alias("_ts"), "label", (delay > F.lit(late_seconds)).alias("too_late")
    ).where(F.col("_ts").isNotNull())
    return rows.groupBy(utc_hour_start(F.col("_ts")).alias("hour_start"), "label", "too_late").agg(
        F.count(F.lit(1)).alias("n")
    )


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts by event time per label text; records more than two
    hours late are dropped and counted."""
    root = work_dir(spark, "stream-hourly")
    run_to_end(updated_counts(hourly_counts(connection_stream(spark, tables_dir)), f"{root}/table", f"{root}/checkpoint"))
    counts = latest_per_key(spark, f"{root}/table", ["hour_start", "label", "too_late"], ["n"])
    dropped = counts.where(F.col("too_late")).agg(F.sum("n")).first()[0] or 0
    log.info("hourly counts: %d records dropped as too late", dropped)
    return counts.where(~F.col("too_late")).select("hour_start", "label", "n")


@dataclass
class ServingState:
    """Cleaning, feature and encoding state learned from the batch table,
    and the batch served table itself."""

    captures: DataFrame
    dropped: list
    history: object
    categories: object
    served: DataFrame


def fitted_serving(spark: SparkSession, tables_dir: str) -> ServingState:
    """Learn the cleaning, feature and encoding state from the batch table."""
    captures = read_table(spark, tables_dir, "captures")
    merged = stages.merge_landed(read_table(spark, tables_dir, "conn_raw", spread_scan=True), captures)
    cleaned = stages.clean_typed(stored(stages.type_connections(merged), "typed"))
    feats = stages.engineer_features(cleaned.table)
    served = stages.serve_features(stored(feats.table, "features"))
    return ServingState(captures, cleaned.profile.dropped, feats.history, served.categories, served.table)


def served_stream(stream: DataFrame, state: ServingState, keep_uid: bool = False) -> DataFrame:
    """Served rows of streamed records with state learned in batch: the
    same projections as the batch stages, without duplicate removal (which
    would need unbounded state). With ``keep_uid`` the connection id leads."""
    typed = stages.type_connections(stages.merge_landed(stream, state.captures))
    kept = [c for c in typed.columns if c not in C.METADATA_COLUMNS and c not in state.dropped]
    extra = [col("uid").alias("_uid")] if keep_uid else []
    feats = stages.transform_features(typed.select(*[col(c) for c in kept], *extra), state.history)
    plain = feats.drop("_uid")
    ints, texts = stages.served_layout(plain)
    complete = F.lit(True)
    for c in plain.columns:
        complete = complete & col(c).isNotNull()
    lead = [F.col("_uid").alias("uid")] if keep_uid else []
    return feats.where(complete).select(
        *lead, *[col(c) for c in ints], *[e for t in texts for e in state.categories.indicators(t)]
    )


def stream_encode_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served rows produced continuously from streamed records."""
    state = fitted_serving(spark, tables_dir)
    root = work_dir(spark, "stream-encode")
    served = served_stream(connection_stream(spark, tables_dir), state)
    query = (
        served.writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{root}/table")


def stream_score_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed records scored by an isolation forest fitted in batch on
    benign training rows: uid, true class, prediction and score."""
    from netsift.models.isolation_forest import fit_isolation_forest
    from netsift.operators.sampling import detector_sets

    state = fitted_serving(spark, tables_dir)
    served = store_partitioned(state.served, work_dir(spark, "served"), C.LABEL)
    sets = detector_sets(served)
    feats = [c for c in served.columns if c != C.LABEL]
    forest = fit_isolation_forest(sets.where(F.col("set") == "train").drop("set"), feats)
    stream = connection_stream(spark, tables_dir)
    rows = served_stream(stream, state, keep_uid=True)
    rows = rows.withColumn("truth", F.when(F.col(C.LABEL) == C.BENIGN_CODE, 1).otherwise(-1).cast("int"))
    scored = forest.predict(rows, keep=("uid", "truth"))
    root = work_dir(spark, "stream-score")
    query = (
        scored.writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{root}/table").select("uid", "truth", "prediction", "score")
