"""Alerts for devices that behave like infected ones, from live traffic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift import config as C
from netsift.functions.parse import strict_double
from netsift.functions.time import utc_hour_start
from netsift.plans.detect_jobs import stored_detector
from netsift.plans.fitted import Detector
from netsift.plans.stages import MERGED_TEXT_COLUMNS
from netsift.session import work_dir
from netsift.sources.tables import table_path
from netsift.streaming.sinks import latest_per_key, write_batch
from netsift.streaming.sources import file_stream, run_to_end

log = logging.getLogger(__name__)

LEAST_FLAGGED = 5
VERDICT = ("orig_h", "hour_start", "prediction")


def judge_stream(stream: DataFrame, detector: Detector, dest: str, checkpoint: str):
    """Judge each connection's first arrival and write the verdicts that a batch
    adds or corrects to the table ``dest``.

    The state holds every connection's first arrival, so a record delivered again,
    late or in another batch never counts twice. A record without a decimal start
    time or with NULL in a feature gets no prediction. A restart with the same
    ``checkpoint`` goes on where the last one stopped.
    """
    fields = F.struct(*[F.col(c) for c in MERGED_TEXT_COLUMNS])
    first = stream.groupBy(F.col("uid").alias("_uid")).agg(F.min_by(fields, "arrived_at").alias("record"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("record.*", F.lit(C.BENIGN_CODE).alias(C.LABEL)).persist()  # the label is not a feature
        try:
            verdicts = detector.judge(records, ("uid",)).select("uid", "prediction")
            hours = records.select("uid", F.col("id_orig_h").alias("orig_h"), utc_hour_start(strict_double("ts")).alias("hour_start"))
            write_batch(hours.join(verdicts, "uid", "left"), dest, batch_id)
        finally:
            records.unpersist()

    return (
        first.writeStream.outputMode("update").foreachBatch(judge)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def device_alerts(spark: SparkSession, dest: str) -> DataFrame:
    """Per device and hour, the judged connections and those flagged.

    A device raises an alert in an hour with at least :data:`LEAST_FLAGGED` flagged
    connections that are more than half of all. Late records correct their hour.
    """
    verdicts = latest_per_key(spark, dest, ["uid"], VERDICT).where("hour_start is not null and prediction is not null")
    counts = verdicts.groupBy("orig_h", "hour_start").agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == -1).alias("flagged")
    )
    return counts.withColumn("alert", (F.col("flagged") >= LEAST_FLAGGED) & (2 * F.col("flagged") > F.col("n")))


def left_out(spark: SparkSession, dest: str) -> int:
    """Connections without a usable start time or with NULL in a feature."""
    return latest_per_key(spark, dest, ["uid"], VERDICT).where("hour_start is null or prediction is null").count()


def stream_device_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch live traffic with the detector learned from the landed connections
    and raise alerts per device and hour."""
    root = work_dir(spark, "device-alerts")
    detector = stored_detector(spark, tables_dir, root)
    schema = spark.read.parquet(table_path(tables_dir, "live_conn")).schema
    stream = file_stream(spark, tables_dir, "live_conn*.parquet", schema)
    run_to_end(judge_stream(stream, detector, f"{root}/verdicts", f"{root}/checkpoint"))
    log.info("device alerts: %d records left out", left_out(spark, f"{root}/verdicts"))
    return device_alerts(spark, f"{root}/verdicts")
