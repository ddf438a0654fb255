"""Ingestion jobs: landing sources, parse quality and landing-table reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift import config as C
from netsift.functions.parse import strict_double
from netsift.functions.time import epoch_seconds, utc_date
from netsift.operators import profile
from netsift.operators.columns import col
from netsift.sources import conn_log, file_landing, landing
from netsift.sources.files import read_written_csv, store_partitioned, write_csv, write_parquet
from netsift.sources.keyed_table import KeyedTable
from netsift.sources.tables import read_table
from netsift.session import bounded_broadcast, local_table, work_dir

LANDED_COLUMNS = C.RAW_CONN_COLUMNS + ("capture_id", "arrived_at")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "conn_log_lines", spread_scan=True)


def land_conn_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log lines into landed records (one landing partition per
    capture) and quarantine malformed lines; returns the landed records."""
    dest = work_dir(spark, "landing")
    landing.land_log_lines(log_lines(spark, tables_dir), f"{dest}/conn_log", f"{dest}/quarantine")
    return landing.read_landing(spark, f"{dest}/conn_log", landing.LOG_RECORD_COLUMNS)


DELIVERY_RUNS = 3  # runs over which delivered log files are spread


def refresh_log_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of log files applied to one landing in their order of arrival,
    in several runs; returns the records of each file's last delivery."""
    lines = read_table(spark, tables_dir, "log_deliveries", spread_scan=True)
    dest = work_dir(spark, "log-files")
    first, last = lines.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if first is not None:
        cuts = [first + (last + 1 - first) * k // DELIVERY_RUNS for k in range(DELIVERY_RUNS + 1)]
        for low, high in zip(cuts, cuts[1:]):
            file_landing.apply_deliveries(lines.where((F.col("delivery_id") >= low) & (F.col("delivery_id") < high)), dest)
    return file_landing.read_records(spark, dest)


def quarantine_bad_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines without exactly 23 fields, with the piece count and reason."""
    return conn_log.quarantine(log_lines(spark, tables_dir))


def log_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment, blank, valid and malformed lines per log file."""
    q = conn_log.parse_quality(log_lines(spark, tables_dir))
    return q.select("file_name", "capture_id", "comment", "blank", "valid", "malformed")


def land_iiot_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the industrial records unchanged, as an all-text table."""
    src = read_table(spark, tables_dir, "iiot_records", spread_scan=True)
    dest = work_dir(spark, "landing") + "/iiot"
    landing.land_table(src, dest, by_capture=False)
    return landing.read_landing(spark, dest)


def land_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every registered capture by its source format and report rows
    landed and lines quarantined per capture."""
    captures = read_table(spark, tables_dir, "captures")
    registry = captures.select("capture_id", "capture_name", "source_format")

    def fmt(name: str) -> DataFrame:
        return bounded_broadcast(registry.where(F.col("source_format") == name).select("capture_id"))

    dest = work_dir(spark, "landing")
    lines = log_lines(spark, tables_dir).join(fmt("labeled_conn_log"), "capture_id", "left_semi")
    landing.land_log_lines(lines, f"{dest}/conn_log", f"{dest}/quarantine")
    conn = read_table(spark, tables_dir, "conn_raw", spread_scan=True).join(fmt("landed_conn"), "capture_id", "left_semi")
    landing.land_table(conn, f"{dest}/conn")
    # Each headered-CSV capture lands the industrial records as its own
    # partition; the registry is a bounded table, so its ids are listed.
    iiot = read_table(spark, tables_dir, "iiot_records", spread_scan=True)
    for row in fmt("csv_headered").collect():
        capture = row["capture_id"]
        landing.land_table(iiot.withColumn("capture_id", F.lit(capture).cast("bigint")), f"{dest}/iiot", captures=[capture])

    def counted(names: list[str], count: str) -> DataFrame:
        tables = [landing.read_landing(spark, f"{dest}/{n}", ["capture_id"]) for n in names if landing.has_landing(spark, f"{dest}/{n}")]
        rows = reduce(DataFrame.unionByName, tables, registry.select("capture_id").limit(0))
        return rows.groupBy("capture_id").agg(F.count(F.lit(1)).alias(count))

    out = registry.join(counted(["conn_log", "conn", "iiot"], "landed_rows"), "capture_id", "left")
    out = out.join(counted(["quarantine"], "quarantined_lines"), "capture_id", "left")
    return out.select(
        "capture_id",
        "capture_name",
        "source_format",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("quarantined_lines", F.lit(0)).cast("bigint").alias("quarantined_lines"),
    )


def write_stage_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the merged table as headered CSV parts and read it back."""
    from netsift.plans.transform_jobs import merged

    m = merged(spark, tables_dir)
    dest = work_dir(spark, "stage-csv")
    write_csv(m, dest)
    return read_written_csv(spark, dest, m.schema)


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each raw table."""
    parts = []
    for name in ("conn_raw", "conn_log_lines", "iiot_records", "captures", "history_flags"):
        t = read_table(spark, tables_dir, name)
        parts.append(
            t.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(t.columns)).alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First twenty landed records by arrival, uid and start time."""
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    return profile.preview(raw, 20, [F.col("arrived_at").asc(), F.col("uid").asc(), F.col("ts").asc()])


def distinct_conn_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw connection states, NULL included."""
    return profile.distinct_values(read_table(spark, tables_dir, "conn_raw", spread_scan=True), "conn_state")


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture: exact repeats and redeliveries in the landing table.

    Repeats are removed in two aggregations (all columns, then all but the
    arrival time); each is map-side combined, so a much-repeated record costs
    one row per task in the exchange.
    """
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    full = raw.groupBy(*[col(c) for c in raw.columns]).agg(F.count(F.lit(1)).alias("_c"))
    no_arrival = [c for c in raw.columns if c != "arrived_at"]
    records = full.groupBy(*[col(c) for c in no_arrival]).agg(
        F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_k")
    )
    per = records.groupBy("capture_id").agg(
        F.sum("_c").alias("rows"),
        F.sum("_k").alias("_full"),
        F.count(F.lit(1)).alias("_records"),
        F.count_distinct("uid").alias("distinct_uids"),
    )
    return per.select(
        "capture_id",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_full")).cast("bigint").alias("exact_extra"),
        (F.col("_full") - F.col("_records")).cast("bigint").alias("redelivered_extra"),
        "distinct_uids",
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture and UTC event day: rows, rows over an hour late, worst delay."""
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    ts = strict_double(F.col("ts"))
    delay = epoch_seconds(F.col("arrived_at"), raw.schema["arrived_at"].dataType) - ts
    rows = raw.select("capture_id", ts.alias("_ts"), delay.alias("_delay")).where(F.col("_ts").isNotNull())
    return rows.groupBy("capture_id", utc_date(F.col("_ts")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > 3600).alias("late"),
        F.max("_delay").alias("max_delay_s"),
    )


def capture_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed-connection capture: rows, benign rows, distinct hosts, time range."""
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    registry = read_table(spark, tables_dir, "captures").where(F.col("source_format") == "landed_conn").select(
        "capture_id", "capture_name", "benign_value"
    )
    small = bounded_broadcast(registry.select("capture_id", F.col("benign_value").alias("_benign")))
    joined = raw.join(small, "capture_id")
    ts = strict_double(F.col("ts"))
    per = joined.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("_benign")).alias("benign_rows"),
        F.count_distinct("id_orig_h").alias("n_orig"),
        F.count_distinct("id_resp_h").alias("n_resp"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    out = registry.join(per, "capture_id", "left")
    return out.select(
        "capture_id",
        "capture_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "benign_rows", "n_orig", "n_resp")],
        "first_ts",
        "last_ts",
    )


def explore_conn_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture: shape, label counts and binary-label counts."""
    from netsift.plans.explore import explore_counts

    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    registry = bounded_broadcast(read_table(spark, tables_dir, "captures").select("capture_id", F.col("benign_value").alias("_benign")))
    joined = raw.join(registry, "capture_id", "left")
    return explore_counts(joined, "label", F.col("_benign"), by=["capture_id"]).select("capture_id", "section", "value", "n")


def upsert_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the deliveries as upserts keyed by uid, keeping the latest
    delivered version, and store the merged table."""
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    return upsert_into(raw, work_dir(spark, "upsert"))


def upsert_into(deliveries: DataFrame, dest: str) -> DataFrame:
    """Merge deliveries into the table stored under ``dest``, which the first
    call starts, and return the stored result."""
    from netsift.operators.upsert import upsert_latest

    spark = deliveries.sparkSession
    target = landing.read_landing(spark, dest) if landing.has_landing(spark, dest) else None
    landing.land_table(upsert_latest(target, deliveries, "uid", "arrived_at"), dest, by_capture=False)
    return landing.read_landing(spark, dest)


def load_daily_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the records day by day of arrival into one stored table of latest
    versions; reports what each day inserted and updated."""
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    root = work_dir(spark, "latest-records")
    table = KeyedTable(f"{root}/table", raw.schema, "uid", "arrived_at", buckets=16)
    day = utc_date(epoch_seconds("arrived_at", raw.schema["arrived_at"].dataType))
    # Arrivals are stored by day once, so loading a day reads only its own rows.
    arrivals = store_partitioned(raw.withColumn("arrival_day", day), f"{root}/arrivals", "arrival_day")
    days = sorted(arrivals.groupBy("arrival_day").count().collect())
    merges = table.merge_each([arrivals.where(F.col("arrival_day") == arrival_day) for arrival_day, _ in days])
    report = [(*day, done.inserted, done.updated, done.stored) for day, done in zip(days, merges)]
    return local_table(spark, report, "arrival_day date, delivered bigint, inserted bigint, updated bigint, stored bigint")


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct non-NULL values per text column of the landing."""
    from netsift.operators.approx import approx_distinct

    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    texts = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return approx_distinct(raw, texts)


def approx_frequent_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History values in at least one percent of landed records."""
    from netsift.operators.approx import frequent_items

    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    return frequent_items(raw, "history", support=0.01, error=0.001).withColumnRenamed("value", "history")


def label_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture, every label text with its row count, its normalised form
    (trimmed, lower case) and the class code exact matching gives it, so a
    data team sees how many rows odd spellings move out of the benign class."""
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    registry = bounded_broadcast(read_table(spark, tables_dir, "captures").select(
        "capture_id", F.col("benign_value").alias("_benign"), F.col("class_code").alias("_code")))
    counts = raw.groupBy("capture_id", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(registry, "capture_id", "left").select(
        "capture_id",
        "label",
        "n",
        F.lower(F.trim(F.col("label"))).alias("normalised"),
        F.when(F.col("label") == F.col("_benign"), 0).otherwise(F.col("_code")).cast("int").alias("class_code"),
    )


def scan_sources(spark: SparkSession, tables_dir: str, min_responders: int = 20) -> DataFrame:
    """Originators that reached at least ``min_responders`` distinct
    responders on one responder port: horizontal scans, the signature of the
    captured malware spreading. Distinct responders are counted per (host,
    port) after map-side deduplication, so a very busy host is no hot spot."""
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    per = raw.groupBy(F.col("id_orig_h").alias("orig_h"), F.col("id_resp_p").alias("resp_port")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("id_resp_h").alias("n_resp"),
    )
    return per.where(F.col("n_resp") >= min_responders)
