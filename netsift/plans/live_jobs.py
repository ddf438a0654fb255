"""Jobs over the unlabelled connection records of a live network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.parse import strict_double
from netsift.operators.components import linked_groups
from netsift.operators.group_joins import join_groups
from netsift.operators.intervals import gap_regularity, gaps
from netsift.operators.upsert import first_arrivals
from netsift.session import checkpointed
from netsift.sources.tables import read_table

LEAST_CONTACTS = 20
REGULAR_SHARE_PERCENT = 80
TOLERANCE_PERCENT = 10


def beacons(records: DataFrame) -> DataFrame:
    """Pairs of a device and a service (address and port) it contacts at regular intervals.

    A pair needs :data:`LEAST_CONTACTS` records, a median gap above 0, and
    :data:`REGULAR_SHARE_PERCENT` of its gaps within :data:`TOLERANCE_PERCENT` of
    the median. A missing port is a port of its own. Records without a decimal
    start time (or one too large for microseconds) are left out.
    """
    seconds = strict_double("ts")
    timed = records.select(
        "uid", "arrived_at", seconds.alias("seconds"), F.round(seconds * 1_000_000).try_cast("bigint").alias("micros"),
        F.struct(F.col("id_orig_h").alias("orig_h"), F.col("id_resp_h").alias("resp_h"), F.col("id_resp_p").alias("resp_p")).alias("pair"),
    ).where("micros is not null")
    contacts = checkpointed(first_arrivals(timed, "uid", "arrived_at").select("pair", "seconds", "micros"))
    regularity = gap_regularity(checkpointed(gaps(contacts, "pair", "micros")), "pair", LEAST_CONTACTS - 1, TOLERANCE_PERCENT)
    regular = regularity.where(f"twice_median > 0 and regular * 100 >= gaps * {REGULAR_SHARE_PERCENT}")
    spans = contacts.groupBy("pair").agg(F.min("seconds").alias("first_ts"), F.max("seconds").alias("last_ts"))
    return regular.join(spans, "pair").select(
        "pair.*",
        (F.col("gaps") + 1).alias("n"),
        (F.col("twice_median") / 2_000_000).alias("median_gap_s"),
        (F.col("regular") / F.col("gaps")).alias("regular_share"),
        "first_ts",
        "last_ts",
    )


def find_beacons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that contact the same service at regular intervals, as infected
    devices do to fetch orders."""
    return beacons(read_table(spark, tables_dir, "live_conn", spread_scan=True))


def controlled_groups(found: DataFrame, devices: int) -> DataFrame:
    """Devices of ``found`` beacons grouped by the servers they share, directly
    or through a chain of devices.

    Servers that more than half of all ``devices`` beacon to are shared services,
    such as time servers, and link nobody. A group is named by its smallest address.
    """
    contacts = checkpointed(found.select("orig_h", F.struct("resp_h", "resp_p").alias("server")))
    servers = contacts.groupBy("server").agg(F.min("orig_h").alias("first_device"), F.count("*").alias("n"))
    own = checkpointed(join_groups(contacts, servers.where(F.col("n") * 2 <= devices), "server", "n", contacts.count()).where(
        "first_device is not null"
    ))
    members = checkpointed(linked_groups(own.select(F.col("orig_h").alias("node"), F.col("first_device").alias("other"))))
    # All devices of a server are in one group, so its first device tells which.
    steered = own.groupBy(F.col("first_device").alias("node")).agg(F.count_distinct("server").alias("servers"))
    per_group = steered.join(members, "node").groupBy("group").agg(F.sum("servers").alias("servers"))
    sizes = members.groupBy("group").agg(F.count("*").alias("devices")).join(per_group, "group")
    total = members.count()
    return join_groups(members, sizes.withColumn("n", F.col("devices")), "group", "n", total).select(
        F.col("node").alias("orig_h"), F.col("group").alias("group_id"), "devices", "servers"
    )


def group_controlled_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices steered by the same control servers, to see each botnet as a whole."""
    records = read_table(spark, tables_dir, "live_conn", spread_scan=True)
    return controlled_groups(beacons(records), records.select("id_orig_h").distinct().count())
