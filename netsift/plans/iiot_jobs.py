"""Jobs over the industrial sensor-network table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift import config as C
from netsift.operators.columns import col, drop_matching
from netsift.operators.profile import with_share
from netsift.plans.explore import binary_label, explore_counts
from netsift.operators.validate import check_types, enforce
from netsift.plans.described import INDUSTRIAL, serve_described
from netsift.session import local_table, work_dir
from netsift.sources.files import write_parquet
from netsift.sources.tables import read_table

INT_TEXT = r"^-?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"


def iiot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "iiot_records", spread_scan=True)


def explore_iiot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and class balance of the attack type, before and after binary."""
    t = iiot(spark, tables_dir)
    counts = explore_counts(t, C.IIOT_TARGET, C.IIOT_BENIGN)
    return counts.select(
        "section",
        "value",
        "n",
        F.when(F.col("section") == "shape", F.lit(len(t.columns))).cast("int").alias("columns"),
    )


def iiot_binary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industrial table with the attack type made binary (0 normal)."""
    t = iiot(spark, tables_dir)
    return t.select(
        *[binary_label(c, C.IIOT_BENIGN).alias(c) if c == C.IIOT_TARGET else col(c) for c in t.columns]
    )


def iiot_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per normalised attack type (trimmed, lower case) and their share."""
    t = iiot(spark, tables_dir)
    kind = F.lower(F.trim(col(C.IIOT_TARGET)))
    counts = t.groupBy(kind.alias("attack_type")).agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, "n", "share").select(
        "attack_type",
        "n",
        "share",
        F.when(F.col("attack_type") == C.IIOT_BENIGN.lower(), 0).otherwise(1).cast("int").alias("binary"),
    )


def infer_types(df: DataFrame) -> DataFrame:
    """(position, column_name, inferred_type) of every text column, judged
    on its non-NULL values in one aggregate: int, bigint, double, timestamp
    or string."""
    exprs = []
    for i, c in enumerate(df.columns):
        v = col(c)
        is_int_text = v.rlike(INT_TEXT)
        exprs += [
            F.count(v).alias(f"nn{i}"),
            F.count_if(is_int_text & v.try_cast("int").isNotNull()).alias(f"i{i}"),
            F.count_if(is_int_text & v.try_cast("bigint").isNotNull()).alias(f"l{i}"),
            F.count_if(v.rlike(DOUBLE_TEXT)).alias(f"d{i}"),
            F.count_if(v.rlike(TIMESTAMP_TEXT)).alias(f"t{i}"),
        ]
    row = df.agg(*exprs).first()
    out = []
    for i, c in enumerate(df.columns):
        nn = row[f"nn{i}"]
        if nn == 0:
            kind = "string"
        elif row[f"i{i}"] == nn:
            kind = "int"
        elif row[f"l{i}"] == nn:
            kind = "bigint"
        elif row[f"d{i}"] == nn:
            kind = "double"
        elif row[f"t{i}"] == nn:
            kind = "timestamp"
        else:
            kind = "string"
        out.append((i + 1, c, kind))
    return local_table(df.sparkSession, out, "position int, column_name string, inferred_type string")


def infer_iiot_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of each industrial column."""
    return infer_types(iiot(spark, tables_dir))


def drop_matching_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industrial table without its ARP and ICMP fields."""
    return drop_matching(iiot(spark, tables_dir), r"^(arp|icmp)_")


def column_profile(df: DataFrame, zero_texts=C.IIOT_ZERO_PLACEHOLDERS) -> DataFrame:
    """(position, column_name, n_null, n_zero, n_distinct, top_value, top_count).

    One histogram of (column, value) over all columns (map-side combined),
    then one small aggregate per column; the most common value breaks ties
    by the smallest text.
    """
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), col(c).cast("string").alias("value"))
        for i, c in enumerate(df.columns)
    ])
    hist = df.select(F.inline(pairs)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    nonnull = F.col("value").isNotNull()
    per = hist.groupBy("position").agg(
        F.sum(F.when(~nonnull, F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("value").isin(list(zero_texts)), F.col("n")).otherwise(0)).alias("n_zero"),
        F.count_if(nonnull).alias("n_distinct"),
        F.min_by(
            F.struct(F.col("value"), F.col("n")),
            F.when(nonnull, F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))),
        ).alias("_top"),
    )
    names = local_table(
        df.sparkSession, [(i + 1, c) for i, c in enumerate(df.columns)], "position int, column_name string"
    )
    return names.join(F.broadcast(per), "position", "left").select(
        "position",
        "column_name",
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("_top.value").alias("top_value"),
        F.col("_top.n").cast("bigint").alias("top_count"),
    )


def iiot_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, placeholder, distinct and most common values per industrial column."""
    return column_profile(iiot(spark, tables_dir))


def serve_iiot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industrial table cleaned, engineered and encoded to integers. Stores
    the served table beside the dropped columns and the number of excluded rows."""
    served = serve_described(iiot(spark, tables_dir), INDUSTRIAL)
    root = work_dir(spark, "industrial")
    write_parquet(served.table, f"{root}/served")
    write_parquet(local_table(spark, list(served.dropped.items()), "column_name string, reason string"), f"{root}/dropped")
    write_parquet(local_table(spark, [(served.rows, served.excluded)], "rows bigint, excluded bigint"), f"{root}/excluded")
    table = spark.read.parquet(f"{root}/served")
    wrong = [name for name, _, ok in check_types(table, ("int", "bigint")) if not ok]
    nulls = table.agg(*[F.count_if(col(c).isNull()).alias(c) for c in table.columns]).first().asDict()
    wrong += [name for name, n in nulls.items() if n]
    enforce(not wrong, f"served columns {wrong} are not integers without NULL", raise_on_failure=True)
    return table
