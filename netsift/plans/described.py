"""Serving any labelled table of text columns from a description of its columns.

The description says what each column is; cleaning, feature engineering and
encoding then follow the same rules as for connections. Integers have 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift import config as C
from netsift.functions.addresses import octet_columns
from netsift.functions.parse import strict_int
from netsift.functions.ports import bucket_port
from netsift.operators.columns import col
from netsift.operators.encode import fit_categories

DIGITS = r"^[0-9]+\z"


@dataclass(frozen=True)
class TableDescription:
    """Roles of a table's columns; those not named are text categories."""

    target: str
    benign: str
    left_out: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()  # texts that stand for an absent value
    addresses: tuple[str, ...] = ()
    ports: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()

    def is_missing(self, c: str) -> Column:
        return col(c).isNull() | col(c).isin(*self.missing)


@dataclass(frozen=True)
class ServedTable:
    """The encoded rows, which columns were dropped and why, and the rows read
    and left out because of a NULL."""

    table: DataFrame
    dropped: dict[str, str]
    rows: int
    excluded: int


INDUSTRIAL = TableDescription(
    target=C.IIOT_TARGET,
    benign=C.IIOT_BENIGN,
    left_out=("frame_time", "Attack_label"),
    missing=C.IIOT_ZERO_PLACEHOLDERS,
    addresses=("ip_src_host", "ip_dst_host"),
    ports=("tcp_srcport", "tcp_dstport", "udp_port"),
    numbers=("tcp_len", "tcp_ack"),
)


def poor_columns(df: DataFrame, about: TableDescription, columns: list[str]) -> dict[str, str]:
    """Columns with one value (NULL counts as one), and those missing in too
    many benign rows, judged in one pass."""
    is_benign = col(about.target).eqNullSafe(F.lit(about.benign))
    aggregates = [F.count(F.lit(1)).alias("rows"), F.count_if(is_benign).alias("benign")]
    for i, c in enumerate(columns):
        same = F.min(col(c)).eqNullSafe(F.max(col(c))) & F.count(col(c)).isin(0, F.count(F.lit(1)))
        aggregates += [same.alias(f"same_{i}"), F.count_if(is_benign & about.is_missing(c)).alias(f"missing_{i}")]
    found = df.agg(*aggregates).first()
    poor = {}
    for i, c in enumerate(columns):
        if found["rows"] and found[f"same_{i}"]:
            poor[c] = "constant"
        elif found["benign"] and Fraction(found[f"missing_{i}"], found["benign"]) > Fraction(str(C.BENIGN_NULL_FRACTION)):
            poor[c] = "missing in benign rows"
    return poor


def serve_described(df: DataFrame, about: TableDescription) -> ServedTable:
    """All-integer rows of a described table, equal ones once.

    Addresses become octets, ports classes, numbers 64-bit integers (missing is
    0; text other than digits is NULL). Port classes and text become indicators,
    most frequent label first, the last label all zeros. Rows with a NULL left
    are excluded.
    """
    columns = [c for c in df.columns if c != about.target and c not in about.left_out]
    dropped = poor_columns(df, about, columns)
    kept = [c for c in columns if c not in dropped]
    roles = (*about.addresses, *about.ports, *about.numbers)
    ports, texts = [c for c in about.ports if c in kept], [c for c in kept if c not in roles]

    def number(c: str) -> Column:
        return F.when(about.is_missing(c), F.lit(0).cast("bigint")).when(col(c).rlike(DIGITS), col(c).try_cast("bigint")).alias(c)

    def port(c: str) -> Column:
        return bucket_port(F.when(~about.is_missing(c), strict_int(col(c)))).alias(c)

    features = df.select(
        F.when(col(about.target) == about.benign, 0).otherwise(1).cast("int").alias(C.LABEL),
        *[number(c) for c in about.numbers if c in kept],
        *[octet for c in about.addresses if c in kept for octet in octet_columns(c, col(c))],
        *[port(c) for c in ports],
        *[F.when(about.is_missing(c), F.lit("NA")).otherwise(col(c)).alias(c) for c in texts],
    )
    complete = reduce(lambda a, b: a & b, [col(c).isNotNull() for c in features.columns])
    rows, excluded = features.agg(F.count(F.lit(1)), F.count_if(~complete)).first()
    labels = fit_categories(features.where(complete), [*ports, *texts])
    plain = [col(c) for c in features.columns if c not in ports and c not in texts]
    encoded = features.where(complete).select(*plain, *[e for c in (*ports, *texts) for e in labels.indicators(c)])
    return ServedTable(encoded.dropDuplicates(), dropped, rows, excluded)
