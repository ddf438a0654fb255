"""A stored table with one row per key that deliveries are merged into.

Rows lie in buckets by a hash of their key. A merge adds its own rows to their
buckets, as a new version, and then stores a manifest with every bucket's versions;
readers take each key's latest row from them. So a merge writes no more than it was
given, and reads only the keys of the stored rows, once for all deliveries that are
merged together. A bucket is rewritten whole once its replaced rows outnumber the rows
of an average bucket. The manifest's marker makes the whole merge visible at once: until
then, and if the run stops, readers see the table as it was. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.operators.columns import col
from netsift.session import create_marker, list_files, local_table, path_exists
from netsift.sources.files import write_parquet

VERSION, BUCKET = "_version", "_bucket"
MANIFEST = "bucket int, version string, replaced bigint, stored bigint"


@dataclass(frozen=True)
class Merge:
    """What a merge did: keys that were new, keys that were there, rows after it."""

    inserted: int
    updated: int
    stored: int


@dataclass(frozen=True)
class KeyedTable:
    """The table in folder ``root``: of each ``key`` the row with the greatest ``order``.

    ``buckets`` must stay the same for the life of the table; a bucket is merged
    by one task, so it should fit the disk of one.
    """

    root: str
    schema: T.StructType
    key: str
    order: str
    buckets: int = 64

    def _last_manifest(self, spark: SparkSession) -> list:
        """A row for each bucket: its versions, joined by commas, how many of their rows
        are replaced by later ones, and the number of keys in the table."""
        folder = f"{self.root}/_merged"
        done = sorted(list_files(spark, folder)) if path_exists(spark, folder) else []
        return spark.read.schema(MANIFEST).parquet(f"{self.root}/manifests/{done[-1]}").collect() if done else []

    def _manifest(self, spark: SparkSession) -> tuple[dict[int, str], int]:
        """Each bucket's current versions, and the number of stored keys."""
        rows = self._last_manifest(spark)
        return {r["bucket"]: r["version"] for r in rows}, rows[0]["stored"] if rows else 0

    def _rows(self, spark: SparkSession, versions: dict[int, str]) -> DataFrame:
        """All rows of the given versions, replaced ones too."""
        if not versions:
            return spark.createDataFrame([], self.schema).withColumn(BUCKET, F.lit(0)).withColumn(VERSION, F.lit(""))
        stored = T.StructType([*self.schema, T.StructField(BUCKET, T.IntegerType()), T.StructField(VERSION, T.StringType())])
        of: dict[str, list[int]] = {}
        for bucket, joined in versions.items():
            for version in joined.split(","):
                of.setdefault(version, []).append(bucket)
        current = reduce(lambda a, b: a | b, [(F.col(VERSION) == v) & F.col(BUCKET).isin(b) for v, b in of.items()])
        return spark.read.schema(stored).parquet(f"{self.root}/rows").where(current)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Each key's row with the greatest order, the last merged one if equal. The
        rows of a bucket meet in one task, which can then write one file."""
        names = [col(c) for c in self.schema.names]
        latest = rows.repartition(BUCKET).groupBy(BUCKET, col(self.key).alias("_key")).agg(
            F.max_by(F.struct(*names), F.struct(col(self.order), VERSION)).alias("_row")
        )
        return latest.select("_row.*", BUCKET)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows as of the last finished merge."""
        versions = self._manifest(spark)[0]
        several = {b: v for b, v in versions.items() if "," in v}
        single = self._rows(spark, {b: v for b, v in versions.items() if b not in several}).drop(VERSION)
        rows = single.unionByName(self._latest(self._rows(spark, several))) if several else single
        return rows.drop(BUCKET)

    def merge(self, rows: DataFrame) -> Merge:
        """Merge ``rows`` in. A key delivered several times counts once; merging
        the same rows again leaves the table as it is."""
        return self.merge_each([rows])[0]

    def merge_each(self, deliveries: Sequence[DataFrame]) -> list[Merge]:
        """Merge deliveries in, one after the other, and say what each of them did.

        Each becomes a version of its own and visible on its own, in the given order.
        The stored keys are read once for all of them, after their rows are written.
        """
        if not deliveries:
            return []
        spark = deliveries[0].sparkSession
        before = {r["bucket"]: r for r in self._last_manifest(spark)}
        stored = next((r["stored"] for r in before.values()), 0)
        versions = {b: r["version"] for b, r in before.items()}
        replaced = {b: r["replaced"] or 0 for b, r in before.items()}
        merges = []
        for version, keys in self._count_keys(spark, versions, [self._write(rows) for rows in deliveries]).items():
            inserted = sum(new for _, new in keys.values())
            updated = {b: n - new for b, (n, new) in keys.items()}
            stored += inserted
            merges.append(Merge(inserted, sum(updated.values()), stored))
            if not keys:
                continue

            versions |= {b: f"{versions[b]},{version}" if b in versions else version for b in keys}
            replaced |= {b: replaced.get(b, 0) + n for b, n in updated.items()}
            worn = {b: versions[b] for b in keys if replaced[b] * self.buckets > stored}
            if worn:
                whole = f"{version}-whole"
                write_parquet(self._latest(self._rows(spark, worn)), f"{self.root}/rows/{VERSION}={whole}", [BUCKET])
                versions |= dict.fromkeys(worn, whole)
                replaced |= dict.fromkeys(worn, 0)
            manifest = local_table(spark, [(b, v, replaced[b], stored) for b, v in versions.items()], MANIFEST)
            write_parquet(manifest, f"{self.root}/manifests/{version}")
            create_marker(spark, f"{self.root}/_merged/{version}")
        return merges

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(col(self.key)), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame) -> str:
        """Write each key's latest of ``rows`` as a new version, which no reader sees yet."""
        given = rows.select(*[col(c) for c in self.schema.names], self._bucket().alias(BUCKET), F.lit("").alias(VERSION))
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_parquet(self._latest(given), f"{self.root}/rows/{VERSION}={version}", [BUCKET])
        return version

    def _count_keys(self, spark: SparkSession, before: dict[int, str], added: list[str]) -> dict[str, dict]:
        """For each added version and bucket: its keys, and how many of them neither the
        versions ``before`` nor earlier added ones hold."""
        counts: dict[str, dict] = {version: {} for version in added}
        held: dict[int, list[str]] = {}
        for version in added:
            for name in list_files(spark, f"{self.root}/rows/{VERSION}={version}"):
                if name.startswith(f"{BUCKET}="):
                    held.setdefault(int(name.partition("=")[2]), []).append(version)
        if not held:
            return counts
        rows = self._rows(spark, {b: ",".join([before[b], *v] if b in before else v) for b, v in held.items()})
        # A version begins with its time, and a key is new in the earliest one that holds it.
        keys = rows.select(col(self.key), F.substring(VERSION, 1, 20).cast("bigint").alias("_time"))
        keys = keys.withColumn("_first", F.min("_time").over(Window.partitionBy(col(self.key))))
        times = {int(version[:20]): version for version in added}
        per_bucket = keys.where(F.col("_time").isin(list(times))).groupBy("_time", self._bucket().alias(BUCKET)).agg(
            F.count(F.lit(1)), F.count_if(F.col("_first") == F.col("_time"))
        )
        for at, bucket, n, new in per_bucket.collect():
            counts[times[at]][bucket] = (n, new)
        return counts
