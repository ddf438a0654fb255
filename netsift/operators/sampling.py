"""Repeatable exact-size sampling.

Rows are ordered by a seeded 64-bit hash of their values, so which rows are
picked depends on the seed and the data alone, never on partitioning. The
rank of a row is computed without a global sort in one task: rows are
grouped into 65,536 hash buckets, ranked inside their bucket, and offset by
the sizes of the buckets before theirs (a histogram of at most 65,536 rows
per group, broadcast back).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.columns import col
from netsift.session import checkpointed

BUCKET_BITS = 16


def seeded_rank(df: DataFrame, seed: int, group_col: str | None = None, name: str = "_rank",
                needed: Callable[[dict], dict] | None = None):
    """Adds ``name``: 1-based rank of each row within its group in seeded
    hash order. Returns (ranked frame, {group: rows}).

    ``needed`` maps these sizes to the highest rank wanted per group; buckets
    that lie beyond it are left out before any row is shuffled or sorted."""
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    keyed = df.select("*", h.alias("_h"), F.shiftrightunsigned(h, 64 - BUCKET_BITS).alias("_b"))
    groups = [group_col] if group_col else []
    # Read for the sizes, then for the offsets; stored, so that the rows are hashed once for both.
    hist = checkpointed(keyed.groupBy(*[col(g) for g in groups], "_b").agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*[col(g) for g in groups]).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select(*[col(g) for g in groups], "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    sizes = {(r[group_col] if group_col else None): int(r["n"]) for r in
             hist.groupBy(*[col(g) for g in groups]).agg(F.sum("_n").alias("n")).collect()}
    for group, highest in (needed(sizes) if needed else {}).items():
        offsets = offsets.where(~col(group_col).eqNullSafe(F.lit(group)) | (F.col("_off") < highest))
    within = F.row_number().over(Window.partitionBy(*[col(g) for g in groups], "_b").orderBy("_h", *[col(c) for c in cols]))
    ranked = keyed.join(F.broadcast(offsets), groups + ["_b"]).withColumn("_w", within).select(
        *[col(c) for c in cols], (F.col("_off") + F.col("_w")).alias(name)
    )
    return ranked, sizes


class SampleSizeError(RuntimeError):
    """Too few rows to draw a set of the required size."""


def detector_sets(served: DataFrame, seed: int = 7, label: str = "label", benign=0, families=(1, 2),
                  train_fraction: float = 0.8, mix_ratio: int | None = 10) -> DataFrame:
    """All detector sets in one table with a leading ``set`` column.

    'train': floor(train_fraction * B) of the B benign rows; 'holdout': the
    other benign rows; 'train_mixed': train plus floor(|train| / mix_ratio)
    rows of the first family (none if it is None); 'test_<f>': holdout plus |holdout| rows of
    family f that are not in train_mixed. Sizes are exact; too few rows of a
    family raise.

    Rows are ranked once, per class, in seeded hash order; a row's rank
    alone decides which sets it belongs to, so every set comes out of one
    pass (each row is repeated once per set holding it).
    """
    cols = served.columns
    fams = list(families)

    def shares(sizes: dict) -> tuple[int, int, int]:
        """Rows of train, of holdout, and malicious rows mixed into training."""
        b = sizes.get(benign, 0)
        n_train = int(b * train_fraction)
        return n_train, b - n_train, n_train // mix_ratio if mix_ratio else 0

    def needed(sizes: dict) -> dict:
        _, n_hold, n_mix = shares(sizes)
        return {f: n_hold + (n_mix if f == fams[0] else 0) for f in fams}

    ranked, sizes = seeded_rank(served.where(col(label).isin([benign] + fams)), seed, label, needed=needed)
    n_train, n_hold, n_mix = shares(sizes)
    skip = {f: (n_mix if f == fams[0] else 0) for f in fams}
    for f, n in needed(sizes).items():
        if sizes.get(f, 0) < n:
            raise SampleSizeError(f"family {f} has {sizes.get(f, 0)} rows, {n} are needed")
    r, lab = F.col("_rank"), col(label)
    none = F.array().cast("array<string>")
    benign_sets = F.when(r <= n_train, F.array(F.lit("train"), F.lit("train_mixed"))).otherwise(
        F.array(F.lit("holdout"), *[F.lit(f"test_{f}") for f in fams])
    )
    family_sets = None
    for f in fams:
        in_test = (r > skip[f]) & (r <= skip[f] + n_hold)
        sets_f = F.when(in_test, F.array(F.lit(f"test_{f}")))
        if f == fams[0]:
            sets_f = F.when(r <= n_mix, F.array(F.lit("train_mixed"))).when(in_test, F.array(F.lit(f"test_{f}")))
        sets_f = sets_f.otherwise(none)
        family_sets = F.when(lab == f, sets_f) if family_sets is None else family_sets.when(lab == f, sets_f)
    member = F.when(lab == F.lit(benign), benign_sets).otherwise(family_sets.otherwise(none))
    return ranked.select(F.explode(member).alias("set"), *[col(c) for c in cols])
