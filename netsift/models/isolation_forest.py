"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs, by
default in its extended form (Hariri, Kind and Brunner, IEEE TKDE 2021),
which splits on random hyperplanes instead of single features.

Features are standardised with one aggregate. Fit: a seeded hash first
keeps a pool of a few times ``n_trees * sample_size`` training rows; every
tree then draws its own sample of ``sample_size`` pool rows by a seeded
per-tree hash (a row joins tree t's sample if its hash for t is among the
smallest), pre-filtered by a hash threshold so only a few times
``sample_size`` candidates per tree leave their task. The trees are grown
in parallel, one per group of ``applyInPandas``, and only their node arrays
(at most 2**(depth+1) nodes each) reach the driver.

Score: the forest is broadcast to the executors and every batch of rows
walks all trees with vectorised numpy in ``mapInPandas``. The cut-off is
the training score quantile ``1 - contamination``, an approximate
percentile aggregate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.columns import col

EULER = 0.5772156649015329
ROWS_AT_ONCE = 1024  # rows scored together; their products with all splits of a tree fit the cache
NODE_SCHEMA = "tree int, node int, normal array<double>, threshold double, left int, right int, size long"
SETTINGS_SCHEMA = "features array<string>, mean array<double>, scale array<double>, sample_size int, threshold double"


def _tree_arrays(per: dict) -> list:
    """Node rows grouped by tree into the arrays scoring walks."""
    trees = []
    for t in sorted(per):
        nodes = sorted(per[t], key=lambda r: r["node"])
        trees.append((
            np.array([r["normal"] for r in nodes], dtype=float),
            np.array([r["threshold"] for r in nodes], dtype=float),
            np.array([r["left"] for r in nodes], dtype=np.int64),
            np.array([r["right"] for r in nodes], dtype=np.int64),
            np.array([r["size"] for r in nodes], dtype=float),
        ))
    return trees


def average_path(n) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a BST of n items."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int, extended: bool = True) -> list[tuple]:
    """Node rows (node, normal, threshold, left, right, size): a row goes
    left when ``x @ normal < threshold``. Extended splits use a Gaussian
    normal over the features that vary in the node and a point drawn in the
    node's bounding box; classic splits use one such feature and a value in
    its range. Leaves have left = -1 and carry their sample size."""
    d = x.shape[1]
    nodes: list[list] = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([idx, [0.0] * d, 0.0, -1, -1, int(len(rows))])
        if depth >= max_depth or len(rows) <= 1:
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = hi > lo
        if not usable.any():
            return idx
        if extended:
            normal = rng.normal(size=d) * usable
            point = rng.uniform(lo, hi)
        else:
            q = int(rng.choice(np.flatnonzero(usable)))
            normal = np.zeros(d)
            normal[q] = 1.0
            point = np.zeros(d)
            point[q] = rng.uniform(lo[q], hi[q])
        threshold = float(point @ normal)
        go_left = rows @ normal < threshold
        nodes[idx][1] = normal.tolist()
        nodes[idx][2] = threshold
        nodes[idx][3] = build(rows[go_left], depth + 1)
        nodes[idx][4] = build(rows[~go_left], depth + 1)
        return idx

    build(x, 0)
    return [tuple(n) for n in nodes]


def path_lengths(trees, x: np.ndarray) -> np.ndarray:
    """Mean path length of each row over the trees.

    One matrix product tests a block of rows against all splits of a tree. That is
    many times faster than gathering the normals of the splits that each row meets.
    """
    total = np.zeros(len(x))
    for normals, thresh, left, right, size in trees:
        splits = np.flatnonzero(left >= 0)
        place = np.zeros(len(left), dtype=np.int64)  # a split's column in the product
        place[splits] = np.arange(len(splits))
        # The node after 2 * node + (row goes left); a row stays in its leaf.
        after = np.repeat(np.arange(len(left)), 2)
        after[2 * splits], after[2 * splits + 1] = right[splits], left[splits]
        ends, levels, level = average_path(size), 0, splits[:1]
        while level.size:
            levels += 1
            level = np.concatenate([left[level], right[level]])
            ends[level] += levels
            level = level[left[level] >= 0]
        across, limits = normals[splits].T, thresh[splits]
        for start in range(0, len(x), ROWS_AT_ONCE):
            rows = x[start : start + ROWS_AT_ONCE]
            node = np.zeros(len(rows), dtype=np.int64)
            if levels:
                goes_left = (rows @ across < limits).ravel()
                first = np.arange(len(rows)) * len(splits)
                for _ in range(levels):
                    node = after[2 * node + goes_left[first + place[node]]]
            total[start : start + ROWS_AT_ONCE] += ends[node]
    return total / len(trees)


@dataclass
class IsolationForestModel:
    features: tuple
    mean: np.ndarray
    scale: np.ndarray
    trees: list  # per tree: normals (nodes x d), thresholds, left, right, sizes
    sample_size: int
    threshold: float | None = None
    _shared: object = None

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score in [0, 1]; higher is more anomalous."""
        lengths = path_lengths(self.trees, (x - self.mean) / self.scale)
        return np.power(2.0, -lengths / average_path([self.sample_size])[0])

    def score(self, df: DataFrame, keep=(), score_col: str = "score") -> DataFrame:
        """Adds ``score_col`` to each row (kept columns first)."""
        if self._shared is None:
            self._shared = df.sparkSession.sparkContext.broadcast(
                (self.mean, self.scale, self.trees, self.sample_size)
            )
        shared = self._shared
        feats = list(self.features)
        keep = list(keep)

        def run(batches):
            mean, scale, trees, psi = shared.value
            norm = average_path([psi])[0]
            for pdf in batches:
                out = pdf[keep].copy()
                if len(pdf):
                    x = (pdf[feats].to_numpy(dtype=float) - mean) / scale
                    out[score_col] = np.power(2.0, -path_lengths(trees, x) / norm)
                else:
                    out[score_col] = np.zeros(0)
                yield out

        schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keep)
        schema = (schema + ", " if schema else "") + f"`{score_col}` double"
        return df.select(*[col(c) for c in dict.fromkeys(keep + feats)]).mapInPandas(run, schema)

    def save(self, spark, path: str) -> None:
        """Store the forest as Parquet: one row per node, plus one row of
        settings (features, standardisation, sample size, cut-off)."""
        from netsift.sources.files import write_parquet

        # The node arrays are model state of bounded size (trees x nodes x
        # features), handed to Spark as data rather than as plan literals.
        nodes = [
            (t, i, [float(v) for v in normals[i]], float(thresh[i]), int(left[i]), int(right[i]), int(size[i]))
            for t, (normals, thresh, left, right, size) in enumerate(self.trees)
            for i in range(len(thresh))
        ]
        write_parquet(spark.createDataFrame(nodes, NODE_SCHEMA), f"{path}/nodes")
        settings = [(list(self.features), [float(v) for v in self.mean], [float(v) for v in self.scale],
                     int(self.sample_size), float(self.threshold))]
        write_parquet(spark.createDataFrame(settings, SETTINGS_SCHEMA), f"{path}/settings")

    @classmethod
    def load(cls, spark, path: str) -> "IsolationForestModel":
        settings = spark.read.parquet(f"{path}/settings").first()
        per: dict = {}
        for r in spark.read.parquet(f"{path}/nodes").collect():
            per.setdefault(r["tree"], []).append(r)
        return cls(tuple(settings["features"]), np.array(settings["mean"]), np.array(settings["scale"]),
                   _tree_arrays(per), int(settings["sample_size"]), float(settings["threshold"]))

    def predict(self, df: DataFrame, keep=()) -> DataFrame:
        """Adds score and prediction: -1 above the fitted cut-off, else 1."""
        scored = self.score(df, keep)
        return scored.withColumn(
            "prediction", F.when(F.col("score") > F.lit(self.threshold), -1).otherwise(1).cast("int")
        )


def fit_isolation_forest(train: DataFrame, features, n_trees: int = 100, sample_size: int = 256,
                         contamination: float = 0.1, seed: int = 11, extended: bool = True,
                         oversample: float = 4.0) -> IsolationForestModel:
    features = tuple(features)
    d = len(features)
    row = [col(c) for c in features]
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(row)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(row)],
    ).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("no training rows")
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(d)])
    std = np.array([stats[f"s{i}"] or 0.0 for i in range(d)])
    scale = np.where(std > 0, std, 1.0)
    psi = min(sample_size, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    # A seeded pool of about oversample * n_trees * psi rows is drawn first,
    # so per-tree hashes are computed for the pool only, however large the
    # training set; each tree then draws its sample from the pool.
    from netsift.operators.ranking import top_k_per_group

    def hash_cut(frac: float) -> int:
        # Signed 64-bit hashes below the cut make up ``frac`` of the range.
        return min(2 ** 63 - 1, -(2 ** 63) + int(frac * 2.0 ** 64))

    boost = 1.0
    while True:
        pool_frac = min(1.0, boost * oversample * n_trees * psi / n)
        tree_frac = min(1.0, boost * oversample * psi / (pool_frac * n))
        pool = train.select(*row).where(F.xxhash64(F.lit(seed), F.lit(-1), *row) <= F.lit(hash_cut(pool_frac)))
        keyed = pool.select(
            *row,
            F.explode(
                F.filter(
                    F.transform(
                        F.sequence(F.lit(0), F.lit(n_trees - 1)),
                        lambda t: F.struct(t.alias("tree"), F.xxhash64(F.lit(seed), t, *row).alias("key")),
                    ),
                    lambda s: s["key"] <= F.lit(hash_cut(tree_frac)),
                )
            ).alias("_t"),
        )
        cand = keyed.select(*row, F.col("_t.tree").alias("tree"), F.col("_t.key").alias("key"))
        # At most n_trees * psi rows: kept for the size check and the growth.
        sample = top_k_per_group(cand, ["tree"], [F.col("key")] + row, psi, name="_r").persist()
        counts = {r["tree"]: r["c"] for r in sample.groupBy("tree").agg(F.count(F.lit(1)).alias("c")).collect()}
        if len(counts) == n_trees and min(counts.values()) >= psi or (pool_frac >= 1.0 and tree_frac >= 1.0):
            break
        sample.unpersist()
        boost *= 4
    feats = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, t])
        x = (pdf.sort_values("key")[feats].to_numpy(dtype=float) - mean) / scale
        nodes = grow_tree(x, rng, max_depth, extended)
        return pd.DataFrame(
            [(t,) + nd for nd in nodes], columns=["tree", "node", "normal", "threshold", "left", "right", "size"]
        )

    rows = sample.select("tree", "key", *row).groupBy("tree").applyInPandas(grow, NODE_SCHEMA).collect()
    sample.unpersist()
    per: dict = {}
    for r in rows:
        per.setdefault(r["tree"], []).append(r)
    trees = _tree_arrays(per)
    model = IsolationForestModel(features, mean, scale, trees, psi)
    scored = model.score(train)
    q = scored.agg(F.percentile_approx("score", 1.0 - contamination, 100000).alias("q")).first()["q"]
    model.threshold = float(q)
    return model
