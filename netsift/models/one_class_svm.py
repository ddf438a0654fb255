"""One-class support vector machine (Schölkopf et al., Neural Computation
2001) with an RBF kernel, as Spark jobs.

The kernel is approximated by random Fourier features (Rahimi and Recht,
NIPS 2007), which turns the problem into a linear one-class SVM:

    minimise  ½‖w‖² − ρ + 1/(ν n) Σ max(0, ρ − w·z(x_i)).

In its dual form, w is a weighted mean of the training rows in which no row
weighs more than 1/(ν n). It is found by the Frank-Wolfe method (Jaggi, ICML
2013): each round moves w towards the mean of the ν n rows that score lowest,
by the best step, which has a closed form. A round is two Spark aggregates
over all rows, a histogram of scores and a sum of embedded rows. Tasks work
batch by batch and add whole numbers, so neither memory nor the model depends
on how the rows are spread over tasks. Finally ρ is set to the ν-quantile of
the training scores, so that the share of training rows outside the region is
ν (the ν-property of the exact solver).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.columns import col

SCORE_STEP = 1e-5  # width of a histogram bin; scores lie within -2 and 2
FIXED_POINT = 2.0**24  # embedded values are summed as whole multiples of its inverse
SCHEMA = (
    "features array<string>, mean array<double>, scale array<double>, weights_in array<double>, "
    "offsets array<double>, w array<double>, rho double, nu double, gamma double"
)


@dataclass
class OneClassSVMModel:
    features: tuple
    mean: np.ndarray
    scale: np.ndarray
    weights_in: np.ndarray  # random projection, (d, D)
    offsets: np.ndarray  # random phases, (D,)
    w: np.ndarray
    rho: float
    nu: float
    gamma: float

    def embed(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.scale
        return math.sqrt(2.0 / len(self.offsets)) * np.cos(z @ self.weights_in + self.offsets)

    def decisions(self, x: np.ndarray) -> np.ndarray:
        """Signed distance to the boundary: positive inside the region."""
        return self.embed(x) @ self.w - self.rho

    def decide(self, df: DataFrame, keep=(), name: str = "decision") -> DataFrame:
        model = self
        feats = list(self.features)
        keep = list(keep)

        def run(batches):
            for pdf in batches:
                out = pdf[keep].copy()
                out[name] = model.decisions(pdf[feats].to_numpy(dtype=float)) if len(pdf) else np.zeros(0)
                yield out

        schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keep)
        schema = (schema + ", " if schema else "") + f"`{name}` double"
        return df.select(*[col(c) for c in dict.fromkeys(keep + feats)]).mapInPandas(run, schema)

    def save(self, spark, path: str) -> None:
        """Store the model as one Parquet row of its arrays and settings."""
        from netsift.sources.files import write_parquet

        row = [(list(self.features), [float(v) for v in self.mean], [float(v) for v in self.scale],
                [float(v) for v in self.weights_in.ravel()], [float(v) for v in self.offsets],
                [float(v) for v in self.w], float(self.rho), float(self.nu), float(self.gamma))]
        write_parquet(spark.createDataFrame(row, SCHEMA), path)

    @classmethod
    def load(cls, spark, path: str) -> "OneClassSVMModel":
        r = spark.read.parquet(path).first()
        d, k = len(r["features"]), len(r["offsets"])
        return cls(tuple(r["features"]), np.array(r["mean"]), np.array(r["scale"]),
                   np.array(r["weights_in"]).reshape(d, k), np.array(r["offsets"]), np.array(r["w"]),
                   r["rho"], r["nu"], r["gamma"])

    def predict(self, df: DataFrame, keep=()) -> DataFrame:
        """Adds decision and prediction: 1 inside the region, -1 outside."""
        return self.decide(df, keep).withColumn(
            "prediction", F.when(F.col("decision") >= 0, 1).otherwise(-1).cast("int")
        )


def _low_cut(rows: DataFrame, model: OneClassSVMModel, wanted: float) -> tuple[int, int, int]:
    """(bin, rows in lower bins, rows in it) of the first score bin at which
    ``wanted`` rows are reached from below. There are at most 400,000 bins."""
    feats = list(model.features)

    def run(batches):
        for pdf in batches:
            bins, n = np.unique(_bins(model.embed(pdf[feats].to_numpy(dtype=float)) @ model.w), return_counts=True)
            yield pd.DataFrame({"bin": bins, "n": n})

    table = rows.mapInPandas(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    table = table.sort_values("bin")
    reached = table["n"].cumsum().to_numpy()
    at = int(np.searchsorted(reached, wanted))
    count = int(table["n"].iloc[at])
    return int(table["bin"].iloc[at]), int(reached[at]) - count, count


def _bins(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores / SCORE_STEP).astype(np.int64)


def _sums(rows: DataFrame, model: OneClassSVMModel, cut: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the embedded rows below bin ``cut`` and in it; without a cut
    the first is the sum of all rows."""
    feats, size = list(model.features), len(model.offsets)

    def run(batches):
        total = np.zeros((2, size), np.int64)
        for pdf in batches:
            z = model.embed(pdf[feats].to_numpy(dtype=float))
            whole = np.rint(z * FIXED_POINT).astype(np.int64)
            if cut is None:
                total[0] += whole.sum(axis=0)
            else:
                bins = _bins(z @ model.w)
                total[0] += whole[bins < cut].sum(axis=0)
                total[1] += whole[bins == cut].sum(axis=0)
        yield pd.DataFrame({"place": np.arange(2 * size), "total": total.ravel()})

    parts = rows.mapInPandas(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    summed = parts.toPandas().sort_values("place")["total"].to_numpy(dtype=float)
    below, at = summed.reshape(2, size) / FIXED_POINT
    return below, at


def fit_one_class_svm(train: DataFrame, features, nu: float = 0.1, gamma: float | None = None,
                      components: int = 256, rounds: int = 10, seed: int = 13) -> OneClassSVMModel:
    """Fit on every row of ``train``; an empty table is refused."""
    features = tuple(features)
    d = len(features)
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(col(c)).alias(f"s{i}") for i, c in enumerate(features)],
    ).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("no training rows")
    # Nine digits: the last ones depend on the order in which tasks are merged.
    mean = np.array([float(f"{stats[f'm{i}'] or 0.0:.9g}") for i in range(d)])
    std = np.array([float(f"{stats[f's{i}'] or 0.0:.9g}") for i in range(d)])
    scale = np.where(std > 0, std, 1.0)  # constant features stay at 0 after centring
    gamma = gamma if gamma is not None else 1.0 / max(d, 1)
    rng = np.random.default_rng(seed)
    proj = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, components))
    phase = rng.uniform(0.0, 2.0 * math.pi, size=components)
    model = OneClassSVMModel(features, mean, scale, proj, phase, np.zeros(components), 0.0, nu, gamma)
    rows = train.select(*[col(c) for c in features]).persist()
    try:
        model.w = _sums(rows, model, None)[0] / n
        for _ in range(rounds):
            cut, below, count = _low_cut(rows, model, nu * n)
            low, at = _sums(rows, model, cut)
            lowest = (low + at * (nu * n - below) / count) / (nu * n)
            away = model.w - lowest
            length = away @ away
            step = min(max(model.w @ away / length, 0.0), 1.0) if length > 0 else 0.0
            if step == 0.0:
                break
            model.w = model.w - step * away
        model.rho = _low_cut(rows, model, nu * n)[0] * SCORE_STEP
    finally:
        rows.unpersist()
    return model
