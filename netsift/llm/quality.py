"""Quality classifier: random-indexing word vectors, pooled per document and
scored by a two-layer network with temperature-calibrated probabilities.

Every word has a sparse random index vector. A word's vector adds up the index
vectors of its neighbours over the whole corpus, so words used alike lie close
together. Words are hashed to a fixed number of rows, which bounds the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.calibration import fit_temperature, softmax
from netsift.llm.storage import summed_array
from netsift.llm.words import run_hashes, text_bytes

ROWS, WIDTH = 1 << 14, 32  # word table
NEIGHBOURS = (1, 2)  # distances at which words count as neighbours
SAMPLE = 12_000  # labelled documents used for fitting, at most
HIDDEN = 32

# Byte classes: white space, letters, digits, signs. A word ends where the class changes.
_CLASS = np.full(256, 3, np.int8)
_CLASS[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = 0
_CLASS[0x30:0x3A] = 2
_CLASS[0x41:0x5B] = _CLASS[0x61:0x7B] = _CLASS[0x80:] = 1


def word_rows(text: str | None) -> np.ndarray:
    """Table row of every word; runs of letters, digits and signs are words
    of their own, and case is kept."""
    data = text_bytes(text)
    if len(data) == 0:
        return np.zeros(0, np.int64)
    kind = _CLASS[data]
    starts = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]]))
    ends = np.append(starts[1:], len(data))
    words = kind[starts] > 0
    return (run_hashes(data, starts[words], ends[words]) % np.uint64(ROWS)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and their signs per row: the sparse random index vectors."""
    rng = np.random.default_rng(3)
    places = np.stack([rng.integers(0, WIDTH // 2, ROWS), rng.integers(WIDTH // 2, WIDTH, ROWS)])
    return places, rng.choice([-1, 1], (2, ROWS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all table rows, learned from every text of ``docs``."""
    places, signs = _index_vectors()

    def add(total: np.ndarray, batch: pd.DataFrame) -> None:
        for text in batch["text"]:
            rows = word_rows(text)
            for gap in NEIGHBOURS:
                for here, there in ((rows[:-gap], rows[gap:]), (rows[gap:], rows[:-gap])):
                    for k in (0, 1):
                        np.add.at(total, here * WIDTH + places[k][there], signs[k][there])

    table = summed_array(docs.select("text"), ROWS * WIDTH, add).reshape(ROWS, WIDTH).astype(np.float32)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    own = np.zeros_like(table)
    for k in (0, 1):
        own[np.arange(ROWS), places[k]] += signs[k]
    return table + 0.5 * own


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """A document's features: mean and spread of its word vectors, likeness of
    neighbouring words, and its length. An empty text gives zeros."""
    out = np.zeros(2 * WIDTH + 3, np.float32)
    rows = word_rows(text)
    if len(rows):
        sums = np.bincount(rows, minlength=ROWS)
        used = np.flatnonzero(sums)
        share = (sums[used] / len(rows)).astype(np.float32)
        mean = share @ vectors[used]
        out[:WIDTH] = mean
        out[WIDTH : 2 * WIDTH] = np.sqrt(np.maximum(share @ vectors[used] ** 2 - mean**2, 0))
        out[-3] = np.mean(rows[1:] == rows[:-1]) if len(rows) > 1 else 0
        out[-2] = len(used) / len(rows)
        out[-1] = np.log1p(len(rows)) / 10
    return out


@dataclass
class QualityModel:
    """Word vectors and the fitted network."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = (features - self.centre) / self.scale
        return np.tanh(x @ w1 + b1) @ w2 + b2

    def scores(self, texts: pd.Series) -> np.ndarray:
        if len(texts) == 0:
            return np.zeros(0)
        features = np.stack([pooled(t, self.vectors) for t in texts])
        return softmax(self.logits(features) / self.temperature)[:, 1]


def _train(features: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.01) -> list[np.ndarray]:
    """Two layers fitted by Adam on all rows at once."""
    rng = np.random.default_rng(5)
    n_in = features.shape[1]
    layers = [
        rng.normal(0, n_in**-0.5, (n_in, HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, HIDDEN**-0.5, (HIDDEN, 2)), np.zeros(2),
    ]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    target = np.eye(2)[labels]
    for step in range(1, steps + 1):
        hidden = np.tanh(features @ layers[0] + layers[1])
        error = (softmax(hidden @ layers[2] + layers[3]) - target) / len(labels)
        back = (error @ layers[2].T) * (1 - hidden**2)
        grads = [features.T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
        for i, g in enumerate(grads):
            g = g + 1e-4 * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, quality) marks.

    The word vectors use every text. The network uses at most ``sample``
    labelled documents, chosen by a hash of their id; a fifth of them sets the
    temperature. Null labels are ignored. Without labelled documents every
    text scores 0.5.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([pooled(t, shared.value) for t in texts])

    chosen = (
        labels.where("quality is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("quality").cast("int")).alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", features("text").alias("features"))
        .collect()
    )
    width = 2 * WIDTH + 3
    if not rows:
        layers = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 2)), np.zeros(2)]
        return QualityModel(vectors, np.zeros(width), np.ones(width), layers)
    rows.sort(key=lambda r: r["doc_id"])
    x = np.array([r["features"] for r in rows])
    y = np.array([r["quality"] for r in rows])
    test = np.arange(len(rows)) % 5 == 4
    centre, scale = x[~test].mean(0), x[~test].std(0) + 1e-3
    model = QualityModel(vectors, centre, scale, _train((x[~test] - centre) / scale, y[~test]))
    if test.any():
        model.temperature = fit_temperature(model.logits(x[test]), y[test])
    return model


def quality_score(docs: DataFrame, model: QualityModel, text_column: str = "text") -> Column:
    """Probability that a text is of good quality; empty and null texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return score(docs[text_column])
