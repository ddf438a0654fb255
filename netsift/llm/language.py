"""Language identification: sparse multinomial logistic regression on TF-IDF
character n-grams, trained with follow-the-regularised-leader and elastic-net
penalties, then calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.calibration import fit_temperature, softmax
from netsift.llm.storage import summed_array

BINS = 1 << 15  # hashed n-grams
SAMPLE = 4_000  # labelled documents used for fitting, at most
EPOCHS = 3
UNDETERMINED = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bin's n-grams of one to three characters occur, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32) + np.uint32(1)
    total = np.zeros(BINS, np.int64)
    grams = np.zeros_like(codes)
    for n, factor in enumerate(_FACTORS, 1):
        if len(codes) < n:
            break
        grams = (grams[: len(codes) - n + 1] ^ codes[n - 1 :]) * factor
        grams ^= grams >> np.uint32(15)
        total += np.bincount(grams & np.uint32(BINS - 1), minlength=BINS)
    return total


def _document_counts(docs: DataFrame) -> np.ndarray:
    """Documents that hold each bin; the last value counts all documents."""

    def add(total: np.ndarray, batch: pd.DataFrame) -> None:
        for text in batch["text"]:
            if text:
                total[:BINS] += ngram_counts(text) > 0
                total[BINS] += 1

    return summed_array(docs.select("text"), BINS + 1, add)


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bins, weights) of a text, scaled to length one."""
    counts = ngram_counts(text)
    bins = np.flatnonzero(counts)
    weights = np.log1p(counts[bins]) * idf[bins]
    return bins, (weights / max(np.linalg.norm(weights), 1e-12)).astype(np.float32)


@dataclass
class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader with L1 and L2 penalties."""

    classes: int
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.02
    z: np.ndarray = field(init=False)
    n: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros((BINS, self.classes)), np.zeros((BINS, self.classes))

    def weights(self, bins: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[bins], self.n[bins]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, bins: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(bins)
        p = softmax((values @ w)[None])[0]
        p[label] -= 1
        g = values[:, None] * p
        sigma = (np.sqrt(self.n[bins] + g * g) - np.sqrt(self.n[bins])) / self.alpha
        self.z[bins] += g - sigma * w
        self.n[bins] += g * g


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        bins, values = tf_idf(text, self.idf)
        return values @ self.weights[bins]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not text or not self.languages or not any(map(str.isalpha, text)):
                rows.append((UNDETERMINED, 0.0))
                continue
            p = softmax(self.logits(text)[None] / self.temperature)[0]
            rows.append((self.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(rows, columns=["lang", "score"])


def _fit(languages: list[str], idf: np.ndarray, rows: pd.DataFrame) -> LanguageModel:
    """The model of a sample with columns doc_id, lang and features (bins, weights)."""
    rows = rows.sort_values("doc_id")
    x = list(zip(rows["bins"], rows["weights"]))
    y = rows["lang"].map(languages.index).to_numpy()
    leader = FollowTheLeader(len(languages))
    test = np.arange(len(rows)) % 5 == 4
    rng = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in rng.permutation(np.flatnonzero(~test)):
            leader.learn(*x[i], y[i])
    model = LanguageModel(languages, idf, leader.weights(slice(None)).astype(np.float32))
    if test.any():
        held = np.stack([w @ model.weights[b] for (b, w), t in zip(x, test) if t])
        model.temperature = fit_temperature(held, y[test])
    return model


def fit_language(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang), the texts of known language.

    Nothing but these rows is learned from. Document frequencies cover all of
    them. The regression uses at most ``sample`` documents, chosen by a hash of
    their id, in one task; a fifth of them sets the temperature. Only the
    finished weights reach the driver. Null languages and empty texts are
    ignored, other columns too; of repeated ids one row is used. Without labelled
    documents every text is undetermined.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text != ''")
    counts = _document_counts(labelled)
    idf = np.log((1 + counts[BINS]) / (1 + counts[:BINS])) + 0.1
    chosen = (
        labelled.groupBy("doc_id").agg(F.min("lang").alias("lang"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    languages = sorted(row["lang"] for row in chosen.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], idf, np.zeros((BINS, 0)))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([tf_idf(text, idf) for text in batch["text"]], columns=["bins", "weights"])
            yield pd.concat([batch[["doc_id", "lang"]].reset_index(drop=True), found], axis=1)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        given = pd.concat(list(batches), ignore_index=True).drop_duplicates("doc_id")
        model = _fit(languages, idf, given)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "temperature": [model.temperature]})

    schema = "doc_id long, lang string, bins array<int>, weights array<float>"
    fitted = rows.mapInPandas(features, schema).repartition(1).mapInPandas(learn, "weights binary, temperature double").first()
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(BINS, -1)
    return LanguageModel(languages, idf, weights, fitted["temperature"])


def language_of(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """Struct (lang, score) per text: the likeliest language and its probability;
    ``und`` with score 0 for texts that are null or have no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return predict(docs[text_column])
