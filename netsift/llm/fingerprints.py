"""Document fingerprints: MinHash signatures over five-word shingles.

Equal texts have equal fingerprints, and the share of equal minima estimates
the Jaccard similarity of two texts' shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.words import MinHash, jaccard, shingle_set

MINIMA, BAND_ROWS = 160, 4
SIMILARITY = 0.75

_minhash = MinHash(MINIMA, seed=13)


def fingerprint(text: str | None) -> str:
    """The minima in hexadecimal; null and empty texts share one fingerprint."""
    return _minhash(shingle_set(text)).astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated similarity (0 to 1) of the texts behind two fingerprints."""
    x, y = (np.frombuffer(bytes.fromhex(f), ">u4") for f in (a, b))
    return float(np.mean(x == y))


def fingerprint_of(texts: Column) -> Column:
    """Fingerprint of every text in a column."""

    @F.pandas_udf("string")
    def run(values: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(v) for v in values], dtype=object)

    return run(texts)


def similar_fingerprints(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b, jaccard) of different texts that reach ``similarity``; of
    documents with equal texts, the first stands for all.

    ``docs`` needs ``doc_id`` and ``text``. Documents that agree in a band of
    minima meet in a join, and the Jaccard similarity of their full texts is
    checked. Texts without words are in no pair.
    """

    @F.pandas_udf("array<long>")
    def bands(values: pd.Series) -> pd.Series:
        minima = (np.frombuffer(bytes.fromhex(v), ">u4").astype(np.uint32) for v in values)
        return pd.Series([_minhash.bands(m, BAND_ROWS).view(np.int64) for m in minima])

    @F.pandas_udf("double")
    def exact(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([jaccard(shingle_set(x), shingle_set(y)) for x, y in zip(a, b)], dtype=float)

    docs = docs.select("doc_id", "text")
    marked = docs.select("doc_id", F.sha2("text", 256).alias("content"), fingerprint_of(F.col("text")).alias("fingerprint"))
    first = marked.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("fingerprint").alias("fingerprint"))
    keys = first.select("doc_id", F.explode(bands("fingerprint")).alias("band"))
    pairs = (
        keys.withColumnRenamed("doc_id", "a").join(keys.withColumnRenamed("doc_id", "b"), "band")
        .where("a < b").select("a", "b").distinct()
    )
    left, right = (docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab")
    checked = pairs.join(left, "a").join(right, "b").select("a", "b", exact("a_text", "b_text").alias("jaccard"))
    return checked.where(F.col("jaccard") >= similarity)

