"""Add-one word probabilities of texts: the plain measure beside a language model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.context_tree import FREQUENT, key_counts, key_sums
from netsift.llm.storage import stored
from netsift.llm.words import word_hashes

END = np.uint64(0x5EED)  # the token after a text's last word


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, then the end."""
    return np.append(word_hashes(text), END)


def add_one_scores(docs: DataFrame, training: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per document: n_tokens, n_known (tokens that occur in ``training``),
    train_tokens and base_score, the sum over its tokens of
    log10((count + 1) / (train_tokens + distinct training tokens + 1)).

    Both tables need ``text``, ``docs`` also ``doc_id`` (unique). Counts of
    frequent words go to every task; a document's other words meet their
    counts in a join. Null and empty texts have the end token alone.
    """
    counts = stored(key_counts(training, tokens), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    values = counts.withColumn("value", F.log10(F.col("n") + 1))
    scale = float(np.log10(total + distinct + 1))
    return key_sums(docs, tokens, values, frequent).select(
        "doc_id", F.col("n_keys").alias("n_tokens"), "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("total") - F.col("n_keys") * scale).alias("base_score"),
    )
