"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept; its result is
stored before the next one starts. Null texts count as empty and are dropped by
the language stage. Repeated texts are near copies of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm import decontaminate, language, near_duplicates, packing, quality
from netsift.llm.jobs import ACCEPTED_QUALITY
from netsift.llm.storage import stored
from netsift.sources.tables import read_table

ACCEPTED_LANGUAGE = 0.5  # lowest probability of a document's likeliest language


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(docs, model) >= ACCEPTED_QUALITY)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language or with an unclear one."""
    found = language.language_of(docs, language.fit_language(docs))
    return docs.where((found["lang"] != language.UNDETERMINED) & (found["score"] >= ACCEPTED_LANGUAGE))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in full training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, vocabulary)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
