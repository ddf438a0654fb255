"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm import (
    context_tree,
    decontaminate,
    host_rules,
    language,
    lexical_search,
    licenses,
    near_duplicates,
    packing,
    quality,
    token_files,
    urls,
    word_counts,
)
from netsift.llm.storage import fold
from netsift.session import work_dir
from netsift.sources.tables import read_table

ACCEPTED_QUALITY = 0.3  # lowest score of a document that counts as good

URL_RULES = [
    urls.Rule("net", "/", "block"),
    urls.Rule("example.net", "/en/", "allow"),
    urls.Rule("example.com", "/de/", "block"),
    urls.Rule("org", "/fr/", "allow"),
]
# Host words of trades that no corpus should hold; pages of such hosts are the labels for mining.
BAD_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with changed numbers, names or units."""
    docs, items = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.benchmark_matches(docs, items)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the rows."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.fit_language(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled rows."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality.quality_score(docs, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus written as compressed token ids and read back: each
    document's place, length and checksum."""
    path = work_dir(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(read_table(spark, sf_dir, "documents"), path, vocabulary)
    read = token_files.read_tokens(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a byte model and under add-one word
    counts, both learned from six sevenths of the rows."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    training = docs.where(~held_out)
    base = word_counts.add_one_scores(docs, training)
    scores = context_tree.context_tree_scores(docs, training)
    return base.join(scores, "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in all documents, with family and place."""
    docs = read_table(spark, sf_dir, "documents")
    return licenses.licence_notices(docs, licenses.fit_licences(docs))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by listed rules and mined ones."""
    return urls.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES, BAD_HOST_WORDS)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, items = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    return lexical_search.search(docs, items)


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, by their own text and their host's record."""
    return host_rules.judge_documents(read_table(spark, sf_dir, "documents"))
