"""Plain word probabilities, and the stages from documents to sequences."""

from __future__ import annotations

from collections import Counter
from math import log10

import pytest

import corpus_pipeline
from netsift.llm import word_counts


@pytest.mark.parametrize("frequent", [1, word_counts.FREQUENT])
def test_word_probabilities_equal_a_plain_count(documents, words, frequent):
    texts = {1: "The the  cat\tTHE end", 2: None, 3: "", 4: "dog Ä ä the", 5: words(300, 1), 6: "cat " * 50}
    learned = {k: texts[k] for k in (1, 2, 5)}

    def tokens(text: str | None) -> list[str]:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return [*lower.split(), "<end>"]

    counts = Counter(t for text in learned.values() for t in tokens(text))
    total = sum(counts.values())
    found = word_counts.add_one_scores(documents(texts), documents(learned), frequent).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    for row in found:
        own = tokens(texts[row["doc_id"]])
        expected = sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(expected)


@pytest.fixture()
def tables(spark, words, scratch_dir) -> str:
    """Invented documents: good ones, shouted ones (bad), a near copy, a leaked item, odd rows."""
    item = "How many of the red boats leave the long pier when the old bell rings at noon on a cold day"
    texts = {k: words(60, k) if k % 2 else words(60, k).upper().replace(" ", "!! ") for k in range(200)}
    texts |= {301: words(200, 7001), 303: words(200, 7001) + " end", 305: f"{words(80, 7002)} {item} {words(80, 7003)}", 306: None, 307: ""}
    docs = spark.createDataFrame([(k, t, "ab", "made") for k, t in texts.items()], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_drops_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def left(name: str) -> set[int]:
        kept = stages[name](spark, docs, tables)
        assert kept.columns == docs.columns
        return {r["doc_id"] for r in kept.select("doc_id").collect()}

    every = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {k for k in left("quality") if k < 200} == set(range(1, 200, 2))
    assert left("language") == every - {306, 307}
    assert left("near_duplicates") == every - {303}
    assert left("decontamination") == every - {305}


def test_sequences_hold_the_documents_that_all_stages_keep(spark, tables):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, tables).select("doc_id").distinct().collect()}
    assert {k for k in packed if k < 200} == set(range(1, 200, 2))
    assert 301 in packed and not packed & {303, 305, 306, 307}
