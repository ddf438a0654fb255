"""Ranked search against plain scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from netsift.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranks(docs: dict[int, str | None], items: dict[int, str | None], limit: int) -> set[tuple]:
    counts = {k: Counter(terms(t)) for k, t in docs.items() if terms(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = set()
    for item, text in items.items():
        scores = []
        for k, c in counts.items():
            m = 75 + 25 * sum(c.values()) * n // total
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]]
            scores.append((-sum(parts), k))
        rows |= {(item, r + 1, k, -s) for r, (s, k) in enumerate(sorted(scores)[:limit]) if s}
    return rows


def test_ranks_equal_plain_scores(spark, documents, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["Straße", "İx", "A1", "\U0001f600"]
    pick = lambda n: " ".join(vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(n))
    docs = {k: pick(rng.randint(1, 300)) for k in range(500)} | {900: None, 901: "", 902: "., -", 903: pick(30_000)}
    docs |= {k: docs[3] for k in range(600, 640)}
    items = {1: pick(8), 2: docs[3], 3: "w1 w1 W1-w2", 4: None, 5: "unheard of", 6: pick(300), 7: ""}
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    table = spark.createDataFrame([*items.items(), (3, items[3])], "item_id int, text string")
    found = lexical_search.search(documents(docs).repartition(4), table, limit=7).collect()
    assert {tuple(r) for r in found} == plain_ranks(docs, items, 7) and len(found) == 7 * 4


def test_tables_without_rows_give_none(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string, doc_id long")
    assert lexical_search.search(documents({1: "a b"}), none).collect() == []
    assert lexical_search.search(none, none.union(spark.createDataFrame([(1, "a", 1)]))).collect() == []
