"""Document measures against plain Python, and verdicts of whole hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from netsift.llm import host_rules

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
    )


def test_measures_equal_plain_counts(spark, documents, words):
    rng = random.Random(1)
    texts = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "a b c d e f g h", 5: "a b c d e f g h " * 2, 6: "x " * 30}
    texts |= {7: "  \U0001f600\U0001f600 #  x <b>\r\nline\r\nline\nline", 8: words(9, 1) + "\n" + words(2000, 5)}
    for k in range(10, 60):
        texts[k] = "".join(rng.choice(["a", "b", "a", " ", " ", "\n", "#", "\x0b"]) for _ in range(rng.randint(1, 400)))
    found = host_rules.judge_documents(documents(texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == {k: plain_measures(t) for k, t in texts.items()}
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])


def test_hosts_with_many_failures_lose_their_good_documents(spark, words):
    rows = [(k, words(40, k), f"good{k % 7}") for k in range(140)]
    rows += [(1000 + k, words(40, k) if k % 10 == 0 else "short", "bad") for k in range(60)]
    rows += [(2000, "short", "new"), (2001, words(40, 3), "new"), (2002, words(40, 4), None), (2003, None, None)]
    found = {r["doc_id"]: r for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(found) == len(rows)
    assert all(found[k]["kept"] for k in range(140))
    assert not any(found[1000 + k]["kept"] for k in range(60)) and not found[1000]["base_failed"]
    assert found[2001]["kept"] and found[2002]["kept"]  # one short text is too little to judge a host by
    assert not found[2000]["kept"] and not found[2003]["kept"]


def test_rates_of_small_hosts_move_further_to_the_mean():
    a, b = host_rules.beta_prior(failed=500, rows=1000, spread=150, squares=1e5, hosts=10)
    assert a == pytest.approx(b) and 0 < a < 5
    assert host_rules.beta_prior(0, 0, 0, 0, 0) == (0, 1 / host_rules.LEAST_SPREAD - 1)


def test_a_table_without_rows_gives_none(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, n long")
    assert host_rules.judge_documents(empty).collect() == []
