"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from netsift.llm.components import connected_components
from netsift.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in texts}


def test_groups_equal_brute_force(documents, words):
    texts = {0: None, 1: "", 2: " \n\t", 3: "one two", 4: "One  TWO", 5: "one two three", 6: "É é", 7: "é É"}
    rng = random.Random(1)
    for family in range(12):
        base = words(120, family).split()
        for copy in range(8):  # from exact copies to texts just outside the bound
            changed = list(base)
            for place in rng.sample(range(120), copy // 2 + (family % 3)):
                changed[place] = f"new{rng.randint(0, 99)}"
            texts[100 + family * 10 + copy] = " ".join(changed)
    texts[900] = words(20_000, 99)
    texts[901] = texts[900] + " tail"
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicate_groups(documents(texts)).collect()}
    expected = brute_force(texts)
    assert found == expected


def test_empty_table_has_no_groups(documents):
    assert near_duplicate_groups(documents({1: "x"}).where("doc_id < 0")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(7, 7), (3, 2), (100, 90), (90, 95)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 0 for i in range(41)} | {100: 90, 90: 90, 95: 90}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)
