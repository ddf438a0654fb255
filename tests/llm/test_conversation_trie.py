"""The trie against one built in plain Python from small conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from netsift.llm.conversation_trie import prefix_nodes, turn_lists


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = set()
    for node, of in members.items():
        below = [v for v in members if v[: len(node)] == node]
        children = [v for v in below if len(v) == len(node) + 1]
        leaves = [v for v in below if not any(len(u) == len(v) + 1 and u[: len(v)] == v for u in below)]
        words = lambda v: len(re.findall(r"[^\x20\x09-\x0D]+", v[-1][1])) if v else 0
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        saved = sum((len(members[v]) - 1) * words(v) for v in below)
        rows.add((min(of), len(node), parent, len(of), len(children), len(leaves), saved, digest))
    return rows


@pytest.fixture()
def small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    yield
    spark.conf.set(name, before)


def invented_chats(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Chat turns made up for the test: few different ones, so openings repeat."""
    rng = random.Random(seed)
    return {
        7 * k + 1: [(rng.choice(["user", "bot"]), rng.choice(["", "a b", "a", "c  d\te"])) for _ in range(rng.choice([1, 2, 2, 3, 6]))]
        for k in range(n)
    }


@pytest.mark.parametrize("n", [1, 2, 60])
def test_nodes_equal_a_plain_trie(spark, small_batches, n):
    chats = invented_chats(n, n)
    rows = [(c, k if k else None, role, text or None, 1) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    found = [tuple(r) for r in prefix_nodes(turn_lists(table)).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_nodes(chats)


def test_many_copies_and_conversations_without_turns(spark, small_batches):
    chats = {k: [("user", "a b")] * (k % 3) for k in range(200)}
    rows = [(c, [(f"{r}{t}".encode(), 2) for r, t in turns]) for c, turns in chats.items()]
    lists = spark.createDataFrame(rows, "conv_id long, turns array<struct<key: binary, words: long>>")
    found = [tuple(r) for r in prefix_nodes(lists).collect()]
    assert len(found) == 3 and set(found) == plain_nodes(chats)


def test_a_table_without_rows_gives_none(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_nodes(turn_lists(empty)).collect() == []
