"""The prefix trie of conversations: which openings they share, and how many
words a shared opening saves.

A node is a distinct sequence of first turns. Equal conversations are one class.
Classes are sorted, so all that start alike are neighbours, and neighbours are
linked by the number of turns they share. Going through these links from the
deepest to the shallowest, a union-find joins classes: every merge makes a node
where conversations part, and the depths in between are chains of nodes with one
child. Each batch of sorted rows gives such a forest. Its nodes are complete but
for those on its outer edges, which neighbouring batches may hold too. Only
these are merged by their ids, with the links between batches added.

All sums of a node are sums over its classes and the links between them, so
parts from several batches simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.storage import stored
from netsift.operators.group_joins import join_groups

ROOT = bytes(16)  # id of the node without turns
NO_MEMBER = 2**63 - 1

PATHS = "end binary, conv_id long, path binary, words array<long>"
PIECES = "end binary, low long, n long, ids string, path binary, words array<long>"
CLASSES = "path binary, words array<long>, low long, n long, ends string"
NODES = (
    "node binary, depth long, parent binary, low long, n long, children long, leaves long, saved long, "
    "ends string, parent_low long, open boolean"
)
BORDER = ", side int, path binary, words array<long>"


def turn_lists(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns (key, words) in order.

    ``rows`` needs conv_id, turn, role and text. Turns are ordered by ``turn``,
    null first, and equal ones by role and text; null roles and texts count as
    empty. Repeated rows are repeated turns.
    """
    text = {c: F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")}
    clean = rows.select("conv_id", "turn", text["role"], text["text"])
    place = F.expr("row_number() over (partition by conv_id order by turn nulls first, role, text)")
    turn = F.struct(
        place.alias("place"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("key"),
        F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).cast("long").alias("words"),
    )
    lists = clean.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["words"])).alias("turns"))


def _paths(lists: DataFrame) -> DataFrame:
    """Per conversation the ids of its nodes from the root on, and the words up to each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, keys, words in zip(batch["conv_id"], batch["keys"], batch["words"]):
                ids = [ROOT]
                for key in keys:
                    ids.append(hashlib.blake2b(ids[-1] + key, digest_size=16).digest())
                rows.append((ids[-1], conv_id, b"".join(ids), np.concatenate([[0], np.cumsum(words, dtype=np.int64)]).astype(np.int64)))
            yield pd.DataFrame(rows, columns=["end", "conv_id", "path", "words"])

    return lists.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.words").alias("words")).mapInPandas(run, PATHS)


def _classes(paths: DataFrame) -> DataFrame:
    """One row per distinct conversation: its path, smallest id, number of
    copies, and the SHA-256 of all their ids in order.

    Copies are sorted over all tasks and joined to pieces of text there, so that
    the one task that hashes a large class reads few rows."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends, ids = batch["end"].tolist(), batch["conv_id"].tolist()
            starts = [k for k, end in enumerate(ends) if k == 0 or end != ends[k - 1]]
            rows = [(ends[a], ids[a], z - a, ",".join(map(str, ids[a:z]))) for a, z in zip(starts, [*starts[1:], len(ends)])]
            table = pd.DataFrame(rows, columns=["end", "low", "n", "ids"])
            yield table.assign(path=batch["path"].iloc[starts].tolist(), words=batch["words"].iloc[starts].tolist())

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["path", "words", "low", "n", "ends"]
        end = digest = row = None
        for batch in batches:
            done = []
            for key, low, n, ids, path, words in batch.itertuples(index=False, name=None):
                if key != end:
                    if row:
                        done.append((*row, digest.hexdigest()))
                    end, digest, row = key, hashlib.sha256(ids.encode()), [path, words, low, n]
                else:
                    digest.update(b"," + ids.encode())
                    row[3] += n
            yield pd.DataFrame(done, columns=names)
        if row:
            yield pd.DataFrame([(*row, digest.hexdigest())], columns=names)

    parts = paths.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInPandas(pieces, PIECES)
    return parts.repartition("end").sortWithinPartitions("end", "low").mapInPandas(merge, CLASSES)


def _shared_depth(a: bytes, b: bytes) -> int:
    """Depth of the deepest node on both paths."""
    depth, last = 0, min(len(a), len(b)) // 16 - 1
    while depth < last and a[16 * depth + 16 : 16 * depth + 32] == b[16 * depth + 16 : 16 * depth + 32]:
        depth += 1
    return depth


def _forest(paths: list[bytes], words: list[np.ndarray], lows: list[int], counts: list[int], ends: list[str]) -> pd.DataFrame:
    """All nodes of some classes that are neighbours in sorted order."""
    n = len(paths)
    lengths = [len(p) // 16 - 1 for p in paths]
    shared = [_shared_depth(a, b) for a, b in zip(paths, paths[1:])]
    # Per component, at its first class: the depth of its top node so far, and that node's sums.
    above, right, depth = list(range(n)), list(range(n)), lengths[:]
    low, members, leaves, children = lows[:], counts[:], [1] * n, [0] * n
    total = [(c - 1) * int(w[-1]) for c, w in zip(counts, words)]
    times = [c - 1 for c in counts]
    ending: list[int] = list(range(n))  # class that ends at the top node, or -1
    below: list[list[int]] = [[] for _ in range(n)]
    chains: list[tuple] = []  # runs of nodes with the same members
    parents: list[int] = []

    def find(k: int) -> int:
        while above[k] != k:
            above[k] = above[above[k]]
            k = above[k]
        return k

    def close(c: int, top: int) -> None:
        """Finish the nodes of component ``c`` down to depth ``top``."""
        for k in below[c]:
            parents[k] = len(chains)
        outer = c == 0 or right[c] == n - 1
        chains.append((c, top, depth[c], low[c], members[c], children[c], leaves[c], total[c], times[c], ending[c], outer))
        parents.append(-1)
        children[c], ending[c], below[c] = 1, -1, [len(chains) - 1]

    for k in sorted(range(n - 1), key=lambda k: -shared[k]):
        a, b, at = find(k), find(k + 1), shared[k]
        for c in (a, b):
            if depth[c] > at:
                close(c, at + 1)
        above[b], right[a], depth[a] = a, right[b], at
        low[a], members[a], children[a] = min(low[a], low[b]), members[a] + members[b], children[a] + children[b]
        leaves[a] += leaves[b] - (at == lengths[k])
        total[a], times[a] = total[a] + total[b] + int(words[k][at]), times[a] + times[b] + 1
        ending[a] = max(ending[a], ending[b])
        below[a] += below[b]
    close(0, 0)

    first, top, last, low, members, children, leaves, total, times, ending, outer = map(np.array, zip(*chains))
    parent = np.array(parents)
    sizes = last - top + 1
    run = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + top[run]
    starts = np.concatenate([[0], np.cumsum([length + 1 for length in lengths])])[first[run]]
    ids, sums = np.frombuffer(b"".join(paths), "V16"), np.concatenate(words)
    upper = np.maximum(at - 1, 0)
    is_top, is_last = at == top[run], at == last[run]
    open_parent = np.where(is_top, outer[parent[run]], outer[run]) | (at == 0)
    named = [ends[k] if k >= 0 and here else None for k, here in zip(ending[run].tolist(), is_last.tolist())]
    return pd.DataFrame({
        "node": ids[starts + at].tolist(),
        "depth": at,
        "parent": [p if d else None for p, d in zip(ids[starts + upper].tolist(), at.tolist())],
        "low": low[run],
        "n": members[run],
        "children": np.where(is_last, children[run], 1),
        "leaves": leaves[run],
        "saved": total[run] - times[run] * sums[starts + upper],
        "ends": named,
        "parent_low": pd.Series(np.where(is_top, low[parent[run]], low[run]), dtype="Int64").mask(open_parent),
        "open": outer[run],
    })


def _link(path: bytes, words: np.ndarray, after: bytes) -> pd.DataFrame:
    """What the link between two neighbouring classes adds to the nodes of both."""
    at = _shared_depth(path, after)
    depth = np.arange(at + 1)
    ids = np.frombuffer(path, "V16")[: at + 1].tolist()
    return pd.DataFrame({
        "node": ids,
        "depth": depth,
        "parent": [None, *ids[:-1]],
        "low": NO_MEMBER,
        "n": 0,
        "children": -(depth < at).astype(np.int64),
        "leaves": -int(len(path) // 16 - 1 == at),
        "saved": int(words[at]) - np.asarray(words)[np.maximum(depth - 1, 0)],
        "ends": None,
        "parent_low": None,
        "open": True,
    })


def _forests(classes: DataFrame) -> DataFrame:
    """Nodes of every batch of sorted classes, the links between batches of one
    task, and each task's first and last class (``side`` 0 and 1)."""

    def border(side: int, path: bytes, words: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"side": [side], "path": [path], "words": [words]})

    names = [field.split()[0] for field in (NODES + BORDER).split(", ")]

    def complete(table: pd.DataFrame) -> pd.DataFrame:
        return table.assign(**{c: None for c in names if c not in table})[names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if batch.empty:
                continue
            paths, words = batch["path"].tolist(), batch["words"].tolist()
            tables = [_forest(paths, words, *(batch[c].tolist() for c in ("low", "n", "ends")))]
            tables.append(_link(*last, paths[0]) if last else border(0, paths[0], words[0]))
            last = paths[-1], words[-1]
            for table in tables:
                yield complete(table)
        if last:
            yield complete(border(1, *last))

    return classes.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(run, NODES + BORDER)


def _border_links(borders: DataFrame) -> DataFrame:
    """Links between the last class of a task and the first of the next.

    One task reads two rows for each task before it, whatever their number of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            for side, path, words in zip(batch["side"], batch["path"], batch["words"]):
                if side == 1:
                    last = path, words
                elif last:
                    yield _link(*last, path)

    return borders.select("side", "path", "words").coalesce(1).sortWithinPartitions("path", "side").mapInPandas(run, NODES)


def prefix_nodes(lists: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations of :func:`turn_lists`.

    conv_id: the smallest conversation that starts with it; depth: its turns;
    parent_conv_id: conv_id of the opening one turn shorter, null for the root;
    n_convs: conversations that start with it; n_children: openings one turn
    longer; n_leaves: openings below it, itself included, that nothing continues;
    saved_tokens: words that need not be stored again if each opening is stored
    once, from here down; ends_sha256: SHA-256 of the ids of conversations that
    end here, ascending and joined by commas.

    ``lists`` needs unique ids; a conversation may have no turns. An empty table
    gives an empty result. A conversation's turns are 24 bytes each in one row.
    """
    paths = stored(_paths(lists), "conversation-paths")
    found = stored(_forests(stored(_classes(paths), "conversation-classes")), "prefix-forests")
    names = [field.split()[0] for field in NODES.split(", ")]
    nodes = found.where("node is not null").select(*names)
    edge = nodes.where("open").unionByName(_border_links(found.where("side is not null")))
    merged = edge.groupBy("node", "depth").agg(
        F.max("parent").alias("parent"),
        F.min("low").alias("low"),
        *[F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")],
        F.max("ends").alias("ends"),
    )
    merged = stored(merged, "edge-nodes")
    inner = nodes.where("not open").drop("open")
    waiting = inner.where("parent_low is null").drop("parent_low").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("low").alias("parent_low"), F.col("children").alias("size"))
    total = merged.agg(F.sum("children")).first()[0] or 0
    placed = inner.where("parent_low is not null").unionByName(join_groups(waiting, parents, "parent", "size", total))
    return placed.select(
        F.col("low").alias("conv_id"),
        "depth",
        F.col("parent_low").alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
