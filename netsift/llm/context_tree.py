"""Context-tree weighting: the probability of a text under a byte model.

Every byte is coded as eight binary decisions. For each decision, the zeros
and ones that followed a context of up to DEPTH bytes give a Krichevsky-
Trofimov estimate, and the estimates of all depths are mixed by how well each
depth coded the training texts. Scores are log10 probabilities, from which the
code length per byte follows.

Texts are coded as their words in lower case (A-Z only) with one space between
them and a line end after the last.

Every context of the training texts keeps its counts. They stay in Spark tables:
contexts that end in the same SPLIT bytes form a tree that one task works out,
and only the few levels above these trees are shared by all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.storage import stored
from netsift.llm.words import LOWER, WHITE, text_bytes

DEPTH = 5  # bytes of context
SPLIT = 3  # bytes of context that the grams of one tree share
CHUNK = 50_000  # grams that a task works out at once, or one tree if it has more
FREQUENT = 500_000  # keys whose values are sent to every task, at most; others are joined
HELD_KEYS = 4_000_000  # keys a task collects before it counts them


def coded_bytes(text: str | None) -> np.ndarray:
    """The bytes that stand for a text; a null or blank text is a line end."""
    data = LOWER[text_bytes(text)]
    white = WHITE[data]
    data = np.where(white, np.uint8(0x20), data)
    keep = ~white
    keep[1:] |= keep[:-1].copy()
    data = data[keep]
    if len(data) and data[-1] == 0x20:
        data = data[:-1]
    return np.append(data, np.uint8(0x0A))


def grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the DEPTH bytes before it as one number, the byte lowest."""
    padded = np.concatenate([np.full(DEPTH, 0x0A, np.uint8), data]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for j in range(DEPTH + 1):
        out = out << np.uint64(8) | padded[j : j + len(data)]
    return out


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each array of values per key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def key_counts(texts: DataFrame, keys_of: Callable[[str | None], np.ndarray]) -> DataFrame:
    """(key, n): how often each 64-bit key occurs in ``keys_of(text)`` over all texts."""

    def counted(keys: list[np.ndarray]) -> pd.DataFrame:
        keys = np.concatenate(keys or [np.zeros(0, np.uint64)])
        found, n = occurrences(keys)
        return pd.DataFrame({"key": found.view(np.int64), "n": n})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(keys_of(text))
                size += len(held[-1])
                if size > HELD_KEYS:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)

    return texts.select("text").mapInPandas(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _frequent(values: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(keys, values, floor) of all keys that occur at least ``floor`` times,
    the lowest floor at which they are ``most`` at most."""
    kept, floor = 0, 2**62
    for row in values.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        kept += row["count"]
        if kept > most:
            break
        floor = row["n"]
    rows = values.where(F.col("n") >= floor).toArrow()
    return *summed(rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy()), floor


def key_sums(
    docs: DataFrame, keys_of: Callable[[str | None], np.ndarray], values: DataFrame, frequent: int = FREQUENT
) -> DataFrame:
    """Per document: n_keys, n_known (keys that ``values`` has) and total, the
    sum of the values of its keys.

    ``docs`` needs ``doc_id`` (unique) and ``text``; ``values`` has key, n and
    value. Values of frequent keys go to every task; a document's other keys
    meet their values in a join.
    """
    keys, logs, floor = _frequent(values, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((keys, logs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, logs = shared.value
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = np.sort(keys_of(text))
                at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                hit = keys[at] == own if len(keys) else np.zeros(len(own), bool)
                rest, times = occurrences(own[~hit])
                # One row with the known sums, then a row per other key.
                parts.append((
                    np.full(len(rest) + 1, doc_id), np.append(np.uint64(0), rest).view(np.int64),
                    np.append(len(own), np.zeros(len(rest), np.int64)),
                    np.append(np.count_nonzero(hit), times),
                    np.append(logs[at[hit]].sum() if hit.any() else 0.0, np.zeros(len(rest))),
                    np.append(True, np.zeros(len(rest), bool)),
                ))
            if parts:
                columns = ["doc_id", "key", "n_keys", "times", "total", "summed"]
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))

    schema = "doc_id long, key long, n_keys long, times long, total double, summed boolean"
    rows = stored(docs.select("doc_id", "text").mapInPandas(run, schema), "key-sums")
    rare = values.where(F.col("n") < floor)
    found = rows.where("!summed").join(rare, "key").select(
        "doc_id", F.lit(0).alias("n_keys"), "times", (F.col("times") * F.col("value")).alias("total")
    )
    return (
        rows.where("summed").select("doc_id", "n_keys", "times", "total").unionByName(found)
        .groupBy("doc_id")
        .agg(F.sum("n_keys").alias("n_keys"), F.sum("times").alias("n_known"), F.sum("total").alias("total"))
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x >= 0.5."""
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of such a sequence under the Krichevsky-Trofimov estimate."""
    a, b = zeros.astype(float), ones.astype(float)
    return _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)


def _decisions(keys: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The eight (node, bit) pairs of each gram: a node is the context of
    ``depth`` bytes and the bits of the byte decided so far."""
    context = (keys & np.uint64((1 << 8 * (depth + 1)) - 1)) >> np.uint64(8) << np.uint64(8)
    byte = keys & np.uint64(255)
    for k in range(8):
        done = (np.uint64(1 << k) | byte >> np.uint64(8 - k)) if k else np.ones_like(byte)
        yield context | done, byte >> np.uint64(7 - k) & np.uint64(1)


def _tally(keys: np.ndarray, counts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nodes, zeros, ones) of one depth."""
    parts = [summed(node, counts * (bit == 0), counts * (bit == 1)) for node, bit in _decisions(keys, depth)]
    return summed(*(np.concatenate(p) for p in zip(*parts)))


@dataclass
class Level:
    """The nodes of one depth, their estimates of a one, and the weight of
    each estimate against those of longer contexts."""

    nodes: np.ndarray
    ones: np.ndarray
    weight: np.ndarray


def _levels(
    keys: np.ndarray, counts: np.ndarray, depths: range, inner: np.ndarray, inner_logs: np.ndarray
) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """The levels of these depths, deepest first, then the nodes above the last
    one and what it adds to their log probability. ``inner`` and ``inner_logs``
    are the same for the first depth; the deepest contexts have none."""
    levels = []
    for depth in depths:
        nodes, zeros, ones = _tally(keys, counts, depth)
        mixed, weight = _code_length(zeros, ones), np.ones(len(nodes))
        if depth < DEPTH:
            own, split = mixed, np.zeros(len(nodes))
            np.add.at(split, np.searchsorted(nodes, inner), inner_logs)
            mixed = np.logaddexp(own, split) - np.log(2)
            weight = 1 / (1 + np.exp(np.clip(split - own, -500, 500)))
        levels.append(Level(nodes, (ones + 0.5) / (zeros + ones + 1), weight))
        inner, inner_logs = summed(nodes & np.uint64((1 << 8 * depth) - 1), mixed)
    return levels, inner, inner_logs


def _mixture(levels: list[Level], depths: range, keys: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """Eight rows: the probability of a one in each decision of the grams.
    ``deeper`` has what longer contexts give, NaN where training lacks them."""
    mixed = deeper.copy()
    for level, depth in zip(levels, depths):
        if len(level.nodes) == 0:
            continue
        for p, (node, _) in zip(mixed, _decisions(keys, depth)):
            at = np.minimum(np.searchsorted(level.nodes, node), len(level.nodes) - 1)
            weight = np.where(np.isnan(p), 1, level.weight[at])
            p[:] = np.where(level.nodes[at] == node, weight * level.ones[at] + (1 - weight) * np.nan_to_num(p), p)
    return mixed


_INNER, _OUTER = range(DEPTH, SPLIT - 1, -1), range(SPLIT - 1, -1, -1)
_ONES = [f"one{k}" for k in range(8)]


def _whole_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows, sorted by tree, in parts that hold whole trees."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < CHUNK:
            continue
        rows = pd.concat(held)
        last = int(np.searchsorted(rows["tree"].to_numpy(), rows["tree"].iloc[-1]))
        if last:
            yield rows[:last]
        held, size = [rows[last:]], len(rows) - last if last else 0
    if held:
        yield pd.concat(held)


def gram_logs(counts: DataFrame) -> DataFrame:
    """(key, n, value): log10 probability of each gram's byte after its context.

    ``counts`` has each gram once, with the number of times it occurs in the
    training texts; a gram with 0 is only asked for. Without training all bytes
    are equally likely. The driver holds the contexts of less than SPLIT bytes.
    """

    def work_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_trees(batches):
            keys, n = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
            none = np.zeros(0, np.uint64), np.zeros(0)
            levels, outer, logs = _levels(keys[n > 0], n[n > 0], _INNER, *none)
            ones = _mixture(levels, _INNER, keys, np.full((8, len(keys)), np.nan))
            yield pd.DataFrame({"key": keys.view(np.int64), "n": n, "log": np.nan, **dict(zip(_ONES, ones))})
            yield pd.DataFrame({"key": outer.view(np.int64), "n": -1, "log": logs, **dict.fromkeys(_ONES, np.nan)})

    tree = F.col("key").bitwiseAND(F.lit((1 << 8 * (SPLIT + 1)) - 256)).alias("tree")
    trees = counts.select("key", "n", tree).repartition("tree").sortWithinPartitions("tree")
    schema = "key long, n long, log double, " + ", ".join(f"{c} double" for c in _ONES)
    parts = stored(trees.mapInPandas(work_out, schema), "context-trees")

    short = F.col("key").bitwiseAND(F.lit((1 << 8 * SPLIT) - 1)).alias("key")
    known = parts.where("n > 0").groupBy(short).agg(F.sum("n").alias("n")).toArrow()
    inner = parts.where("n < 0").groupBy("key").agg(F.sum("log").alias("log")).toArrow()
    columns = known["key"], known["n"], inner["key"], inner["log"]
    keys, n, nodes, logs = (c.to_numpy() for c in columns)
    outer, _, _ = _levels(keys.view(np.uint64), n, _OUTER, nodes.view(np.uint64), logs)
    shared = counts.sparkSession.sparkContext.broadcast(outer)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keys = rows["key"].to_numpy().view(np.uint64)
            ones = _mixture(shared.value, _OUTER, keys, rows[_ONES].to_numpy().T)
            total = np.zeros(len(keys))
            for p, (_, bit) in zip(np.where(np.isnan(ones), 0.5, ones), _decisions(keys, 0)):
                total += np.log10(np.where(bit == 1, p, 1 - p))
            yield pd.DataFrame({"key": rows["key"], "n": rows["n"], "value": total})

    return stored(parts.where("n >= 0").mapInPandas(finish, "key long, n long, value double"), "gram-logs")


def context_tree_scores(docs: DataFrame, training: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """doc_id and score, the log10 probability of each text of ``docs`` under
    the model of all texts of ``training``.

    Both tables need ``text``, ``docs`` also ``doc_id`` (unique). Null and
    empty texts are scored as a line end.
    """

    def keys_of(text: str | None) -> np.ndarray:
        return grams(coded_bytes(text))

    learned, asked = key_counts(training, keys_of), key_counts(docs, keys_of).withColumn("n", F.lit(0).cast("long"))
    counts = learned.unionByName(asked).groupBy("key").agg(F.sum("n").alias("n"))
    return key_sums(docs, keys_of, gram_logs(counts), frequent).select("doc_id", F.col("total").alias("score"))
