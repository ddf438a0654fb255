"""Benchmark passages in documents, found also when their numbers, names or
units were changed.

Texts become templates: numbers, names and units give way to typed
placeholders; a name of several words gives one. Windows of template words are
hashed and joined between the documents and the benchmark. Windows of one
document and item that lie on the same offset or on neighbouring ones, as after
an added word, form a match if they cover enough of the item and the changed
values are consistent: one value of the item always stands for one value of
the document. A window needs a few different words of its own to be told by its
template; lists of numbers and the like match by their values only.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.storage import summed_array
from netsift.llm.words import mix, run_hashes, shingle_sequence

WINDOW = 8  # template words per window
SHORTEST = 5  # items with fewer words are not searched for
COVERAGE = 0.5  # share of an item's windows that a document must hold
LITERALS = 3  # different words beside placeholders that a window needs to match by template
# Two filters of this many bits go to every task: windows and common words of the
# benchmark. Their size is fixed. A larger benchmark only lets more windows through to
# the join, and more capitalised words count as ordinary ones.
FILTER_BITS = 1 << 22

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs hour hours day days "
    "week weeks month months year years percent degrees dollars euros cents usd eur gbp km/h mph"
).split()

NUMBER, UNIT, NAME = 1, 2, 3
_PLACEHOLDERS = mix(np.arange(4, dtype=np.uint64) + np.uint64(1000))


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


_DIGIT = _bytes((0x30, 0x39))
_WORD = _bytes((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_UPPER = _bytes((0x41, 0x5A))
_STOP = _bytes((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3A, 0x3A), (0x3F, 0x3F))


# Letters whose lower case has another number of bytes.
_UNEVEN = re.compile(
    "([" + "".join(c for c in map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x20000))) if len(c.lower().encode()) != len(c.encode())) + "])"
)


def _lower(text: str) -> str:
    """The text in lower case, each letter at its place in bytes; letters that
    would change their length stay as they are."""
    if text.isascii():
        return text.lower()
    parts = _UNEVEN.split(text)
    parts[::2] = [part.lower() for part in parts[::2]]
    return "".join(parts)


def _hash_word(word: str) -> np.ndarray:
    data = np.frombuffer(word.encode("utf-8"), np.uint8)
    return run_hashes(data, np.array([0]), np.array([len(data)]))


_UNIT_HASHES = np.sort(np.concatenate([_hash_word(u) for u in UNITS]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if len(known) == 0:
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


_LOWER_WORD = re.compile("(?<![A-Za-z0-9\x80-\U0010ffff])[a-z][a-z0-9\x80-\U0010ffff]+")


def _common_words(benchmark: DataFrame) -> np.ndarray:
    """Filter of the words that the benchmark writes in lower case. A capital at
    the start of a sentence does not make a name of these."""

    def add(total: np.ndarray, batch: pd.DataFrame) -> None:
        for word in {w for text in batch["text"] if text for w in _LOWER_WORD.findall(text)}:
            total[_hash_word(_lower(word)) % np.uint64(FILTER_BITS)] = 1

    return summed_array(benchmark.select("text"), FILTER_BITS, add) > 0


def _window_hashes(template: np.ndarray, words: np.ndarray, kinds: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words: of its template, or of the words
    themselves where it has too few different literal words."""
    runs = np.sort(np.lib.stride_tricks.sliding_window_view(template, size), axis=1)
    literals = 1 + np.count_nonzero(runs[:, 1:] != runs[:, :-1], axis=1)
    for kind in (NUMBER, UNIT, NAME):
        held = np.concatenate([[0], np.cumsum(kinds == kind)])
        literals -= held[size:] > held[:-size]
    return np.where(literals < LITERALS, shingle_sequence(words, size), shingle_sequence(template, size))


def template_words(text: str | None, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(template hashes, hashes of the words themselves, slot kinds, whether
    the word opens a sentence).

    Words are runs of letters and digits, compared in lower case; a point or
    comma between digits belongs to the number. A name is a capitalised word
    inside a sentence, or one that opens a sentence and is not in ``common``
    (a filter of hashes); a unit is a unit word that follows a number.
    """
    text = text or ""
    folded = np.frombuffer(_lower(text).encode("utf-8"), np.uint8)
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    if len(data) == 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.uint8), np.zeros(0, bool))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _WORD[data]
    digit = _DIGIT[data]
    point = np.flatnonzero((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C)) + 1
    inside[point[digit[point - 1] & digit[point + 1]] + 1] = 1
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    words = run_hashes(folded, starts, ends)
    kinds = np.zeros(len(words), np.uint8)
    if len(words) == 0:
        return words, words, kinds, np.zeros(0, bool)
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    opens = np.ones(len(words), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = _UPPER[data[starts]] & (ends - starts > 1) & ~_UPPER[second]
    kinds[capital & ~(opens & common[words % np.uint64(FILTER_BITS)])] = NAME
    kinds[digit[starts]] = NUMBER
    after = np.concatenate([[False], kinds[:-1] == NUMBER])
    kinds[_among(words, _UNIT_HASHES) & after] = UNIT
    return np.where(kinds > 0, _PLACEHOLDERS[kinds], words), words, kinds, opens


def join_names(
    template: np.ndarray, words: np.ndarray, kinds: np.ndarray, opens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template, words and kinds with each run of name words in a sentence as one word."""
    name = kinds == NAME
    first = np.ones(len(words), bool)
    first[1:] = ~(name[1:] & name[:-1] & ~opens[1:])
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return template, words, kinds
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    joined = np.add.reduceat(words * (2 * place + 1).astype(np.uint64), starts)
    return template[starts], joined, kinds[starts]


def _combined(pieces: list, size: int, n_windows: int, least: float) -> list[tuple[float, bool]]:
    """(coverage, changed) of each match that windows on neighbouring offsets form.

    A match starts from one offset. Others join it, nearest first, if they add
    windows and their values agree with those it has. Coverage counts the item's
    words that lie in windows found, so a gap costs the words in it and no more.
    """
    reach = max(WINDOW, n_windows // 4)
    parts = []
    for piece in sorted(pieces, key=lambda p: p["offset"]):
        pairs = {(v["of_item"], v["of_doc"]) for v in piece["values"]}
        if len(dict(pairs)) == len(pairs):
            parts.append((piece["offset"], set(piece["positions"]), dict(pairs)))
    offsets = [p[0] for p in parts]
    found = []
    for offset, positions, values in parts:
        positions, values = set(positions), dict(values)
        near = parts[bisect_left(offsets, offset - reach) : bisect_right(offsets, offset + reach)]
        for _, others, theirs in sorted(near, key=lambda p: (abs(p[0] - offset), p[0])):
            if not others <= positions and all(values.get(k, v) == v for k, v in theirs.items()):
                positions |= others
                values |= theirs
        order = sorted(positions)
        words = size + sum(min(size, b - a) for a, b in zip(order, order[1:]))
        coverage = (words - size + 1) / n_windows
        if coverage >= least:
            found.append((coverage, any(k != v for k, v in values.items())))
    return found


def _windows(df: DataFrame, id_column: str, sizes: list[int] | None, passes: np.ndarray | None, common: np.ndarray) -> DataFrame:
    """Template windows of each text: id, size, window, position, the slot
    values inside, and the number of windows in the text.

    Without ``sizes`` a text gives windows of WINDOW words, or one of its own
    length if it is shorter; with ``sizes`` it gives windows of all of them. A
    negative size stands for windows in which each word of a name counts, for
    texts that are too short otherwise.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                single = template_words(text, common)
                whole = join_names(*single)
                if sizes is not None:
                    own = sizes
                elif len(whole[0]) >= SHORTEST:
                    own = [min(WINDOW, len(whole[0]))]
                else:
                    own = [-min(WINDOW, len(single[0]))]
                for kind in own:
                    template, words, kinds = whole if kind > 0 else single[:3]
                    size = abs(kind)
                    if not SHORTEST <= size <= len(words):
                        continue
                    windows = _window_hashes(template, words, kinds, size)
                    # In a run of equal windows, as of one repeated word, the first stands for all.
                    found = np.flatnonzero(np.concatenate([[True], windows[1:] != windows[:-1]]) | (passes is None))
                    if passes is not None:
                        found = found[passes[windows[found] % np.uint64(FILTER_BITS)]]
                    for k in found.tolist():
                        slots = words[k : k + size][kinds[k : k + size] > 0].view(np.int64)
                        rows.append((key, kind, windows[k].astype(np.int64), k, slots, len(windows)))
            yield pd.DataFrame(rows, columns=["key", "size", "window", "position", "slots", "n_windows"])

    schema = "key long, size int, window long, position int, slots array<long>, n_windows int"
    return df.select(F.col(id_column).alias("key"), "text").mapInPandas(run, schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, coverage
    (share of the item found) and changed (whether numbers, names or
    units differ), one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored. Null or empty texts, items of
    fewer than five words and empty tables match nothing. Repeated rows give
    no further rows.
    """
    common = _common_words(benchmark)
    items = _windows(benchmark, "item_id", None, None, common).distinct()

    def add(total: np.ndarray, batch: pd.DataFrame) -> None:
        total[batch["window"].to_numpy().view(np.uint64) % np.uint64(FILTER_BITS)] = 1

    passes = summed_array(items.select("window"), FILTER_BITS, add) > 0
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    found = _windows(docs, "doc_id", sizes, passes, common)
    items = items.select(
        "size", "window", F.col("key").alias("item_id"), F.col("position").alias("item_position"),
        F.col("slots").alias("item_slots"), F.col("n_windows").alias("item_windows"),
    )
    pair = F.arrays_zip(F.col("item_slots").alias("of_item"), F.col("slots").alias("of_doc"))
    runs = (
        found.join(items, ["size", "window"])
        .groupBy(
            F.col("key").alias("doc_id"), "item_id", "item_windows", "size",
            (F.col("position") - F.col("item_position")).alias("offset"),
        )
        .agg(
            F.collect_set("item_position").alias("positions"),
            F.array_distinct(F.flatten(F.collect_set(pair))).alias("values"),
        )
    )
    combined = F.udf(
        lambda pieces, size, n: _combined(pieces, abs(size), n, coverage), "array<struct<coverage: double, changed: boolean>>"
    )
    width = F.abs("size")
    # Windows cover at most this many words, so other pairs can't reach the coverage.
    most = width * F.sum(F.size("positions")) - width + 1
    return (
        runs.groupBy("doc_id", "item_id", "item_windows", "size")
        .agg(F.collect_list(F.struct("offset", "positions", "values")).alias("pieces"), most.alias("most"))
        .where(F.col("most") >= coverage * F.col("item_windows"))
        .select("doc_id", "item_id", F.explode(combined("pieces", "size", "item_windows")).alias("match"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("match.coverage").alias("coverage"), F.min("match.changed").alias("changed"))
    )
