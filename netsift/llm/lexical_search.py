"""Ranked search for terms over a whole corpus, with bit-sliced signatures.

Documents are indexed in blocks of similar size. A block has a table of bits with
one column per document: each of a document's terms sets a few rows of its column,
chosen by hashes, and frequent terms set more. The rows of a query term, taken
together, tell which documents may hold it and how often at most. They never miss
one, so the weighted sum over the query's terms is an upper bound of the score for
all documents of the block at once. Only documents whose bound reaches the
weakest of the best found so far are scored exactly, from their own term counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.storage import stored, summed_array
from netsift.llm.words import LOWER, distinct, mix, run_hashes, text_bytes
from netsift.operators.ranking import top_k_per_group

BLOCK_DOCS = 1024  # documents of a block
BLOCK_TERMS = 500_000  # distinct terms after which a block closes, summed over its documents
ROWS_PER_TERM = 12  # least rows of bits per term of a block's largest document
HASHES = 3  # rows that a term sets
LEVELS = (1, 2, 4)  # occurrences from which a term sets further rows
QUERIES = 256  # queries that one pass over the index answers
RESCORED = 64  # documents scored exactly at once

INDEX = "doc_ids binary, lengths binary, starts binary, keys binary, counts binary, slices binary"

# Letters, digits and every byte of a letter outside ASCII.
_TERM = np.zeros(256, bool)
for _low, _high in (("0", "9"), ("A", "Z"), ("a", "z")):
    _TERM[ord(_low) : ord(_high) + 1] = True
_TERM[128:] = True


def term_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's terms, in order; A-Z count as a-z."""
    data = text_bytes(text)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _TERM[data]
    edges = np.diff(inside)
    return run_hashes(LOWER[data], np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def _rows(keys: np.ndarray, level: int, rows: int) -> np.ndarray:
    """Rows of bits (HASHES, len(keys)) that terms set at a level."""
    spread = mix(keys + np.uint64(level))
    parts = [spread, spread >> np.uint64(21), spread >> np.uint64(42)][:HASHES]
    return np.stack([(part & np.uint64(rows - 1)).astype(np.int64) for part in parts])


@dataclass
class Block:
    """Some documents with their distinct terms, sorted within each document."""

    doc_ids: np.ndarray
    lengths: np.ndarray  # terms with repeats
    starts: np.ndarray  # where each document's terms begin in keys, and the end
    keys: np.ndarray
    counts: np.ndarray
    slices: np.ndarray  # bits packed by document

    @classmethod
    def of(cls, doc_ids: list[int], terms: list[tuple[np.ndarray, np.ndarray]]) -> Block:
        sizes = np.array([len(keys) for keys, _ in terms])
        keys, counts = (np.concatenate(part) for part in zip(*terms))
        rows = 1 << int(ROWS_PER_TERM * sizes.max() - 1).bit_length()
        column = np.repeat(np.arange(len(terms)), sizes)
        bits = np.zeros((rows, len(terms)), bool)
        for level in LEVELS:
            often = counts >= level
            for row in _rows(keys[often], level, rows):
                bits[row, column[often]] = True
        starts = np.concatenate([[0], np.cumsum(sizes)])
        lengths = np.add.reduceat(counts.astype(np.int64), starts[:-1])
        return cls(np.array(doc_ids, np.int64), lengths, starts, keys, counts, np.packbits(bits, axis=1))

    @classmethod
    def read(cls, row: tuple) -> Block:
        types = (np.int64, np.int64, np.int64, np.uint64, np.uint32, np.uint8)
        block = cls(*[np.frombuffer(data, kind) for data, kind in zip(row, types)])
        block.slices = block.slices.reshape(-1, (len(block.doc_ids) + 7) // 8)
        return block

    def row(self) -> tuple[bytes, ...]:
        return tuple(a.tobytes() for a in (self.doc_ids, self.lengths, self.starts, self.keys, self.counts, self.slices))

    def most(self) -> np.ndarray:
        """Each document's highest count of one term."""
        return np.maximum.reduceat(self.counts, self.starts[:-1]).astype(np.int64)

    def may_hold(self, keys: np.ndarray, level: int) -> np.ndarray:
        """(terms, documents): which may hold a term ``level`` times or more."""
        rows = _rows(keys, level, len(self.slices))
        bits = np.bitwise_and.reduce(self.slices[rows], axis=0)
        return np.unpackbits(bits, axis=1, count=len(self.doc_ids)).astype(bool)

    def occurrences(self, docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """(documents, terms): exact counts, by binary search in all documents at once."""
        low = np.repeat(self.starts[docs][:, None], len(keys), 1)
        end = self.starts[docs + 1][:, None]
        high = np.repeat(end, len(keys), 1)
        while (low < high).any():
            middle = (low + high) // 2
            before = (low < high) & (self.keys[np.minimum(middle, len(self.keys) - 1)] < keys)
            low, high = np.where(before, middle + 1, low), np.where(before | (low >= high), high, middle)
        at = np.minimum(low, len(self.keys) - 1)
        return np.where((low < end) & (self.keys[at] == keys), self.counts[at], 0).astype(np.int64)


def index_documents(docs: DataFrame) -> DataFrame:
    """Blocks of all documents with at least one term; see :class:`Block`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in INDEX.split(", ")]
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                keys, counts = np.unique(term_hashes(text), return_counts=True)
                if len(keys):
                    found.append((len(keys), doc_id, (keys, counts.astype(np.uint32))))
            found.sort(key=lambda doc: doc[:2])
            start = 0
            while start < len(found):
                end, held = start, 0
                while end < len(found) and end - start < BLOCK_DOCS and held < BLOCK_TERMS:
                    held += found[end][0]
                    end += 1
                _, ids, terms = zip(*found[start:end])
                yield pd.DataFrame([Block.of(ids, terms).row()], columns=names)
                start = end

    return docs.select("doc_id", "text").mapInPandas(run, INDEX)


def _occurrence_score(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What a term adds per weight: rises with its count, less in long documents."""
    return np.where(counts > 0, 1_000_000_000 * counts // (1000 * counts + 12 * size), 0)


@dataclass
class Best:
    """The highest scores of one query so far; equal ones by ascending id."""

    limit: int
    scores: np.ndarray
    ids: np.ndarray

    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))
        order = order[scores[order] > 0][: self.limit]
        self.scores, self.ids = scores[order], ids[order]


def _search(index: DataFrame, queries: list[tuple], id_type: str, limit: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for every query."""
    asked = [np.unique(term_hashes(text), return_counts=True) for _, text in queries]
    keys = distinct(np.concatenate([k for k, _ in asked]))
    n_keys = len(keys)

    def count(total: np.ndarray, batch: pd.DataFrame) -> None:
        for lengths, data in zip(batch["lengths"], batch["keys"]):
            sizes, held = np.frombuffer(lengths, np.int64), np.frombuffer(data, np.uint64)
            total[n_keys] += len(sizes)
            total[n_keys + 1] += sizes.sum()
            if n_keys:
                at = np.minimum(np.searchsorted(keys, held), n_keys - 1)
                total[:n_keys] += np.bincount(at[keys[at] == held], minlength=n_keys)

    totals = summed_array(index.select("lengths", "keys"), n_keys + 2, count)
    holders, n_docs, n_terms = totals[:n_keys], int(totals[n_keys]), int(totals[n_keys + 1])
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    places = [(np.searchsorted(keys, k), n) for k, n in asked]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(limit, np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                block = Block.read(row)
                size = 75 + 25 * block.lengths * n_docs // n_terms
                bound = np.zeros((n_keys, len(size)), np.int64)
                for level, most in zip(LEVELS, (*[np.int64(n - 1) for n in LEVELS[1:]], block.most())):
                    may = block.may_hold(keys, level) & ((bound > 0) | (level == 1))
                    bound = np.where(may, _occurrence_score(np.maximum(most, level), size), bound)
                bound *= weights[:, None]
                for (at, repeats), top in zip(places, best):
                    if not len(at):
                        continue
                    most = repeats @ bound[at]
                    hopeful = np.flatnonzero(most >= top.least())
                    hopeful = hopeful[np.argsort(-most[hopeful], kind="stable")]
                    for k in range(0, len(hopeful), RESCORED):
                        docs = hopeful[k : k + RESCORED]
                        docs = docs[most[docs] >= top.least()]
                        if not len(docs):
                            break
                        added = _occurrence_score(block.occurrences(docs, keys[at]), size[docs][:, None])
                        top.add(added @ (weights[at] * repeats), block.doc_ids[docs])
        for (item_id, _), top in zip(queries, best):
            if len(top.ids):
                yield pd.DataFrame({"item_id": item_id, "doc_id": top.ids, "score": top.scores})

    return index.mapInPandas(run, f"item_id {id_type}, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """item_id, rank, doc_id, score: the ``limit`` best documents of every item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored. A term adds its weight, which is higher for terms in
    few documents, times a share that grows with its count in the document and
    falls with the document's length; repeated terms of an item add repeatedly. Equal scores are
    ranked by ascending doc_id. Documents that share no term with an item, and
    null or empty texts, are not returned. Items with the same id are one query;
    equal rows count once. An empty table on either side gives an empty result.

    All documents are searched for every item: items are read in groups of
    :data:`QUERIES`, each with one pass over the stored index.
    """
    index = stored(index_documents(docs), "search-index")
    whole = items.select("item_id", "text").distinct().groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    rows, found = whole.toLocalIterator(), []
    while queries := [tuple(row) for row in islice(rows, QUERIES)]:
        found.append(stored(_search(index, queries, id_type, limit), "search-results"))
    if not found:
        empty = f"item_id {id_type}, rank int, doc_id long, score long"
        return docs.sparkSession.createDataFrame([], empty)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    ranked = top_k_per_group(every, ["item_id"], [F.desc("score"), F.asc("doc_id")], limit)
    return ranked.select("item_id", "rank", "doc_id", "score")
