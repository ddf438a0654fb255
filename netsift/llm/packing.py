"""Packing documents into training sequences by lexical retrieval.

Documents are dealt into shards. A shard's inverted index finds, by BM25, the
unused documents most like the one that opened a sequence, and these fill it.
The last one is cut where the sequence is full and its rest opens the next, so
sequences are full. What remains at the end of a task goes into sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from netsift.llm.storage import summed_array
from netsift.llm.tokens import tokenizer
from netsift.llm.words import word_hashes

WINDOW = 4096
TERMS = 1 << 16  # hashed words of the index
SHARD_TOKENS = 1 << 21  # a shard closes when it holds this many tokens
QUERY_TERMS = 24  # rarest words of a document that its query uses
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of a text and how often each occurs."""
    terms = np.sort((word_hashes(text) % np.uint64(TERMS)).astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)])
    return terms[first], np.diff(np.append(first, len(terms)))


def document_counts(docs: DataFrame) -> np.ndarray:
    """Documents that hold each term; the last value counts all documents."""

    def add(total: np.ndarray, batch: pd.DataFrame) -> None:
        for text in batch["text"]:
            total[_terms(text)[0]] += 1
        total[TERMS] += len(batch)

    return summed_array(docs.select("text"), TERMS + 1, add)


class Shard:
    """An inverted index over some documents, from which they are taken once."""

    def __init__(self, terms: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray):
        sizes = np.array([counts.sum() for _, counts in terms], float)
        norms = K1 * (1 - B + B * sizes / max(sizes.mean(), 1))
        owner = np.repeat(np.arange(len(terms)), [len(t) for t, _ in terms])
        term = np.concatenate([t for t, _ in terms])
        count = np.concatenate([c for _, c in terms])
        order = np.argsort(term, kind="stable")
        self.owners = owner[order]
        self.scores = (idf[term] * count * (K1 + 1) / (count + norms[owner]))[order]
        self.starts = np.searchsorted(term[order], np.arange(TERMS + 1))
        self.terms, self.idf = terms, idf
        self.free = np.ones(len(terms), bool)
        self.next_free = 0

    def take(self, doc: int) -> int:
        self.free[doc] = False
        return doc

    def take_first(self) -> int | None:
        """The first unused document."""
        while self.next_free < len(self.free) and not self.free[self.next_free]:
            self.next_free += 1
        return self.take(self.next_free) if self.next_free < len(self.free) else None

    def neighbours(self, doc: int) -> Iterator[int]:
        """Unused documents that share a query term with ``doc``, best first."""
        own = self.terms[doc][0]
        total = np.zeros(len(self.free))
        for term in own[np.argsort(-self.idf[own], kind="stable")[:QUERY_TERMS]]:
            part = slice(self.starts[term], self.starts[term + 1])
            total[self.owners[part]] += self.scores[part]
        total[~self.free] = 0
        for other in np.argsort(-total, kind="stable"):
            if total[other] <= 0:
                return
            yield self.take(int(other))


def _order(terms: list[tuple[np.ndarray, np.ndarray]], sizes: list[int], room: int, idf: np.ndarray, window: int) -> Iterator[int]:
    """The shard's documents in the order in which they fill sequences;
    ``room`` is what the open sequence still takes."""
    shard = Shard(terms, idf)
    seed = shard.take_first()
    while seed is not None:
        yield seed
        room = (room - sizes[seed]) % window
        last = seed
        for other in shard.neighbours(seed) if room else ():
            yield other
            last = other
            if sizes[other] >= room:
                room = (room - sizes[other]) % window
                break
            room -= sizes[other]
        # The rest of a cut document opens the next sequence, which its neighbours fill.
        following = next(shard.neighbours(last), None) if last != seed else None
        seed = following if following is not None else shard.take_first()


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents laid out in sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document's ids are its text's, then ``end_id``; null and empty texts have
    that one alone. Each id lies in exactly one piece. A row holds the piece's
    document, its start there, length and ids (little-endian unsigned 32-bit),
    the document's length, the sequence and the offset in it. Sequences have
    no gaps. Their length is ``window`` or a power of two. Repeated rows are
    packed as often as they occur; an empty table gives no pieces.
    """
    docs = docs.select("doc_id", "text")
    counts = document_counts(docs)
    idf = np.log1p((counts[TERMS] - counts[:TERMS] + 0.5) / (counts[:TERMS] + 0.5))
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(tokenizer_path).ids
        sequence, used = TaskContext.get().partitionId() << 32, 0
        open_pieces: list[tuple] = []  # of the sequence that is not full yet

        def lay(shard: list[tuple]) -> Iterator[tuple]:
            nonlocal sequence, used, open_pieces
            sizes = [len(ids) for _, ids, _ in shard]
            for k in _order([t for _, _, t in shard], sizes, window - used, shared.value, window):
                doc_id, ids, _ = shard[k]
                start = 0
                while start < len(ids):
                    length = min(window - used, len(ids) - start)
                    open_pieces.append((doc_id, start, ids[start : start + length], len(ids)))
                    start, used = start + length, used + length
                    if used == window:
                        yield from placed(open_pieces, sequence)
                        open_pieces, used, sequence = [], 0, sequence + 1

        def placed(pieces: list[tuple], number: int) -> Iterator[tuple]:
            offset = 0
            for doc_id, start, ids, doc_tokens in pieces:
                yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, number, offset
                offset += len(ids)

        def rest() -> Iterator[tuple]:
            """The last pieces, cut into sequences whose lengths are powers of two."""
            nonlocal sequence
            left, todo = used, list(open_pieces)
            while left:
                room = 1 << (left.bit_length() - 1)
                left -= room
                filled = []
                while room:
                    doc_id, start, ids, doc_tokens = todo.pop(0)
                    filled.append((doc_id, start, ids[:room], doc_tokens))
                    if len(ids) > room:
                        todo.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                    room -= len(filled[-1][2])
                yield from placed(filled, sequence)
                sequence += 1

        def frame(rows: Iterator[tuple]) -> pd.DataFrame:
            return pd.DataFrame(list(rows), columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        shard, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(end_id))
                shard.append((doc_id, ids, _terms(text)))
                held += len(ids)
                if held >= SHARD_TOKENS:
                    yield frame(lay(shard))
                    shard, held = [], 0
        if shard:
            yield frame(lay(shard))
        yield frame(rest())

    return docs.repartition("doc_id").sortWithinPartitions("doc_id").mapInPandas(run, PIECES)
