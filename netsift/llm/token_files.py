"""Token ids of a corpus as compressed binary segments, in order of doc_id.

A folder holds Parquet files whose rows are segments. A segment has one
frequency table and independent blocks coded with it. Its checkpoints give
each block's place, length and checksum, so blocks can be decoded in parallel
or alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.llm import rans
from netsift.llm.tokens import tokenizer

SEGMENT = 1 << 21  # tokens after which a segment closes
BLOCK = 1 << 17  # tokens of a block

SEGMENTS = (
    "part int, first_token long, n_tokens long, doc_ids binary, doc_lengths binary, symbols binary, "
    "slots binary, checkpoints array<struct<token: long, byte: long, crc32: long>>, data binary"
)
_COLUMNS = ["part", "first_token", "n_tokens", "doc_ids", "doc_lengths", "symbols", "slots", "checkpoints", "data"]


def encode_segment(ids: np.ndarray) -> tuple[bytes, bytes, list[tuple[int, int, int]], bytes]:
    """(symbols, slots, checkpoints, data) of at least one token id."""
    table = rans.Table.of(ids)
    checkpoints, data, size = [], [], 0
    for k in range(0, len(ids), BLOCK):
        block = ids[k : k + BLOCK]
        data.append(rans.encode(block, table))
        checkpoints.append((k, size, zlib.crc32(data[-1])))
        size += len(data[-1])
    return table.symbols.tobytes(), table.slots.tobytes(), checkpoints, b"".join(data)


def decode_block(segment, number: int) -> np.ndarray:
    """The ids of one block of a segment row; a wrong checksum is an error."""
    table = rans.Table(np.frombuffer(segment["symbols"], np.uint32), np.frombuffer(segment["slots"], np.uint32))
    return _decode(segment, number, table)


def _decode(segment, number: int, table: rans.Table) -> np.ndarray:
    points = segment["checkpoints"]
    here = points[number]
    last = number + 1 == len(points)
    end = None if last else points[number + 1]["byte"]
    n = (segment["n_tokens"] if last else points[number + 1]["token"]) - here["token"]
    data = segment["data"][here["byte"] : end]
    if zlib.crc32(data) != here["crc32"]:
        raise ValueError(f"block {number} of the segment at token {segment['first_token']} is damaged")
    return rans.decode(data, n, table)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts have the end id alone. Repeated rows are written as often
    as they occur. ``path`` must not exist yet.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(tokenizer_path).ids
        part, first = TaskContext.get().partitionId(), 0
        keys, texts, held = [], [], 0

        def segment() -> pd.DataFrame:
            lengths = np.array([len(ids) for ids in texts], np.int64)
            row = (part, first, held, np.array(keys, np.int64).tobytes(), lengths.tobytes())
            return pd.DataFrame([row + encode_segment(np.concatenate(texts))], columns=_COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                keys.append(doc_id)
                texts.append(np.append(encode(text), np.uint32(end_id)))
                held += len(texts[-1])
                if held >= SEGMENT:
                    yield segment()
                    first += held
                    keys, texts, held = [], [], 0
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(run, SEGMENTS).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens
    and its ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                table = rans.Table(np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["slots"], np.uint32))
                ids = np.concatenate([_decode(row, k, table) for k in range(len(row["checkpoints"]))])
                ends = np.cumsum(np.frombuffer(row["doc_lengths"], np.int64))
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row["doc_ids"], np.int64),
                    "start": row["start"] + starts,
                    "n_tokens": ends - starts,
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                })

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per written partition: its first token in the whole corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = segments.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first_token"))
    return placed.mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")
