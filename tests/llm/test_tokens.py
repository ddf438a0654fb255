"""Token ids, their files and packed sequences: exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from netsift.llm import rans
from netsift.llm.packing import pack
from netsift.llm.token_files import SEGMENTS, decode_block, read_tokens, write_tokens
from netsift.llm.tokens import WordTokenizer

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXTS = ["a  b", "\n a b\t c ", "x \n  y", "'s it's we're", " lead", "<|endoftext|> a", "é ́x É", "1 23 km", "", "  z"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_word_cache_changes_no_id(name, words):
    own = WordTokenizer(vocabulary(name))
    texts = [*TEXTS, words(500, 1), *TEXTS, words(500, 1)]
    assert [own.ids(t).tolist() + [2] for t in texts] == plain_ids(name, texts)


@pytest.mark.parametrize("n", [1, 5, 1000, 70_001])
def test_coded_symbols_come_back(n):
    values = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint32)
    table = rans.Table.of(values)
    assert (rans.decode(rans.encode(values, table), n, table) == values).all()


def test_token_files_round_trip(spark, documents, words, scratch_dir):
    texts = {7: None, 3: "", 900: words(30_000, 5), **{k: words(k, k) for k in range(10, 40)}, 5: "same", 6: "same"}
    write_tokens(documents(texts), scratch_dir + "/tokens", vocabulary(FILES[0]))
    rows = sorted(read_tokens(spark, scratch_dir + "/tokens").collect())
    expected = dict(zip(sorted(texts), plain_ids(FILES[0], [texts[k] for k in sorted(texts)])))
    assert {r["doc_id"]: np.frombuffer(r["ids"], np.uint32).tolist() for r in rows} == expected
    starts = np.concatenate([[0], np.cumsum([len(ids) for ids in expected.values()])[:-1]])
    assert [r["start"] for r in rows] == starts.tolist()
    segment = spark.read.schema(SEGMENTS).parquet(scratch_dir + "/tokens").orderBy("part", "first_token").first()
    damaged = segment.asDict() | {"data": bytes(len(segment["data"]))}
    with pytest.raises(ValueError):
        decode_block(damaged, 0)


def test_packing_places_every_id_once(documents, words):
    texts = {1: None, 2: "", **{k: words(20 * k, k % 7) for k in range(3, 60)}, 99: words(9000, 3)}
    rows = pack(documents(texts), vocabulary(FILES[1])).collect()
    ids = dict(zip(texts, plain_ids(FILES[1], texts.values())))
    pieces = {k: b"" for k in texts}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] * 4 == len(pieces[r["doc_id"]]) and r["length"] * 4 == len(r["ids"]) > 0
        pieces[r["doc_id"]] += r["ids"]
    assert {k: np.frombuffer(v, np.uint32).tolist() for k, v in pieces.items()} == ids
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 4096 and n & (n - 1) == 0 for n in used.values())
    assert pack(documents({1: "x"}).where("doc_id < 0"), vocabulary(FILES[1])).count() == 0
