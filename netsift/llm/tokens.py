"""Token ids of texts, by tokenizer files of the ``tokenizers`` library.

The supported tokenizers split a text before a single space that stands
between two other characters, as GPT-2's pattern and CLIP's do, so a word gets
the same ids wherever it occurs. A worker therefore keeps the ids of the first
words it meets, among them the frequent ones. Texts with longer or other white
space around a space are tokenized whole.
"""

from __future__ import annotations

import os

import numpy as np

CACHE_WORDS = 2_000_000  # words remembered per worker; later ones are tokenized each time


class WordTokenizer:
    """Ids of whole texts, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return np.array(ids, np.uint32).tobytes()

    def ids(self, text: str | None) -> np.ndarray:
        """The ids as uint32; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        first, *rest = text.split(" ")
        pieces = [first, *[" " + word for word in rest]]
        known = self.words
        new = [p for p in set(pieces) if p not in known]
        if not new:
            return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.uint32)
        if any(not (w := p[p[:1] == " " :]) or w[0].isspace() or w[-1].isspace() for p in new):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found = {p: self._pack(e.ids) for p, e in zip(new, encoded)}
        if len(known) < CACHE_WORDS:
            known.update(found)
        return np.frombuffer(b"".join(found.get(p) or known.get(p, b"") for p in pieces), np.uint32)


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per worker process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
