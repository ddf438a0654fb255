"""Vectorised hashing of words and word shingles.

Words are runs of characters other than space and the controls 0x09-0x0D;
A-Z count as a-z. A word's hash is a polynomial over its UTF-8 bytes, taken
from one running sum over the text, so no Python loop runs over words.
"""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
_PLACES = np.random.default_rng(21).integers(1, 2**63, 64, np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; the table grows as needed."""
    table = _powers[base]
    while len(table) < n:
        step = np.uint64(pow(base, len(table), 2**64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``data[start:end]``; equal bytes give equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, in order; none for null."""
    data = text_bytes(text)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~WHITE[data]
    edges = np.diff(inside)
    return run_hashes(LOWER[data], np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def shingle_sequence(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for j in range(width):
        total += words[j : j + n] * _PLACES[j]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted (faster than a hash table here)."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Distinct word shingles of a text as sorted 64-bit hashes."""
    return distinct(shingle_sequence(word_hashes(text), size))


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets; 0 if either is empty."""
    if len(a) == 0 or len(b) == 0:
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / (len(both) - common)


class MinHash:
    """Minima of ``count`` random universal hash functions over a set.

    Each function maps the upper 32 bits of a shingle's hash by x -> a*x + b
    modulo 2**32 with odd a, which permutes the 32-bit values.
    """

    BLOCK = 256

    def __init__(self, count: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.count = count
        self.a = rng.integers(0, 2**32, (count, 1), np.uint32) | np.uint32(1)
        self.b = rng.integers(0, 2**32, (count, 1), np.uint32)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """The minima as uint32; all ones for an empty set."""
        low = np.full(self.count, 2**32 - 1, np.uint32)
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(0, len(x), self.BLOCK):
            np.minimum(low, (self.a * x[k : k + self.BLOCK] + self.b).min(axis=1), out=low)
        return low

    def bands(self, minima: np.ndarray, rows: int) -> np.ndarray:
        """One 64-bit key per band of ``rows`` minima."""
        table = minima.reshape(-1, rows).astype(np.uint64)
        keys = np.arange(len(table), dtype=np.uint64)
        for j in range(rows):
            keys = mix(keys + table[:, j] * _PLACES[j])
        return keys
