"""A static range asymmetric numeral system for arrays of symbols.

A block is coded by many interleaved lanes that share one stream, so every
step works on whole numpy arrays. Blocks are independent of each other.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

BITS = 20  # probabilities are multiples of 2**-BITS
LOW = np.uint64(1 << 31)  # a lane's state stays in [LOW, LOW << 32)
LANES, STEPS_AT_LEAST = 1024, 64


class Table:
    """Scaled symbol frequencies: every symbol that occurs gets at least one
    slot, and all slots add up to ``2**BITS``."""

    def __init__(self, symbols: np.ndarray, slots: np.ndarray):
        self.symbols, self.slots = symbols.astype(np.uint32), slots.astype(np.uint32)
        self.begins = np.concatenate([[0], np.cumsum(slots)[:-1]]).astype(np.uint64)

    @cached_property
    def owners(self) -> np.ndarray:
        """The symbol's place in the table for every slot."""
        return np.repeat(np.arange(len(self.slots)), self.slots)

    @classmethod
    def of(cls, values: np.ndarray) -> Table:
        counts = np.bincount(values)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        spare = (1 << BITS) - len(symbols)
        if spare < 0:
            raise ValueError(f"more than {1 << BITS} different symbols")
        ends = np.cumsum(counts) * spare // counts.sum()
        return cls(symbols, 1 + np.diff(ends, prepend=0))


def encode(values: np.ndarray, table: Table) -> bytes:
    """The block's lane count, final states and words."""
    if len(values) == 0:
        return b""
    lanes = max(1, min(LANES, len(values) // STEPS_AT_LEAST))
    index = np.searchsorted(table.symbols, values)
    index = np.append(index, np.zeros(-len(index) % lanes, index.dtype)).reshape(-1, lanes)
    slots, begins = table.slots.astype(np.uint64), table.begins
    state, words = np.full(lanes, LOW), []
    for row in index[::-1]:
        f = slots[row]
        full = state >= f << np.uint64(63 - BITS)
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> np.uint64(32), state)
        quotient = state // f
        state = (quotient << np.uint64(BITS)) + (state - quotient * f) + begins[row]
    return np.uint32(lanes).tobytes() + state.tobytes() + np.concatenate(words[::-1]).tobytes()


def decode(data: bytes, n: int, table: Table) -> np.ndarray:
    """The ``n`` symbols of a block."""
    if n == 0:
        return np.zeros(0, np.uint32)
    lanes = int(np.frombuffer(data, np.uint32, 1)[0])
    state = np.frombuffer(data, np.uint64, lanes, 4).copy()
    words = np.frombuffer(data, np.uint32, offset=4 + 8 * lanes).astype(np.uint64)
    slots, begins = table.slots.astype(np.uint64), table.begins
    out, at = np.empty((-(-n // lanes), lanes), np.int64), 0
    for row in out:
        slot = state & np.uint64((1 << BITS) - 1)
        row[:] = table.owners[slot]
        state = slots[row] * (state >> np.uint64(BITS)) + slot - begins[row]
        short = np.flatnonzero(state < LOW)
        state[short] = state[short] << np.uint64(32) | words[at : at + len(short)]
        at += len(short)
    return table.symbols[out.ravel()[:n]]
