"""Helpers for small tables of invented texts."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def words():
    """A maker of texts from invented words, repeatable per seed."""

    def make(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghijk") for _ in range(rng.randint(2, 6))) for _ in range(n))

    return make


@pytest.fixture()
def documents(spark):
    """A maker of document tables with columns that clash with working names."""

    def make(texts: dict[int, str | None]):
        rows = [(k, t, "en", "made", -1, 0.5, 7) for k, t in texts.items()]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, band int, score double, component long"
        )

    return make
