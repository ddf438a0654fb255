"""Quality rules per document and per host, with DataFrame functions only.

Each document is measured and checked against a list of rules. The failures of
every rule are counted by host. A host with few documents says little about
itself, so its failure rates are shrunk towards the rate of all documents: the
counts are read as a beta-binomial sample whose prior is estimated from all
hosts. Documents of a host whose shrunk rate is too high for any rule go, too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from netsift.llm.storage import stored
from netsift.operators.group_joins import join_groups

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # words of a passage that counts as repeated
HOST_LIMIT = 0.5  # highest shrunk failure rate of a good host
LEAST_SPREAD, MOST_SPREAD = 1e-4, 0.99  # bounds of the correlation within a host


@dataclass(frozen=True)
class DocumentRule:
    """A named SQL condition over the measures that a bad document meets."""

    name: str
    fails: str
    alone: bool = False  # whether a document goes for this rule alone


RULES = (
    DocumentRule("too_short", "n_words < 20", alone=True),
    DocumentRule("repeated", "100 * n_repeat_words > 30 * n_words", alone=True),
    DocumentRule("symbols", "10 * n_symbols > n_words"),
    DocumentRule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    DocumentRule("odd_words", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _covered(starts: Column) -> Column:
    """Words covered by windows that start at the ascending positions ``starts``."""
    first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))

    def step(state: Column, start: Column) -> Column:
        return F.struct(
            start.alias("last"), (state["n"] + F.least(F.lit(WINDOW), start - state["last"])).alias("n")
        )

    return F.aggregate(starts, first, step, lambda state: state["n"])


def _repeat_words(words: Column) -> Column:
    """Words inside windows of :data:`WINDOW` words that occur twice or more."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    hashes = F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, F.lit(WINDOW))))

    def repeated(placed: Column) -> Column:
        same = lambda x, k: (x["h"] == F.get(placed, k - 1)["h"]) | (x["h"] == F.get(placed, k + 1)["h"])
        return F.transform(F.filter(placed, lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["k"])

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _covered(F.sort_array(_let(placed, repeated)))
        )

    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(hashes, count))


def measures(text: Column) -> Column:
    """Word, symbol, line and repetition counts of a text; all 0 for null."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
    ))
    of_lines = _let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ))
    return F.struct(
        of_words.alias("words"), of_lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols")
    )


def beta_prior(failed: float, rows: float, spread: float, squares: float, hosts: int) -> tuple[float, float]:
    """The beta distribution (a, b) of failure rates over hosts, by moments.

    ``failed`` of all ``rows`` fail; ``spread`` sums rows * (rate - mean)^2 over
    the hosts and ``squares`` their squared numbers of rows. Hosts that differ no
    more than chance allows give a strong prior, which makes them all alike.
    """
    mean = failed / rows if rows else 0.0
    chance, room = mean * (1 - mean), rows - squares / rows - (hosts - 1) if rows else 0.0
    alike = (spread / chance - (hosts - 1)) / room if chance and room > 0 else 0.0
    strength = 1 / min(max(alike, LEAST_SPREAD), MOST_SPREAD) - 1
    return mean * strength, (1 - mean) * strength


def shrunk_rates(hosts: DataFrame, names: list[str]) -> tuple[DataFrame, Row]:
    """``hosts`` (host, n, failures per rule) with a column rate_<rule> each, and the totals."""
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum(F.col("n").cast("double") ** 2).alias("squares"),
        *[F.sum(c).alias(c) for c in names],
    ).first()
    if not total["hosts"]:
        return hosts.select("*", *[F.lit(0.0).alias(f"rate_{c}") for c in names]), total
    spreads = hosts.agg(
        *[F.sum(F.col("n") * (F.col(c) / F.col("n") - total[c] / total["n"]) ** 2).alias(c) for c in names]
    ).first()
    rates = []
    for c in names:
        a, b = beta_prior(total[c], total["n"], spreads[c], total["squares"], total["hosts"])
        rates.append(((F.col(c) + a) / (F.col("n") + a + b)).alias(f"rate_{c}"))
    return hosts.select("*", *rates), total


def judge_documents(
    docs: DataFrame, host: str = "source", rules: tuple[DocumentRule, ...] = RULES, limit: float = HOST_LIMIT
) -> DataFrame:
    """One row per document: doc_id, measures, base_failed, host_failed, kept.

    ``docs`` needs ``doc_id``, ``text`` and the column ``host``; others are
    ignored. ``base_failed``: the document meets a rule that counts alone.
    ``host_failed``: a shrunk failure rate of its host is above ``limit``. A null
    or empty text counts as a text without words. Documents without a host are
    judged alone. Repeated rows are judged and returned one by one; an empty
    table gives an empty result.
    """
    names = [rule.name for rule in rules]
    measured = docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m")).select(
        "doc_id", "host", "m.words.*", "m.lines.*", "m.n_symbols"
    )
    measured = stored(measured.select("*", *[F.expr(rule.fails).alias(rule.name) for rule in rules]), "document-measures")
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(F.col(c)).alias(c) for c in names]
    )
    rated, total = shrunk_rates(stored(hosts, "host-failures"), names)
    bad = F.greatest(F.lit(0.0), *[F.col(f"rate_{c}") for c in names]) > limit
    judged = join_groups(measured, rated.select("host", "n", bad.alias("host_failed")), "host", "n", total["n"] or 0)
    base = F.greatest(F.lit(False), *[F.col(rule.name) for rule in rules if rule.alone])
    host_failed = F.coalesce("host_failed", F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~host_failed).alias("kept"), host_failed.alias("host_failed"), "n_lines",
    )
