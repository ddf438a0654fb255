"""Near duplicates: texts whose word-shingle sets have a Jaccard similarity of
0.75 or more, linked into groups.

MinHash signatures are cut into bands; documents that agree in a band are
candidates. Candidates pass a comparison of their signatures and then an exact
comparison of their full shingle sets. Texts with the same shingle set are one
class throughout, so copies never form pairs.

Candidates are compared in rounds. First a document meets one partner, the
smallest id it shares a band with, then a leader of each of its bands that still
mix several groups; this completes large groups with few comparisons. What is left
are mostly documents with too many edits to link with anything. To prove that
without comparing them with their whole group, each is compared with the most
typical document of its bands, and the shingles in which the two differ are counted.
Two edited copies can only be similar if they share differences. Differences that
occur in one document alone are never shared, so counts rule out nearly all pairs
and no link is lost. Pairs within a group are left out too: a further link changes
nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.components import connected_components
from netsift.llm.storage import stored
from netsift.llm.words import MinHash, jaccard, mix, shingle_set

BANDS, ROWS = 75, 7  # a pair at 0.75 shares no band with probability 2e-5
SIMILARITY = 0.75
LEADER_ROUNDS = 2  # rounds in which documents meet leaders only, before all the rest
# Standard deviations that a signature's estimate may fall short by.
SLACK = 6.0
CLASSES = 32  # in which missing shingles are counted; a power of two

SKETCH = "doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary"


def sketch(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per document: shingle count, id of its shingle set (null for an empty
    one), band keys and the low byte of each minimum."""
    minhash = MinHash(BANDS * ROWS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, size)
                if len(shingles) == 0:
                    rows.append((doc_id, 0, None, [], None))
                    continue
                minima = minhash(shingles)
                sums = [shingles.sum(), mix(shingles).sum()]
                set_id = np.array(sums, np.uint64).tobytes()
                bands = minhash.bands(minima, ROWS).view(np.int64)
                rows.append((doc_id, len(shingles), set_id, bands, minima.astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "bands", "signature"])

    return docs.select("doc_id", "text").mapInPandas(run, SKETCH)


def _may_match(a: bytes, b: bytes, similarity: float) -> bool:
    """Whether two signatures agree often enough for ``similarity``."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    slack = SLACK * np.sqrt(similarity * (1 - similarity) / len(x))
    return np.count_nonzero(x == y) >= (similarity - slack) * len(x)


def _led(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Per pair (a, b) the row of b (role 1), behind one of its leader a (role 0).

    The partners of one ``a`` are spread over salted groups, each led by a
    copy of ``a``; rows stream by in order, so a task holds one leader's set.
    """
    salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(salts)))
    roles = salted.select("a", "salt", F.col("b").alias("doc_id"), F.lit(1).alias("role")).unionByName(
        salted.select("a", "salt", F.col("a").alias("doc_id"), F.lit(0).alias("role")).distinct()
    )
    return (
        roles.join(texts, "doc_id")
        .repartition("a", "salt")
        .sortWithinPartitions("a", "salt", "role")
        .select("a", "doc_id", "role", "text", "signature")
    )


def _linked(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach ``similarity``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, leader_signature = None, b""
        for batch in batches:
            links = []
            for a, doc_id, role, text, signature in batch.itertuples(index=False, name=None):
                if role == 0:
                    leader, leader_signature = shingle_set(text, size), signature
                elif _may_match(leader_signature, signature, similarity):
                    if jaccard(leader, shingle_set(text, size)) >= similarity:
                        links.append((a, doc_id))
            yield pd.DataFrame(links, columns=["a", "b"])

    return _led(pairs, texts).mapInPandas(run, "a long, b long")


def _differences(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Per pair (a, b): how many shingles only b has (added), and those only a
    has, counted in :data:`CLASSES` classes by their hash (missing)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader = None
        for batch in batches:
            rows = []
            for a, doc_id, role, text, _ in batch.itertuples(index=False, name=None):
                shingles = shingle_set(text, size)
                if role == 0:
                    leader = shingles
                else:
                    lost = np.setdiff1d(leader, shingles, assume_unique=True)
                    missing = np.bincount(lost.view(np.int64) & (CLASSES - 1), minlength=CLASSES)
                    rows.append((a, doc_id, len(shingles) - len(leader) + len(lost), missing))
            yield pd.DataFrame(rows, columns=["a", "b", "added", "missing"])

    found = _led(pairs, texts).mapInPandas(run, "a long, b long, added long, missing array<int>")
    return found.withColumn("gap", F.col("added") + F.aggregate("missing", F.lit(0), lambda n, k: n + k))


def _mixed_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """band, doc_id and component of the bands whose documents lie in several groups."""
    grouped = members.join(groups, members["doc_id"] == groups["node"], "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return grouped.join(mixed.where("low < high").select("band"), "band")


def _own_shingles(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, own): shingles of a text that no other text of ``texts`` has.
    Documents without any have no row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                yield pd.DataFrame({"shingle": shingle_set(text, size).view(np.int64), "doc_id": doc_id})

    shingles = texts.select("doc_id", "text").mapInPandas(run, "shingle long, doc_id long")
    holders = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    return holders.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))


def _typical(mixed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows of mixed bands with sizes and their band's most typical document,
    that with the smallest share of shingles of its own (``lead``, ``lead_n``)."""
    sized = mixed.select("band", "doc_id").join(sizes, "doc_id")
    order = F.struct((F.col("own") / F.col("n")).alias("share"), "doc_id", "n")
    leads = sized.groupBy("band").agg(F.min(order).alias("l"))
    return sized.join(leads.select("band", F.col("l.doc_id").alias("lead"), F.col("l.n").alias("lead_n")), "band")


def _possible_pairs(led: DataFrame, gaps: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different groups that share a band and can be similar.

    Sets of n and m shingles are similar if they differ in at most
    ``most`` * (n + m). Both differ from their band's typical document by known
    gaps, and from each other by the sum of these less twice the differences they
    share. They share at most the smaller number of missing shingles in every class,
    and of added shingles the smaller number of those that are not ``own``. One of
    the two, the stray, is not similar to the typical document, as they would be in
    one group otherwise. Put into the bound, this leaves a condition on the other
    one alone.
    """
    most, slack = (1 - similarity) / (1 + similarity), 1e-6
    known = led.join(gaps, (led["lead"] == gaps["a"]) & (led["doc_id"] == gaps["b"])).drop("a", "b")
    known = known.join(groups, known["doc_id"] == groups["node"], "left").withColumn("component", F.coalesce("component", "doc_id"))
    strays = known.where(F.col("gap") > most * (F.col("n") + F.col("lead_n")) - slack)
    others = known.where(2 * F.col("own") - F.col("gap") < most * (F.col("n") - F.col("lead_n")) + slack)
    x, y = strays.alias("x"), others.alias("y")
    missing = F.aggregate(F.zip_with("x.missing", "y.missing", lambda a, b: F.least(a, b)), F.lit(0), lambda n, k: n + k)
    shared = missing + F.least(F.expr("x.added - x.own"), F.expr("y.added - y.own"))
    return x.join(
        y,
        F.expr("x.band = y.band and x.component != y.component")
        & (F.expr("x.gap + y.gap") - 2 * shared <= most * F.expr("x.n + y.n") + slack),
    ).select(F.expr("least(x.doc_id, y.doc_id)").alias("a"), F.expr("greatest(x.doc_id, y.doc_id)").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, size: int = 5, similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored. ``component_id`` is the smallest id in the document's group and
    ``kept`` marks that document. Null, empty and blank texts have no
    shingles and stay alone. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(sketch(docs, size), "sketches")
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    firsts = classes.select(F.col("first_id").alias("doc_id")).join(sketches, "doc_id")
    keys = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z"))
    shared = shared.where("a < z").drop("z")
    members = stored(keys.join(shared, "band"), "band-members")

    ids = members.select("doc_id").distinct()
    texts = docs.join(ids, "doc_id").join(sketches.select("doc_id", "signature"), "doc_id")
    texts = stored(texts, "candidate-texts")

    first = members.where("a < doc_id").groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a"))
    first = stored(first.select("a", "b"), "first-pairs")
    links = stored(_linked(first, texts, size, similarity), "first-links")
    groups = connected_components(links)

    for turn in range(1, LEADER_ROUNDS):
        mixed = stored(_mixed_bands(members, groups), "mixed-bands")
        order = F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id", "component")
        leaders = mixed.groupBy("band").agg(F.min(order).alias("leader"))
        led = mixed.join(leaders, "band").where("component != leader.component")
        pairs = led.select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
        found = stored(_linked(pairs, texts, size, similarity), "leader-links")
        if found.isEmpty():
            break
        links = links.unionByName(found)
        groups = connected_components(links)

    mixed = stored(_mixed_bands(members, groups), "mixed-bands")
    own = _own_shingles(texts.join(mixed.select("doc_id").distinct(), "doc_id"), size)
    sizes = sketches.select("doc_id", F.col("n_shingles").alias("n")).join(own, "doc_id", "left").fillna(0, ["own"])
    led = stored(_typical(mixed, sizes), "led-bands")
    met = led.where("doc_id != lead").select(F.col("lead").alias("a"), F.col("doc_id").alias("b")).distinct()
    gaps = stored(_differences(met, texts, size), "differences")
    n = led.select("lead", "doc_id", "n", "lead_n").distinct()
    near = gaps.join(n, (gaps["a"] == n["lead"]) & (gaps["b"] == n["doc_id"])).where(
        (F.col("n") + F.col("lead_n") - F.col("gap")) / (F.col("n") + F.col("lead_n") + F.col("gap")) >= similarity
    )
    links = links.unionByName(near.select("a", "b"))
    rest = stored(_possible_pairs(led, gaps, connected_components(links), similarity), "other-pairs")
    more = stored(_linked(rest, texts, size, similarity), "other-links")
    groups = connected_components(links.unionByName(more))

    named = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component")
    )
    return sketches.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )
