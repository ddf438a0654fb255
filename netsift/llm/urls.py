"""URL filters: a list of host and path rules, and rules mined from labels.

Listed rules decide first, then a page's own label. For other pages,
frequent-pattern growth over labelled URLs finds combinations of tokens that nearly always mean a blocked
page. Pages meet these mined rules through an inverted index: a join on the
tokens, then a count of the tokens found.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SUPPORT = 0.001  # share of labelled pages that a combination occurs in
MIN_CONFIDENCE = 0.9  # share of the pages with a combination that are blocked
BLOCKED = "label:block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, from a path prefix on."""

    host: str
    path: str
    verdict: str


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Page id, host and path; a null URL or one without ``://`` has neither.

    The host is in lower case (A-Z only). The path ends before ``?`` or ``#``.
    """
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    return pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", "^([^/?#]*)", 1), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def listed_rule(rules: list[Rule]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits host and path, or null."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def url_tokens() -> Column:
    """Distinct words of host and path; numbers are left out."""
    host = F.transform(F.split("host", "[.-]+"), lambda w: F.concat(F.lit("host:"), w))
    path = F.transform(F.split(F.lower("path"), "[^a-z]+"), lambda w: F.concat(F.lit("path:"), w))
    return F.filter(F.array_distinct(F.concat(host, path)), lambda w: ~w.endswith(":"))


def _contained(owners: DataFrame, combinations: DataFrame, owner: str) -> DataFrame:
    """(owner, combination) where the owner's tokens hold the whole combination."""
    index = combinations.select("combination", F.size("combination").alias("n"), F.explode("combination").alias("token"))
    tokens = owners.select(owner, F.explode("tokens").alias("token"))
    found = tokens.join(index, "token").groupBy(owner, "combination", "n").agg(F.size(F.collect_set("token")).alias("found"))
    return found.where("found = n").select(owner, "combination")


def mine_combinations(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations (column ``combination``) that mean a blocked page.

    ``labelled`` has ``tokens`` and ``blocked``. Combinations below the
    support or confidence are dropped, and so are those that hold a smaller
    one. Without labelled or blocked pages there are none.
    """
    items = F.concat("tokens", F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array()))
    baskets = labelled.select(items.alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    blocking = mined.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
    found = blocking.select(F.array_sort("antecedent").alias("combination")).distinct()
    larger = _contained(found.withColumnRenamed("combination", "whole").withColumn("tokens", F.col("whole")), found, "whole")
    larger = larger.where("whole != combination").select(F.col("whole").alias("combination"))
    return found.join(larger, "combination", "left_anti")


def judge_urls(pages: DataFrame, rules: list[Rule], bad_words: list[str]) -> DataFrame:
    """page_id, host, path, rule (the listed rule, or null) and verdict.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Pages
    whose host holds one of ``bad_words`` are blocked, and are the labels that
    combinations are mined from, among pages that no listed rule decides. Every page gets
    a verdict; pages without URL are allowed. Repeated rows stay.
    """
    bad = F.array(*[F.lit(f"host:{w}") for w in bad_words])
    parts = with_url_parts(pages).withColumn("listed", listed_rule(rules))
    parts = parts.withColumn("labelled", F.arrays_overlap(url_tokens(), bad))
    open_pages = parts.where("listed is null").withColumn("tokens", url_tokens())
    combinations = mine_combinations(open_pages.select("tokens", F.col("labelled").alias("blocked")))
    blocked = _contained(open_pages, combinations, "page_id").select("page_id").distinct()
    mined = F.when(F.col("labelled") | F.col("mined"), "block").otherwise("allow")
    return parts.join(blocked.withColumn("mined", F.lit(True)), "page_id", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", mined).alias("verdict"),
    )
