"""Shrinking a flag-string feature (connection history) to a few labels.

Fit works on a histogram (value, n) of the column, never on rows: the flag
passes and every frequency round are computed on counts. The first rare-label
round runs in Spark over the whole histogram; it leaves at most 100/t labels
(t the first threshold in percent, so at most 10,000 for 0.01 %), which is
the only state that reaches the driver. Later rounds run on that bounded
table. Transform is one column expression over the rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.config import (
    BENIGN_HISTORY_FLAGS,
    BENIGN_MERGED_LABEL,
    MALICIOUS_HISTORY_FLAGS,
    MALICIOUS_MERGED_LABEL,
    MAX_CATEGORY_LABELS,
    RARE_THRESHOLDS_PERCENT,
)
from netsift.functions.flags import first_flag, flag_group


class CardinalityError(RuntimeError):
    """No threshold brought a column down to the allowed number of labels."""


@dataclass(frozen=True)
class FlagRules:
    malicious: tuple = MALICIOUS_HISTORY_FLAGS
    benign: tuple = BENIGN_HISTORY_FLAGS
    benign_label: str = BENIGN_MERGED_LABEL
    malicious_label: str = MALICIOUS_MERGED_LABEL

    def group(self, c: Column) -> Column:
        """Merged label of a rare value: B for a benign flag, M for a malicious one, else NULL."""
        return flag_group(c, self.benign, self.malicious, self.benign_label, self.malicious_label)

    def group_value(self, v):
        if v in self.benign:
            return self.benign_label
        if v in self.malicious:
            return self.malicious_label
        return None


@dataclass(frozen=True)
class CollapseModel:
    """Both flag passes: malicious flags first, then benign flags only when
    the first pass leaves more than ``limit`` labels."""

    rules: FlagRules
    second_pass: bool
    pass1_labels: int

    def pass1(self, c) -> Column:
        return first_flag(c, self.rules.malicious)

    def pass2(self, c) -> Column:
        p1 = self.pass1(c)
        return first_flag(p1, self.rules.benign) if self.second_pass else p1


@dataclass(frozen=True)
class ReductionModel:
    """Rare-label rounds learned on the collapsed labels."""

    collapse: CollapseModel
    survivors: tuple  # collapsed labels that stay themselves in round 1
    final_of: tuple  # (round-1 label, final label) pairs
    rounds: int
    total: int

    def round1(self, c) -> Column:
        p2 = self.collapse.pass2(c)
        kept = [s for s in self.survivors if s is not None]
        return F.when(p2.isin(kept), p2).otherwise(self.collapse.rules.group(p2)) if kept else self.collapse.rules.group(p2)

    def transform(self, c) -> Column:
        """Final label of each value; NULL where merging left no label."""
        r1 = self.round1(c)
        by_final: dict = {}
        for src, dst in self.final_of:
            if src is not None and dst is not None:
                by_final.setdefault(dst, []).append(src)
        expr = None
        for dst, sources in sorted(by_final.items()):
            cond = r1.isin(sources)
            expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
        return F.lit(None).cast("string") if expr is None else expr.otherwise(F.lit(None).cast("string"))

    def apply(self, df: DataFrame, source: str, target: str, missing: str | None = None) -> DataFrame:
        """Adds (or replaces) ``target`` with the final label of ``source``.

        Each step is its own named column, so every flag pass is evaluated
        once per row rather than once per reference in the next step.
        """
        rules = self.collapse.rules
        kept = [s for s in self.survivors if s is not None]
        h1 = df.withColumn("_h1", first_flag(F.col(source), rules.malicious))
        h2 = h1.withColumn("_h2", first_flag(F.col("_h1"), rules.benign) if self.collapse.second_pass else F.col("_h1"))
        merged = rules.group(F.col("_h2"))
        h3 = h2.withColumn("_h3", F.when(F.col("_h2").isin(kept), F.col("_h2")).otherwise(merged) if kept else merged)
        final = self._final(F.col("_h3"))
        if missing is not None:
            final = F.coalesce(final, F.lit(missing))
        return h3.withColumn(target, final).drop("_h1", "_h2", "_h3")

    def _final(self, r1: Column) -> Column:
        by_final: dict = {}
        for src, dst in self.final_of:
            if src is not None and dst is not None:
                by_final.setdefault(dst, []).append(src)
        expr = None
        for dst, sources in sorted(by_final.items()):
            cond = r1.isin(sources)
            expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
        return F.lit(None).cast("string") if expr is None else expr.otherwise(F.lit(None).cast("string"))

    @property
    def labels(self) -> list:
        return sorted({dst for _, dst in self.final_of}, key=lambda v: (v is None, v))


def fit_collapse(hist: DataFrame, value: str = "value", n: str = "n", rules: FlagRules = FlagRules(),
                 limit: int = MAX_CATEGORY_LABELS) -> tuple[CollapseModel, int]:
    """Decide whether the benign pass runs: count the labels (NULL counted)
    left by the malicious pass. Returns the model and the total row count."""
    p1 = hist.groupBy(first_flag(F.col(value), rules.malicious).alias("label")).agg(F.sum(n).alias("n"))
    row = p1.agg(F.count(F.lit(1)).alias("labels"), F.sum("n").alias("total")).first()
    labels, total = int(row["labels"]), int(row["total"] or 0)
    return CollapseModel(rules, labels > limit, labels), total


def rare_round(hist: DataFrame, threshold: float, total: int, rules: FlagRules,
               label: str = "label", n: str = "n") -> DataFrame:
    """One merging round over a label histogram: (label, n, frequency,
    new_label). frequency = n / total * 100; strictly below ``threshold`` a
    label becomes B, M or NULL, at or above it stays."""
    freq = F.col(n) / F.lit(total) * 100
    return hist.select(
        F.col(label).alias("label"),
        F.col(n).alias("n"),
        freq.alias("frequency"),
        F.when(freq < F.lit(threshold), rules.group(F.col(label))).otherwise(F.col(label)).alias("new_label"),
    )


def fit_reduction(hist: DataFrame, value: str = "value", n: str = "n", rules: FlagRules = FlagRules(),
                  thresholds=RARE_THRESHOLDS_PERCENT, limit: int = MAX_CATEGORY_LABELS,
                  collapse: CollapseModel | None = None, total: int | None = None) -> ReductionModel:
    """Learn the collapse and the rare-label rounds from a histogram.

    Rounds use thresholds in rising order; the first always runs; fitting
    stops after the first round leaving at most ``limit`` labels (NULL
    counted) and fails if none does. A caller that already knows the number
    of first-pass labels and the row total passes ``collapse`` and ``total``.
    """
    if collapse is None or total is None:
        collapse, total = fit_collapse(hist, value, n, rules, limit)
    if total == 0:
        return ReductionModel(collapse, (), (), 1, 0)
    thresholds = list(thresholds)
    t1 = thresholds[0]
    h2 = hist.groupBy(collapse.pass2(F.col(value)).alias("label")).agg(F.sum(n).alias("n"))
    first = rare_round(h2, t1, total, rules)
    survived = F.col("new_label").eqNullSafe(F.col("label")) & (F.col("frequency") >= F.lit(t1))
    # Survivors each hold at least t1 % of the rows, so there are at most
    # 100 / t1 of them; rare labels collapse into at most three groups.
    small = first.groupBy(
        F.when(survived, F.col("label")).alias("kept"),
        survived.alias("survived"),
        F.col("new_label"),
    ).agg(F.sum("n").alias("n"))
    bound = int(100 / t1) + 3
    rows = small.limit(bound + 1).collect()
    if len(rows) > bound:
        raise RuntimeError("rare-label histogram exceeds its proven bound")
    survivors = tuple(sorted({r["kept"] for r in rows if r["survived"]}, key=lambda v: (v is None, v)))
    counts: Counter = Counter()
    for r in rows:
        counts[r["new_label"]] += r["n"]
    mapping = {lab: lab for lab in counts}  # round-1 label -> current label
    rounds = 1
    current = counts
    for t in thresholds[1:]:
        if len(current) <= limit:
            break
        step = {}
        for lab, cnt in current.items():
            step[lab] = rules.group_value(lab) if cnt / total * 100 < t else lab
        merged: Counter = Counter()
        for lab, cnt in current.items():
            merged[step[lab]] += cnt
        mapping = {src: step[dst] for src, dst in mapping.items()}
        current = merged
        rounds += 1
    if len(current) > limit:
        raise CardinalityError(
            f"{len(current)} labels remain after the last threshold {thresholds[-1]}%, more than {limit}"
        )
    return ReductionModel(collapse, survivors, tuple(sorted(mapping.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))), rounds, total)
