"""Data-driven column pruning.

All three rules (constant, placeholder-heavy, NULL-heavy among benign rows)
are judged together from one aggregate over the table, so pruning costs one
scan whatever the number of columns; only that one row of statistics reaches
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.config import BENIGN_CODE, BENIGN_NULL_FRACTION, LABEL, PLACEHOLDER, SENTINEL_PERCENT
from netsift.operators.columns import col
from netsift.session import local_table

REPORT_SCHEMA = (
    "column_name string, constant boolean, sentinel_heavy boolean, "
    "benign_null_heavy boolean, dropped boolean"
)


@dataclass(frozen=True)
class ColumnVerdict:
    column_name: str
    constant: bool
    sentinel_heavy: bool
    benign_null_heavy: bool
    dropped: bool


@dataclass(frozen=True)
class PruneProfile:
    """Statistics the pruning rules need, learned in one aggregate."""

    rows: int
    label_rows: int
    class_counts: dict
    verdicts: tuple

    @property
    def dropped(self) -> list[str]:
        return [v.column_name for v in self.verdicts if v.dropped]


def judge_column(
    name: str, rows: int, label_rows: int, present: int, same: bool, tokens: int | None, benign_nulls: int,
    percent: float = SENTINEL_PERCENT, fraction: float = BENIGN_NULL_FRACTION, keep=(LABEL,),
) -> ColumnVerdict:
    """The three rules for a column with ``present`` non-NULL values, which are
    all the ``same`` or not, ``tokens`` placeholders (None if it holds no text)
    and ``benign_nulls`` NULLs among ``label_rows`` benign rows."""
    constant = rows > 0 and (present == 0 or (present == rows and same))
    sentinel = tokens is not None and rows > 0 and Fraction(tokens, rows) > Fraction(str(percent)) / 100
    benign_null = label_rows > 0 and Fraction(benign_nulls, label_rows) > Fraction(str(fraction))
    return ColumnVerdict(name, constant, sentinel, benign_null, (constant or sentinel or benign_null) and name not in keep)


def column_statistics(df: DataFrame, label: str = LABEL, benign=BENIGN_CODE, token: str = PLACEHOLDER) -> DataFrame:
    """What the pruning rules need to know of each column, one row per column.

    Statistics of several tables add up (:func:`judge_statistics`), so a table
    that grows by parts needs each part to be read once only.
    """
    is_benign = col(label) == F.lit(benign)
    parts = []
    for i, field in enumerate(df.schema.fields):
        c = col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        value = (c + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else c).cast("string")  # -0.0 equals 0.0
        parts.append(F.struct(
            F.lit(i).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_benign).alias("label_rows"),
            F.count(c).alias("present"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (F.count_if(c == F.lit(token)) if is_text else F.lit(None).cast("bigint")).alias("tokens"),
            F.count_if(is_benign & c.isNull()).alias("benign_nulls"),
        ))
    return df.agg(F.array(*parts).alias("columns")).select(F.inline("columns"))


def judge_statistics(statistics: DataFrame) -> tuple[int, list[ColumnVerdict]]:
    """Rows and verdicts over all tables whose column statistics are given."""
    sums = ("rows", "label_rows", "present", "tokens", "benign_nulls")
    merged = statistics.groupBy("position", "column_name").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("low").eqNullSafe(F.max("high")).alias("same")
    )
    found = sorted(merged.collect())
    return (found[0]["rows"] if found else 0), [
        judge_column(r["column_name"], r["rows"], r["label_rows"], r["present"], r["same"], r["tokens"], r["benign_nulls"]) for r in found
    ]


def profile_for_pruning(
    df: DataFrame,
    label: str = LABEL,
    benign=BENIGN_CODE,
    token: str = PLACEHOLDER,
    percent: float = SENTINEL_PERCENT,
    fraction: float = BENIGN_NULL_FRACTION,
    keep=(LABEL,),
    classes=(),
) -> PruneProfile:
    """Learn which columns the three rules drop, plus rows per listed class.

    constant: exactly one distinct value counting NULL (all-NULL is constant,
    one value plus NULL is not, an empty table has none). sentinel_heavy: a
    text column with strictly more than ``percent`` % of all rows equal to
    ``token``. benign_null_heavy: strictly more than ``fraction`` of the
    ``label == benign`` rows are NULL (never when there are none). Columns in
    ``keep`` are never dropped.
    """
    is_benign = col(label) == F.lit(benign)
    # A column is constant if every row equals any one of them. Counting that is much
    # cheaper than the least and greatest text of each column.
    example = df.first()
    exprs = [F.count(F.lit(1)).alias("rows"), F.count_if(is_benign).alias("label_rows")]
    for k in classes:
        exprs.append(F.count_if(col(label) == F.lit(k)).alias(f"class_{k}"))
    names = df.columns
    for i, c in enumerate(names):
        exprs.append(F.count(col(c)).alias(f"nn_{i}"))
        if example is not None and example[i] is not None:
            exprs.append(F.count_if(col(c) != F.lit(example[i]).cast(df.schema[c].dataType)).alias(f"other_{i}"))
        if isinstance(df.schema[c].dataType, T.StringType):
            exprs.append(F.count_if(col(c) == F.lit(token)).alias(f"tok_{i}"))
        exprs.append(F.count_if(is_benign & col(c).isNull()).alias(f"bn_{i}"))
    row = df.agg(*exprs).first().asDict()
    rows, label_rows = row["rows"], row["label_rows"]
    verdicts = tuple(
        judge_column(c, rows, label_rows, row[f"nn_{i}"], row.get(f"other_{i}") == 0, row.get(f"tok_{i}"), row[f"bn_{i}"], percent, fraction, keep)
        for i, c in enumerate(names)
    )
    return PruneProfile(rows, label_rows, {k: row[f"class_{k}"] for k in classes}, verdicts)


def prune_report(df: DataFrame, profile: PruneProfile) -> DataFrame:
    """The verdicts as a table, one row per column in column order."""
    return local_table(
        df.sparkSession, [(v.column_name, v.constant, v.sentinel_heavy, v.benign_null_heavy, v.dropped) for v in profile.verdicts],
        REPORT_SCHEMA,
    )


def _drop_by(df: DataFrame, rule: str, **kwargs) -> DataFrame:
    profile = profile_for_pruning(df, **kwargs)
    drop = [v.column_name for v in profile.verdicts if getattr(v, rule) and v.column_name not in kwargs.get("keep", (LABEL,))]
    return df.drop(*drop)


def drop_constant(df: DataFrame, keep=(LABEL,), label: str = LABEL) -> DataFrame:
    """Drop columns with exactly one value, NULL counted as a value."""
    return _drop_by(df, "constant", keep=keep, label=label)


def drop_sentinel_heavy(df: DataFrame, token: str = PLACEHOLDER, percent: float = SENTINEL_PERCENT,
                        keep=(LABEL,), label: str = LABEL) -> DataFrame:
    """Drop text columns where strictly more than ``percent`` % of rows hold ``token``."""
    return _drop_by(df, "sentinel_heavy", token=token, percent=percent, keep=keep, label=label)


def drop_null_heavy(df: DataFrame, label: str = LABEL, value=BENIGN_CODE,
                    fraction: float = BENIGN_NULL_FRACTION, keep=(LABEL,)) -> DataFrame:
    """Drop columns NULL in strictly more than ``fraction`` of the rows of one class."""
    return _drop_by(df, "benign_null_heavy", label=label, benign=value, fraction=fraction, keep=keep)
