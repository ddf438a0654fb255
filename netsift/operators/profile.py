"""Profiling aggregates.

Per-column statistics are computed for all columns in one aggregate (one scan)
and returned in long form, one row per column, so the result has a fixed
schema whatever the input's width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.operators.columns import col
from netsift.session import local_table


def long_form(one_row: DataFrame, names, value_type: str, value_name: str,
              with_position: bool = False) -> DataFrame:
    """Turn a one-row frame with columns v0..vN into rows (column_name, value)."""
    items = []
    for i, name in enumerate(names):
        fields = [F.lit(name).alias("column_name"), F.col(f"v{i}").cast(value_type).alias(value_name)]
        if with_position:
            fields.insert(0, F.lit(i + 1).alias("position"))
        items.append(F.struct(*fields))
    if not items:
        schema = "column_name string, " + f"{value_name} {value_type}"
        if with_position:
            schema = "position int, " + schema
        return local_table(one_row.sparkSession, [], schema)
    return one_row.select(F.inline(F.array(*items)))


def per_column(df: DataFrame, exprs, value_type: str, value_name: str, names=None,
               with_position: bool = False) -> DataFrame:
    """One aggregate over ``df`` with one expression per column, in long form."""
    names = list(df.columns if names is None else names)
    exprs = list(exprs)
    one_row = df.agg(*[e.alias(f"v{i}") for i, e in enumerate(exprs)]) if exprs else df.limit(0)
    return long_form(one_row, names, value_type, value_name, with_position)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def class_counts(df: DataFrame, c: str) -> DataFrame:
    """Rows per value of ``c``; as with a count of the column itself, the NULL
    group reports 0."""
    return df.groupBy(col(c)).agg(F.count(col(c)).alias("count"))


def distinct_values(df: DataFrame, c: str) -> DataFrame:
    """Distinct values of ``c``, NULL included."""
    return df.select(col(c)).distinct()


def distinct_with_null(c) -> Column:
    """Exact distinct count in which NULL counts as one more value."""
    c = col(c) if isinstance(c, str) else c
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def distinct_counts(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, n_distinct), NULL counted as a value, in one aggregate."""
    cols = list(df.columns if cols is None else cols)
    return per_column(df, [distinct_with_null(c) for c in cols], "bigint", "n_distinct", cols)


def high_cardinality(df: DataFrame, cols=None, limit: int = 5) -> DataFrame:
    """Columns with strictly more than ``limit`` distinct values (NULL counted)."""
    return distinct_counts(df, cols).where(F.col("n_distinct") > limit)


def has_n_distinct(df: DataFrame, c: str, n: int) -> bool:
    """Whether ``c`` has exactly ``n`` distinct values, looking at most at n+1."""
    return df.select(col(c)).distinct().limit(n + 1).count() == n


def sentinel_count(df: DataFrame, c: str, token: str) -> Column:
    """Rows equal to ``token``; 0 for a non-text column."""
    if isinstance(df.schema[c].dataType, T.StringType):
        return F.count_if(col(c) == F.lit(token))
    return F.lit(0).cast("bigint")


def sentinel_rates(df: DataFrame, token: str = "-") -> DataFrame:
    """(column_name, percent): 100 * rows equal to ``token`` / all rows."""
    rows = F.count(F.lit(1))
    exprs = [F.try_divide(F.lit(100) * sentinel_count(df, c, token), rows) for c in df.columns]
    return per_column(df, exprs, "double", "percent")


def frequency_table(df: DataFrame, c: str, value_name: str | None = None) -> DataFrame:
    """(value, count, frequency): frequency = count / all rows * 100, NULL a group.

    The total is the sum of the (small) count table, broadcast back as one
    row, so the rows are read and shuffled once and no window spans the table.
    """
    value_name = value_name or c
    counts = df.groupBy(col(c).alias(value_name)).agg(F.count(F.lit(1)).alias("count"))
    return with_share(counts, "count", "frequency")


def with_share(counts: DataFrame, count_col: str, share_name: str, by=()) -> DataFrame:
    """Adds ``share_name`` = count / total of its ``by`` group * 100 (doubles,
    in that order); the totals are an aggregate of the count table itself."""
    by = list(by)
    totals = counts.groupBy(*[col(b) for b in by]).agg(F.sum(col(count_col)).alias("_total"))
    # Without groups the totals are a single row: every count row meets it once.
    joined = counts.join(F.broadcast(totals), by) if by else counts.crossJoin(F.broadcast(totals))
    return joined.select(*counts.columns, (col(count_col) / F.col("_total") * 100).alias(share_name))


def class_null_rates(df: DataFrame, label: str, value) -> DataFrame:
    """(column_name, fraction): NULLs per column among rows of one class; NULL
    fraction when the class has no rows."""
    rows = df.where(col(label) == F.lit(value))
    n = F.count(F.lit(1))
    exprs = [F.try_divide(F.count_if(col(c).isNull()).cast("double"), n) for c in df.columns]
    return per_column(rows, exprs, "double", "fraction", df.columns)


def missing_expr(df: DataFrame, c: str) -> Column:
    """Missing test: NULL, or NaN in a float or double column."""
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        return col(c).isNull() | F.isnan(col(c))
    return col(c).isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_missing): NULL values, and NaN in floating columns."""
    return per_column(df, [F.count_if(missing_expr(df, c)) for c in df.columns], "bigint", "n_missing")


def deduplicate(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (NULLs compare equal)."""
    return df.dropDuplicates()


def order_by_count(counts: DataFrame, count_col: str = "count", value_cols=None) -> DataFrame:
    """Largest count first; ties by the value columns ascending, NULL last."""
    value_cols = [c for c in counts.columns if c != count_col] if value_cols is None else list(value_cols)
    return counts.orderBy(F.col(count_col).desc(), *[col(c).asc_nulls_last() for c in value_cols])


def preview(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
