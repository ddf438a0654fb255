"""Data checks.

Each check returns a small table of its findings; the caller decides whether
a failure warns or raises (``enforce``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.profile import missing_expr

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """A check that must pass did not."""


def enforce(ok: bool, message: str, raise_on_failure: bool) -> bool:
    """Raise, or log a warning, when ``ok`` is false; returns ``ok``."""
    if not ok:
        if raise_on_failure:
            raise ValidationError(message)
        log.warning(message)
    return ok


def check_columns(columns, required):
    """Rows (column_name, present) for every required name, and whether all
    are present. Extra columns are allowed."""
    have = set(columns)
    rows = [(c, c in have) for c in required]
    return rows, all(p for _, p in rows)


def check_classes(counts: dict, expected) -> list[tuple]:
    """Rows (label, n, passed) for the expected class codes; passed if n > 0."""
    return [(int(k), int(counts.get(k, 0)), int(counts.get(k, 0)) > 0) for k in expected]


def check_types(df: DataFrame, allowed) -> list[tuple]:
    """Rows (column_name, data_type, passed) for every column."""
    return [(f.name, f.dataType.simpleString(), f.dataType.simpleString() in allowed) for f in df.schema.fields]


def check_cardinality(counts: dict, limit: int, expected) -> list[tuple]:
    """Rows (column_name, n_distinct, over_limit, expected, passed): the set
    of columns over ``limit`` must equal ``expected`` exactly."""
    expected = set(expected)
    return [
        (c, int(n), n > limit, c in expected, (n > limit) == (c in expected))
        for c, n in counts.items()
    ]


def model_ready_metrics(df: DataFrame) -> DataFrame:
    """One-row table of missing-value counts (NULL, or NaN in floating
    columns) per column, named as the columns."""
    return df.agg(*[F.count_if(missing_expr(df, c)).alias(c) for c in df.columns])


def check_model_ready(df: DataFrame, missing: dict | None = None, allowed=("int",)) -> list[tuple]:
    """Rows (column_name, data_type, n_missing, passed): every column of an
    ``allowed`` type and without NULL or NaN. ``missing`` may hold counts already
    observed."""
    if missing is None:
        missing = model_ready_metrics(df).first().asDict()
    return [
        (f.name, f.dataType.simpleString(), int(missing[f.name]),
         f.dataType.simpleString() in allowed and int(missing[f.name]) == 0)
        for f in df.schema.fields
    ]
