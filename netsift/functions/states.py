"""Connection-state grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsift.config import CONN_STATE_RULES


def collapse_conn_state(c, rules=CONN_STATE_RULES) -> Column:
    """Group of a connection state: the first rule ('contains' or 'equals'
    test, operand, group) that matches; otherwise the state itself. NULL stays
    NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for test, operand, group in rules:
        if test == "contains":
            cond = c.contains(operand)
        elif test == "equals":
            cond = c == operand
        else:
            raise ValueError(f"unknown state rule {test!r}")
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    return c if expr is None else expr.otherwise(c)
