"""Flag collapsing: replace a flag string by the first listed flag it holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_flag(c, flags) -> Column:
    """The first flag, in list order, that occurs in the value (literal,
    case-sensitive); else the value itself. NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for flag in flags:
        cond = F.instr(c, flag) > 0
        expr = F.when(cond, F.lit(flag)) if expr is None else expr.when(cond, F.lit(flag))
    return c if expr is None else expr.otherwise(c)


def flag_group(c, benign_flags, malicious_flags, benign_label: str, malicious_label: str) -> Column:
    """``benign_label`` for a value equal to a benign flag, ``malicious_label``
    for one equal to a malicious flag, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isin(list(benign_flags)), F.lit(benign_label))
        .when(c.isin(list(malicious_flags)), F.lit(malicious_label))
        .otherwise(F.lit(None).cast("string"))
    )
