"""Port classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsift.config import PORT_CLASSES, UNKNOWN_PORT_CLASS


def bucket_port(c, classes=PORT_CLASSES, unknown: str = UNKNOWN_PORT_CLASS) -> Column:
    """Class of an integer port: the first (name, low, high) range holding it,
    bounds inclusive; NULL or out of every range gives ``unknown``."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for name, low, high in classes:
        cond = (c >= low) & (c <= high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(unknown)
