"""Address functions: IPv6 masking and octet splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsift.functions.parse import digits_at_ends

MASKED_ADDRESS = "0.0.0.0"


def mask_ipv6(c) -> Column:
    """Any address containing ':' becomes 0.0.0.0; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.contains(":"), F.lit(MASKED_ADDRESS)).otherwise(c)


def octet(c, i: int) -> Column:
    """Piece ``i`` (1-based) of a masked address split on '.', as an int if it
    is digits within 32-bit range, else NULL. No range check: '999' is 999.
    (An escaped character is split on directly; any other pattern would be
    compiled anew for every row.)"""
    c = F.col(c) if isinstance(c, str) else c
    piece = F.get(F.split(mask_ipv6(c), r"\."), i - 1)
    return F.when(digits_at_ends(piece), piece.try_cast("int"))


def octet_columns(name: str, source=None) -> list[Column]:
    """Four octet columns ``<name>_1`` .. ``<name>_4`` of address column ``name``."""
    src = F.col(name) if source is None else source
    return [octet(src, i).alias(f"{name}_{i}") for i in range(1, 5)]
