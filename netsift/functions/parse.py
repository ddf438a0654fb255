"""Strict text-to-number parsing.

A value is a number only if its whole text has the number's form; anything
else (the '-' placeholder, padding, a decimal point in an integer field, an
integer out of 32-bit range) becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional decimal point and fraction. (\z is the very end;
# $ would allow a line end after it.)
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_at_ends(c: Column) -> Column:
    """Whether the text begins and ends with a digit. Of such texts, a cast to an
    integer type takes those of digits only: else it allows just a sign and blanks,
    at the ends. Cheaper than matching a pattern."""
    return (c >= "0") & (c < ":") & _ends_with_digit(c)


def _ends_with_digit(c: Column) -> Column:
    return F.substring(c, -1, 1).between("0", "9")


def _may_be_integer(c: Column) -> Column:
    """The same with an optional minus. Decimals are told apart here, because a failing
    cast is slow."""
    return (((c >= "0") & (c < ":")) | c.startswith("-")) & _ends_with_digit(c) & ~c.contains(".")


def strict_int(c) -> Column:
    """32-bit integer if the text is an optional minus and digits in range, else NULL."""
    c = _col(c)
    return F.when(_may_be_integer(c), c.try_cast("int"))


def strict_bigint(c) -> Column:
    """64-bit integer if the text is an optional minus and digits in range, else NULL."""
    c = _col(c)
    return F.when(_may_be_integer(c), c.try_cast("bigint"))


def strict_double(c) -> Column:
    """Double if the text is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_as(c, data_type: str) -> Column:
    """Parse text as ``data_type`` ('int', 'bigint', 'double' or 'string')."""
    if data_type == "int":
        return strict_int(c)
    if data_type == "bigint":
        return strict_bigint(c)
    if data_type == "double":
        return strict_double(c)
    if data_type == "string":
        return _col(c).cast("string")
    raise ValueError(f"unsupported type {data_type!r}")
