"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400
# Epoch seconds of the years 1 to 9999; others have no date or hour.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _dated(seconds) -> Column:
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def epoch_seconds(c, data_type: T.DataType) -> Column:
    """Seconds since 1970-01-01 UTC as double, for a timestamp column.

    A timestamp without time zone is read as UTC wall-clock time.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, c) / F.lit(1_000_000.0)
    return F.unix_micros(c) / F.lit(1_000_000.0)


def utc_date(seconds) -> Column:
    """UTC calendar date of epoch seconds; NULL outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_dated(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_hour_start(seconds) -> Column:
    """Start of the UTC hour of epoch seconds, as a timestamp without time zone;
    NULL outside the years 1 to 9999."""
    hour = F.floor(_dated(seconds) / 3600) * 3600
    return F.timestamp_add("SECOND", hour.cast("bigint"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
