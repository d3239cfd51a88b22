"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_week(ts: Column) -> Column:
    """Monday of the UTC week of a timestamp."""
    return F.trunc(utc_day(ts), "week")


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def hour_number(ts: Column) -> Column:
    """Whole UTC hours since the epoch, as a bigint bucket key."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))


def date_label(ts: Column) -> Column:
    """Short month-day label of the UTC date, e.g. ``Apr-5``: English month, unpadded day, no year."""
    return F.date_format(utc_day(ts), "MMM-d")
