"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 86_400_000_000


def to_micros(moment: datetime) -> int:
    """Microseconds since the epoch; a naive datetime is taken as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal for an instant, exact to the microsecond."""
    return F.timestamp_micros(F.lit(to_micros(moment)))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, rounded down (60 min 59 s is 60)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(_MICROS_PER_MINUTE))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
