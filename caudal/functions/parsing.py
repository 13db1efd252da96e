"""Tolerant typing of raw text: report dates and exact decimal measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.feeds import DECIMAL

# Accepted date shapes after trimming: day/month/year and ISO year-month-day,
# with one- or two-digit day and month and a four-digit year.
DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Accepted measure shape after trimming: optional sign, digits, optional fraction.
NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Text without white space of any kind (tabs, line ends, non-breaking spaces) at its ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def _typed(c: str | Column, parse: Callable[[Column], Column]) -> Column:
    """`parse` of the trimmed text; white space other than blanks is only looked for where that gives NULL."""
    return F.coalesce(parse(F.trim(_col(c))), parse(trim_space(c)))


def parse_date(c: str | Column) -> Column:
    """Date of a raw text, or NULL.

    Surrounding white space is trimmed; `D/M/YYYY` and `YYYY-M-D` must also be a
    real calendar date. Two-digit years, other separators and junk are NULL.
    """
    return _typed(c, lambda t: F.when(t.rlike(DMY_SHAPE), F.try_to_date(t, "d/M/yyyy"))
                  .when(t.rlike(ISO_SHAPE), F.try_to_date(t, "yyyy-M-d")))


def parse_decimal(c: str | Column) -> Column:
    """Exact decimal(28,9) of a raw text, or NULL.

    Only an optional sign, digits and an optional `.` fraction qualify; thousands
    separators, decimal commas, letters, blanks and values of 1e19 or more do not.
    """
    return _typed(c, lambda t: F.when(t.rlike(NUMBER_SHAPE), t.try_cast(DECIMAL)).cast(DECIMAL))


def date_class(c: str | Column) -> Column:
    """Class of a raw date text: dmy, iso, impossible, unrecognized or null."""
    raw = _col(c)
    t = trim_space(raw)
    is_dmy, is_iso = t.rlike(DMY_SHAPE), t.rlike(ISO_SHAPE)
    return (F.when(raw.isNull(), F.lit("null"))
            .when(is_dmy & F.try_to_date(t, "d/M/yyyy").isNotNull(), F.lit("dmy"))
            .when(is_iso & F.try_to_date(t, "yyyy-M-d").isNotNull(), F.lit("iso"))
            .when(is_dmy | is_iso, F.lit("impossible"))
            .otherwise(F.lit("unrecognized")))
