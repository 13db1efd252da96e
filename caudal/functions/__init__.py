"""Column expressions built from Spark's built-in functions (JVM side, codegen)."""

from caudal.functions.parsing import date_class, parse_date, parse_decimal
from caudal.functions.names import normalize_name
from caudal.functions.time import timestamp_literal, utc_day, whole_minutes_between

__all__ = [
    "date_class", "parse_date", "parse_decimal", "normalize_name",
    "timestamp_literal", "utc_day", "whole_minutes_between",
]
