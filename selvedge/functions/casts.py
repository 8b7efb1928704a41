"""Strict casts for string columns in raw feeds. Invalid values become null.

Spark's built-in casts are too permissive for validation: they parse ``1d`` as a number, ``2025`` as a date and
``10:30`` as a timestamp on the current day. Each function here validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    rlike,
    substr,
    substring,
    when,
)

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|inf|infinity))"
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return rlike(text, lit(rf"\A\s*+{pattern}\s*+\z"))


def as_int(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(_matches_pattern(text, _INTEGER), _to_column(text).try_cast("int"))


def as_double(text: Column | str) -> Column:
    """Parse a decimal number with an optional sign and exponent. NaN and Infinity are also accepted."""
    return when(_matches_pattern(text, _NUMBER), _to_column(text).try_cast("double"))


def as_date(text: Column | str) -> Column:
    """Parse an ISO date, ignoring any time component."""
    return when(
        _matches_pattern(text, rf"{_DATE}(?s:[T ].*)?"),
        _to_column(text).try_cast("date"),
    )


def as_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or timestamp. Values without an offset are UTC, regardless of the session time zone."""
    trimmed = btrim(text, lit(" \t\n\v\f\r"))
    # The first 16 characters cover the date, hour and minute. Fill in the seconds and offset if they are missing.
    prefix = substring(concat(trimmed, lit("T00:00")), 1, 16)
    suffix = substr(trimmed, lit(17))
    default_seconds = when(~suffix.startswith(":"), ":00")
    default_offset = when(
        ~(suffix.endswith("Z") | suffix.contains("+") | suffix.contains("-")), "Z"
    )
    normalized = concat_ws("", prefix, default_seconds, suffix, default_offset)
    return when(
        _matches_pattern(text, rf"{_DATE}(?:[T ]{_TIME}{_OFFSET}?)?"),
        normalized.try_cast("timestamp"),
    )


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text
