"""Column expressions for extracting, rounding and formatting numbers."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat,
    concat_ws,
    format_number,
    format_string,
    get,
    greatest,
    lit,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    translate,
    when,
)

from selvedge.functions.binding import let

_NUMBER = r"\p{Nd}+(?:\.\p{Nd}+)?"
_ZERO_TOLERANCE = 1e-12


def first_number(text: Column | str) -> Column:
    """Extract the first unsigned number from free text, accepting any Unicode decimal digits. ``4,200`` returns 4."""
    matched = regexp_extract(text, _NUMBER, 0)
    return translate(matched, *_build_digit_translation()).try_cast("double")


def number_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(f"({_NUMBER})")), lit(0))


def two_places(value: Column) -> Column:
    """Round a double's exact binary value to two decimal places using half-even rounding.

    Spark's rounding functions use the double's decimal string, so they round 199/200 to 1.0 even though
    the stored value is below 0.995. ``format_number`` uses the binary value.
    """
    formatted = replace(format_number(value, 2), lit(","))
    return coalesce(formatted.try_cast("double"), value)


def stable_mean(value: Column | str) -> Column:
    """Compute the mean, treating near-zero results as zero to suppress floating-point cancellation error."""
    mean = avg(value)
    return when(F.abs(mean) <= _ZERO_TOLERANCE, 0.0).otherwise(mean)


def plain_decimal(value: Column) -> Column:
    """Format a double as the shortest round-trip decimal string without an exponent, e.g. ``4200.0``."""
    formatted = value.cast("string")
    return (
        when(value == float("inf"), "inf")
        .when(~formatted.contains("E"), formatted)
        .otherwise(
            concat_ws(
                "",
                when(value < 0, "-"),
                let(_shortest_scientific(F.abs(value)), _to_decimal_notation),
            )
        )
    )


def _shortest_scientific(value: Column) -> Column:
    # Older JVMs print more digits than necessary, so try lower precisions first.
    candidates = array(
        *(format_string(f"%.{precision}e", value) for precision in (14, 15, 16))
    )
    return get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )


def _to_decimal_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|e.*", "")
    exponent = substring_index(scientific, "e", -1).cast("int")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    decimal_text = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return regexp_replace(decimal_text, r"(\.\d+?)0*\z", "$1")


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents. Only the first two planes contain any."""
    digits = "".join(filter(str.isdecimal, map(chr, range(0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
