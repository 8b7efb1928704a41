"""Column expressions for cleaning, tokenizing and concatenating free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substring,
    translate,
)

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
COMMENT_LIMIT = 2000
_UUID = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def labelled(label: str, text: Column | str) -> Column:
    """Format as ``"<label>: <text>"``, treating null text as empty."""
    return concat_ws("", lit(f"{label}: "), text)


def lines(*texts: Column | str) -> Column:
    """Join strings or arrays of strings with newlines, skipping nulls."""
    return concat_ws("\n", *texts)


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def is_uuid(text: Column | str) -> Column:
    return rlike(text, lit(_UUID))


def clean_comment(text: Column | str) -> Column:
    """Sanitize an audit log comment: drop NULs, replace line breaks with spaces and truncate to ``COMMENT_LIMIT``."""
    return substring(translate(text, "\r\n\0", "  "), 1, COMMENT_LIMIT)


def remove_directives(text: Column | str) -> Column:
    """Remove ``«...»`` directives embedded in model output, then strip whitespace."""
    # The second alternative consumes an unclosed directive in a single match, which keeps the search linear.
    return strip(regexp_replace(text, r"«[^»]*+»|(«[^»]*+)", "$1"))


def remove_guillemets(text: Column | str) -> Column:
    """Remove delimiters left by malformed directives, then strip whitespace."""
    return strip(translate(text, "«»", ""))
