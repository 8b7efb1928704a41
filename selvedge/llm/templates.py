"""Convert text to templates: token sequences with numbers, names and units replaced by typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    upper,
    when,
    zip_with,
)

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

# Matches a run of letters, a number with optional inner separators, or a percent or currency sign.
_TOKEN = r"[\p{L}\p{M}]++|\p{Nd}++(?:[.,]\p{Nd}++)*+|[%\p{Sc}]"
_ONES = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_COMPOUND_NUMBERS = [tens + ones for tens in _TENS for ones in _ONES]
_NUMBER_WORDS = [
    "zero",
    *_ONES,
    *_TEENS,
    *_TENS,
    *_COMPOUND_NUMBERS,
    "hundred",
    "thousand",
    "million",
]
# Units of length, mass, volume, time and currency: regular plurals first, then irregular forms and abbreviations.
_COUNTED_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram kilogram ounce
    pound ton tonne milliliter millilitre liter litre cup pint quart gallon second minute hour day week month year cent
    dollar euro rupee degree
""".split()
_OTHER_UNITS = """
    inch inches foot feet yen percent mm cm m km ft mg g kg oz lb lbs ml sec min hr hrs mph % $ € £ ¥
""".split()
_UNITS = [*_COUNTED_UNITS, *(unit + "s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]
# Common sentence-initial words, which are not treated as names when capitalised.
_SENTENCE_OPENERS = """
    a after all an and are as at be before but by calculate can compute did do does each every find for from he her his
    how if in is it of on she since so solve suppose that the their then there these they this to was we what when where
    which while who why with you
""".split()
# Matches a space or hyphen inside a multi-word name or number. Each pattern runs its cheapest lookaround first.
_IN_NAME = rf"(?=\p{{Lu}}\p{{Ll}})(?<=\p{{Lu}}\p{{Ll}}{{1,30}}.)(?<!\b(?i:{'|'.join(_SENTENCE_OPENERS)}).)"
_IN_NUMBER = rf"(?<=ty.)(?<=\b(?i:{'|'.join(_TENS)}).)(?=(?:{'|'.join(_ONES)})\b)"
_GAP_IN_VALUE = rf"[ -](?:{_IN_NAME}|{_IN_NUMBER})"


def text_variants(text: Column) -> Column:
    """Return the text and, if it has multi-word values like "Mary Ann" or "forty-two", a variant with each merged.

    Both are needed, since adjacent capitalised words may also be two separate names.
    """
    return array_distinct(array(text, regexp_replace(text, _GAP_IN_VALUE, "")))


def tokenise(text: Column) -> Column:
    """Extract numbers, words and unit symbols, dropping whitespace and punctuation. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN), 0)


def lowercase_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: lower(token))


def build_template(tokens: Column, values: Column) -> Column:
    """Map each token to its placeholder, or else its lower-case value. Mixed-case words are treated as names."""

    def normalise_token(token: Column, value: Column) -> Column:
        return (
            when(((value >= "0") & (value < ":")) | value.isin(_NUMBER_WORDS), NUMBER)
            .when(value.isin(_UNITS), UNIT)
            .when(
                (token != value)
                & ~value.isin(_SENTENCE_OPENERS)
                & (token != upper(token)),
                NAME,
            )
            .otherwise(value)
        )

    return zip_with(tokens, values, normalise_token)
