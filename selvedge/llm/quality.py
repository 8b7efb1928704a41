"""Document quality filtering on text statistics: two fixed rules, then a decision list learned from labels."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from selvedge.llm.batches import make_text_udf
from selvedge.llm.decision_list import Rule, first_matching_rule, learn_rules
from selvedge.llm.frames import sample_labelled_documents, with_struct_fields

_REPEAT_WINDOW = 8
# Maps each count column to the characters it counts.
_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_upper": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
    "n_punctuation": string.punctuation,
}
_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    *_CHARACTER_COUNTS,
)
# Lookup table by byte value: whether the byte starts a non-whitespace code point, then one flag per character count.
_BYTE_CLASSES = np.array(
    [
        [chr(byte) not in string.whitespace and not 0x80 <= byte < 0xC0]
        + [chr(byte) in characters for characters in _CHARACTER_COUNTS.values()]
        for byte in range(256)
    ],
    np.int64,
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full text, all zero if it is null or empty. Words split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by an 8-gram that occurs more
    than once in the text.
    """
    return with_struct_fields(
        docs,
        make_text_udf(_count, ", ".join(f"{name} long" for name in _COUNTS))("text"),
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
) -> list[Rule]:
    """Learn rules that reject documents like those labelled 0, from at most ``max_examples`` labelled documents.

    Examples are deduplicated on their label and features. Returns no rules unless both classes are present.
    """
    features = _feature_columns()
    sample_stats = with_statistics(
        sample_labelled_documents(docs, labels, label_col, max_examples)
    )
    examples = sample_stats.withColumns(features).select("label", *features).distinct()
    table = examples.orderBy(xxhash64(*examples.columns)).limit(max_examples).toArrow()
    is_rejected = ~table["label"].to_numpy().astype(bool)
    # Scale the minimum support with the sample size, so that more labels do not produce more rules that fit noise.
    min_support = max(2, len(table) // 2000)
    return learn_rules(
        {name: table[name].to_numpy() for name in features}, is_rejected, min_support
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: list[Rule],
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the ``with_statistics`` columns, plus ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` flags text that is too short (including null text) or too repetitive. ``rejected_by`` is the first
    matching rule, or null. A document is kept if it passes both checks. Rows are evaluated independently.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    check_columns = {
        "base_failed": base_failed,
        "rejected_by": first_matching_rule(rules, _feature_columns()),
    }
    checked_docs = with_statistics(docs).withColumns(check_columns)
    return checked_docs.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features available to rules, as expressions over the count columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "words": col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "upper_case_share": ratio("n_upper", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
    }


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASSES
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        n_dup_lines,
        *char_counts.tolist(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        map(b" ".join, zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return _REPEAT_WINDOW + int(
        np.minimum(np.diff(repeat_starts), _REPEAT_WINDOW).sum()
    )
