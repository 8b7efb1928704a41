"""Sentence-based license detection (German, Manabe and Inoue, 2010), using only column expressions."""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from selvedge.functions.binding import let
from selvedge.llm.frames import with_struct_fields
from selvedge.llm.license_rules import (
    CATEGORIES,
    CUES,
    FALLBACK_RULE,
    LEGAL_WORDS,
    LICENSE_NAME_PATTERNS,
    OR_LATER_QUALIFIER,
    RULES,
    UNKNOWN_SENTENCE,
    LICENSE_CLAUSE_PATTERNS,
)

# A sentence ends at terminal punctuation followed by whitespace (except in "v. 2.0"), or at a line that is blank or
# contains only comment markers. Other line breaks are treated as line wrapping.
_SENTENCE_END = r"[.!?](?<!\bv\.)[\"')]*+\s|\n[ \t\r#*/;-]*+\n|\n(?=licen[cs]e:)"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licenses in each row's full ``text``, without a shuffle, and add the following columns.

    - ``license_sentences``: identifiers of the license-related sentences in order, "Unknown" if unrecognised.
    - ``licenses``: the distinct licenses matched by those sentences, sorted, using SPDX identifiers where available.
    - ``license`` and ``category``: the most restrictive match. Ties within a category go to the name that sorts last.

    Text with no license, including null or empty text, gets an empty ``licenses`` and "none" for the last two.
    """

    def build_result(sentence_ids: Column, matched_rules: Column) -> Column:
        strictest_rule = array_max(matched_rules)
        return struct(
            coalesce(strictest_rule["license"], lit("none")).alias("license"),
            coalesce(strictest_rule["category"], lit("none")).alias("category"),
            array_sort(array_distinct(matched_rules["license"])).alias("licenses"),
            sentence_ids.alias("license_sentences"),
        )

    detected_ids = let(lower("text"), _sentence_identifiers)
    return with_struct_fields(
        docs,
        let(
            detected_ids,
            lambda ids: let(_match_rules(ids), lambda rules: build_result(ids, rules)),
        ),
    )


def _sentence_identifiers(lowered: Column) -> Column:
    candidates = transform(
        F.filter(split(lowered, _SENTENCE_END), _has_cue), _normalise_sentence
    )
    sentence_ids = flatten(transform(candidates, _classify_sentence))
    # Most texts contain no cue, so check first to skip sentence splitting.
    return when(_has_cue(lowered), sentence_ids).otherwise(
        array().cast("array<string>")
    )


def _has_cue(lowered: Column) -> Column:
    """Check for any cue, allowing its words to be separated by anything that normalises to a space."""

    def matches_cue(cue: str) -> Column:
        words = cue.split()
        has_longest_word = lowered.contains(max(words, key=len))
        return (
            has_longest_word & lowered.rlike(r"[^\p{L}\d+]++".join(words))
            if len(words) > 1
            else has_longest_word
        )

    return reduce(or_, map(matches_cue, CUES))


def _normalise_sentence(sentence: Column) -> Column:
    standardised = replace(
        replace(sentence, lit("licence"), lit("license")), lit("©"), lit(" copyright ")
    )
    return trim(
        regexp_replace(standardised, r"(?:[^\p{L}\d.+]|(?<!\d)\.|\.(?!\d))++", " ")
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return matching pattern identifiers ordered by end position, or an empty array if not license-related."""
    matches = []
    for name, pattern in (LICENSE_NAME_PATTERNS | LICENSE_CLAUSE_PATTERNS).items():
        version = (
            regexp_extract(sentence, pattern, 1)
            if name in LICENSE_NAME_PATTERNS
            else lit("")
        )
        end = regexp_instr(sentence, lit(pattern)) + length(
            regexp_extract(sentence, pattern, 0)
        )
        pattern_match = struct(
            end.alias("end"), concat(lit(name), version).alias("identifier")
        )
        matches.append(when(sentence.rlike(pattern), pattern_match))
    matched_ids = array_sort(array_compact(array(*matches)))["identifier"]

    def resolve_identifiers(ids: Column) -> Column:
        is_license_related = exists(
            ids, lambda name: name != OR_LATER_QUALIFIER
        ) | reduce(or_, map(sentence.contains, LEGAL_WORDS))
        empty_array = array().cast("array<string>")
        return (
            when(~is_license_related, empty_array)
            .when(size(ids) > 0, ids)
            .otherwise(lit([UNKNOWN_SENTENCE]))
        )

    return let(matched_ids, resolve_identifiers)


def _match_rules(sentence_ids: Column) -> Column:
    """Return the rules whose sentences appear consecutively. Rules are tried in order and consume their matches."""
    rule_records = [
        {
            "strictness": CATEGORIES.index(rule.category),
            "license": rule.license,
            "category": rule.category,
            "sequence": "".join(f"<{identifier}>" for identifier in rule.sentences),
            "alone": rule is FALLBACK_RULE,
        }
        for rule in (*RULES, FALLBACK_RULE)
    ]
    rules_schema = "array<struct<strictness:int,license:string,category:string,sequence:string,alone:boolean>>"
    rules = from_json(lit(json.dumps(rule_records)), rules_schema)
    empty_array = array().cast(rules_schema)

    def apply_rule(state: Column, rule: Column) -> Column:
        is_match = state["unused"].contains(rule["sequence"]) & ~(
            rule["alone"] & (size(state["matched"]) > 0)
        )
        remaining = replace(state["unused"], rule["sequence"], lit("<>")).alias(
            "unused"
        )
        matched_rules = array_append(state["matched"], rule).alias("matched")
        return when(is_match, struct(remaining, matched_rules)).otherwise(state)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    matched_rules = aggregate(
        rules,
        struct(sequence.alias("unused"), empty_array.alias("matched")),
        apply_rule,
    )["matched"]
    return when(size(sentence_ids) > 0, matched_rules).otherwise(empty_array)
