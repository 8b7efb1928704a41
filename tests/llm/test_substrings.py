"""Tests for the FM-index and substring deduplication against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from selvedge.llm import substrings
from selvedge.llm.fm_index import SEPARATOR, FMIndex
from selvedge.llm.substrings import drop_repeated_spans
from selvedge.operators.skew import HOT_KEY_ROWS
from tests.helpers import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_brute_force(deduplicated_df, rows, window):
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), kept_words))
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in deduplicated_df.collect()
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=12), st.booleans()), min_size=1, max_size=5
    ),
    st.text("abcz"),
)
def test_matching_statistics_return_longest_repeat_lengths(texts, query_text):
    def encode_symbols(text):
        return [*(ord(letter) - 96 for letter in text), SEPARATOR]

    def count_occurrences(substring):
        return sum(
            (1 + is_duplicated) * len(re.findall(f"(?={substring})", text))
            for text, is_duplicated in texts
        )

    indexed_symbols = np.concatenate([encode_symbols(text) for text, _ in texts])
    index = FMIndex(
        indexed_symbols,
        np.concatenate(
            [[is_duplicated] * (len(text) + 1) for text, is_duplicated in texts]
        ),
    )
    ends = range(len(query_text) + 1)
    expected = [
        sum(count_occurrences(query_text[start:end]) > 1 for start in range(end))
        for end in ends
    ]
    assert (
        index.matching_statistics(
            np.array(encode_symbols(query_text)), np.array(ends)
        ).tolist()
        == expected
    )


def test_removes_all_full_window_repeats_and_keeps_shorter_repeats(spark):
    shared_spans = [
        generate_text(length, length) for length in (34, 35, 36, 90) for _ in range(2)
    ]
    texts = [
        f"{generate_text(f'a{seed}', seed * 9)} {span}\n{generate_text(f'b{seed}', 40)}"
        for seed, span in enumerate(shared_spans)
    ]
    texts += [
        f"{generate_text('self', 50)} and {generate_text('self', 50)}",
        "la " * 35,
        "ho " * 36,
        "tick tock " * 300,
    ]
    texts += [
        generate_text("case", 40),
        generate_text("case", 40).upper(),
        *[generate_text("copied", 80)] * 12,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    deduplicated_df = drop_repeated_spans(
        with_clashing_columns(documents(spark, rows), "n_words", "anchor", "words")
    ).cache()
    assert_matches_brute_force(deduplicated_df, rows, 35)
    assert_input_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("window", [3, 12])
def test_splits_skewed_anchors_without_missing_repeats(spark, setting, window):
    setting(HOT_KEY_ROWS, 50)
    rng = random.Random(window)
    alphabet = "ab" if window > 3 else "abcdefghijklmn"
    rows = list(
        enumerate(
            " ".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(50)
        )
    )
    rows.append(rows[7])
    assert_matches_brute_force(
        drop_repeated_spans(documents(spark, rows), window, shard_words=300),
        rows,
        window,
    )


def test_boilerplate_is_not_exploded_into_one_row_per_window(spark, monkeypatch):
    row_counts = []
    original_materialize = substrings.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(substrings, "materialize", materialize_and_count)
    texts = [
        f"{generate_text(f'a{seed}', 20)} {generate_text('stock', 40)} {generate_text(f'b{seed}', 20)}"
        for seed in range(40)
    ]
    rows = list(enumerate(texts + texts[:1] * 200))
    assert_matches_brute_force(
        drop_repeated_spans(documents(spark, rows), shard_words=5000), rows, 35
    )
    window_count = sum(len(split_words(text)) - 34 for _, text in rows)
    assert max(row_counts) < window_count / 5


def test_preserves_whitespace_of_remaining_words(spark):
    deduplicated_df = drop_repeated_spans(
        documents(spark, [" one\n\ntwo x y\tz  three\n", "x y z"]), window=3
    )
    assert collect_sorted_rows(deduplicated_df, "kept_text", "removed_spans") == [
        ("", [(0, 3)]),
        (" one\n\ntwo three\n", [(2, 5)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_spans(documents(spark, [])).isEmpty()
