"""Tests for language identification against a pure-Python reference implementation of its scoring."""

import math
from collections import Counter, defaultdict

import pytest
import regex

from selvedge.llm.language import train_language_model, with_language
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (
        "en",
        "The weather was rather nice, and the children were playing with their neighbours in the garden.",
    ),
    (
        "de",
        "Das Wetter war schön, und die Kinder spielten mit ihren Nachbarn in dem Garten.",
    ),
    ("ru", "Погода была хорошая, и дети играли в саду."),
]


def extract_features(word, order):
    padded = f" {word} "
    ngrams = (padded[start : start + order] for start in range(len(padded) - order + 1))
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def predict_reference(text):
    counts = defaultdict(Counter)
    for language, training_text in TRAINING_ROWS:
        for word in regex.findall(r"\p{L}+", training_text.lower()):
            for order in range(6):
                counts[order, language].update(extract_features(word, order))
    scores = dict.fromkeys(dict(TRAINING_ROWS), 0.0)
    for word in regex.findall(r"\p{L}+", text.lower()):
        for order in (0, 5, 4, 3, 2, 1):
            counters = [counts[order, language] for language in scores]
            unseen_frequency = 0.1 / max(counter.total() for counter in counters)
            if known_features := [
                feature
                for feature in extract_features(word, order)
                if any(counter[feature] for counter in counters)
            ]:
                for language, counter in zip(scores, counters):
                    frequencies = [
                        counter[feature] / counter.total() or unseen_frequency
                        for feature in known_features
                    ]
                    scores[language] += sum(map(math.log, frequencies)) / len(
                        known_features
                    )
                break
    best_language = max(scores, key=scores.get)
    return best_language, pytest.approx(
        1 / sum(math.exp(score - scores[best_language]) for score in scores.values()),
        abs=1e-5,
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, "sans langue"), ("fr", None), *[TRAINING_ROWS[1]] * 5]
    return train_language_model(
        spark.createDataFrame(TRAINING_ROWS + ignored_rows, LABELLED_SCHEMA)
    )


def test_scores_known_words_and_backs_off_to_character_ngrams(spark, model):
    texts = [
        "THE garden",
        "in",
        "Kindergarten",
        "gathering 42",
        "хорошо",
        "öx",
        "und-the, die!",
        "Spielzeug 日本",
    ]
    predictions = collect_sorted_rows(
        with_language(documents(spark, texts), model), "doc_id", "lang_pred", "score"
    )
    assert predictions == [
        (doc_id, *predict_reference(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[1] for row in predictions[2:6]] == ["de", "en", "ru", "de"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 30 = 42 ́"), (2, "日本語")]
    predictions_df = with_language(
        with_clashing_columns(documents(spark, rows, 12), "score", "lang"), model
    )
    undetermined_df = predictions_df.filter("lang_pred = 'und' AND score = 0")
    assert collect_sorted_rows(undetermined_df, "doc_id") == [
        (None,),
        (1,),
        (900,),
        (901,),
        (902,),
    ]
    assert (
        predictions_df.filter(
            "lang_pred IN ('en', 'de', 'ru') AND score BETWEEN 0.33 AND 1"
        ).count()
        == len(rows) - 5
    )
    assert_input_columns_preserved(predictions_df)


def test_training_sample_is_bounded_and_includes_every_language(spark):
    rows = [
        *(("big", generate_text(seed, 20)) for seed in range(500)),
        ("rare", "xy " * 3000),
    ]
    vocabulary = train_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_training_bytes=4000
    ).tables[0]["feature"]
    assert "xy" in vocabulary.to_pylist() and 20 < len(vocabulary) < 400


def test_handles_empty_training_data_input_and_vocabulary(spark, model):
    untrained_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        with_language(documents(spark, ["text"]), untrained_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert with_language(documents(spark, []), model).isEmpty()
    empty_vocab_model = train_language_model(
        spark.createDataFrame([("xx", "123")], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        with_language(documents(spark, ["text"]), empty_vocab_model),
        "lang_pred",
        "score",
    ) == [("xx", 1.0)]
