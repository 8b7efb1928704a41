"""Tests for the string kernel against a reference and the classifier on unseen texts. All insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from selvedge.llm.string_kernel import SubsequenceKernel
from selvedge.llm.toxicity import train_toxicity_model, with_toxicity
from tests.helpers import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["dimwit", "numbskull", "blockhead", "nitwit"]


def compute_reference_kernel(left, right, decay):
    def compute_subsequence_weights(word):
        padded, weights = f" {word} ", Counter()
        for positions in combinations(range(len(padded)), 3):
            weights["".join(padded[position] for position in positions)] += decay ** (
                positions[2] - positions[0] - 2
            )
        norm = math.hypot(*weights.values())
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    right_weights = compute_subsequence_weights(right)
    return sum(
        weight * right_weights[subsequence]
        for subsequence, weight in compute_subsequence_weights(left).items()
    )


def generate_comment(seed, *inserted_terms):
    sentences = [
        generate_text(f"{seed}/{i}", 9).split()
        for i in range(2 + random.Random(seed).randrange(4))
    ]
    for sentence, term in zip(sentences, inserted_terms):
        sentence.insert(4, term)
    return " ".join(" ".join(sentence) + "." for sentence in sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_comment(
            seed, *rng.sample(INSULTS, rng.randint(1, 2) * (seed % 5 == 0))
        )
        for seed in range(400)
    ]
    near_duplicates = [f"{texts[0]} {generate_text(seed, 1)}" for seed in range(200)]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(600)
    ] + [(1, None), (None, 1), (2, 0)]
    return train_toxicity_model(
        documents(spark, texts + near_duplicates),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_kernel_matches_reference_implementation():
    landmarks = ["banana", "a", "nitwit", "ñandú"]
    words = ["bandana", "nitwit", "nixtwit", "", "a", "日本", "ñu" * 16]
    kernel = SubsequenceKernel(landmarks, decay=0.6, power=2)
    expected = [
        [compute_reference_kernel(word, landmark, 0.6) ** 2 for landmark in landmarks]
        for word in words
    ]
    assert np.allclose(kernel(words), expected, atol=1e-5)
    embeddings = kernel(landmarks) @ kernel.nystrom_projection()
    assert np.allclose(embeddings @ embeddings.T, kernel(landmarks), atol=1e-5)


def test_detects_insults_obfuscated_with_spaces_and_inserted_characters(spark, model):
    obfuscated_insults = [
        "d i m w i t",
        *"DIMWIT! n.i.t.w.i.t block*head numbsskull blockxhead nitwiit dimmwit".split(),
    ]
    texts = [
        generate_comment(f"toxic {word}", word, word) for word in obfuscated_insults
    ]
    texts += [generate_comment(f"clean {seed}") for seed in range(100)]
    flagged_df = with_toxicity(documents(spark, texts), model).filter("score >= 0.5")
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(obfuscated_insults))
    ]


def test_detects_toxic_bigram_of_individually_benign_words(spark):
    insertions = [
        ["wet blanket"],
        ["wet"],
        ["blanket"],
        ["wet", "blanket"],
        ["blanket wet"],
    ]
    docs = documents(
        spark, [generate_comment(seed, *insertions[seed % 5]) for seed in range(400)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    unseen_docs = documents(
        spark,
        [
            generate_comment(f"unseen {seed}", *insertions[seed % 5])
            for seed in range(50)
        ]
        + [None, ""],
    )
    flagged_df = with_toxicity(
        unseen_docs, train_toxicity_model(docs, labels_df)
    ).filter("score >= 0.5")
    assert collect_sorted_rows(flagged_df, "doc_id") == normalize_rows(
        (doc_id,) for doc_id in range(0, 50, 5)
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "x" * 100_000),
        (2, generate_text("long", 5000) + ". you dimwit." * 200),
    ]
    scored_df = with_toxicity(
        with_clashing_columns(documents(spark, rows, 12), "score"), model
    ).cache()
    assert scored_df.filter("score >= 0 AND score < 0.5").count() == len(rows) - 1
    assert collect_sorted_rows(
        scored_df.filter("score BETWEEN 0.5 AND 1"), "doc_id"
    ) == [(2,)]
    assert_input_columns_preserved(scored_df)
    assert with_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0), (2, 1)]])
def test_flags_nothing_without_discriminative_words(spark, labels):
    docs = documents(spark, [None, "", "some words"])
    scored_df = with_toxicity(
        docs, train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert scored_df.filter("score > 0 AND score < 0.5").count() == 3
