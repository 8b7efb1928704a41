"""Tests for text statistics against hand-computed values and for decision lists on held-out examples."""

import numpy as np
from pyspark.sql.functions import col

from selvedge.llm.decision_list import Rule, Threshold, first_matching_rule, learn_rules
from selvedge.llm.frames import sample_labelled_documents
from selvedge.llm.quality import apply_quality_rules, learn_quality_rules
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_and_base_rules(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        None,
        "é# <b>\n \né# <b>\n \né# <b> ",
        f"{eight_gram} x {eight_gram} y",
        "z " * 9,
    ]
    texts += [
        generate_text(1, 19),
        generate_text(1, 20),
        "z " * 9 + generate_text(2, 21),
        "z " * 9 + generate_text(2, 20),
    ]
    quality_df = apply_quality_rules(documents(spark, texts), [])
    counts = collect_sorted_rows(
        quality_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts[:4] == [
        (0, 0, 0, 0, 0, 0),
        (1, 6, 15, 9, 1, 0),
        (2, 18, 18, 0, 0, 16),
        (3, 9, 9, 0, 0, 9),
    ]
    assert (
        collect_sorted_rows(quality_df.filter("kept"), "doc_id")
        == collect_sorted_rows(quality_df.filter("NOT base_failed"), "doc_id")
        == [(5,), (6,)]
    )


def test_recovers_known_decision_list_despite_label_noise():
    rng = np.random.default_rng(0)
    training, held_out = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def compute_true_labels(examples):
        return ((examples["a"] > 0.6) & (examples["b"] <= 0.5)) | (examples["c"] > 0.9)

    rules = learn_rules(
        training,
        compute_true_labels(training) ^ (rng.random(4000) < 0.03),
        min_support=10,
    )
    assert (
        np.mean(
            np.any([rule.holds(held_out) for rule in rules], axis=0)
            == compute_true_labels(held_out)
        )
        >= 0.98
    )
    assert len(rules) <= 5


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Threshold("x", True, 1.5), Threshold("x", False, 2.5))),
        Rule((Threshold("x", True, 0.5),)),
    ]
    matches_df = spark.range(4).select(
        "id", first_matching_rule(rules, {"x": col("id")})
    )
    assert collect_sorted_rows(matches_df) == [
        (0, None),
        (1, "x > 0.5"),
        (2, "x > 1.5 and x <= 2.5"),
        (3, "x > 0.5"),
    ]


def test_learned_rules_classify_unlabelled_documents(spark):
    # The low-quality documents are synthetic.
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs = documents(
        spark,
        [
            transforms[doc_id % 5](generate_text(doc_id, 30 + doc_id % 70))
            for doc_id in range(400)
        ],
    )
    labels = [
        *((doc_id, int(doc_id % 5 < 3)) for doc_id in range(200)),
        (0, 1),
        (1, None),
        (None, 0),
        (7777, 0),
    ]
    rules = learn_quality_rules(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_sorted_rows(apply_quality_rules(docs, rules), "doc_id", "kept") == [
        (doc_id, doc_id % 5 < 3) for doc_id in range(400)
    ]


def test_labelled_sample_is_deterministic_and_respects_size_limit(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 2) AS quality"
    )
    first_sample, second_sample = (
        collect_sorted_rows(
            sample_labelled_documents(
                docs.repartition(num_partitions), docs, "quality", 40
            )
        )
        for num_partitions in (2, 5)
    )
    assert first_sample == second_sample and len(first_sample) == 40


def test_handles_edge_case_rows_and_missing_labels(spark):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "kept", "n_words", "label"
    )
    assert learn_quality_rules(docs, spark.createDataFrame([], LABELS_SCHEMA)) == []
    assert (
        learn_quality_rules(
            docs, spark.createDataFrame([(900, 0), (904, 0)], LABELS_SCHEMA)
        )
        == []
    )
    quality_df = apply_quality_rules(docs, [])
    assert collect_sorted_rows(quality_df.filter("kept"), "doc_id") == [
        (None,),
        (903,),
        (904,),
        (904,),
        (905,),
        (905,),
    ]
    assert_input_columns_preserved(quality_df)
    assert apply_quality_rules(documents(spark, []), []).isEmpty()
