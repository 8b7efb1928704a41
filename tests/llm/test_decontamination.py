"""Tests for detecting exact and modified copies of benchmark items. All questions are synthetic."""

import re

import pytest

from selvedge.llm.decontamination import flag_contamination
from selvedge.llm.frames import BROADCAST_BYTES
from tests.helpers import normalize_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to meet {}, who lends {} a bike for {} more {}. How far has {} travelled in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 3, "miles", "Ben", "Ana", 12, "miles", "Ana"
)
PASSAGE = generate_text("passage", 60)
NUMERIC_TEXT = " ".join(str(number**2) for number in range(15))
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, NUMERIC_TEXT),
]
BENCHMARK += [(None, "why is the sky blue"), (5, "yes"), (6, None)]
# Each case is (text, expected item_id, expected reparameterised flag).
CONTAMINATED_CASES = [
    (ORIGINAL_QUESTION, 1, False),
    (ORIGINAL_QUESTION.upper().replace(" ", "\n"), 1, False),
    (ORIGINAL_QUESTION.lower().replace(",", " -"), 1, False),
    (
        QUESTION_TEMPLATE.format(
            "Zoë", "1,250.5", "km", "Li", "Zoë", "seven", "km", "Zoë"
        ),
        1,
        True,
    ),
    (" ".join(PASSAGE.split()[20:33]), 2, False),
    (f"{generate_text('long', 40_000)} {PASSAGE}", 2, False),
    (NUMERIC_TEXT, 3, False),
    ("Why is the sky blue?", None, False),
    (
        QUESTION_TEMPLATE.format(
            "Mary Ann",
            "forty-two",
            "km",
            "Jean-Luc Roy",
            "Mary Ann",
            9,
            "km",
            "Mary Ann",
        ),
        1,
        True,
    ),
    (f"Exercise {ORIGINAL_QUESTION}", 1, False),
]
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Zoë", 5, "km", "Li", "Omar", 5, "hours", "Kim"),
    " ".join(PASSAGE.split()[20:30]),
    " ".join(str(number**3) for number in range(40)),
    "yes",
]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_flags_contamination_without_false_positives(spark, setting, broadcast_bytes):
    setting(BROADCAST_BYTES, broadcast_bytes)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    snippets = [*(text for text, *_ in CONTAMINATED_CASES), *CLEAN_TEXTS]
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {snippet} {generate_text(-doc_id, 30)}")
        for doc_id, snippet in enumerate(snippets)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (0, "same id, clean text"),
        (None, ORIGINAL_QUESTION),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "item_id", "tokens", "start"
    )
    flagged_df = flag_contamination(
        docs_df, spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    )

    expected = [
        *((doc_id, *case[1:]) for doc_id, case in enumerate(CONTAMINATED_CASES)),
        (0, 1, False),
        (None, 1, False),
    ]
    assert collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "item_id", "reparameterised"
    ) == normalize_rows(expected)
    assert collect_sorted_rows(
        flagged_df.filter("doc_id IN (3, 4, 900)"), "n_items", "coverage"
    ) == [(0, 0.0), (1, 13 / 60), (1, 1.0)]
    assert flagged_df.count() == len(rows) and not re.search(
        "Python|Arrow", get_physical_plan(flagged_df)
    )
    assert_input_columns_preserved(flagged_df)


def test_item_with_multi_word_names_is_counted_once(spark):
    item = QUESTION_TEMPLATE.format(
        "Mary Ann", "sixty five", "miles", "Li Wei", "Mary Ann", 2, "miles", "Mary Ann"
    )
    docs_df = documents(spark, [(1, item), (2, ORIGINAL_QUESTION)])
    flagged_df = flag_contamination(
        docs_df, spark.createDataFrame([(7, item)], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(
        flagged_df, "doc_id", "n_items", "coverage", "reparameterised"
    ) == [(1, 1, 1, False), (2, 1, 1, True)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_detects_reparameterised_items_with_many_slots(spark, setting, broadcast_bytes):
    setting(BROADCAST_BYTES, broadcast_bytes)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who is faster?"
    )
    weight_template = "{} has {} kg, {} has {} kg, {} has {} kg."
    mean_template = "Find the mean of {}."
    sort_template = "{}: put these in order."
    other_numbers = " ".join(str(number) for number in range(500, 515))
    items = [
        race_template.format("Tom", 5, 30, "Ann", 8, 50),
        weight_template.format("Tom", 5, "Ann", 8, "Li", 3),
    ]
    items += [
        mean_template.format(NUMERIC_TEXT),
        sort_template.format(" ".join(str(number) for number in range(300, 315))),
    ]
    cases = {
        race_template.format("Bob", 6, 35, "Eve", 9, 55): (0, 1.0, True),
        race_template.format("Bob", 6, 35, "then Eve", 9, 55): (0, 1.0, True),
        weight_template.format("Bob", 6, "Eve", 9, "Kim", 4): (1, 1.0, True),
        mean_template.format(other_numbers): (2, 1.0, True),
        sort_template.format(other_numbers): (3, 1.0, True),
        f"a row of {NUMERIC_TEXT.removesuffix('169 196')} 7 7": (2, 14 / 19, False),
        race_template.format("Bob", 6, 6, "Bob", 6, 6): (None, 0.0, False),
        f"a row of {other_numbers}": (None, 0.0, False),
    }
    docs_df = documents(
        spark,
        [f"{generate_text(1, 30)} {text} {generate_text(2, 30)}" for text in cases],
    )
    flagged_df = flag_contamination(
        docs_df, spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    )
    expected = [
        (doc_id, *expected_match)
        for doc_id, expected_match in enumerate(cases.values())
    ]
    assert (
        collect_sorted_rows(
            flagged_df, "doc_id", "item_id", "coverage", "reparameterised"
        )
        == expected
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert flag_contamination(
        documents(spark, []), spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
    flagged_df = flag_contamination(
        documents(spark, [ORIGINAL_QUESTION]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(flagged_df, "contaminated") == [(False,)]
