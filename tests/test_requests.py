"""Tests for request validation, prompt fact formatting, and LLM inference."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from selvedge.operators import materials, prompts, requests
from selvedge.operators.inference import UNAVAILABLE_MESSAGE, BatchModel, run_inference
from selvedge.operators.specialists import (
    FOLLOW_UPS,
    run_specialists,
    with_merged_reply,
)
from tests.helpers import at, collect_sorted_rows, table

COMPLETE_REQUEST = {
    "collection_id": "c",
    "brief": "Quiet coats for wet cities",
    "concept": "rain coat",
    "materials": [" Wool ", "PVC", "recycled nylon", None],
    "target_markets": ["ES", None, "JP"],
    "forecast_summary": "about 4200 units",
    "inventory_summary": "1800 on hand",
    "target_audience": "cyclists",
    "submitted_at": at(0),
}


def create_requests_df(spark, *overrides):
    records = (
        {"request_id": request_id, **override}
        for request_id, override in enumerate(overrides)
    )
    return table(spark, "collection_requests", *records, **COMPLETE_REQUEST)


def collect_column(df, column):
    return [row[1] for row in collect_sorted_rows(df, "request_id", column)]


def test_brief_length_counts_code_points_after_stripping_whitespace(spark):
    briefs = [None, "\t\xa0", "🧵" * 14, f"　{'a' * 14} ", "a" * 15]
    checked_df = requests.with_brief_check(
        create_requests_df(spark, *({"brief": brief} for brief in briefs))
    )
    assert collect_column(checked_df, "brief_status") == [
        "missing",
        "missing",
        "short",
        "short",
        "usable",
    ]


def test_missing_concept_takes_precedence_over_missing_audience(spark):
    requests_df = create_requests_df(
        spark, {"concept": " ", "target_audience": None}, {"target_audience": "\n"}, {}
    )
    assert collect_column(requests.with_story_check(requests_df), "story_status") == [
        "missing_concept",
        "missing_audience",
        "usable",
    ]


def test_any_failed_check_sets_needs_detail(spark):
    requests_df = create_requests_df(
        spark,
        {},
        {"brief": "coats"},
        {"materials": []},
        {"forecast_summary": "lots"},
        {"concept": ""},
    )
    assert collect_column(requests.triage_requests(requests_df), "needs_detail") == [
        False,
        True,
        True,
        True,
        True,
    ]


def test_materials_match_by_full_name_against_configurable_reference_list(spark):
    requests_df = create_requests_df(spark, {}, {"materials": None})
    assert collect_sorted_rows(
        materials.with_material_mix(requests_df),
        "material_status",
        *materials.CLASS_COUNTS,
    ) == [
        ("classified", 1, 1, 2),
        ("no_materials", 0, 0, 0),
    ]
    classified_df = materials.classify_materials(
        requests_df, {"synthetic": ["recycled nylon"]}
    )
    assert collect_sorted_rows(
        classified_df.filter("material_class = 'synthetic'"), "position"
    ) == [(3,)]


def test_format_material_facts(spark):
    requests_df = materials.with_material_mix(
        create_requests_df(
            spark, {"target_markets": [None]}, {"concept": None, "materials": []}
        )
    )
    assert collect_column(requests_df, prompts.format_material_facts()) == [
        "Concept: rain coat\nTarget markets: not specified\nMaterial classification:\n"
        "   Wool : natural\n  PVC: synthetic\n"
        "  recycled nylon: unclassified, not in the reference list\n"
        "  : unclassified, not in the reference list\n"
        "Synthetic materials: 1\nNatural materials: 1",
        "Concept: \nNo materials were provided.",
    ]


def test_format_supply_facts(spark):
    requests_df = create_requests_df(
        spark,
        {"forecast_summary": "25000000", "inventory_summary": "0"},
        {"forecast_summary": None},
    )
    assert collect_column(
        requests.with_supply_risk(requests_df), prompts.format_supply_facts()
    ) == [
        "Concept: rain coat\nForecast demand: 25000000.0 units\nCommitted inventory: 0.0 units\n"
        "Demand-to-inventory ratio: inf\nRisk band: high supply risk",
        "Concept: rain coat\nForecast summary: \nInventory summary: 1800 on hand\nRatio: could not be calculated",
    ]


def test_model_is_loaded_once_per_task_and_called_once_per_row(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    load_count = spark.sparkContext.accumulator(0)
    call_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)

        def model(text):
            call_count.add(1)
            return {"1": None, "2": "\ud800"}.get(text, str(100 // int(text)))

        return model

    results = sorted(
        run_inference(
            spark.range(60, numPartitions=3), col("id").cast("string"), load_model
        ).collect()
    )
    assert (load_count.value, call_count.value) == (3, 60)
    assert [row.output for row in results] == [None] * 3 + [
        str(100 // i) for i in range(3, 60)
    ]
    assert all(row.failed == bool(row.error) == (row.id < 3) for row in results)


def test_specialist_prompts_include_facts_and_upstream_outputs(spark):
    review = run_specialists(
        create_requests_df(spark, {}), lambda: lambda prompt: f"<{prompt}>"
    ).first()
    assert "Brief: Quiet coats for wet cities" in review.trend_proposal
    assert "PVC: synthetic" in review.sustainability_assessment
    assert "Demand-to-inventory ratio: 2.33" in review.buyer_commentary
    assert review.trend_proposal in review.sustainability_assessment
    assert review.trend_proposal in review.buyer_commentary
    assert (
        review.sustainability_assessment in review.narrative
        and review.buyer_commentary in review.narrative
    )
    assert (review.ratio, review.model_errors) == (2.33, None)


def test_specialist_with_missing_inputs_is_skipped(spark):
    missing_inputs = [
        {"brief": " "},
        {"materials": None},
        {"inventory_summary": ""},
        {"target_audience": None},
    ]
    replies = (
        with_merged_reply(run_specialists(create_requests_df(spark, *missing_inputs)))
        .orderBy("request_id")
        .collect()
    )
    for reply, skipped_step in zip(replies, prompts.SPECIALISTS, strict=True):
        assert [step for step in prompts.SPECIALISTS if not reply[step.output]] == [
            skipped_step
        ]
        assert (
            reply[skipped_step.output] is None
            and FOLLOW_UPS[skipped_step] in reply.reply
        )


def test_specialist_failure_does_not_block_other_specialists(spark):
    def model(prompt):
        if "Risk band" in prompt:
            raise TimeoutError("no reply")
        return "fine"

    reply = with_merged_reply(
        run_specialists(create_requests_df(spark, {}), lambda: model)
    ).first()
    assert (reply.buyer_commentary, reply.narrative) == (UNAVAILABLE_MESSAGE, "fine")
    assert reply.model_errors == "buyer_commentary: TimeoutError('no reply')"
    assert UNAVAILABLE_MESSAGE in reply.reply


@pytest.mark.parametrize(
    ("replies", "answer"),
    [(["", "fine"], "fine"), ([None, " \n"], UNAVAILABLE_MESSAGE)],
)
def test_empty_reply_is_retried_once_then_treated_as_failure(spark, replies, answer):
    def load_model():
        pending_replies = iter(replies * 3)
        return lambda prompt: next(pending_replies)

    review = run_specialists(
        create_requests_df(spark, {"brief": None}), load_model
    ).first()
    assert [review[step.output] for step in prompts.SPECIALISTS] == [
        None,
        answer,
        answer,
        answer,
    ]
    assert (review.model_errors is None) == (answer == "fine")


def test_batch_model_is_called_once_per_task_and_step_on_all_cores(spark):
    call_count = spark.sparkContext.accumulator(0)

    def complete(batch):
        call_count.add(1)
        return [str(TaskContext.get().partitionId())] * len(batch)

    latest_df = requests.get_latest_requests(
        create_requests_df(spark, *({"collection_id": str(i)} for i in range(30)))
    )
    partition_ids = {
        review.narrative
        for review in run_specialists(latest_df, lambda: BatchModel(complete)).collect()
    }
    assert len(
        partition_ids
    ) == spark.sparkContext.defaultParallelism and call_count.value == 4 * len(
        partition_ids
    )


def test_batch_failure_is_isolated_to_the_failing_row(spark):
    model = BatchModel(lambda batch: [str(60 // int(text)) for text in batch], size=4)
    results_df = run_inference(spark.range(30), col("id").cast("string"), lambda: model)
    assert collect_sorted_rows(results_df, "id", "output") == [
        (0, None),
        *((i, str(60 // i)) for i in range(1, 30)),
    ]
