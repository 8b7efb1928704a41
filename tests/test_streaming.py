"""Tests for streaming jobs under restarts, replayed micro-batches and late-arriving data."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from selvedge.operators.approvals import approval_state
from selvedge.operators.skew import HOT_KEY_ROWS
from selvedge.sources.lakehouse import MAX_SMALL_FILES
from selvedge.streaming.reviews import ApprovalStages, RequestChecks
from selvedge.streaming.social import DailySentiment, SocialIngest
from selvedge.streaming.supply import CurrentStock, SupplyPosition
from selvedge.streaming.tasks import TaskAnswers
from selvedge.streaming.trends import TrendCounts
from tests.chat_lines import (
    FINAL_RESPONSE_LINE,
    make_event_line_records,
    event,
    make_llm_response_event,
)
from tests.helpers import at, collect_sorted_rows, table


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes records to the landing directory and runs a job over all available input.

    With ``crash``, the first run fails after publishing the batch but before committing it, so it is replayed on restart.
    """
    landing_dir = str(tmp_path / "landing")

    def run_job(job, *records, crash=False, **defaults):
        table(spark, job.source, *records, **defaults).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        original_publish = job.publish

        def publish_then_fail(batch_df, batch_id):
            original_publish(batch_df, batch_id)
            raise OSError("lost before the commit")

        if crash:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="lost before"
            ):
                patched.setattr(job, "publish", publish_then_fail)
                job.follow(landing_dir).awaitTermination()
        job.follow(landing_dir).awaitTermination()
        return job.current()

    return run_job


def test_posts_are_written_exactly_once_to_bronze_and_either_silver_or_rejected(
    lakehouse, deliver
):
    job = SocialIngest(lakehouse)
    deliver(
        job, {"sentiment_score": "0.5"}, {"sentiment_score": "positive"}, crash=True
    )
    silver_df = deliver(job, {"sentiment_score": "0.5"})
    assert collect_sorted_rows(silver_df, "sentiment_score") == [(0.5,), (0.5,)]
    assert collect_sorted_rows(
        job.rejected.read(), "sentiment_score", "failed_rules"
    ) == [("positive", "has_sentiment")]
    assert job.bronze.read().count() == 3


def test_late_post_is_aggregated_by_event_date(lakehouse, deliver):
    job = DailySentiment(lakehouse)
    deliver(
        job,
        {"captured_at": "2025-01-01"},
        {"captured_at": "2026-06-01"},
        {},
        sentiment_score="1",
    )
    daily_df = deliver(
        job, {"captured_at": "2025-01-01T23:00:00", "sentiment_score": "0"}, crash=True
    )
    assert collect_sorted_rows(daily_df) == [
        (date(2025, 1, 1), None, None, 2, 0.5),
        (date(2026, 6, 1), None, None, 1, 1.0),
    ]


def test_trend_and_failure_counts_are_correct_after_batch_replay(lakehouse, deliver):
    job = TrendCounts(lakehouse)
    trend_record = {"season": "Resort", "colour": ""}
    deliver(job, trend_record, {"season": "Resort"}, ingested_at=at(5))
    counts_df = deliver(job, trend_record, {}, ingested_at=at(1), crash=True)
    assert collect_sorted_rows(counts_df) == [("Resort", "", None, 2, at(5))]
    assert collect_sorted_rows(job.failures()) == [("has_colour", 2), ("has_season", 1)]


def test_stale_update_does_not_restore_deleted_stock_position(lakehouse, deliver):
    def ingest_stock_count(quantity, hour, **options):
        stock_df = deliver(
            CurrentStock(lakehouse),
            {"quantity_on_hand": quantity, "ingested_at": at(hour)},
            **options
        )
        return collect_sorted_rows(stock_df, "quantity_on_hand", "ingested_at")

    assert ingest_stock_count("5", 1) == [(5, at(1))]
    assert ingest_stock_count("n/a", 3, crash=True) == []
    assert ingest_stock_count("7", 2) == []
    assert ingest_stock_count("9", 4) == [(9, at(4))]


def test_sku_risk_band_is_recomputed_on_new_sales(spark, lakehouse, deliver):
    inventory = lakehouse.table("silver", "inventory")
    inventory.overwrite(spark.sql("SELECT 'a' AS sku, 10 AS quantity_on_hand"))
    job = SupplyPosition(lakehouse)
    assert collect_sorted_rows(deliver(job, {"sku": "a", "units_sold": "5"})) == [
        ("a", 5, 10, 0.5, "low")
    ]
    inventory.overwrite(spark.sql("SELECT 'a' AS sku, 8 AS quantity_on_hand"))
    positions_df = deliver(
        job, {"sku": "a"}, {"sku": "b"}, {}, units_sold="15", crash=True
    )
    assert collect_sorted_rows(positions_df) == [
        ("a", 20, 8, 2.5, "high"),
        ("b", 15, None, None, "unknown"),
    ]


def test_request_validation_results_are_written_exactly_once(lakehouse, deliver):
    job = RequestChecks(lakehouse)
    deliver(job, {"request_id": 2}, crash=True)
    assert collect_sorted_rows(
        deliver(job, {"request_id": 1}), "request_id", "needs_detail"
    ) == [(1, True), (2, True)]


def test_late_escalation_reverts_export_stage(lakehouse, deliver):
    def ingest_decisions(collection_id, decision_type, *days, **options):
        records = ({"decided_at": at(24 * day), "decision_id": "d"} for day in days)
        job = ApprovalStages(lakehouse)
        return collect_sorted_rows(
            deliver(
                job,
                *records,
                collection_id=collection_id,
                decision_type=decision_type,
                **options
            )
        )

    assert ingest_decisions("a", "approve", 0, 40, 80, 80) == [
        ("a", "export", 4, at(24 * 80))
    ]
    assert ingest_decisions("b", "approve", 300) == [
        ("a", "export", 4, at(24 * 80)),
        ("b", "buyer_review", 1, None),
    ]
    assert ingest_decisions("a", "escalate", 20, crash=True)[0] == (
        "a",
        "marketing_review",
        5,
        None,
    )
    assert ingest_decisions("a", "approve", 30)[0] == ("a", "export", 6, at(24 * 80))
    assert ingest_decisions("a", "escalate", 200)[0] == ("a", "export", 7, at(24 * 80))


def test_out_of_order_decisions_produce_same_stages_as_batch_processing(
    spark, lakehouse, deliver, setting
):
    setting(HOT_KEY_ROWS, 60)
    rng = random.Random(5)
    decisions = [
        {
            "collection_id": rng.choice(
                ["hot", str(rng.randrange(40)), str(rng.randrange(40))]
            ),
            "decision_id": str(rng.randrange(3)),
            "decision_type": rng.choice(
                ["approve", "approve", "approve", "escalate", None]
            ),
            "decided_at": at(24 * rng.randrange(40)),
        }
        for _ in range(450)
    ]
    for batch in (decisions[:300], decisions[300:320], decisions[320:]):
        stages_df = deliver(ApprovalStages(lakehouse), *batch)
    assert collect_sorted_rows(stages_df) == collect_sorted_rows(
        approval_state(table(spark, "decisions_raw", *decisions)), *stages_df.columns
    )


def test_late_lines_update_and_retract_answer_across_journal_compaction(
    lakehouse, deliver, setting
):
    setting(MAX_SMALL_FILES, 1)
    # The chat turns are synthetic test data.
    draft_line, revised_line, final_response_line, blank_line, closing_line = (
        make_event_line_records(
            "t",
            [
                event(make_llm_response_event("draft"), session="s"),
                event(make_llm_response_event("revised")),
                FINAL_RESPONSE_LINE,
                "",
                event(),
            ],
        )
    )
    job = TaskAnswers(lakehouse)
    assert collect_sorted_rows(deliver(job, draft_line, closing_line)) == []
    assert collect_sorted_rows(deliver(job, final_response_line, closing_line)) == [
        ("t", 40, "s", "draft", False)
    ]
    assert collect_sorted_rows(deliver(job, revised_line, crash=True)) == [
        ("t", 40, "s", "revised", False)
    ]
    assert collect_sorted_rows(deliver(job, blank_line)) == []
    journal = lakehouse.table("chat", "line_journal")
    assert (len(journal.files()), journal.read().count()) == (2, 6)
