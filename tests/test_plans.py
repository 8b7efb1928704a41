"""Tests for batch jobs on lakehouse tables: full refresh, resume after failure and incremental merge."""

import random
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import lit

from selvedge.operators.feeds import TREND_SIGNALS
from selvedge.operators.trends import compute_trend_strength
from selvedge.plans import audit, bronze, flow, gold, merge
from selvedge.plans.refresh import refresh
from selvedge.sources.files import table_path
from selvedge.sources.synthetic import generate_feeds
from tests.helpers import at, get_physical_plan, collect_sorted_rows, table


def write_feeds(spark, output_dir, scale=1, **extra_columns):
    for name, feed_df in generate_feeds(spark, date(2026, 6, 1), scale).items():
        feed_df.withColumns(extra_columns).coalesce(1).write.parquet(
            table_path(str(output_dir), name)
        )
    return str(output_dir)


def get_row_counts(lakehouse):
    return {
        row.table_name: row.row_count
        for row in audit.count_table_rows(lakehouse).collect()
    }


def test_second_refresh_overwrites_snapshots_and_preserves_decisions(
    spark, lakehouse, tmp_path
):
    first_run_id = refresh(lakehouse, write_feeds(spark, tmp_path / "first", scale=2))
    gold.record_decisions(
        lakehouse,
        table(spark, "decisions_raw", {"comment": "it's\nfine"}).drop("decided_at"),
    )
    second_run_id = refresh(
        lakehouse, write_feeds(spark, tmp_path / "second", note=lit(7))
    )

    assert uuid.UUID(first_run_id) != uuid.UUID(second_run_id)
    assert (
        collect_sorted_rows(audit.bronze_report(lakehouse), "ingestion_run_id")
        == [(second_run_id,)] * 5
    )
    source_row_counts = dict(
        collect_sorted_rows(audit.gold_report(lakehouse), "table_name", "source_rows")
    )
    assert [
        source_row_counts[name]
        for name in ("trends", "climate_profile", "social_sentiment")
    ] == [100, 16, 150]
    (decision,) = gold.table(lakehouse, "decisions").read().collect()
    assert decision.comment == "it's fine" and decision.decided_at
    assert collect_sorted_rows(
        lakehouse.table("silver", "inventory").read().select("note").distinct()
    ) == [("7",)]
    assert collect_sorted_rows(audit.rejection_report(lakehouse)) == []


def test_failed_refresh_resumes_with_same_run_id(
    spark, lakehouse, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(gold, "trend_documents", raise_storage_error)
        refresh(lakehouse, write_feeds(spark, tmp_path / "feeds"))
    initial_report = collect_sorted_rows(audit.bronze_report(lakehouse))

    monkeypatch.setattr(bronze, "ingest", raise_storage_error)
    run_id = refresh(lakehouse, str(tmp_path / "feeds"))
    assert (
        collect_sorted_rows(audit.bronze_report(lakehouse)) == initial_report
        and initial_report[0][4] == run_id
    )
    counts = get_row_counts(lakehouse)
    assert len(counts) == 20 and counts["trend_documents"] == counts["trends"] > 0


def test_new_input_is_ingested_when_previous_run_is_incomplete(
    spark, lakehouse, tmp_path
):
    first_run_id = refresh(
        lakehouse, write_feeds(spark, tmp_path / "first"), until="bronze"
    )
    second_run_id = refresh(
        lakehouse, write_feeds(spark, tmp_path / "second", scale=2), until="silver"
    )
    assert (
        first_run_id != second_run_id
        and lakehouse.table("silver", "inventory").read().count() == 400
    )


def test_flow_writes_each_dataset_and_accepts_custom_expectations(spark, lakehouse):
    signals_df = table(
        spark,
        "trend_signals_raw",
        {"colour": "Neon"},
        {"colour": "Neon"},
        {"colour": ""},
    )
    posts_df = table(spark, "social_listening_raw", {"post_id": "p"})
    counts_df = flow.run(
        lakehouse, signals_df, posts_df, {"named_colour": "colour <> ''"}
    )
    assert collect_sorted_rows(counts_df, "colour", "signal_count") == [("Neon", 2)]
    assert collect_sorted_rows(
        lakehouse.table("flow", "trend_signals_bronze").read()
    ) == collect_sorted_rows(signals_df)
    assert collect_sorted_rows(
        lakehouse.table("flow", "social_listening_bronze").read()
    ) == collect_sorted_rows(posts_df)
    assert (
        lakehouse.table("flow", "trend_signals_silver").read().columns
        == signals_df.columns[:6]
    )


def test_out_of_order_merges_match_full_rebuild_after_each_batch(spark, lakehouse):
    rng = random.Random(4)

    def generate_record():
        return {
            "signal_id": rng.choice([None, *"abcdefghij"]),
            "colour": rng.choice([None, "Neon", "Chalk", "Ink"]),
            "captured_at": rng.choice(
                [None, "unknown", "2026-01-01", "2026-02-01", "2026-03-01"]
            ),
            "ingested_at": at(rng.randrange(3)),
        }

    first_batch, second_batch, third_batch = (
        [generate_record() for _ in range(size)] for size in (20, 3, 12)
    )
    invalidating_batch = [
        {"signal_id": signal_id, "ingested_at": at(9)}
        for signal_id in (None, *"abcdefghij")
    ]
    all_records = []
    for batch in (
        first_batch,
        second_batch,
        third_batch,
        invalidating_batch,
        first_batch,
    ):
        all_records += batch
        merge.merge_trend_signals(
            lakehouse, table(spark, "trend_signals_raw", *batch, season="Resort")
        )
        rebuilt_df = TREND_SIGNALS.conform(
            table(spark, "trend_signals_raw", *all_records, season="Resort"),
            "ingested_at",
        )
        assert collect_sorted_rows(
            merge.MergedFeed(lakehouse, TREND_SIGNALS).read()
        ) == collect_sorted_rows(rebuilt_df)
        assert collect_sorted_rows(
            gold.table(lakehouse, "trends").read()
        ) == collect_sorted_rows(compute_trend_strength(rebuilt_df))
    assert rebuilt_df.isEmpty()


def test_gold_updates_incrementally_and_recomputes_only_after_interruption(
    spark, lakehouse, monkeypatch
):
    def create_batch(*signal_ids):
        records = (
            {"signal_id": signal_id, "captured_at": f"2026-01-0{signal_id}"}
            for signal_id in signal_ids
        )
        return table(
            spark,
            "trend_signals_raw",
            *records,
            season="Resort",
            colour="Ink",
            ingested_at=at(0),
        )

    full_scan_flags = []
    original_read = merge.MergedFeed.read

    def spy_read(feed, keys=None):
        full_scan_flags.append(keys is None)
        return original_read(feed, keys)

    monkeypatch.setattr(merge.MergedFeed, "read", spy_read)
    merge.merge_trend_signals(lakehouse, create_batch("1", "2"))
    merge.merge_trend_signals(lakehouse, create_batch("2", "3"))
    assert sum(full_scan_flags) == 1 and collect_sorted_rows(
        gold.table(lakehouse, "trends").read(), "signal_count"
    ) == [(3,)]
    merge.MergedFeed(lakehouse, TREND_SIGNALS).merge(create_batch("4"))
    merge.merge_trend_signals(lakehouse, create_batch("4"))
    assert collect_sorted_rows(
        gold.table(lakehouse, "trends").read(), "signal_count", "last_seen_at"
    ) == [(4, at(72))]


def test_merge_skips_stale_and_replayed_records(spark, lakehouse):
    def merge_batch(hour, colour, *signal_ids):
        records = ({"signal_id": signal_id} for signal_id in signal_ids)
        batch_df = table(
            spark,
            "trend_signals_raw",
            *records,
            season="Resort",
            colour=colour,
            ingested_at=at(hour),
        )
        merge.merge_trend_signals(lakehouse, batch_df)
        return collect_sorted_rows(
            gold.table(lakehouse, "trends").read(), "colour", "signal_count"
        )

    merged_feed = merge.MergedFeed(lakehouse, TREND_SIGNALS)
    assert (
        merge_batch(5, "Ink", "a", "b", None)
        == merge_batch(5, "Ink", "a", "b", None)
        == [("Ink", 3)]
    )
    assert merge_batch(1, "Neon", "a", None, "c") == [("Ink", 3), ("Neon", 1)]
    assert collect_sorted_rows(merged_feed.rows.changes.read(), "signal_id") == [("c",)]
    merged_feed.rows.compact()
    assert merged_feed.read().count() == 4 and "Exchange" not in get_physical_plan(
        merged_feed.read()
    )
