"""Tests for raw-to-silver transformations and the downstream trend, climate and social metrics."""

import math
from collections import defaultdict
from datetime import date

from pyspark.sql.functions import col

from selvedge.operators import quality, social, trends
from selvedge.operators.climate import climate_profile
from selvedge.operators.feeds import (
    CLIMATE,
    INVENTORY,
    SALES_HISTORY,
    SOCIAL_LISTENING,
    TREND_SIGNALS,
)
from selvedge.plans.flow import apply_expectations
from tests.helpers import at, collect_sorted_rows, table


def signals(spark, *records):
    return table(
        spark,
        "trend_signals_raw",
        *records,
        season="Resort",
        colour="Neon",
        ingested_at=at(0),
    )


def test_older_valid_record_does_not_replace_newer_invalid_record(spark):
    raw_df = signals(
        spark,
        {"signal_id": "a"},
        {"signal_id": "a", "colour": None, "season": None, "ingested_at": at(1)},
    )
    assert collect_sorted_rows(TREND_SIGNALS.conform(raw_df)) == []
    assert collect_sorted_rows(
        TREND_SIGNALS.rejected(TREND_SIGNALS.latest(raw_df)), "failed_rules"
    ) == [("has_colour,has_season",)]


def test_deduplication_groups_null_ids_and_breaks_ties_by_highest_code_point(spark):
    raw_df = signals(spark, {"source": "￿"}, {"source": "🧵"}, {"source": None})
    assert collect_sorted_rows(
        TREND_SIGNALS.conform(raw_df), "signal_id", "source"
    ) == [(None, "🧵")]


def test_inventory_deduplication_breaks_ties_on_raw_strings(spark):
    raw_df = table(
        spark,
        "inventory_raw",
        {"quantity_on_hand": "9"},
        {"quantity_on_hand": "10"},
        ingested_at=at(0),
    )
    assert collect_sorted_rows(INVENTORY.conform(raw_df), "quantity_on_hand") == [(9,)]


def test_sales_history_keeps_duplicates_and_returns(spark):
    raw_df = table(
        spark,
        "sales_history_raw",
        *({"units_sold": units} for units in ("2", "2", "-1", "n/a")),
    )
    assert collect_sorted_rows(SALES_HISTORY.conform(raw_df), "units_sold") == [
        (-1,),
        (2,),
        (2,),
    ]


def test_extracts_language_and_first_hashtag_from_valid_payloads_only(spark):
    # The malformed payloads are synthetic test data.
    cases = {
        '{"hashtags": ["#a\\u00f1il", "#b"], "language": "es"}': ("es", "#añil"),
        '{"hashtags": [{"z": 1, "a": 2}], "language": 5}': ("5", '{"z":1,"a":2}'),
        '{"hashtags": "#a", "language": "en"}': ("en", None),
        '{"hashtags": [null, "#b"], "language": null}': (None, None),
        '{"language": "en", "hashtags": ["#a"': (None, None),
        '{"language": "en"} and more': (None, None),
    }
    raw_df = table(
        spark,
        "social_listening_raw",
        *({"payload": payload} for payload in cases),
        sentiment_score="0.5",
    )
    posts = SOCIAL_LISTENING.conform(raw_df, "payload").collect()
    assert {post.payload: (post.language, post.hashtag) for post in posts} == cases


def test_quality_rule_evaluating_to_null_fails(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,), (200,)], "n int")
    rules = {"small": "n < 100", "positive": col("n") > 0}
    assert collect_sorted_rows(quality.filter_valid_rows(df, rules)) == [(1,)]
    assert collect_sorted_rows(quality.filter_invalid_rows(df, rules)) == [
        (None, "positive,small"),
        (-1, "positive"),
        (200, "small"),
    ]
    assert collect_sorted_rows(quality.compute_expectation_metrics(df, rules)) == [
        ("positive", 2, 2, 3),
        ("small", 2, 2, 3),
    ]


def test_climate_band_lower_bounds_are_inclusive(spark):
    expected_bands = {
        "9.9": "Cold",
        "10": "Mild",
        "18": "Warm",
        "26": "Hot",
        "NaN": "Hot",
        "14,5": "Hot",
    }
    raw_df = table(
        spark,
        "climate_raw",
        *({"region": raw_temp, "avg_temp_c": raw_temp} for raw_temp in expected_bands),
        season="",
    )
    assert (
        dict(
            collect_sorted_rows(
                climate_profile(CLIMATE.conform(raw_df)), "region", "climate_band"
            )
        )
        == expected_bands
    )


def test_null_and_na_silhouettes_share_document_id_but_are_separate_trends(spark):
    raw_df = signals(
        spark,
        {"signal_id": "a"},
        {"signal_id": "a"},
        {"signal_id": "b", "silhouette": "na"},
    )
    documents_df = trends.trend_documents(
        trends.compute_trend_strength(TREND_SIGNALS.conform(raw_df))
    )
    assert collect_sorted_rows(documents_df, "document_id", "document_text") == [
        (
            "Resort-Neon-na",
            "Season: Resort. Colour: Neon. Silhouette: na. Observed in 1 signals.",
        ),
        (
            "Resort-Neon-na",
            "Season: Resort. Colour: Neon. Silhouette: unspecified. Observed in 1 signals.",
        ),
    ]
    assert apply_expectations(raw_df).count() == 3


def test_momentum_compares_with_previous_calendar_month(spark):
    days = ["2025-12-05", "2025-12-31T23:00:00", "2026-01-10", "2026-03-01", "unknown"]
    raw_df = signals(spark, *({"signal_id": day, "captured_at": day} for day in days))
    momentum_df = trends.compute_trend_momentum(TREND_SIGNALS.conform(raw_df)).drop(
        *trends.TREND_KEY
    )
    assert collect_sorted_rows(momentum_df) == [
        (date(2025, 12, 1), 2, 0, 2, 2),
        (date(2026, 1, 1), 1, 2, -1, 3),
        (date(2026, 3, 1), 1, 0, 1, 4),
    ]


def test_weekly_sentiment_counts_each_tag_once_per_post(spark):
    raw_df = table(
        spark,
        "social_listening_raw",
        *({"sentiment_score": score} for score in ("0.1", "0.2", "-0.3")),
        payload='{"hashtags": ["#A", "#a", 7, null, " #a"]}',
        captured_at="2026-01-04T23:00:00",
    )
    weekly_df = social.weekly_hashtag_sentiment(
        SOCIAL_LISTENING.conform(raw_df, "payload")
    )
    assert collect_sorted_rows(weekly_df) == [
        (" #a", date(2025, 12, 29), 3, 0.0),
        ("#a", date(2025, 12, 29), 3, 0.0),
    ]


def test_approximate_reach_is_within_tolerance_of_exact_values(spark):
    posts_df = spark.range(60_000).selectExpr(
        "IF(id % 97 = 0, NULL, IF(id = 1, '', string(id DIV 3))) AS post_id",
        "string(NULL) AS platform",
        "string(floor(log2(id + 1))) AS hashtag",
        "IF(id % 101 = 50, double('NaN'), sin(id)) AS sentiment_score",
    )
    posts_by_hashtag = defaultdict(list)
    for post in posts_df.collect():
        if math.isfinite(post.sentiment_score):
            posts_by_hashtag[post.hashtag].append(post)
    estimates = social.estimate_reach(posts_df).collect()
    assert len(estimates) == len(posts_by_hashtag)
    for estimate in estimates:
        scores = sorted(
            post.sentiment_score for post in posts_by_hashtag[estimate.hashtag]
        )
        distinct_count = len(
            {post.post_id for post in posts_by_hashtag[estimate.hashtag]} - {None}
        )
        assert estimate.post_rows == len(scores)
        assert abs(estimate.distinct_posts - distinct_count) <= 0.05 * distinct_count
        for quantile, value in (
            (0.1, estimate.p10),
            (0.5, estimate.p50),
            (0.9, estimate.p90),
        ):
            assert (
                abs(scores.index(value) + 1 - quantile * len(scores))
                <= 0.01 * len(scores) + 1
            )
