"""Trend strength metrics derived from trend signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    format_string,
    lag,
    lit,
    when,
)

from selvedge.functions.dates import utc_month
from selvedge.functions.payloads import json_fields, json_number, json_string
from selvedge.operators.latest import latest_per_key
from selvedge.operators.ranking import top_k_per_group

# Composite key that identifies a trend.
TREND_KEY = ("season", "colour", "silhouette")


def compute_trend_strength(signals: DataFrame) -> DataFrame:
    """Compute each trend's signal count, latest capture time and human-readable id."""
    trend_id = concat_ws("-", "season", "colour", coalesce("silhouette", lit("na")))
    totals = signals.groupBy(*TREND_KEY).agg(
        count("*").alias("signal_count"), F.max("captured_at").alias("last_seen_at")
    )
    return totals.select(trend_id.alias("trend_id"), "*")


def trend_documents(trends: DataFrame) -> DataFrame:
    """Build one search document per trend."""
    text = format_string(
        "Season: %s. Colour: %s. Silhouette: %s. Observed in %d signals.",
        "season",
        "colour",
        coalesce("silhouette", lit("unspecified")),
        "signal_count",
    )
    return trends.select(
        col("trend_id").alias("document_id"), text.alias("document_text"), "season"
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the text that sorts last per id. Ids can collide, e.g. for a null silhouette and a literal ``na``."""
    return latest_per_key(
        documents.select("document_id", "document_text"),
        ["document_id"],
        ["document_text"],
    )


def top_trends_by_season(trends: DataFrame, k: int = 10) -> DataFrame:
    """Return each season's top ``k`` trends by signal count, with their share of the season's signals."""
    trend_counts = trends.select(*TREND_KEY, "signal_count")
    season_totals = trend_counts.groupBy("season").agg(
        F.sum("signal_count").alias("season_signals")
    )
    top_trends = top_k_per_group(
        trend_counts, ["season"], [desc("signal_count"), "colour", "silhouette"], k
    )
    return top_trends.join(season_totals, "season").selectExpr(
        "season",
        "rank",
        "colour",
        "silhouette",
        "signal_count",
        "signal_count / season_signals AS share",
    )


def compute_trend_momentum(signals: DataFrame) -> DataFrame:
    """Compute monthly signal counts per trend, with the month-over-month change and running total."""
    monthly_counts = (
        signals.filter(col("captured_at").isNotNull())
        .groupBy(*TREND_KEY, utc_month("captured_at").alias("month"))
        .agg(count("*").alias("signal_count"))
    )
    # After aggregation each trend has one row per month, so window partitions stay small.
    trend_window = Window.partitionBy(*TREND_KEY).orderBy("month")
    is_consecutive_month = lag("month").over(trend_window) == add_months("month", -1)
    previous_count = when(
        is_consecutive_month, lag("signal_count").over(trend_window)
    ).otherwise(0)
    return monthly_counts.withColumns(
        {
            "previous_count": previous_count,
            "count_change": col("signal_count") - previous_count,
            "running_count": F.sum("signal_count").over(trend_window),
        }
    )


def confidence_by_region(signals: DataFrame) -> DataFrame:
    """Compute signal count, distinct sources and mean confidence per region, season and colour.

    ``signals`` must include the ``payload`` column.
    """
    parsed_df = signals.withColumn(
        "fields", json_fields("payload", "region: variant, confidence: variant")
    )
    return parsed_df.groupBy(
        json_string(col("fields.region")).alias("region"), "season", "colour"
    ).agg(
        count("*").alias("signal_count"),
        count_distinct("source").alias("source_count"),
        avg(json_number(col("fields.confidence"))).alias("avg_confidence"),
    )
