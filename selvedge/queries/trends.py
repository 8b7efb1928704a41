"""Queries for trend strength, the declarative trend pipeline and climate bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.operators import trends
from selvedge.operators.climate import climate_profile
from selvedge.operators.feeds import CLIMATE, SOCIAL_LISTENING, TREND_SIGNALS
from selvedge.operators.quality import compute_expectation_metrics
from selvedge.plans import flow, gold
from selvedge.queries import sql
from selvedge.queries.inputs import read_silver, read_trends
from selvedge.queries.silver import (
    LATEST_SIGNALS_SQL,
    SILVER_CLIMATE_SQL,
    SILVER_TREND_SIGNALS_SQL,
)
from selvedge.sources.files import read_table
from selvedge.sources.lakehouse import Lakehouse


def gold_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the signal count and latest capture time per season, colour and silhouette."""
    return gold.publish(
        Lakehouse.temporary(spark), "trends", read_trends(spark, data_dir)
    )


GOLD_TRENDS_SQL = f"""
SELECT season || '-' || colour || '-' || coalesce(silhouette, 'na') AS trend_id, season, colour, silhouette,
    count(*)::INTEGER AS signal_count, max(captured_at) AS last_seen_at
FROM ({SILVER_TREND_SIGNALS_SQL}) GROUP BY season, colour, silhouette
"""


def gold_trend_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one searchable text document per trend."""
    documents = trends.trend_documents(read_trends(spark, data_dir))
    return gold.publish(Lakehouse.temporary(spark), "trend_documents", documents)


GOLD_TREND_DOCUMENTS_SQL = f"""
SELECT trend_id AS document_id,
    'Season: ' || season || '. Colour: ' || colour || '. Silhouette: ' || coalesce(silhouette, 'unspecified')
        || '. Observed in ' || signal_count || ' signals.' AS document_text,
    season
FROM ({GOLD_TRENDS_SQL})
"""


def gold_climate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish climate readings classified as Cold, Mild, Warm or Hot."""
    profile = climate_profile(read_silver(spark, data_dir, CLIMATE))
    return gold.publish(Lakehouse.temporary(spark), "climate_profile", profile)


GOLD_CLIMATE_PROFILE_SQL = f"""
SELECT region, season, avg_temp_c, avg_rainfall_mm,
    CASE WHEN avg_temp_c < 10 THEN 'Cold' WHEN avg_temp_c < 18 THEN 'Mild' WHEN avg_temp_c < 26 THEN 'Warm'
         ELSE 'Hot' END AS climate_band
FROM ({SILVER_CLIMATE_SQL})
"""


def top_trends_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten colour and silhouette pairs by signal count, with their share of its total."""
    return trends.top_trends_by_season(read_trends(spark, data_dir))


TOP_TRENDS_BY_SEASON_SQL = f"""
SELECT season,
    row_number() OVER (PARTITION BY season ORDER BY signal_count DESC, colour, silhouette NULLS FIRST)::INTEGER
        AS rank,
    colour, silhouette, signal_count::BIGINT AS signal_count,
    signal_count / sum(signal_count) OVER (PARTITION BY season) AS share
FROM ({GOLD_TRENDS_SQL}) QUALIFY rank <= 10
"""


def trend_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in signal count for each trend."""
    return trends.compute_trend_momentum(read_silver(spark, data_dir, TREND_SIGNALS))


TREND_MOMENTUM_SQL = f"""
SELECT *,
    coalesce(sum(signal_count) OVER (
        trend RANGE BETWEEN INTERVAL 31 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT AS previous_count,
    signal_count - previous_count AS count_change,
    (sum(signal_count) OVER trend)::BIGINT AS running_count
FROM (
    SELECT season, colour, silhouette, date_trunc('month', captured_at)::DATE AS month, count(*) AS signal_count
    FROM ({SILVER_TREND_SIGNALS_SQL}) WHERE captured_at IS NOT NULL GROUP BY ALL)
WINDOW trend AS (PARTITION BY season, colour, silhouette ORDER BY month)
"""


def trend_confidence_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal count, distinct source count and mean confidence per payload region, season and colour."""
    return trends.confidence_by_region(
        read_silver(spark, data_dir, TREND_SIGNALS, "payload")
    )


TREND_CONFIDENCE_BY_REGION_SQL = f"""
SELECT {sql.json_string("payload", "$.region")} AS region, season, colour,
    count(*) AS signal_count, count(DISTINCT source) AS source_count,
    avg({sql.json_of_type("payload", "$.confidence", "DOUBLE", "BIGINT", "UBIGINT")}::DOUBLE) AS avg_confidence
FROM ({LATEST_SIGNALS_SQL}) WHERE season IS NOT NULL AND colour IS NOT NULL GROUP BY ALL
"""


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trend records that pass the pipeline's expectations, without casting or deduplication."""
    return flow.apply_expectations(read_table(spark, data_dir, TREND_SIGNALS.raw_name))


EXPECT_OR_DROP_SQL = """
SELECT signal_id, source, season, colour, silhouette, captured_at
FROM trend_signals_raw WHERE season IS NOT NULL AND colour IS NOT NULL
"""


def flow_trends_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declarative trend pipeline and return the record count per trend, including duplicates."""
    signals, posts = (
        read_table(spark, data_dir, feed.raw_name)
        for feed in (TREND_SIGNALS, SOCIAL_LISTENING)
    )
    return flow.run(Lakehouse.temporary(spark), signals, posts)


FLOW_TRENDS_GOLD_SQL = f"""
SELECT season, colour, silhouette, count(*) AS signal_count FROM ({EXPECT_OR_DROP_SQL}) GROUP BY ALL
"""


def flow_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trend records that pass and fail each pipeline expectation, per ingestion run."""
    signals = read_table(spark, data_dir, TREND_SIGNALS.raw_name)
    return compute_expectation_metrics(signals, flow.EXPECTATIONS, "ingestion_run_id")


FLOW_EXPECTATION_METRICS_SQL = sql.union_all(f"""
    SELECT ingestion_run_id, 'has_{column}' AS expectation, count({column}) AS passed_rows,
        count(*) - count({column}) AS failed_rows, count(*) - count(season || colour) AS dropped_rows
    FROM trend_signals_raw GROUP BY ingestion_run_id
    """ for column in ("season", "colour"))
