"""Silver layer queries that deduplicate, validate and cast each feed and quarantine rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from selvedge.operators import latest
from selvedge.operators.feeds import (
    CLIMATE,
    INVENTORY,
    SALES_HISTORY,
    SOCIAL_LISTENING,
    TREND_SIGNALS,
    Feed,
)
from selvedge.plans import audit
from selvedge.queries import sql
from selvedge.queries.inputs import build_silver_lakehouse, read_silver
from selvedge.sources.files import read_table
from selvedge.sources.lakehouse import Lakehouse


def _materialize_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = Lakehouse.temporary(spark).table("silver", feed.name)
    return table.overwrite(read_silver(spark, data_dir, feed)).read()


def silver_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest record per trend signal, then drop rows with a null season or colour."""
    return _materialize_silver(spark, data_dir, TREND_SIGNALS)


LATEST_SIGNALS_SQL = """
SELECT * FROM trend_signals_raw
QUALIFY 1 = row_number() OVER (PARTITION BY signal_id ORDER BY
    ingested_at DESC, captured_at DESC, source DESC, season DESC, colour DESC, silhouette DESC, payload DESC)
"""
SILVER_TREND_SIGNALS_SQL = f"""
SELECT signal_id, source, season, colour, silhouette, {sql.as_timestamp("captured_at")} AS captured_at
FROM ({LATEST_SIGNALS_SQL}) WHERE season IS NOT NULL AND colour IS NOT NULL
"""


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest stock count per SKU and warehouse, then drop rows without a valid integer quantity."""
    return _materialize_silver(spark, data_dir, INVENTORY)


LATEST_COUNTS_SQL = """
SELECT * FROM inventory_raw
QUALIFY 1 = row_number() OVER (PARTITION BY sku, warehouse ORDER BY
    ingested_at DESC, as_of_date DESC, quantity_on_hand DESC, payload DESC)
"""
VALID_COUNTS_SQL = f"""
SELECT sku, warehouse, {sql.as_int("quantity_on_hand")} AS quantity_on_hand,
    {sql.as_date("as_of_date")} AS as_of_date, payload
FROM ({LATEST_COUNTS_SQL}) WHERE {sql.as_int("quantity_on_hand")} IS NOT NULL
"""
SILVER_INVENTORY_SQL = f"SELECT * EXCLUDE (payload) FROM ({VALID_COUNTS_SQL})"


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw stock count per SKU and warehouse, unvalidated, with the row count for each key."""
    raw_inventory = read_table(spark, data_dir, INVENTORY.raw_name).drop(
        "ingestion_run_id"
    )
    return latest.latest_per_key(
        raw_inventory, INVENTORY.key, INVENTORY.recency, deliveries=count("*")
    )


LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (ingestion_run_id), (
    SELECT count(*) FROM inventory_raw r
    WHERE r.sku IS NOT DISTINCT FROM l.sku AND r.warehouse IS NOT DISTINCT FROM l.warehouse) AS deliveries
FROM ({LATEST_COUNTS_SQL}) l
"""


def silver_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a valid integer ``units_sold``, including duplicates and returns."""
    return _materialize_silver(spark, data_dir, SALES_HISTORY)


VALID_SALES_SQL = f"""
SELECT order_id, sku, market, {sql.as_int("units_sold")} AS units_sold,
    {sql.as_date("sale_date")} AS sale_date, payload
FROM sales_history_raw WHERE {sql.as_int("units_sold")} IS NOT NULL
"""
SILVER_SALES_HISTORY_SQL = f"SELECT * EXCLUDE (payload) FROM ({VALID_SALES_SQL})"


def silver_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return climate readings with a non-null region and season. Unparseable measurements become null."""
    return _materialize_silver(spark, data_dir, CLIMATE)


SILVER_CLIMATE_SQL = f"""
SELECT region, season, {sql.as_double("avg_temp_c")} AS avg_temp_c,
    {sql.as_double("avg_rainfall_mm")} AS avg_rainfall_mm, {sql.as_timestamp("captured_at")} AS captured_at
FROM climate_raw WHERE region IS NOT NULL AND season IS NOT NULL
"""


def silver_social_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with a numeric sentiment score, extracting the language and first hashtag from the payload."""
    return _materialize_silver(spark, data_dir, SOCIAL_LISTENING)


VALID_POSTS_SQL = f"""
SELECT post_id, platform, {sql.as_timestamp("captured_at")} AS captured_at,
    {sql.as_double("sentiment_score")} AS sentiment_score, {sql.json_text("payload", "$.language")} AS language,
    {sql.json_text("payload", "$.hashtags[0]")} AS hashtag, payload
FROM social_listening_raw WHERE {sql.as_double("sentiment_score")} IS NOT NULL
"""
SILVER_SOCIAL_LISTENING_SQL = f"SELECT * EXCLUDE (payload) FROM ({VALID_POSTS_SQL})"


def quarantine_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarantined rows from the ``_rejected`` tables with the validation rules they failed."""
    return audit.rejection_report(build_silver_lakehouse(spark, data_dir))


QUARANTINE_REJECTED_SQL = f"""
SELECT * FROM (
    SELECT 'trend_signals' AS feed, signal_id AS record_id,
        concat_ws(',', if(colour IS NULL, 'has_colour', NULL), if(season IS NULL, 'has_season', NULL))
            AS failed_rules,
        NULL::VARCHAR AS bad_value, ingested_at
    FROM ({LATEST_SIGNALS_SQL})
    UNION ALL SELECT 'climate', region,
        concat_ws(',', if(region IS NULL, 'has_region', NULL), if(season IS NULL, 'has_season', NULL)),
        NULL, ingested_at
    FROM climate_raw
    UNION ALL SELECT 'inventory', sku, 'has_quantity', quantity_on_hand, ingested_at
    FROM ({LATEST_COUNTS_SQL}) WHERE {sql.as_int("quantity_on_hand")} IS NULL
    UNION ALL SELECT 'sales_history', order_id, 'has_units', units_sold, ingested_at
    FROM sales_history_raw WHERE {sql.as_int("units_sold")} IS NULL
    UNION ALL SELECT 'social_listening', post_id, 'has_sentiment', sentiment_score, ingested_at
    FROM social_listening_raw WHERE {sql.as_double("sentiment_score")} IS NULL
) WHERE failed_rules <> ''
"""


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five silver tables and reconcile bronze row counts against superseded, rejected and silver rows."""
    return audit.silver_report(build_silver_lakehouse(spark, data_dir))


SILVER_REFRESH_SQL = sql.union_all(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}_raw) AS bronze_rows,
        (SELECT count(*) FROM {name}_raw) - (SELECT count(*) FROM ({current_sql})) AS superseded_rows,
        (SELECT count(*) FROM ({current_sql})) - count(*) AS rejected_rows, count(*) AS silver_rows
    FROM ({valid_sql})
    """
    for name, current_sql, valid_sql in (
        ("trend_signals", LATEST_SIGNALS_SQL, SILVER_TREND_SIGNALS_SQL),
        ("inventory", LATEST_COUNTS_SQL, SILVER_INVENTORY_SQL),
        ("sales_history", "FROM sales_history_raw", SILVER_SALES_HISTORY_SQL),
        ("climate", "FROM climate_raw", SILVER_CLIMATE_SQL),
        ("social_listening", "FROM social_listening_raw", SILVER_SOCIAL_LISTENING_SQL),
    )
)
