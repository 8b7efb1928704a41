"""Queries for demand forecasting, SKU segmentation and price sensitivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.models import demand, pricing, segments
from selvedge.models.holdout import split_rows
from selvedge.models.registry import ModelRegistry
from selvedge.operators.feeds import INVENTORY, SALES_HISTORY
from selvedge.operators.supply import forecast_position
from selvedge.queries import sql
from selvedge.queries.inputs import read_silver, read_trends
from selvedge.queries.silver import SILVER_SALES_HISTORY_SQL
from selvedge.queries.trends import GOLD_TRENDS_SQL
from selvedge.sources.files import read_table
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.scratch import materialize


def _train_and_register(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, ModelRegistry]:
    """Train the demand model and return the sales, seasonal trend strength and a new registry holding the model."""
    sales = read_silver(spark, data_dir, SALES_HISTORY)
    seasons = materialize(demand.season_strength(read_trends(spark, data_dir)))
    registry = ModelRegistry(Lakehouse.temporary(spark))
    demand.train(sales, seasons, registry)
    return sales, seasons, registry


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand model's training table: sales with calendar features and seasonal trend strength."""
    seasons = demand.season_strength(read_trends(spark, data_dir))
    return demand.with_features(read_silver(spark, data_dir, SALES_HISTORY), seasons)


DEMAND_FEATURES_SQL = f"""
SELECT * FROM (
    SELECT *, month(sale_date)::INTEGER AS sale_month, isodow(sale_date)::INTEGER AS sale_weekday,
        CASE WHEN sale_month BETWEEN 3 AND 8 THEN 'Spring/Summer' WHEN sale_month > 0 THEN 'Fall/Winter' END
            AS season
    FROM ({SILVER_SALES_HISTORY_SQL})
) LEFT JOIN (
    SELECT season, sum(signal_count)::BIGINT AS season_signals, count(*) AS season_trends
    FROM ({GOLD_TRENDS_SQL}) GROUP BY season
) USING (season)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sale as train or test, using a reproducible random 20% holdout."""
    return split_rows(read_silver(spark, data_dir, SALES_HISTORY))


def demand_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the demand model, and return the logged run with model and baseline holdout scores."""
    *_, registry = _train_and_register(spark, data_dir)
    return demand.training_runs(registry)


def demand_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all training and holdout sales with the saved demand model."""
    sales, seasons, registry = _train_and_register(spark, data_dir)
    scored = demand.score_sales(sales, seasons, demand.load_latest(registry))
    return scored.select(
        "order_id", "sku", "market", "sale_date", "units_sold", "split", "prediction"
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per SKU and fashion season with the latest registered demand model."""
    sales, seasons, registry = _train_and_register(spark, data_dir)
    return demand.forecast(sales, seasons, demand.load_latest(registry))


def forecast_supply_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's forecast with its current stock and classify the supply risk."""
    return forecast_position(
        demand_forecast(spark, data_dir), read_silver(spark, data_dir, INVENTORY)
    )


def sku_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs into four segments by sales seasonality, and register the segmentation model."""
    profiles = materialize(
        segments.seasonal_profiles(read_silver(spark, data_dir, SALES_HISTORY))
    )
    return segments.with_segments(
        profiles, segments.train(profiles, ModelRegistry(Lakehouse.temporary(spark)))
    )


def price_sensitivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, register and reload the price model, and return each SKU's elasticity and goodness of fit."""
    registry = ModelRegistry(Lakehouse.temporary(spark))
    orders = pricing.filter_valid_orders(
        read_table(spark, data_dir, "priced_sales_raw")
    )
    pricing.train(orders, registry)
    return (pricing.load_newest(registry) or pricing.fit(orders.limit(0))).by_sku()


PRICE_SENSITIVITY_MODEL_SQL = f"""
WITH usable AS (
    SELECT sku, market, {sql.as_double("unit_price")} AS price, {sql.as_int("units_sold")} AS units
    FROM priced_sales_raw WHERE sku IS NOT NULL AND market IS NOT NULL AND units > 0 AND price > 0 AND isfinite(price)
), centred AS (
    SELECT sku, market, ln(price) - avg(ln(price)) OVER own AS x, ln(units) - avg(ln(units)) OVER own AS y,
        price > min(price) OVER own AS repriced, units > min(units) OVER own AS moved
    FROM usable WINDOW own AS (PARTITION BY sku, market)
)
SELECT sku, count(*) AS order_lines, count(DISTINCT market) AS markets,
    CASE WHEN bool_or(repriced) THEN if(bool_or(moved), round(sum(x * y) / sum(x * x), 6), 0) END AS elasticity,
    CASE WHEN bool_or(repriced) AND bool_or(moved) THEN round(sum(x * y) ^ 2 / sum(x * x) / sum(y * y), 6) END
        AS r2_score
FROM centred GROUP BY sku
"""
