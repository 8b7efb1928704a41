"""Demand and stock reports for buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.operators import supply
from selvedge.operators.feeds import INVENTORY, SALES_HISTORY
from selvedge.plans.entities import publish_garments
from selvedge.queries import sql
from selvedge.queries.inputs import read_requests, read_silver
from selvedge.queries.silver import VALID_COUNTS_SQL, VALID_SALES_SQL
from selvedge.sources.files import read_table
from selvedge.sources.lakehouse import Lakehouse


def _read_sales_and_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_silver(spark, data_dir, SALES_HISTORY), read_silver(
        spark, data_dir, INVENTORY
    )


def supply_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's demand, current stock across all warehouses and supply risk."""
    return supply.supply_position(*_read_sales_and_inventory(spark, data_dir))


STOCK_PER_SKU_SQL = f"""
SELECT sku, sum(quantity_on_hand)::BIGINT AS stock FROM ({VALID_COUNTS_SQL}) WHERE sku IS NOT NULL GROUP BY sku
"""
SUPPLY_POSITION_SQL = sql.with_risk_band(f"""
SELECT * FROM (
    SELECT sku, sum(units_sold)::BIGINT AS demand FROM ({VALID_SALES_SQL}) WHERE sku IS NOT NULL GROUP BY sku
) FULL JOIN ({STOCK_PER_SKU_SQL}) USING (sku)
""")


def supply_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's point-in-time supply position at each month end, using stock counts ingested by then."""
    sales = read_silver(spark, data_dir, SALES_HISTORY)
    return supply.compute_position_history(
        sales, read_table(spark, data_dir, INVENTORY.raw_name)
    )


SUPPLY_RISK_HISTORY_SQL = sql.with_risk_band(f"""
WITH monthly AS (
    SELECT sku, date_trunc('month', sale_date)::DATE AS month, sum(units_sold)::BIGINT AS month_units
    FROM ({VALID_SALES_SQL}) WHERE sku IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
), known AS (
    SELECT sku, month, {sql.as_int("quantity_on_hand")} AS quantity
    FROM monthly JOIN inventory_raw USING (sku) WHERE ingested_at < month + INTERVAL 1 MONTH
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sku, month, warehouse ORDER BY ingested_at DESC, as_of_date DESC, quantity_on_hand DESC)
)
SELECT sku, month, month_units, (sum(month_units) OVER (PARTITION BY sku ORDER BY month))::BIGINT AS demand, stock
FROM monthly
LEFT JOIN (SELECT sku, month, sum(quantity)::BIGINT AS stock FROM known GROUP BY ALL) USING (sku, month)
""")


def market_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate all of each SKU's stock to markets in proportion to demand, using the largest remainder method."""
    return supply.allocate_stock_by_market(*_read_sales_and_inventory(spark, data_dir))


MARKET_VOLUME_SPLIT_SQL = f"""
WITH shares AS (
    SELECT *, stock * demand // sum(demand) OVER (PARTITION BY sku) AS whole,
        stock * demand % sum(demand) OVER (PARTITION BY sku) AS remainder
    FROM (SELECT sku, market, sum(units_sold) AS demand FROM ({VALID_SALES_SQL}) GROUP BY ALL)
    JOIN ({STOCK_PER_SKU_SQL}) USING (sku) WHERE market IS NOT NULL AND demand > 0 AND stock > 0
)
SELECT sku, market, demand::BIGINT AS demand, stock,
    whole::BIGINT + (row_number() OVER (PARTITION BY sku ORDER BY remainder DESC, market)
        <= stock - sum(whole) OVER (PARTITION BY sku))::BIGINT AS suggested_units
FROM shares
"""


def market_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order lines and units by market, channel and month, with subtotals and a grand total."""
    return supply.demand_rollup(read_silver(spark, data_dir, SALES_HISTORY, "payload"))


MARKET_DEMAND_ROLLUP_SQL = f"""
SELECT (3 - grouping(market) - grouping(channel) - grouping(month))::INTEGER AS level, market, channel, month,
    count(*) AS order_lines, sum(units_sold)::BIGINT AS units
FROM (
    SELECT *, {sql.json_string("payload", "$.channel")} AS channel, date_trunc('month', sale_date)::DATE AS month
    FROM ({VALID_SALES_SQL}))
GROUP BY ROLLUP (market, channel, month) HAVING count(*) > 0
"""


def warehouse_stock_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock, stockouts and the oldest stock count date per warehouse and production batch."""
    return supply.stock_by_batch(read_silver(spark, data_dir, INVENTORY, "payload"))


WAREHOUSE_STOCK_BY_BATCH_SQL = f"""
SELECT warehouse, {sql.json_string("payload", "$.batch")} AS batch, count(*) AS positions,
    sum(quantity_on_hand)::BIGINT AS units, count(*) FILTER (quantity_on_hand <= 0) AS stockouts,
    min(as_of_date) AS oldest_count
FROM ({VALID_COUNTS_SQL}) GROUP BY ALL
"""


def gold_garments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the garment entity table with each SKU's sales metrics, supply risk and latest linked concept."""
    links = read_table(spark, data_dir, "collection_skus")
    requests = read_requests(spark, data_dir)
    return publish_garments(
        Lakehouse.temporary(spark),
        *_read_sales_and_inventory(spark, data_dir),
        links,
        requests,
    )


GOLD_GARMENTS_SQL = f"""
WITH sold AS (
    SELECT sku, count(*) AS order_lines, count(DISTINCT market) AS markets,
        min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
    FROM ({VALID_SALES_SQL}) GROUP BY sku
), planned AS (
    SELECT sku, count(DISTINCT collection_id) AS collections FROM collection_skus WHERE sku IS NOT NULL GROUP BY sku
), newest AS (
    SELECT sku, collection_id, request_id, concept, materials
    FROM collection_skus JOIN collection_requests USING (collection_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY sku ORDER BY submitted_at DESC, request_id DESC)
)
SELECT sku, coalesce(order_lines, 0) AS order_lines, coalesce(markets, 0) AS markets, first_sale_date, last_sale_date,
    demand, stock, ratio, coalesce(risk_band, 'unknown') AS risk_band, coalesce(collections, 0) AS collections,
    collection_id, request_id, concept, materials
FROM ({SUPPLY_POSITION_SQL}) FULL JOIN planned USING (sku) LEFT JOIN sold USING (sku) LEFT JOIN newest USING (sku)
"""
