"""Join garments with the collections they belong to.

Both sides are aggregated to one row per key before joining the link table, so join fan-out cannot inflate sales or stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from selvedge.functions.risk import UNKNOWN_RISK
from selvedge.operators.latest import latest_per_key
from selvedge.operators.requests import SUBMISSION_ORDER, get_latest_requests
from selvedge.operators.skew import lookup_join
from selvedge.operators.supply import stock_per_sku, with_risk_band


def garment_profiles(
    sales: DataFrame, inventory: DataFrame, links: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per sold, stocked or planned SKU with its sales metrics, supply risk and latest concept."""
    sales_by_market = (
        sales.filter("sku IS NOT NULL")
        .groupBy("sku", "market")
        .agg(
            count("*").alias("order_lines"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            F.sum("units_sold").alias("demand"),
        )
    )
    sales_by_sku = sales_by_market.groupBy("sku").agg(
        F.sum("order_lines").alias("order_lines"),
        count("market").alias("markets"),
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("last_sale_date").alias("last_sale_date"),
        F.sum("demand").alias("demand"),
    )
    supply_position = with_risk_band(
        sales_by_sku.join(stock_per_sku(inventory), "sku", "full")
    )
    profiles = supply_position.join(
        _get_latest_concepts(links, requests), "sku", "full"
    )
    return profiles.fillna(
        {"order_lines": 0, "markets": 0, "collections": 0, "risk_band": UNKNOWN_RISK}
    )


def collection_outlook(
    requests: DataFrame, links: DataFrame, positions: DataFrame
) -> DataFrame:
    """Sum the SKU-level forecast and stock from ``forecast_position`` for each collection that has a request.

    A SKU shared by several collections is counted in full in each one.
    """
    by_collection = lookup_join(
        _distinct_links(links), positions, ["sku"], "left"
    ).groupBy("collection_id")
    totals = by_collection.agg(
        count("*").alias("skus"),
        F.sum("order_lines").alias("order_lines"),
        F.sum("stock").alias("stock"),
        F.round(F.sum("forecast_units")).cast("long").alias("forecast_units"),
    )
    latest_requests = get_latest_requests(
        requests.select("collection_id", *SUBMISSION_ORDER, "concept")
    ).drop("submitted_at")
    outlook = latest_requests.join(totals, "collection_id", "left").fillna(
        0, ["skus", "order_lines"]
    )
    return with_risk_band(outlook, demand="forecast_units")


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.filter("sku IS NOT NULL").select("collection_id", "sku").distinct()


def _get_latest_concepts(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each linked SKU's collection count and the latest request across those collections."""
    latest_requests = get_latest_requests(
        requests.select("collection_id", *SUBMISSION_ORDER, "concept", "materials")
    )
    joined = lookup_join(
        _distinct_links(links), latest_requests, ["collection_id"], "left"
    )
    latest_by_sku = latest_per_key(
        joined, ["sku"], SUBMISSION_ORDER, collections=count("collection_id")
    )
    collection_id = when(col("request_id").isNotNull(), col("collection_id")).alias(
        "collection_id"
    )
    return latest_by_sku.select(
        "sku", "collections", collection_id, "request_id", "concept", "materials"
    )
