"""Demand, stock and supply risk metrics.

Sales are always aggregated before a join, so best-selling SKUs do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    lag,
    row_number,
    trunc,
    when,
)

from selvedge.functions.casts import as_int
from selvedge.functions.dates import utc_month
from selvedge.functions.payloads import string_field
from selvedge.functions.risk import demand_ratio, risk_band
from selvedge.operators.feeds import INVENTORY
from selvedge.operators.latest import latest_per_key


def with_risk_band(
    df: DataFrame, demand: str = "demand", stock: str = "stock"
) -> DataFrame:
    """Add ``ratio`` and ``risk_band``, computed from the given demand and stock columns."""
    ratio_df = df.withColumn("ratio", demand_ratio(col(demand), col(stock)))
    return ratio_df.withColumn("risk_band", risk_band(col("ratio")))


def demand_per_sku(sales: DataFrame) -> DataFrame:
    """Sum units sold per SKU, net of returns. Supports streaming input."""
    return (
        sales.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(F.sum("units_sold").alias("demand"))
    )


def stock_per_sku(inventory: DataFrame) -> DataFrame:
    return (
        inventory.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(F.sum("quantity_on_hand").alias("stock"))
    )


def supply_position(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute demand, stock and risk for every SKU in sales or inventory."""
    return with_risk_band(
        demand_per_sku(sales).join(stock_per_sku(inventory), "sku", "full")
    )


def forecast_position(forecast: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the equivalent of ``supply_position`` using forecast units instead of historical demand."""
    sku_forecast = (
        forecast.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            F.sum("order_lines").alias("order_lines"),
            F.sum("forecast_units").alias("forecast_units"),
        )
    )
    joined_df = sku_forecast.join(stock_per_sku(inventory), "sku", "full").fillna(
        {"order_lines": 0}
    )
    return with_risk_band(
        joined_df.select("sku", "order_lines", "stock", "forecast_units"),
        demand="forecast_units",
    )


def compute_position_history(sales: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Compute each SKU's point-in-time supply position at the end of every month in which it had sales.

    Stock counts are converted to monthly deltas, so one cumulative window yields both demand and stock. This
    avoids forward-filling counts, and each window partition has at most one row per month.
    """
    valid_sales = sales.filter("sku IS NOT NULL AND sale_date IS NOT NULL").select(
        "sku", trunc("sale_date", "month").alias("month"), "units_sold"
    )
    monthly_totals = (
        valid_sales.unionByName(
            _monthly_stock_deltas(raw_inventory), allowMissingColumns=True
        )
        .groupBy("sku", "month")
        .agg(
            F.sum("units_sold").alias("month_units"),
            F.sum("units_change").alias("units_change"),
            F.sum("positions_change").alias("positions_change"),
        )
    )
    sku_window = Window.partitionBy("sku").orderBy("month")
    stock = when(
        F.sum("positions_change").over(sku_window) > 0,
        F.sum("units_change").over(sku_window),
    )
    running_totals = monthly_totals.select(
        "sku",
        "month",
        "month_units",
        F.sum("month_units").over(sku_window).alias("demand"),
        stock.alias("stock"),
    )
    return with_risk_band(running_totals.filter("month_units IS NOT NULL"))


def _monthly_stock_deltas(raw_inventory: DataFrame) -> DataFrame:
    """Compute deltas in units and in valid stock counts from each month's latest count per SKU and warehouse."""
    stock_counts = raw_inventory.filter("sku IS NOT NULL").select(
        *INVENTORY.key, *INVENTORY.recency, utc_month("ingested_at").alias("month")
    )
    month_end_counts = latest_per_key(
        stock_counts, [*INVENTORY.key, "month"], INVENTORY.recency
    )
    return (
        month_end_counts.select(
            *INVENTORY.key, "month", as_int("quantity_on_hand").alias("units")
        )
        .withColumn(
            "previous",
            lag("units").over(Window.partitionBy(*INVENTORY.key).orderBy("month")),
        )
        .selectExpr(
            "sku",
            "month",
            "coalesce(units, 0L) - coalesce(previous, 0L) AS units_change",
            "int(units IS NOT NULL) - int(previous IS NOT NULL) AS positions_change",
        )
    )


def allocate_stock_by_market(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Allocate each SKU's stock to its markets in proportion to demand, using the largest-remainder method."""
    demand = (
        sales.filter("sku IS NOT NULL AND market IS NOT NULL")
        .groupBy("sku", "market")
        .agg(F.sum("units_sold").alias("demand"))
        .filter("demand > 0")
    )
    # After aggregation each SKU has one row per market, so sales volume cannot skew this window.
    sku_window = Window.partitionBy("sku")
    # Integer arithmetic keeps the remainders exact, and the decimal cast keeps the product from overflowing.
    shares = (
        demand.join(stock_per_sku(inventory).filter("stock > 0"), "sku")
        .withColumn("total", F.sum("demand").over(sku_window))
        .withColumn("claim", expr("CAST(stock AS decimal(19)) * demand"))
        .selectExpr("*", "claim DIV total AS whole", "claim % total AS remainder")
    )
    unallocated_units = col("stock") - F.sum("whole").over(sku_window)
    gets_extra_unit = (
        row_number().over(sku_window.orderBy(desc("remainder"), "market"))
        <= unallocated_units
    )
    suggested_units = col("whole") + gets_extra_unit.cast("long")
    return shares.select(
        "sku", "market", "demand", "stock", suggested_units.alias("suggested_units")
    )


def demand_rollup(sales: DataFrame) -> DataFrame:
    """Roll up order lines and units by market, channel and month. ``level`` is the number of grouping columns.

    ``sales`` must include the ``payload`` column.
    """
    dimensions = ("market", "channel", "month")
    # Pre-aggregate so the rollup has fewer rows to expand for each grouping level.
    channel = string_field("payload", "channel").alias("channel")
    month = trunc("sale_date", "month").alias("month")
    totals = (
        sales.select("market", channel, month, "units_sold")
        .groupBy(*dimensions)
        .agg(count("*").alias("order_lines"), F.sum("units_sold").alias("units"))
    )
    rollup_df = totals.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"),
        F.sum("order_lines").alias("order_lines"),
        F.sum("units").alias("units"),
    )
    return rollup_df.select("level", *dimensions, "order_lines", "units")


def stock_by_batch(inventory: DataFrame) -> DataFrame:
    """Aggregate stock per warehouse and production batch. Requires the ``payload`` column."""
    return inventory.groupBy(
        "warehouse", string_field("payload", "batch").alias("batch")
    ).agg(
        count("*").alias("positions"),
        F.sum("quantity_on_hand").alias("units"),
        count_if(col("quantity_on_hand") <= 0).alias("stockouts"),
        F.min("as_of_date").alias("oldest_count"),
    )
