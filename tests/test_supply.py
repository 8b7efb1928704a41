"""Tests for supply positions, stock allocation and demand rollups."""

from datetime import date, datetime

from selvedge.operators import supply
from tests.helpers import collect_sorted_rows, table

SALES_SCHEMA = "sku string, market string, units_sold int, sale_date date"
STOCK_SCHEMA = "sku string, quantity_on_hand int"


def test_sku_missing_from_sales_or_stock_has_unknown_risk_band(spark):
    sales_df = spark.createDataFrame(
        [("sold", "ES", 5, None), ("both", "ES", 5, None), (None, "ES", 1, None)],
        SALES_SCHEMA,
    )
    stock_df = spark.createDataFrame(
        [("stocked", 3), ("both", 1), ("both", 1), (None, 9)], STOCK_SCHEMA
    )
    assert collect_sorted_rows(supply.supply_position(sales_df, stock_df)) == [
        ("both", 5, 2, 2.5, "high"),
        ("sold", 5, None, None, "unknown"),
        ("stocked", None, 3, None, "unknown"),
    ]


def test_position_history_uses_inventory_as_of_month_end(spark):
    sales_df = spark.createDataFrame(
        [("a", "ES", 10, date(2026, month, 15)) for month in (1, 2, 4, 5, 6)],
        SALES_SCHEMA,
    )
    inventory_df = table(
        spark,
        "inventory_raw",
        {
            "warehouse": "north",
            "quantity_on_hand": "40",
            "ingested_at": datetime(2026, 2, 1),
        },
        {
            "warehouse": None,
            "quantity_on_hand": "5",
            "ingested_at": datetime(2026, 3, 9),
        },
        {
            "warehouse": "north",
            "quantity_on_hand": "n/a",
            "ingested_at": datetime(2026, 5, 31, 23, 59),
        },
        {
            "warehouse": None,
            "quantity_on_hand": "",
            "ingested_at": datetime(2026, 6, 2),
        },
        sku="a",
    )
    assert collect_sorted_rows(
        supply.compute_position_history(sales_df, inventory_df),
        "demand",
        "stock",
        "risk_band",
    ) == [
        (10, None, "unknown"),
        (20, 40, "low"),
        (30, 45, "low"),
        (40, 5, "high"),
        (50, None, "unknown"),
    ]


def test_allocations_sum_to_stock_when_intermediate_values_exceed_64_bits(spark):
    max_int32 = 2**31 - 1
    orders = [("small", market, 1, None) for market in ("FR", "DE", "ES")] + [
        ("small", "US", -4, None)
    ]
    orders += [("large", "ES", max_int32, None)] * 4 + [
        ("large", "FR", max_int32, None)
    ] * 2
    stock_df = spark.createDataFrame(
        [("small", 5), *[("large", max_int32)] * 4], STOCK_SCHEMA
    )
    allocations_df = supply.allocate_stock_by_market(
        spark.createDataFrame(orders, SALES_SCHEMA), stock_df
    )
    assert collect_sorted_rows(allocations_df, "sku", "market", "suggested_units") == [
        ("large", "ES", 8 * max_int32 // 3 + 1),
        ("large", "FR", 4 * max_int32 // 3),
        ("small", "DE", 2),
        ("small", "ES", 2),
        ("small", "FR", 1),
    ]


def test_rollup_level_distinguishes_subtotals_from_null_grouping_keys(spark):
    sales_df = spark.createDataFrame(
        [("a", None, 3, None, '{"channel": 7}')], f"{SALES_SCHEMA}, payload string"
    )
    assert collect_sorted_rows(supply.demand_rollup(sales_df)) == [
        (level, None, None, None, 1, 3) for level in range(4)
    ]
