"""Classify supply risk into bands by demand-to-stock ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from selvedge.functions.numbers import two_places

# Inclusive lower bound of the ratio for each risk band.
BAND_LOWER_BOUNDS = {"high": 2.0, "moderate": 1.0, "low": float("-inf")}
UNKNOWN_RISK = "unknown"


def demand_ratio(demand: Column, stock: Column) -> Column:
    """Return demand / stock to two decimal places: infinity if out of stock, null if either input is null."""
    ratio = when(stock <= 0, float("inf")).otherwise(
        two_places(try_divide(demand, stock))
    )
    return when(demand.isNotNull(), ratio)


def risk_band(ratio: Column) -> Column:
    return coalesce(
        *(when(ratio >= bound, band) for band, bound in BAND_LOWER_BOUNDS.items()),
        lit(UNKNOWN_RISK),
    )
