"""Declarative trend flow: an alternative bronze-to-gold pipeline validated by named expectations.

Unlike the main pipeline, it counts raw records rather than unique signals, with no deduplication or casting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp

from selvedge.operators.quality import Rules, filter_valid_rows
from selvedge.operators.trends import TREND_KEY
from selvedge.session import run_concurrently
from selvedge.sources.lakehouse import Lakehouse

EXPECTATIONS = {"has_season": "season IS NOT NULL", "has_colour": "colour IS NOT NULL"}


def apply_expectations(
    signals: DataFrame, expectations: Rules = EXPECTATIONS
) -> DataFrame:
    """Return the records that meet every expectation, without the payload and ingestion metadata."""
    return filter_valid_rows(signals, expectations).select(
        "signal_id", "source", *TREND_KEY, "captured_at"
    )


def run(
    lakehouse: Lakehouse,
    signals: DataFrame,
    posts: DataFrame,
    expectations: Rules = EXPECTATIONS,
) -> DataFrame:
    """Write the flow's four tables, building each layer from its persisted upstream, and return the gold table."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return lakehouse.table("flow", name).overwrite(df).read()

    bronze_inputs = {"trend_signals_bronze": signals, "social_listening_bronze": posts}
    bronze_signals, _ = run_concurrently(
        lakehouse.spark,
        lambda name: write_table(name, bronze_inputs[name]),
        bronze_inputs,
    )
    silver_signals = write_table(
        "trend_signals_silver", apply_expectations(bronze_signals, expectations)
    )
    trend_counts = silver_signals.groupBy(*TREND_KEY).agg(
        count("*").alias("signal_count"), current_timestamp().alias("last_refreshed_at")
    )
    return write_table("trends_gold", trend_counts)
