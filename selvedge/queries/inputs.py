"""Derived input tables shared by multiple queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from selvedge.operators.feeds import FEEDS, TREND_SIGNALS, Feed
from selvedge.operators.trends import compute_trend_strength
from selvedge.plans import silver
from selvedge.sources.files import read_table, spread, table_path
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.schemas import SCHEMAS


def read_silver(
    spark: SparkSession, data_dir: str, feed: Feed, *extra_columns: str
) -> DataFrame:
    raw = read_table(spark, data_dir, feed.raw_name)
    return feed.conform(spread(raw) if feed.unpack else raw, *extra_columns)


def read_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_trend_strength(read_silver(spark, data_dir, TREND_SIGNALS))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collection_requests")


def build_silver_lakehouse(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> Lakehouse:
    """Build silver in a temporary lakehouse, linking feeds that already have ingestion metadata as bronze."""
    lakehouse = Lakehouse.temporary(spark)
    for name in (feed.raw_name for feed in feeds):
        lakehouse.table("bronze", name).link(table_path(data_dir, name), SCHEMAS[name])
    silver.refresh(lakehouse, feeds)
    return lakehouse
