"""Synthetic feeds of any size, for trying out the lakehouse before real feeds exist.

Every value is a hash of the seed and the row number, so the rows are generated on the executors and do not
depend on partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    date_sub,
    format_string,
    get,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

# Rows per feed at scale 1. The climate feed always has one row per region and season.
SIGNALS, SKUS, ORDERS, POSTS = 100, 200, 300, 150

# Categorical values that the feeds sample from.
PUBLISHERS = (
    "Runway report",
    "Colour institute",
    "Trend bureau",
    "Street style",
    "Trade fair",
)
FASHION_SEASONS = ("Spring/Summer", "Fall/Winter", "Pre-Fall", "Resort")
COLOURS = ("Pastel", "Neon", "Earth tones", "Monochrome", "Metallic")
SILHOUETTES = ("Oversize", "Tailored", "Flowing", "Boxy", "Asymmetric")
TREND_REGIONS = ("Global", "Europe", "Americas", "Asia")
WAREHOUSES = ("MAD", "BCN", "LIS", "PAR", "NYC", "LON", "MIL")
MARKETS = ("ES", "FR", "IT", "DE", "UK", "US", "JP", "BR")
CHANNELS = ("online", "retail", "pop-up")
CLIMATE_REGIONS = ("North", "South", "East", "West")
CALENDAR_SEASONS = ("Spring", "Summer", "Fall", "Winter")
PLATFORMS = ("Photos", "Clips", "Boards", "Videos", "Microblog")
HASHTAGS = ("#fashion", "#style", "#trend", "#ootd")
LANGUAGES = ("en", "es", "fr", "it")


def generate_feeds(
    spark: SparkSession, today: date, scale: int = 1, seed: int = 0
) -> dict[str, DataFrame]:
    """Generate the five raw feeds as string columns, with dates in the year up to ``today``."""

    def random_int(salt: str, low: int, high: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), "id"), lit(high - low + 1)) + low

    def random_choice(salt: str, labels: Sequence[str]) -> Column:
        return _label_at(labels, random_int(salt, 0, len(labels) - 1))

    def random_date(salt: str, max_days_ago: int) -> Column:
        return date_sub(lit(today), random_int(salt, 0, max_days_ago).cast("int"))

    def random_timestamp(salt: str, max_days_ago: int) -> Column:
        return format_string(
            "%sT%02d:00:00",
            random_date(salt, max_days_ago).cast("string"),
            random_int("hour", 0, 23),
        )

    row_id = col("id")
    feed_specs = {
        ("trend_signals_raw", SIGNALS * scale): {
            "signal_id": format_string("TR-%04d", row_id),
            "source": random_choice("source", PUBLISHERS),
            "season": random_choice("season", FASHION_SEASONS),
            "colour": random_choice("colour", COLOURS),
            "silhouette": random_choice("silhouette", SILHOUETTES),
            "captured_at": random_timestamp("sighted", 180),
            "payload": _to_json_object(
                confidence=random_int("confidence", 60, 95) / 100,
                region=random_choice("region", TREND_REGIONS),
            ),
        },
        ("inventory_raw", SKUS * scale): {
            "sku": format_string("SKU-%05d", row_id),
            "warehouse": random_choice("warehouse", WAREHOUSES),
            "quantity_on_hand": random_int("quantity", 0, 500),
            "as_of_date": random_date("counted", 30),
            "payload": _to_json_object(
                batch=date_format(random_date("made", 3 * 365), "'B'yyyy-MM")
            ),
        },
        ("sales_history_raw", ORDERS * scale): {
            "order_id": format_string("ORD-%06d", row_id),
            "sku": format_string("SKU-%05d", random_int("sku", 0, SKUS * scale - 1)),
            "market": random_choice("market", MARKETS),
            "units_sold": random_int("units", 1, 50),
            "sale_date": random_date("sold", 365),
            "payload": _to_json_object(channel=random_choice("channel", CHANNELS)),
        },
        ("climate_raw", len(CLIMATE_REGIONS) * len(CALENDAR_SEASONS)): {
            "region": _label_at(CLIMATE_REGIONS, row_id / len(CALENDAR_SEASONS)),
            "season": _label_at(CALENDAR_SEASONS, row_id % len(CALENDAR_SEASONS)),
            "avg_temp_c": random_int("temperature", 50, 300) / 10,
            "avg_rainfall_mm": random_int("rainfall", 100, 2000) / 10,
            "captured_at": lit(today),
        },
        ("social_listening_raw", POSTS * scale): {
            "post_id": format_string("POST-%06d", row_id),
            "platform": random_choice("platform", PLATFORMS),
            "captured_at": random_timestamp("posted", 30),
            "sentiment_score": random_int("sentiment", -100, 100) / 100,
            "payload": _to_json_object(
                hashtags=array(random_choice("hashtag", HASHTAGS)),
                language=random_choice("language", LANGUAGES),
            ),
        },
    }
    return {
        name: spark.range(num_rows).select(
            *(value.cast("string").alias(column) for column, value in columns.items())
        )
        for (name, num_rows), columns in feed_specs.items()
    }


def _label_at(labels: Sequence[str], index: Column) -> Column:
    return get(lit(list(labels)), index.cast("int"))


def _to_json_object(**fields: Column) -> Column:
    return to_json(struct(*(value.alias(name) for name, value in fields.items())))
