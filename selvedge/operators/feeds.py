"""Bronze-to-silver deduplication, validation and type casting for the five raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, get, lit

from selvedge.functions.casts import as_date, as_double, as_int, as_timestamp
from selvedge.functions.payloads import json_fields
from selvedge.operators import quality
from selvedge.operators.latest import latest_per_key
from selvedge.sources.schemas import FEED_COLUMNS, INGESTION_METADATA_COLUMNS

_BRONZE_ONLY_COLUMNS = ("payload", *INGESTION_METADATA_COLUMNS)


@dataclass(frozen=True)
class Feed:
    """Transformation and validation rules for a feed.

    Attributes:
        name: Name of the silver table.
        casts: Cast function for each non-string column.
        required: Maps each rule name to a column that must be non-null after casting.
        key: Deduplication key columns. If empty, duplicates are kept.
        recency: Raw columns to order by when selecting the latest version of a record.
        unpack: Function that adds the columns parsed from the JSON payload.
    """

    name: str
    casts: Mapping[str, Callable[[str], Column]]
    required: Mapping[str, str]
    key: tuple[str, ...] = ()
    recency: tuple[str, ...] = ()
    unpack: Callable[[DataFrame], DataFrame] | None = None

    @property
    def raw_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def rules(self) -> quality.Rules:
        return {
            rule: self.casts.get(column, col)(column).isNotNull()
            for rule, column in self.required.items()
        }

    @property
    def typed_columns(self) -> dict[str, Column]:
        return {column: cast(column) for column, cast in self.casts.items()}

    def latest(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest version even if it is invalid and an older one is valid."""
        return latest_per_key(raw_df, self.key, self.recency) if self.key else raw_df

    def accepted(self, latest_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Cast and return the valid rows. Drop the payload and ingestion metadata unless listed in ``keep_cols``."""
        typed_df = latest_df
        for column, expr in self.typed_columns.items():
            # The generator blocks predicate pushdown, which would evaluate the cast a second time.
            typed_df = typed_df.withColumn(
                column,
                explode(array(expr)) if column in self.required.values() else expr,
            )
        valid_df = quality.filter_valid_rows(
            typed_df,
            {rule: col(column).isNotNull() for rule, column in self.required.items()},
        )
        unpacked_df = self.unpack(valid_df) if self.unpack else valid_df
        return unpacked_df.drop(
            *(column for column in _BRONZE_ONLY_COLUMNS if column not in keep_cols)
        )

    def rejected(self, latest_df: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw values and a ``failed_rules`` column."""
        return quality.filter_invalid_rows(latest_df, self.rules)

    def conform(self, raw_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Transform raw rows into silver rows, pruning unused columns before the shuffle."""
        needed_cols = {*keep_cols, *self.recency, "payload" if self.unpack else None}
        pruned_df = raw_df.drop(
            *(column for column in _BRONZE_ONLY_COLUMNS if column not in needed_cols)
        )
        return self.accepted(self.latest(pruned_df), *keep_cols)

    def rejection_summary(self, rejected_df: DataFrame) -> DataFrame:
        """Project rejected rows to a schema shared by all feeds; ``bad_value`` is the value that failed to cast."""
        required_cast_cols = [
            column for column in self.required.values() if column in self.casts
        ]
        return rejected_df.select(
            lit(self.name).alias("feed"),
            col(FEED_COLUMNS[self.raw_name][0]).alias("record_id"),
            "failed_rules",
            coalesce(*required_cast_cols, lit(None).cast("string")).alias("bad_value"),
            "ingested_at",
        )


def _with_language_and_hashtag(posts: DataFrame) -> DataFrame:
    parsed_df = posts.withColumn(
        "_fields", json_fields("payload", "language: string, hashtags: array<string>")
    )
    extracted_cols = {
        "language": col("_fields.language"),
        "hashtag": get("_fields.hashtags", 0),
    }
    return parsed_df.withColumns(extracted_cols).drop("_fields")


TREND_SIGNALS = Feed(
    "trend_signals",
    casts={"captured_at": as_timestamp},
    required={"has_season": "season", "has_colour": "colour"},
    key=("signal_id",),
    recency=("ingested_at", "captured_at", "source", "season", "colour", "silhouette"),
)
INVENTORY = Feed(
    "inventory",
    casts={"quantity_on_hand": as_int, "as_of_date": as_date},
    required={"has_quantity": "quantity_on_hand"},
    key=("sku", "warehouse"),
    recency=("ingested_at", "as_of_date", "quantity_on_hand"),
)
SALES_HISTORY = Feed(
    "sales_history",
    casts={"units_sold": as_int, "sale_date": as_date},
    required={"has_units": "units_sold"},
)
CLIMATE = Feed(
    "climate",
    casts={
        "avg_temp_c": as_double,
        "avg_rainfall_mm": as_double,
        "captured_at": as_timestamp,
    },
    required={"has_region": "region", "has_season": "season"},
)
SOCIAL_LISTENING = Feed(
    "social_listening",
    casts={"captured_at": as_timestamp, "sentiment_score": as_double},
    required={"has_sentiment": "sentiment_score"},
    unpack=_with_language_and_hashtag,
)
FEEDS = (TREND_SIGNALS, INVENTORY, SALES_HISTORY, CLIMATE, SOCIAL_LISTENING)
