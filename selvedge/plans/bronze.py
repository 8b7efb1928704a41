"""Ingest the raw feeds as bronze snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from selvedge.session import run_concurrently
from selvedge.sources.files import read_feed
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.schemas import FEED_COLUMNS


class IngestionMetadata(NamedTuple):
    """The id and timestamp of an ingestion run, available even when a feed has no rows."""

    ingestion_run_id: str
    ingested_at: datetime


def ingest(
    lakehouse: Lakehouse, feed_dir: str, file_format: str = "parquet"
) -> IngestionMetadata:
    """Overwrite the five bronze tables with the feeds in ``feed_dir``.

    Source values are stored unchanged. The run id and ingestion timestamp are added to every row.
    """
    metadata = IngestionMetadata(str(uuid.uuid4()), datetime.now(timezone.utc))
    metadata_cols = {column: lit(value) for column, value in metadata._asdict().items()}

    def ingest_feed(name: str) -> None:
        feed_df = read_feed(lakehouse.spark, feed_dir, name, file_format)
        lakehouse.table("bronze", name).overwrite(feed_df.withColumns(metadata_cols))

    run_concurrently(lakehouse.spark, ingest_feed, FEED_COLUMNS)
    return metadata


def load(lakehouse: Lakehouse, feeds: Mapping[str, DataFrame]) -> None:
    """Overwrite bronze tables with rows that already have ingestion metadata, e.g. for a backfill."""
    run_concurrently(
        lakehouse.spark,
        lambda name: lakehouse.table("bronze", name).overwrite(feeds[name]),
        feeds,
    )


def get_latest_load(feed_df: DataFrame) -> DataFrame:
    """Return the rows from the feed's latest load."""
    return feed_df.filter(
        col("ingested_at") == feed_df.agg(F.max("ingested_at")).scalar()
    )


def as_of_hours_ago(feed_df: DataFrame, hours: int) -> DataFrame:
    """Return the rows ingested more than ``hours`` hours before the feed's latest load."""
    cutoff = feed_df.agg(expr(f"max(ingested_at) - INTERVAL {hours} HOURS")).scalar()
    return feed_df.filter(col("ingested_at") < cutoff)
