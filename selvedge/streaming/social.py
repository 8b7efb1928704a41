"""Streaming jobs for social posts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from selvedge.operators.feeds import SOCIAL_LISTENING
from selvedge.operators.social import daily_sentiment
from selvedge.session import run_concurrently
from selvedge.sources.keyed_table import KeyedTable
from selvedge.sources.lakehouse import Lakehouse
from selvedge.streaming.job import BATCH_ID, StreamJob, append_batch_idempotently


class SocialIngest(StreamJob):
    """Appends every post to bronze, and to either silver or the rejected table, exactly once."""

    name = "social_ingest"
    source = "social_listening_raw"

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self.bronze = lakehouse.table("bronze", "social_listening_live")
        self.silver = lakehouse.table("silver", "social_listening_live")
        self.rejected = lakehouse.table("silver", "social_listening_live_rejected")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        writes = [
            (self.bronze, batch_df),
            (self.silver, SOCIAL_LISTENING.accepted(batch_df)),
            (self.rejected, SOCIAL_LISTENING.rejected(batch_df)),
        ]
        run_concurrently(
            batch_df.sparkSession,
            lambda write: append_batch_idempotently(*write, batch_id),
            writes,
        )

    def current(self) -> DataFrame:
        return self.silver.read().drop(BATCH_ID)


class DailySentiment(StreamJob):
    """Maintains post count and mean sentiment per day, platform and hashtag. Late posts update their event date."""

    name = "daily_sentiment"
    source = "social_listening_raw"
    output_mode = "update"

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self._days = KeyedTable(
            lakehouse, "gold", "daily_sentiment_live", ["day", "platform", "hashtag"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return daily_sentiment(SOCIAL_LISTENING.conform(stream_df))

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch_df)

    def current(self) -> DataFrame:
        return self._days.read()
