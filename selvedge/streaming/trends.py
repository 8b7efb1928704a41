"""Streaming version of the declarative trend flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, split

from selvedge.operators.quality import Rules, failed_rules
from selvedge.operators.trends import TREND_KEY
from selvedge.plans.flow import EXPECTATIONS
from selvedge.sources.keyed_table import KeyedTable
from selvedge.sources.lakehouse import Lakehouse
from selvedge.streaming.job import StreamJob


class TrendCounts(StreamJob):
    """Maintains record counts per trend and failure counts per expectation.

    Invalid records are counted in the same aggregation state, grouped by the expectations they failed, so the
    two counts stay consistent across restarts.
    """

    name = "trend_counts"
    source = "trend_signals_raw"
    output_mode = "update"

    def __init__(self, lakehouse: Lakehouse, expectations: Rules = EXPECTATIONS):
        super().__init__(lakehouse)
        self._expectations = expectations
        self._counts = KeyedTable(
            lakehouse, "flow", "trend_counts_live", [*TREND_KEY, "failed_rules"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(
            *TREND_KEY, failed_rules(self._expectations).alias("failed_rules")
        ).agg(
            count("*").alias("signal_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df)

    def current(self) -> DataFrame:
        return self._counts.read().filter("failed_rules = ''").drop("failed_rules")

    def failures(self) -> DataFrame:
        """Return the number of failed records per expectation, omitting expectations with no failures."""
        failed_df = self._counts.read().filter("failed_rules <> ''")
        exploded_df = failed_df.withColumn(
            "expectation", explode(split("failed_rules", ","))
        )
        return exploded_df.groupBy("expectation").agg(
            F.sum("signal_count").alias("failed_rows")
        )
