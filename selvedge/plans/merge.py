"""Incrementally merge deliveries into silver and gold without a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from selvedge.operators.feeds import TREND_SIGNALS, Feed
from selvedge.operators.quality import failed_rules
from selvedge.operators.trends import TREND_KEY, compute_trend_strength
from selvedge.plans import gold
from selvedge.sources.keyed_table import KeyedTable
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.scratch import materialize


class MergedFeed:
    """The silver table ``<feed>_live``, which holds the latest version of each record in a keyed feed.

    Merges are idempotent and order-independent. A record whose latest version is invalid is stored as a
    tombstone, so an older valid version that arrives late cannot restore it.
    """

    def __init__(self, lakehouse: Lakehouse, feed: Feed):
        self._feed = feed
        self.rows = KeyedTable(
            lakehouse, "silver", f"{feed.name}_live", feed.key, newest_by=["recency"]
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the valid records, optionally filtered to ``keys``."""
        return _drop_tombstones(self.rows.read(keys))

    def merge(self, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply upserts and soft deletes, and return the affected valid records as ``(removed, added)``.

        Stale and replayed deliveries are neither returned nor stored.
        """
        feed = self._feed
        latest = feed.latest(
            deliveries.drop("payload", "ingestion_run_id")
        ).withColumns(
            {
                # Tie-breaking uses the raw strings, which would be lost after casting.
                "recency": struct(*feed.recency),
                "deleted": failed_rules(feed.rules) != "",
                **feed.typed_columns,
            }
        )
        changes = materialize(self.rows.superseding(materialize(latest)))
        self.rows.upsert(changes.drop("replaced"))
        return _drop_tombstones(changes.select("replaced.*")), _drop_tombstones(
            changes.drop("replaced")
        )


def merge_trend_signals(lakehouse: Lakehouse, deliveries: DataFrame) -> None:
    """Merge trend deliveries into silver and update ``gold.trends``.

    The stored aggregates are updated incrementally from the removed and added signals. They record the silver
    state they were computed from, so an interrupted merge triggers a full recompute on the next run.
    """
    signals = MergedFeed(lakehouse, TREND_SIGNALS)
    totals_table = lakehouse.table("silver", "trend_tallies")
    if (
        totals_table.exists()
        and not totals_table.read()
        .filter(col("silver_state") == signals.rows.state())
        .isEmpty()
    ):
        removed, added = signals.merge(deliveries)
        totals = _apply_trend_deltas(
            totals_table.read(),
            compute_trend_strength(removed),
            compute_trend_strength(added),
            signals,
        )
    else:
        signals.merge(deliveries)
        totals = compute_trend_strength(signals.read())
    totals_table.overwrite(totals.withColumn("silver_state", lit(signals.rows.state())))
    gold.publish(lakehouse, "trends", totals_table.read())


def _drop_tombstones(records: DataFrame) -> DataFrame:
    return records.filter("NOT deleted").drop("recency", "deleted")


def _apply_trend_deltas(
    stored: DataFrame, removed: DataFrame, added: DataFrame, signals: MergedFeed
) -> DataFrame:
    """Return ``stored - removed + added``, recomputing only trends whose latest signal was removed."""
    decrements = removed.selectExpr(
        "trend_id",
        *TREND_KEY,
        "-signal_count AS signal_count",
        "last_seen_at AS withdrawn_at",
    )
    increments = added.withColumn("added_at", col("last_seen_at"))
    combined = stored.unionByName(decrements, allowMissingColumns=True).unionByName(
        increments, allowMissingColumns=True
    )
    aggregated = combined.groupBy("trend_id", *TREND_KEY).agg(
        F.sum("signal_count").alias("signal_count"),
        F.max("last_seen_at").alias("last_seen_at"),
        expr(
            "max(withdrawn_at) = max(last_seen_at) AND max(added_at) IS DISTINCT FROM max(last_seen_at) AS stale"
        ),
    )
    totals = materialize(aggregated.filter("signal_count > 0"))
    fresh_totals = totals.filter("stale IS NOT TRUE").drop("stale")
    stale_keys = totals.filter("stale").select(struct(*TREND_KEY).alias("trend"))
    if stale_keys.isEmpty():
        return fresh_totals
    return fresh_totals.unionByName(
        compute_trend_strength(
            signals.read().join(
                stale_keys, struct(*TREND_KEY) == stale_keys.trend, "left_semi"
            )
        )
    )
