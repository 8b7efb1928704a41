"""Build the gold layer: curated snapshots and an append-only decision log that persists across refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from selvedge.operators.approvals import to_audit_log_entries
from selvedge.operators.climate import climate_profile
from selvedge.operators.feeds import CLIMATE, SOCIAL_LISTENING, TREND_SIGNALS
from selvedge.operators.social import sentiment_by_topic
from selvedge.operators.trends import trend_documents, compute_trend_strength
from selvedge.session import run_concurrently
from selvedge.sources.lakehouse import Lakehouse, Table

SCHEMAS = {
    "trends": (
        "trend_id string, season string, colour string, silhouette string, signal_count int, "
        "last_seen_at timestamp"
    ),
    "trend_documents": "document_id string, document_text string, season string, refreshed_at timestamp",
    "climate_profile": (
        "region string, season string, avg_temp_c double, avg_rainfall_mm double, climate_band string, "
        "refreshed_at timestamp"
    ),
    "social_sentiment": (
        "platform string, hashtag string, language string, post_count int, avg_sentiment double, "
        "refreshed_at timestamp"
    ),
    "decisions": (
        "decision_id string, collection_id string, persona string, decision_type string, comment string, "
        "decided_at timestamp"
    ),
}
# The feeds that the snapshots are built from.
SOURCE_FEEDS = (TREND_SIGNALS, CLIMATE, SOCIAL_LISTENING)


def table(lakehouse: Lakehouse, name: str) -> Table:
    """Return a gold table defined in ``SCHEMAS``, creating it if it does not exist."""
    return lakehouse.table("gold", name).create(SCHEMAS[name])


def publish(lakehouse: Lakehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a snapshot table, setting ``refreshed_at`` if it has that column, and return the stored rows."""
    target_table = table(lakehouse, name)
    timestamped_df = df.withColumn("refreshed_at", current_timestamp())
    return target_table.overwrite(
        timestamped_df.select(*target_table.read().columns)
    ).read()


def refresh(lakehouse: Lakehouse) -> None:
    """Rebuild the four snapshots from the silver tables. The decision log is created if missing, never modified."""
    table(lakehouse, "decisions")
    signals, climate, posts = (
        lakehouse.table("silver", feed.name).read() for feed in SOURCE_FEEDS
    )
    snapshots = {
        "trends": compute_trend_strength(signals),
        "climate_profile": climate_profile(climate),
        "social_sentiment": sentiment_by_topic(posts),
    }
    run_concurrently(
        lakehouse.spark,
        lambda name: publish(lakehouse, name, snapshots[name]),
        snapshots,
    )
    publish(
        lakehouse, "trend_documents", trend_documents(table(lakehouse, "trends").read())
    )


def record_decisions(lakehouse: Lakehouse, decisions: DataFrame) -> None:
    """Append decisions to the audit log with cleaned comments. A missing ``decided_at`` column defaults to now."""
    if "decided_at" not in decisions.columns:
        decisions = decisions.withColumn("decided_at", current_timestamp())
    table(lakehouse, "decisions").append(to_audit_log_entries(decisions))
