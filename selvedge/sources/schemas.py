"""Schema definitions for all input tables."""

from __future__ import annotations

# All columns of the five raw feeds arrive as strings, including numbers and dates.
FEED_COLUMNS = {
    "trend_signals_raw": (
        "signal_id",
        "source",
        "season",
        "colour",
        "silhouette",
        "captured_at",
        "payload",
    ),
    "inventory_raw": ("sku", "warehouse", "quantity_on_hand", "as_of_date", "payload"),
    "sales_history_raw": (
        "order_id",
        "sku",
        "market",
        "units_sold",
        "sale_date",
        "payload",
    ),
    "climate_raw": ("region", "season", "avg_temp_c", "avg_rainfall_mm", "captured_at"),
    "social_listening_raw": (
        "post_id",
        "platform",
        "captured_at",
        "sentiment_score",
        "payload",
    ),
}
INGESTION_METADATA_COLUMNS = ("ingestion_run_id", "ingested_at")

SCHEMAS = {
    **{
        name: "".join(f"{column} string, " for column in columns)
        + "ingestion_run_id string, ingested_at timestamp"
        for name, columns in FEED_COLUMNS.items()
    },
    "collection_requests": (
        "request_id bigint, collection_id string, brief string, concept string, materials array<string>, "
        "target_markets array<string>, forecast_summary string, inventory_summary string, "
        "target_audience string, submitted_at timestamp"
    ),
    "decisions_raw": (
        "decision_id string, collection_id string, persona string, decision_type string, comment string, "
        "decided_at timestamp, received_at timestamp"
    ),
    "task_event_lines": "task_id string, line_no bigint, line string, logged_at timestamp",
    "session_artifacts": (
        "session_id string, filename string, version int, content_type string, content binary, "
        "saved_at timestamp"
    ),
    "seen_artifacts": "session_id string, filename string, seen_at timestamp",
    "document_changes": (
        "document_id string, document_text string, season string, change_type string, "
        "commit_version bigint, committed_at timestamp"
    ),
    "priced_sales_raw": (
        "sale_id bigint, sku string, market string, unit_price string, units_sold string, sale_date string, "
        "ingestion_run_id string, ingested_at timestamp"
    ),
    "collection_skus": "collection_id string, sku string, linked_at timestamp",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
