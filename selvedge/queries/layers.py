"""Layer-level jobs: bronze ingestion, gold refresh, full refresh, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from selvedge.plans import audit, bronze, gold, silver
from selvedge.plans.refresh import refresh
from selvedge.queries import sql
from selvedge.queries.inputs import build_silver_lakehouse
from selvedge.queries.silver import SILVER_REFRESH_SQL
from selvedge.queries.social import GOLD_SOCIAL_SENTIMENT_SQL
from selvedge.queries.trends import (
    GOLD_CLIMATE_PROFILE_SQL,
    GOLD_TREND_DOCUMENTS_SQL,
    GOLD_TRENDS_SQL,
)
from selvedge.sources.files import read_table
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.schemas import FEED_COLUMNS
from selvedge.sources.scratch import materialize


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five feeds as bronze snapshots under one run id, and profile the stored tables."""
    lakehouse = Lakehouse.temporary(spark)
    run = bronze.ingest(lakehouse, data_dir)
    metadata_columns = {
        column: coalesce(column, lit(value)) for column, value in run._asdict().items()
    }
    return audit.bronze_report(lakehouse).withColumns(metadata_columns)


BRONZE_INGEST_SQL = sql.union_all(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
        coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
        coalesce(sum(length(array_to_string(cells, ''))), 0)::BIGINT AS total_chars
    FROM (SELECT [{", ".join(columns)}] AS cells FROM {name})
    """ for name, columns in FEED_COLUMNS.items())


def audit_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's ingestion runs, with row counts and whether each run id is a valid UUID."""
    return audit.summarize_ingestion_runs(
        {name: read_table(spark, data_dir, name) for name in FEED_COLUMNS}
    )


_STAMPS_SQL = sql.union_all(
    f"SELECT '{name}' AS table_name, ingestion_run_id, ingested_at FROM {name}"
    for name in FEED_COLUMNS
)
AUDIT_RUN_IDS_SQL = f"""
SELECT table_name, ingestion_run_id, count(*) AS row_count, max(ingested_at) AS last_ingested_at,
    {sql.is_uuid("ingestion_run_id")} AS is_uuid,
    (count(*) OVER (PARTITION BY ingestion_run_id))::INTEGER AS feeds_in_run
FROM ({_STAMPS_SQL}) GROUP BY table_name, ingestion_run_id
"""


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the decision log, overwrite the four gold snapshots, and return row counts per gold table."""
    lakehouse = build_silver_lakehouse(spark, data_dir, gold.SOURCE_FEEDS)
    gold.record_decisions(lakehouse, read_table(spark, data_dir, "decisions_raw"))
    gold.refresh(lakehouse)
    return audit.gold_report(lakehouse)


_SNAPSHOT_SIZES_SQL = sql.union_all(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, coalesce(sum({weight}), 0)::BIGINT AS source_rows
    FROM ({query})
    """
    for name, query, weight in (
        ("trends", GOLD_TRENDS_SQL, "signal_count"),
        ("trend_documents", GOLD_TREND_DOCUMENTS_SQL, 1),
        ("climate_profile", GOLD_CLIMATE_PROFILE_SQL, 1),
        ("social_sentiment", GOLD_SOCIAL_SENTIMENT_SQL, "post_count"),
    )
)
GOLD_REFRESH_SQL = f"{_SNAPSHOT_SIZES_SQL} UNION ALL SELECT 'decisions', count(*), count(*) FROM decisions_raw"


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job through silver, resume it through gold, and return row counts for every table."""
    lakehouse = Lakehouse.temporary(spark)
    refresh(lakehouse, data_dir, until="silver")
    refresh(lakehouse, data_dir)
    return audit.count_table_rows(lakehouse)


_RESTAMPED_SQL = ", ".join(
    f"{name} AS (SELECT * REPLACE (0 AS ingested_at) FROM main.{name})"
    for name in FEED_COLUMNS
)
LAKEHOUSE_REFRESH_SQL = f"""
WITH {_RESTAMPED_SQL}, feeds AS ({SILVER_REFRESH_SQL})
SELECT 'bronze' AS layer, table_name || '_raw' AS table_name, bronze_rows AS row_count FROM feeds
UNION ALL SELECT 'silver', table_name, silver_rows FROM feeds
UNION ALL SELECT 'silver', table_name || '_rejected', rejected_rows FROM feeds
UNION ALL SELECT 'gold', table_name, row_count FROM ({_SNAPSHOT_SIZES_SQL})
UNION ALL SELECT 'gold', 'decisions', 0
"""


def rerun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one lakehouse with all loads, then only the latest. Snapshots shrink; the decision log is preserved."""
    lakehouse = Lakehouse.temporary(spark)
    gold.record_decisions(lakehouse, read_table(spark, data_dir, "decisions_raw"))
    all_loads = {
        feed.raw_name: read_table(spark, data_dir, feed.raw_name)
        for feed in gold.SOURCE_FEEDS
    }
    latest_loads = {name: bronze.get_latest_load(df) for name, df in all_loads.items()}

    def refresh_and_audit(run_no: int, feeds: dict[str, DataFrame]) -> DataFrame:
        bronze.load(lakehouse, feeds)
        silver.refresh(lakehouse, gold.SOURCE_FEEDS)
        gold.refresh(lakehouse)
        return materialize(
            audit.acceptance_report(lakehouse).select(lit(run_no).alias("run_no"), "*")
        )

    return refresh_and_audit(1, all_loads).unionByName(
        refresh_and_audit(2, latest_loads)
    )


_ACCEPTANCE_SQL = f"""
SELECT count(*) AS run_ids, count(*) FILTER (NOT {sql.is_uuid("ingestion_run_id")}) AS malformed_run_ids,
    (SELECT count(*) FROM ({GOLD_TRENDS_SQL})) AS trend_rows,
    (SELECT count(*) FROM ({GOLD_CLIMATE_PROFILE_SQL})) AS climate_rows,
    (SELECT count(*) FROM ({GOLD_SOCIAL_SENTIMENT_SQL})) AS sentiment_rows,
    (SELECT count(*) FROM decisions_raw) AS decision_rows
FROM (SELECT DISTINCT ingestion_run_id FROM trend_signals_raw)
"""
_NEWEST_LOADS_SQL = ", ".join(
    f"{feed.raw_name} AS (FROM main.{feed.raw_name} QUALIFY ingested_at = max(ingested_at) OVER ())"
    for feed in gold.SOURCE_FEEDS
)
RERUN_AUDIT_SQL = f"""
SELECT 1 AS run_no, * FROM ({_ACCEPTANCE_SQL})
UNION ALL SELECT 2, * FROM (WITH {_NEWEST_LOADS_SQL} {_ACCEPTANCE_SQL})
"""
