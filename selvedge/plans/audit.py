"""Lakehouse audit reports, always computed from the persisted tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct

from selvedge.functions.text import is_uuid
from selvedge.operators.feeds import FEEDS, TREND_SIGNALS
from selvedge.plans import gold
from selvedge.plans.silver import rejected_table
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.schemas import INGESTION_METADATA_COLUMNS, quoted

# Tables produced by a full refresh, by layer.
LAYER_TABLES = {
    "bronze": [feed.raw_name for feed in FEEDS],
    "silver": [feed.name + suffix for feed in FEEDS for suffix in ("", "_rejected")],
    "gold": list(gold.SCHEMAS),
}
# For aggregated gold tables, the column holding the silver row count per gold row. Other tables default to 1.
_SOURCE_ROW_COUNTS = {"trends": "signal_count", "social_sentiment": "post_count"}


def count_table_rows(
    lakehouse: Lakehouse, layers: Iterable[str] = tuple(LAYER_TABLES)
) -> DataFrame:
    """Return the row count of every table in the given layers."""
    return _union_by_name(
        lakehouse.table(layer, name)
        .read()
        .selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for layer in layers
        for name in LAYER_TABLES[layer]
    )


def bronze_report(lakehouse: Lakehouse) -> DataFrame:
    """Report row, null and character counts, plus ingestion metadata, for each bronze table."""

    def profile_table(name: str) -> DataFrame:
        df = lakehouse.table("bronze", name).read()
        data_cols = [
            quoted(column)
            for column in df.columns
            if column not in INGESTION_METADATA_COLUMNS
        ]
        totals = df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            " + ".join(f"count_if({column} IS NULL)" for column in data_cols)
            + " AS null_values",
            " + ".join(f"nvl(sum(length({column})), 0)" for column in data_cols)
            + " AS total_chars",
        )
        # All rows of a snapshot share the same ingestion metadata, so one row is enough.
        return totals.withColumn(
            "stamps", df.select(struct(*INGESTION_METADATA_COLUMNS)).limit(1).scalar()
        )

    return (
        _union_by_name(map(profile_table, LAYER_TABLES["bronze"]))
        .select("*", "stamps.*")
        .drop("stamps")
    )


def silver_report(lakehouse: Lakehouse) -> DataFrame:
    """Break down each feed's bronze row count into superseded, rejected and silver rows."""
    counts = count_table_rows(lakehouse, ["bronze", "silver"]).selectExpr(
        "regexp_replace(table_name, '_(raw|rejected)$', '') AS table_name",
        "IF(endswith(table_name, '_rejected'), 'rejected', layer) AS fate",
        "row_count",
    )
    pivoted_counts = (
        counts.groupBy("table_name")
        .pivot("fate", ["bronze", "rejected", "silver"])
        .sum("row_count")
    )
    return pivoted_counts.selectExpr(
        "table_name",
        "bronze AS bronze_rows",
        "bronze - rejected - silver AS superseded_rows",
        "rejected AS rejected_rows",
        "silver AS silver_rows",
    )


def rejection_report(lakehouse: Lakehouse) -> DataFrame:
    """Return the quarantined rows of all feeds, with the validation rules they failed."""
    return _union_by_name(
        feed.rejection_summary(rejected_table(lakehouse, feed).read()) for feed in FEEDS
    )


def gold_report(lakehouse: Lakehouse) -> DataFrame:
    """Report each gold table's row count and the number of source rows it represents."""
    return _union_by_name(
        lakehouse.table("gold", name)
        .read()
        .selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"nvl(sum({_SOURCE_ROW_COUNTS.get(name, 1)}), 0) AS source_rows",
        )
        for name in LAYER_TABLES["gold"]
    )


def acceptance_report(lakehouse: Lakehouse) -> DataFrame:
    """Return a one-row summary for comparing refreshes: bronze trend run id counts and gold row counts."""
    runs = (
        lakehouse.table("bronze", TREND_SIGNALS.raw_name)
        .read()
        .select("ingestion_run_id")
        .distinct()
    )
    tables_by_metric = {
        "trend_rows": "trends",
        "climate_rows": "climate_profile",
        "sentiment_rows": "social_sentiment",
        "decision_rows": "decisions",
    }
    run_id_counts = runs.agg(
        count("*").alias("run_ids"),
        count_if(~is_uuid("ingestion_run_id")).alias("malformed_run_ids"),
    )
    return run_id_counts.withColumns(
        {
            metric: lakehouse.table("gold", name).read().selectExpr("count(*)").scalar()
            for metric, name in tables_by_metric.items()
        }
    )


def summarize_ingestion_runs(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report row count, last ingestion time, UUID validity and number of feeds loaded, per feed and run."""
    metadata_df = _union_by_name(
        df.select(lit(name).alias("table_name"), *INGESTION_METADATA_COLUMNS)
        for name, df in feeds.items()
    )
    runs = metadata_df.groupBy("table_name", "ingestion_run_id").agg(
        count("*").alias("row_count"), F.max("ingested_at").alias("last_ingested_at")
    )
    feeds_in_run = count("*").over(Window.partitionBy("ingestion_run_id")).cast("int")
    return runs.withColumns(
        {"is_uuid": is_uuid("ingestion_run_id"), "feeds_in_run": feeds_in_run}
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
