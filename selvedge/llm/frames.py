"""Helpers for adding result columns to document DataFrames with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from selvedge.sources.scratch import materialize

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES = "spark.selvedge.corpusBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits the limit, assuming at most ``row_bytes`` per row."""
    stored = materialize(df)
    return (
        broadcast(stored)
        if stored.count() * row_bytes <= broadcast_limit(df.sparkSession)
        else stored
    )


def row_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash, to distinguish documents with null or duplicate ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    return next(
        name
        for suffix in range(len(existing) + 1)
        if (name := f"_work_{suffix}") not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    name = unused_column_name(df)
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def join_by_row_key(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Add columns by left joining ``results``, which must have at most one row per ``key`` (see ``row_key``).

    ``build_fields`` maps a document's result row (a struct, null if unmatched) to the struct of columns to add.
    """
    name = unused_column_name(docs)
    result_col = col(name)
    joined = docs.join(
        results.select(struct("*").alias(name)), row_key() == result_col["key"], "left"
    )
    return with_struct_fields(joined, build_fields(result_col)).drop(name)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return their documents' ``text`` and boolean ``label``.

    Null labels are ignored. If an id has multiple labels, the maximum is used.
    """
    doc_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("boolean").alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first so the final sort and limit only has to merge slightly more rows than it returns.
    fraction = (1.2 * max_rows + 100) / max(doc_labels.count(), 1)
    sample_key = deterministic_uniform("doc_id")
    sampled = (
        doc_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("text", "label")
    )
