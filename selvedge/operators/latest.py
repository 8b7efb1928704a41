"""Deduplicate records by keeping the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from selvedge.sources.schemas import quoted


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_cols`` (nulls sort lowest), plus any named per-key aggregates.

    The remaining columns break ties, so the result is deterministic regardless of partitioning. Using an
    aggregation instead of a window means each task shuffles one row per key, however many versions the key has.
    """
    tiebreak_cols = [
        column for column in df.columns if column not in (*key, *order_cols)
    ]
    latest_row = F.max(struct(*map(quoted, (*order_cols, *tiebreak_cols)))).alias(
        "_winner"
    )
    aggregated = df.groupBy(*key).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    output_cols = (
        column if column in key else f"_winner.{quoted(column)}"
        for column in df.columns
    )
    return aggregated.select(*output_cols, *aggregates)
