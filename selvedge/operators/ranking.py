"""Ranking and order statistics that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from selvedge.operators.skew import SkewAwareWindow, running_sum
from selvedge.sources.scratch import materialize

_HASH_BUCKETS = 1 << 52


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Filtering directly on the rank lets Spark limit each group to ``k`` rows per task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def deterministic_sample(
    df: DataFrame, key_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Return a reproducible random sample of ``sample_size`` rows, or all rows if there are fewer."""
    bucket = pmod(xxhash64(lit(seed), key_col), lit(_HASH_BUCKETS))
    # Pre-filter so that tasks do not each send ``sample_size`` rows to the global limit.
    fraction = min(1.0, (2 * sample_size + 100) / max(1, df.count()))
    return (
        df.filter(bucket < fraction * _HASH_BUCKETS)
        .orderBy(bucket, key_col)
        .limit(sample_size)
    )


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Prepend ``position``, a 1-based global row number ordered by ``order_cols``."""
    window = SkewAwareWindow.of(df.withColumn("_all", lit(0)), ["_all"], order_cols)
    numbered = window.before_each_row(_earlier=running_sum(lit(1))).rows()
    return numbered.select((col("_earlier") + 1).alias("position"), *df.columns)


def exact_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values in each group.

    Spark's built-in ``median`` holds all of a group's distinct values in a single task's memory. This uses
    cumulative counts of the distinct values instead.
    """
    non_null = df.filter(col(value_col).isNotNull()).select(
        struct(group_col).alias("_group"), value_col
    )
    value_counts = non_null.groupBy("_group", value_col).count()
    # Materialize so that Spark knows this side is small and broadcasts it instead of shuffling the values by group.
    group_sizes = materialize(non_null.groupBy("_group").agg(count("*").alias("size")))
    cumulative_counts = (
        SkewAwareWindow.of(value_counts, ["_group"], [value_col])
        .before_each_row(below=running_sum(col("count")))
        .rows()
    )
    # Select the value that spans the midpoint, or both values if the midpoint falls between two.
    middle_values = cumulative_counts.join(group_sizes, "_group").filter(
        "2 * below <= size AND size <= 2 * (below + count)"
    )
    return middle_values.groupBy(col("_group")[group_col].alias(group_col)).agg(
        avg(value_col).alias("median")
    )
