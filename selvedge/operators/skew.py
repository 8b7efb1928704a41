"""Skew-aware window aggregations, joins and row replication."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from selvedge.session import get_shuffle_partitions
from selvedge.sources.scratch import materialize

# Session config: the row count at which a key is considered hot and split across tasks.
HOT_KEY_ROWS = "spark.selvedge.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 250_000
_SAMPLES_PER_HOT_KEY = 50
_MIN_ROW_BYTES = 8
# Chunks are hash-partitioned, so each task needs several for the load to balance.
_CHUNKS_PER_TASK = 4


def hot_key_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    The number of hot keys is capped at the shuffle partition count, since any further key is smaller than an
    average partition. Key counts are estimated from a sample; they only affect partitioning, never the
    result.
    """
    threshold = hot_key_rows(df)
    if _estimate_size_bytes(df) < threshold * _MIN_ROW_BYTES:
        return None
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*key_cols)
    key_counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    hot_key_counts = key_counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    hot_hashes = [
        row.key for row in hot_key_counts.take(get_shuffle_partitions(df.sparkSession))
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, using a broadcast join for hot keys to avoid skew."""
    is_hot = find_hot_keys(df, join_keys)
    if is_hot is None:
        return df.join(lookup_df, list(join_keys), how)
    # The broadcast stays small: one row per hot key.
    hot_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), list(join_keys), how
    )
    return df.filter(~is_hot).join(lookup_df, list(join_keys), how).unionByName(hot_df)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``. Large counts are split across tasks first."""
    chunk_size = hot_key_rows(df)
    count = col(count_col)
    chunks = (
        df.filter(count > chunk_size)
        .withColumn("_start", explode(sequence(lit(0), count - 1, lit(chunk_size))))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_start")
        .withColumn(count_col, least(count - col("_start"), lit(chunk_size)))
        .drop("_start")
    )
    bounded_df = df.filter(count.between(1, chunk_size)).unionByName(chunks)
    return bounded_df.withColumn(count_col, explode(sequence(lit(1), count))).drop(
        count_col
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    empty: Column


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum of an integer or boolean column, which is 0 for a key's first row."""
    return RunningAggregate(
        value.cast("long"), F.sum, lambda left, right: left + right, lit(0)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum, which is null until a preceding row has a non-null value."""
    return RunningAggregate(value, F.max, greatest, lit(None))


@dataclass(frozen=True)
class SkewAwareWindow:
    """A partitioned, ordered window for running aggregates over skewed data.

    A window function sends all rows of a key to one task. Non-skewed keys are processed that way, with a
    single shuffle regardless of the number of aggregates. Hot keys are range-partitioned into chunks. Each
    chunk is aggregated in its own window and then offset by the totals of the preceding chunks.
    """

    key: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    chunked: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
    ) -> SkewAwareWindow:
        """Build a window over ``df``, which is read more than once; materialize it first if it is expensive."""
        is_hot = find_hot_keys(df, key_cols)
        if is_hot is None:
            return cls(key_cols, order_by, df, None)
        num_partitions = _CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        chunked = (
            df.filter(is_hot)
            # Salt with the partition id so identical rows can be split. Unlike a random salt, it is stable on retry.
            .withColumn("_chunk", spark_partition_id())
            .repartitionByRange(num_partitions, *key_cols, *order_by, "_chunk")
            .withColumn(
                "_chunk",
                struct(
                    struct(*key_cols).alias("key"), spark_partition_id().alias("number")
                ),
            )
        )
        # Range boundaries are resampled on each evaluation, so the chunks must be materialized.
        return cls(key_cols, order_by, df.filter(~is_hot), materialize(chunked))

    def before_each_row(self, **aggregates: RunningAggregate) -> SkewAwareWindow:
        """Add columns that aggregate the preceding rows of the same key, excluding the current row."""
        key_window = _earlier(self.key, self.order)
        ordinary = self.ordinary.withColumns(
            {
                name: _aggregate_over_window(agg, agg.value, key_window)
                for name, agg in aggregates.items()
            }
        )
        chunked = None if self.chunked is None else self._across_chunks(aggregates)
        return replace(self, ordinary=ordinary, chunked=chunked)

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.chunked is None
            else self.ordinary.unionByName(self.chunked.drop("_chunk"))
        )

    def _across_chunks(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        chunk_totals = self.chunked.groupBy("_chunk").agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        offset_window = _earlier(["_chunk.key"], ["_chunk.number"])
        offset = struct(
            *(
                _aggregate_over_window(agg, col(name), offset_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        # Safe to broadcast: one row per chunk, at most ranges plus hot keys, both bounded by the shuffle partitions.
        offsets = broadcast(chunk_totals.select("_chunk", offset.alias("_offset")))
        chunk_window = _earlier(["_chunk"], self.order)
        combined_cols = {
            name: agg.combine(
                col("_offset")[name],
                _aggregate_over_window(agg, agg.value, chunk_window),
            )
            for name, agg in aggregates.items()
        }
        return (
            self.chunked.join(offsets, "_chunk")
            .withColumns(combined_cols)
            .drop("_offset")
        )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when statistics are unavailable."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _earlier(key_cols: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_over_window(
    agg: RunningAggregate, value: Column, window: WindowSpec
) -> Column:
    return coalesce(agg.aggregate(value).over(window), agg.empty)
