"""Reproducible train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from selvedge.operators.skew import repeat_rows

TEST_SHARE = 0.2
SEED = 42
_HASH_BUCKETS = 1 << 32


def split_rows(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column that is independent of row order and partitioning. Requires one shuffle.

    Assignment uses a hash of the row. Duplicates share a hash, so they are divided proportionally between the splits
    instead of all being assigned to one.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_all"))
    split_counts = row_counts.withColumn(
        "_test",
        floor(col("_all") * test_share + _deterministic_uniform(seed, *df.columns)),
    )
    splits = expr("stack(2, 'train', _all - _test, 'test', _test) AS (split, copies)")
    return repeat_rows(split_counts.select(*df.columns, splits), "copies")


def split_in_scan(
    scan: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column without a shuffle.

    Assignment uses a hash of the row's position in its file split, so it is stable across task retries and repeated
    scans of the same files in the same session.
    """
    is_test = _deterministic_uniform(seed, monotonically_increasing_id()) < test_share
    return scan.withColumn("split", when(is_test, "test").otherwise("train"))


def _deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    return pmod(xxhash64(lit(seed), *columns), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
