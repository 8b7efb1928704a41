"""Tests that skew-aware operators distribute hot keys across tasks and match the standard operators' results."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id, when

from selvedge.operators import ranking, skew
from tests.helpers import collect_sorted_rows


@pytest.fixture
def skewed(spark, setting):
    """Return a DataFrame where a third of the rows share a key, another third are identical, and some have a null key."""
    setting(skew.HOT_KEY_ROWS, 40)
    return spark.range(900, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'copies' ELSE nullif(string(greatest(id % 50, 9)), '9') END AS key",
        "IF(id % 3 = 1, 0, (id * 7919) % 900) AS moment",
        "IF(id % 3 = 1, 1, nullif(id % 5, 0)) AS amount",
    )


def test_only_keys_above_row_threshold_are_hot(skewed, setting):
    assert collect_sorted_rows(
        skewed.filter(skew.find_hot_keys(skewed, ["key"])).select("key").distinct()
    ) == [
        (None,),
        ("copies",),
        ("hot",),
    ]
    setting(skew.HOT_KEY_ROWS, 700)
    assert skew.find_hot_keys(skewed, ["key"]) is None


def test_hot_keys_are_detected_in_join_of_unknown_size(spark, setting):
    setting(skew.HOT_KEY_ROWS, 40)
    df = spark.createDataFrame([(i,) for i in range(100)], "id bigint")
    assert (
        skew.find_hot_keys(df.join(df, "id").selectExpr("'hot' AS key"), ["key"])
        is not None
    )


def test_deterministic_sample_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        ranking.deterministic_sample(
            spark.range(5000, numPartitions=n), "id", 20, seed=3
        )
        for n in (1, 7)
    )
    assert len(collect_sorted_rows(single_partition_df)) == 20 and collect_sorted_rows(
        single_partition_df
    ) == collect_sorted_rows(multi_partition_df)


def test_skew_aware_window_matches_standard_window_and_chunks_hot_keys(skewed):
    skew_window = skew.SkewAwareWindow.of(skewed, ["key"], ["moment"])
    actual = skew_window.before_each_row(
        total=skew.running_sum(col("amount"))
    ).before_each_row(mark=skew.running_max(when(col("amount") == 1, col("total"))))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumn(
        "total", coalesce(F.sum("amount").over(preceding_window), lit(0))
    ).withColumn(
        "mark", F.max(when(col("amount") == 1, col("total"))).over(preceding_window)
    )
    assert collect_sorted_rows(actual.rows()) == collect_sorted_rows(expected_df)
    assert (
        skew_window.chunked.groupBy("_chunk").count().agg(F.max("count")).first()[0]
        <= 150
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("11", 2), ("absent", 3), (None, 4)], "key string, label int"
    )
    assert collect_sorted_rows(
        skew.lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_repeat_rows_distributes_large_counts_across_partitions(spark, setting):
    setting(skew.HOT_KEY_ROWS, 40)
    counts = [("a", 1), ("b", 40), ("c", 41), ("d", 1000)]
    repeated_df = skew.repeat_rows(
        spark.createDataFrame([*counts, ("none", 0)], "name string, n bigint"), "n"
    )
    assert collect_sorted_rows(repeated_df.groupBy("name").count()) == counts
    assert (
        repeated_df.filter("name = 'd'").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_global_row_number_respects_mixed_sort_directions_across_chunks(skewed):
    numbered_df = ranking.with_global_row_number(
        skewed.filter("key = 'hot'"), [desc("amount"), "moment"]
    )
    rows = collect_sorted_rows(numbered_df, "position", "amount", "moment")
    assert [row[0] for row in rows] == list(range(1, 301))
    assert rows == sorted(rows, key=lambda row: (-(row[1] or 0), row[2]))


@pytest.mark.parametrize("hot_key_rows", [30, 100_000])
def test_exact_median(spark, setting, hot_key_rows):
    setting(skew.HOT_KEY_ROWS, hot_key_rows)
    rng = random.Random(2)
    groups = {
        str(size): [float(rng.randrange(150)) for _ in range(size)]
        for size in (1, 2, 3, 4, 500, 501)
    }
    groups[None] = [5.0, 5.0, 5.0, 9.0]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = ranking.exact_median(
        spark.createDataFrame(rows, "name string, wait double"), "name", "wait"
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }
