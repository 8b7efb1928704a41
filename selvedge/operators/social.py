"""Volume and sentiment metrics for social posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lower,
    percentile_approx,
    transform,
    when,
    xxhash64,
)

from selvedge.functions.dates import utc_date, utc_week
from selvedge.functions.numbers import stable_mean
from selvedge.functions.payloads import json_fields, json_string
from selvedge.operators.ranking import with_global_row_number

# 2^13 HyperLogLog registers give a standard error of about 1.2% on distinct counts.
_SKETCH_BITS = 13
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def sentiment_by_topic(posts: DataFrame) -> DataFrame:
    """Compute post count and mean sentiment per platform, first hashtag and language."""
    topics = _aggregate_sentiment(posts, "platform", "hashtag", "language")
    return topics.withColumn("post_count", col("post_count").cast("int"))


def rank_topics(topics: DataFrame) -> DataFrame:
    """Rank and sort the output of ``sentiment_by_topic`` by descending post count."""
    return with_global_row_number(
        topics, [desc("post_count"), "platform", "hashtag", "language"]
    ).orderBy("position")


def daily_sentiment(posts: DataFrame) -> DataFrame:
    """Compute post count and mean sentiment per day, platform and first hashtag. Supports streaming input."""
    dated_posts = posts.filter(col("captured_at").isNotNull())
    return _aggregate_sentiment(
        dated_posts, utc_date("captured_at").alias("day"), "platform", "hashtag"
    )


def weekly_hashtag_sentiment(posts: DataFrame) -> DataFrame:
    """Compute weekly post count and mean sentiment for every payload hashtag, counted once per post."""
    raw_tags = json_fields("payload", "hashtags: array<variant>")["hashtags"]
    tags = array_distinct(transform(raw_tags, lambda tag: lower(json_string(tag))))
    exploded_df = (
        posts.filter(col("captured_at").isNotNull())
        .select("payload", "sentiment_score", utc_week("captured_at").alias("week"))
        .withColumn("hashtag", explode(tags))
    )
    return _aggregate_sentiment(
        exploded_df.filter(col("hashtag").isNotNull()), "hashtag", "week"
    )


def estimate_reach(posts: DataFrame) -> DataFrame:
    """Estimate distinct posts and sentiment percentiles per platform and hashtag using mergeable sketches."""
    valid_posts = posts.filter(F.abs("sentiment_score") < float("inf"))
    # The HLL sketch ignores empty strings, which are valid ids here, so hash the id first.
    post_id_hash = when(col("post_id").isNotNull(), xxhash64("post_id"))
    estimates = valid_posts.groupBy("platform", "hashtag").agg(
        count("*").alias("post_rows"),
        hll_sketch_estimate(hll_sketch_agg(post_id_hash, _SKETCH_BITS)).alias(
            "distinct_posts"
        ),
        percentile_approx("sentiment_score", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
            "spread"
        ),
    )
    return estimates.selectExpr(
        "*", "spread[0] AS p10", "spread[1] AS p50", "spread[2] AS p90"
    ).drop("spread")


def _aggregate_sentiment(posts: DataFrame, *group_cols: Column | str) -> DataFrame:
    return posts.groupBy(*group_cols).agg(
        count("*").alias("post_count"),
        stable_mean("sentiment_score").alias("avg_sentiment"),
    )
