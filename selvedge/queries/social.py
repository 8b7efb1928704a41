"""Social listening reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.operators import social
from selvedge.operators.feeds import SOCIAL_LISTENING
from selvedge.plans import gold
from selvedge.queries import sql
from selvedge.queries.inputs import read_silver
from selvedge.queries.silver import SILVER_SOCIAL_LISTENING_SQL, VALID_POSTS_SQL
from selvedge.sources.lakehouse import Lakehouse


def gold_social_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the post count and mean sentiment per platform, first hashtag and language."""
    topics = social.sentiment_by_topic(read_silver(spark, data_dir, SOCIAL_LISTENING))
    return gold.publish(Lakehouse.temporary(spark), "social_sentiment", topics)


GOLD_SOCIAL_SENTIMENT_SQL = f"""
SELECT platform, hashtag, language, count(*)::INTEGER AS post_count,
    {sql.stable_mean("sentiment_score")} AS avg_sentiment
FROM ({SILVER_SOCIAL_LISTENING_SQL}) GROUP BY ALL
"""


def sentiment_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort all sentiment groups by descending post count."""
    return social.rank_topics(
        gold_social_sentiment(spark, data_dir).drop("refreshed_at")
    )


SENTIMENT_RANKED_SQL = f"""
SELECT row_number() OVER (
    ORDER BY post_count DESC, platform NULLS FIRST, hashtag NULLS FIRST, language NULLS FIRST) AS position, *
FROM ({GOLD_SOCIAL_SENTIMENT_SQL}) ORDER BY position
"""


def hashtag_sentiment_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly post count and mean sentiment per hashtag, using all hashtags in each post."""
    return social.weekly_hashtag_sentiment(
        read_silver(spark, data_dir, SOCIAL_LISTENING, "payload")
    )


HASHTAG_SENTIMENT_WEEKLY_SQL = f"""
SELECT hashtag, date_trunc('week', captured_at)::DATE AS week, count(*) AS post_count,
    {sql.stable_mean("sentiment_score")} AS avg_sentiment
FROM (
    SELECT captured_at, sentiment_score, unnest(list_distinct([
        lower(json_extract_string(tag, '$'))
        FOR tag IN json_extract(if(json_valid(payload), payload, NULL), '$.hashtags[*]')
        IF json_type(tag) = 'VARCHAR'])) AS hashtag
    FROM ({VALID_POSTS_SQL}) WHERE captured_at IS NOT NULL)
GROUP BY ALL
"""


def social_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post counts and sentiment deciles per platform and hashtag, using fixed memory per group."""
    return social.estimate_reach(read_silver(spark, data_dir, SOCIAL_LISTENING))
