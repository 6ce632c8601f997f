"""Trend and lateness jobs over the stored post topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import lateness as L
from tagpulse.operators import posts as P
from tagpulse.operators import trends as T
from tagpulse.plans.posts import counted_posts, hashtag_window_counts, topic_records


def tag_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return T.tag_momentum(hashtag_window_counts(spark, folder))


def tag_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    return T.tag_lifespan(hashtag_window_counts(spark, folder))


def tag_share_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return T.tag_share_per_window(hashtag_window_counts(spark, folder))


def tag_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.tag_pair_counts(counted_posts(spark, folder))


def approx_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_top_tags(counted_posts(spark, folder), k=10)


def tag_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    posts = P.distinct_records(P.decode_posts(topic_records(spark, folder), ("hashtags",)))
    return T.tag_spelling_variants(P.explode_post_tags(posts))


def trending_tags(spark: SparkSession, folder: str) -> DataFrame:
    return T.trending_tags(P.timed_posts(topic_records(spark, folder), ("user_id", "hashtags")))


def local_trends(spark: SparkSession, folder: str) -> DataFrame:
    return T.local_trends(P.timed_posts(topic_records(spark, folder), ("user_id", "location", "hashtags")))


def daily_tag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    fields = ("user_id", "location", "likes", "retweets", "hashtags")
    return T.daily_tag_engagement(P.timed_posts(topic_records(spark, folder), fields))


def arrival_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Timed posts with their arrival time; redelivered copies are still in."""
    return P.timed_posts(topic_records(spark, folder), fields=(),
                         keep=("msg_partition", "msg_offset", "broker_ts"), dedupe=False)


def late_post_audit(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_post_audit(arrival_posts(spark, folder))


def late_posts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_posts_by_window(L.late_post_audit(arrival_posts(spark, folder)))
