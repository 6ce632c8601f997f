"""Jobs over the stored post topic (``post_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import posts as P
from tagpulse.operators import windows as W
from tagpulse.session import apply_required_conf, run_folder
from tagpulse.sources.tables import POST_MESSAGES, read_topic_records, table_path


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return read_topic_records(spark, table_path(folder, POST_MESSAGES))


def counted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct timed posts with their tag arrays."""
    return P.timed_posts(topic_records(spark, folder))


def decode_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    return P.decode_post_messages(topic_records(spark, folder))


def quarantine(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Write the records that cannot become timed posts to their own table."""
    P.quarantine_bad_messages(records).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    table = f"{run_folder(spark, 'quarantine_bad_messages')}/quarantine"
    return quarantine(spark, topic_records(spark, folder), table)


def explode_post_tags(spark: SparkSession, folder: str) -> DataFrame:
    posts = P.distinct_records(P.decode_posts(topic_records(spark, folder), ("hashtags",)))
    return P.explode_post_tags(posts)


def message_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.message_quality_report(topic_records(spark, folder))


def hashtag_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.hashtag_window_counts(counted_posts(spark, folder))


def window_post_totals(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_post_totals(counted_posts(spark, folder))


def window_distinct_tags(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_distinct_tags(counted_posts(spark, folder))


def window_distinct_tags_approx(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_distinct_tags_approx(counted_posts(spark, folder))


def window_distinct_tag_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_distinct_tag_arrays(counted_posts(spark, folder))


def top_tag_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return W.top_tag_per_window(hashtag_window_counts(spark, folder))


def window_summary_recompute(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_summary(counted_posts(spark, folder))


def daily_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.daily_tag_counts(counted_posts(spark, folder))


def top3_tags_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return W.top_tags_per_window(hashtag_window_counts(spark, folder), k=3)


def busiest_windows(spark: SparkSession, folder: str) -> DataFrame:
    return W.busiest_windows(window_post_totals(spark, folder), k=10)
