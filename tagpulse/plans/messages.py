"""Jobs that publish messages: posts back to a topic, stored results, stand-in load.

Without a Kafka connector the topic is a folder stand-in (see
:mod:`tagpulse.sources.topic`); each job returns the messages as read back
from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagpulse.functions.codec import to_json_object, utf8
from tagpulse.operators import messages as E
from tagpulse.operators.synthetic import synthetic_posts as generate_posts
from tagpulse.plans.count_log import stored_counts
from tagpulse.plans.posts import topic_records
from tagpulse.plans.reports import stream_summaries
from tagpulse.schemas import POST_FIELDS
from tagpulse.session import run_folder
from tagpulse.sources.topic import write_messages

# Registered load: one million posts from 2025-03-01 00:00 UTC.
SYNTHETIC_POSTS = 1_000_000
SYNTHETIC_SEED = 42
SYNTHETIC_START = dt.datetime(2025, 3, 1)


def publish(spark: SparkSession, messages: DataFrame, topic_location: str) -> DataFrame:
    write_messages(messages, topic_location)
    return spark.read.parquet(topic_location).select(*messages.columns)


def encode_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    topic = f"{run_folder(spark, 'encode_post_messages')}/posts"
    return publish(spark, E.encode_post_messages(topic_records(spark, folder)), topic)


def encode_count_messages(spark: SparkSession, folder: str) -> DataFrame:
    topic = f"{run_folder(spark, 'encode_count_messages')}/counts"
    return publish(spark, E.encode_count_messages(stored_counts(spark, folder)), topic)


def encode_summary_messages(spark: SparkSession, folder: str) -> DataFrame:
    topic = f"{run_folder(spark, 'encode_summary_messages')}/summaries"
    return publish(spark, E.encode_summary_messages(stream_summaries(spark, folder)), topic)


def publish_synthetic_posts(spark: SparkSession, n: int, seed: int, start: dt.datetime,
                            table: str, topic_location: str) -> DataFrame:
    """Generate ``n`` posts, store them, and publish each as a JSON message."""
    generate_posts(spark, n, seed, start).write.mode("overwrite").parquet(table)
    posts = spark.read.parquet(table)
    write_messages(posts.select(utf8(posts["user_id"]).alias("key"),
                                to_json_object(*POST_FIELDS).alias("value")), topic_location)
    return posts


def synthetic_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The registered load: one million posts in the payload shape of the post topic.

    ``folder`` is not read: the generator's size and start are its parameters.
    """
    run = run_folder(spark, "synthetic_posts")
    return publish_synthetic_posts(spark, SYNTHETIC_POSTS, SYNTHETIC_SEED, SYNTHETIC_START,
                                   f"{run}/posts", f"{run}/topic")
