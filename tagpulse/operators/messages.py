"""Rows to topic messages: UTF-8 JSON values with nulls written out, and keys.

Times become text ``yyyy-MM-dd HH:mm:ss`` in UTC. Keys let consumers drop
repeats: equal keys always carry equal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.functions.codec import time_text, to_json_object, utf8
from tagpulse.operators.posts import BAD_TIME, record_outcome
from tagpulse.schemas import POST_FIELDS


def encode_posts(posts: DataFrame) -> DataFrame:
    """Decoded posts as JSON messages keyed by the account's UTF-8 id.

    ``posts`` carry the seven post fields; the value holds exactly those
    fields (nulls as JSON null, tags in order with null elements), so
    decoding it returns the same fields.
    """
    return posts.select(*[c for c in ("msg_partition", "msg_offset") if c in posts.columns],
                        utf8(F.col("user_id")).alias("key"),
                        to_json_object(*POST_FIELDS).alias("value"))


def encode_post_messages(records: DataFrame) -> DataFrame:
    """One message per distinct record whose payload is a JSON object."""
    objects = record_outcome(records, POST_FIELDS).where(
        F.col("reason").isNull() | (F.col("reason") == BAD_TIME))
    return encode_posts(objects.select("msg_partition", "msg_offset", *POST_FIELDS).distinct())


def encode_count_messages(counts: DataFrame, batch: Column | None = None) -> DataFrame:
    """Stored count rows as messages: timestamp, hashtag, count, window_start, window_end.

    The key is the JSON array [timestamp, window_start, hashtag] of the row,
    which identifies a stored row. With ``batch``, the id of the micro-batch that
    counted the row takes the place of its timestamp.
    """
    ts, ws, we = (time_text(F.col(c)) for c in ("processed_at", "window_start", "window_end"))
    value = to_json_object(ts.alias("timestamp"), F.col("hashtag"),
                           F.col("tag_count").cast("bigint").alias("count"),
                           ws.alias("window_start"), we.alias("window_end"))
    return counts.select(F.to_json(F.array(ts if batch is None else batch.cast("string"), ws, F.col("hashtag"))).alias("key"),
                         value.alias("value"))


def encode_alert_messages(alerts: DataFrame) -> DataFrame:
    """Trend alerts as messages keyed by the JSON array [window_start, normalized_tag]."""
    ws = time_text(F.col("window_start"))
    value = to_json_object(ws.alias("window_start"), "normalized_tag", "rank", "accounts", "baseline", "rise")
    return alerts.select(F.to_json(F.array(ws, F.col("normalized_tag"))).alias("key"), value.alias("value"))


def encode_summary_messages(summaries: DataFrame) -> DataFrame:
    """Window summaries as messages keyed by the window_start text."""
    ws, we = time_text(F.col("window_start")), time_text(F.col("window_end"))
    value = to_json_object(ws.alias("window_start"), we.alias("window_end"),
                           F.col("total_tweets").cast("bigint").alias("total_tweets"),
                           F.col("unique_hashtags").cast("bigint").alias("unique_hashtags"),
                           F.col("most_popular_hashtag"))
    return summaries.select(ws.alias("key"), value.alias("value"))
