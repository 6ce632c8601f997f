"""Declared schemas. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one post, as the producer writes them into the topic's JSON value.
POST_FIELDS = ("user_id", "timestamp", "content", "hashtags", "location",
               "likes", "retweets")

POST_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("location", T.StringType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("retweets", T.IntegerType()),
])

# A topic record as a reader receives it (Kafka's partition/offset/key/value/
# timestamp, under the names the stored topic copy uses).
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

# Stored per-micro-batch tag count table.
COUNT_LOG_SCHEMA = T.StructType([
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("tag_count", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])

# The same with totals, whose counts can be larger.
COUNT_TABLE_SCHEMA = T.StructType([T.StructField(f.name, T.LongType() if f.name == "tag_count" else f.dataType)
                                   for f in COUNT_LOG_SCHEMA])

# Stored window summary table, keyed by window_start.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total_tweets", T.LongType()),
    T.StructField("unique_hashtags", T.LongType()),
    T.StructField("most_popular_hashtag", T.StringType()),
])

# Tables of the streaming job. Columns after the rows' own are partition columns.
SEEN_SCHEMA = "msg_partition int, words array<struct<word: bigint, offsets: bigint>>, batch_id bigint, block string, slot int"
POSTS_SCHEMA = """msg_partition int, msg_offset bigint, broker_ts timestamp, user_id string,
    timestamp string, content string, hashtags array<string>, location string, likes int,
    retweets int, event_time timestamp, event_day date, batch_id bigint"""
STORED_POST_SCHEMA = POSTS_SCHEMA.partition(", event_day")[0] + ", msg_key binary"
QUARANTINE_SCHEMA = "msg_partition int, msg_offset bigint, broker_ts timestamp, reason string, raw_value binary, msg_key binary"
COUNT_DELTA_SCHEMA = """window_start timestamp, window_end timestamp, hashtag string, count bigint,
    processed_at timestamp, window_day date, batch_id bigint"""
POST_DELTA_SCHEMA = "window_start timestamp, total_tweets bigint, window_day date, batch_id bigint"
WINDOW_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, hashtag string, count bigint"
SUMMARY_BY_DAY_SCHEMA = """window_start timestamp, window_end timestamp, total_tweets bigint,
    unique_hashtags bigint, most_popular_hashtag string, window_day date"""
TAG_ACCOUNTS_SCHEMA = "window_start timestamp, normalized_tag string, accounts bigint, window_day date, batch_id bigint"
ALERT_SCHEMA = """window_start timestamp, normalized_tag string, rank int, accounts bigint, baseline double,
    rise double, batch_id bigint"""
MESSAGE_SCHEMA = "key string, value string, batch_id bigint"
DROP_SCHEMA = "records_read bigint, dropped_posts bigint, batch_id bigint"

# One JSON digest per batch-report run.
BATCH_DIGEST_SCHEMA = T.StructType([
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("top_hashtag", T.StringType()),
])


def post_schema(fields=POST_FIELDS) -> T.StructType:
    """The post schema restricted to ``fields``.

    Decoding only the fields a job uses keeps multi-KB ``content`` strings out
    of the rows that are shuffled.
    """
    wanted = set(fields)
    return T.StructType([f for f in POST_SCHEMA.fields if f.name in wanted])

# The stream-versus-batch comparison report.
COMPARISON_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("streaming", T.StructType([
        T.StructField("total_records", T.LongType()),
        T.StructField("top_hashtag", T.StringType()),
        T.StructField("window_count", T.LongType())])),
    T.StructField("batch", T.StructType([
        T.StructField("total_records", T.LongType()),
        T.StructField("top_hashtag", T.StringType()),
        T.StructField("execution_time", T.DoubleType())])),
    T.StructField("comparison", T.StructType([
        T.StructField("same_record_count", T.BooleanType()),
        T.StructField("same_top_hashtag", T.BooleanType())])),
])
