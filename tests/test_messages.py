import datetime as dt
import json

from pyspark.sql import functions as F

from tagpulse.functions.codec import parse_payload, parsed_post
from tagpulse.operators.posts import decode_post_messages
from tagpulse.operators.synthetic import PLACES, TAGS, synthetic_posts
from tagpulse.plans import messages as jobs
from tagpulse.plans.posts import topic_records
from tests.oracle import duckdb_rows
from tagpulse.operators.posts_sql import POSTS_CTE


def test_post_messages_round_trip(spark, sf001):
    msgs = jobs.encode_post_messages(spark, sf001)
    _, [(objects,)] = duckdb_rows("WITH " + POSTS_CTE + " SELECT count(*) FROM posts WHERE is_object",
                                  sf001)
    assert msgs.count() == objects
    decoded = decode_post_messages(topic_records(spark, sf001)).select(
        "msg_partition", "msg_offset", "user_id", "timestamp", "content", "hashtags",
        "location", "likes", "retweets")
    again = msgs.select("msg_partition", "msg_offset", "key",
                        parsed_post(parse_payload(F.col("value"))["parsed"], F.xxhash64("value")).alias("p")).select(
        "msg_partition", "msg_offset", "key", "p.*")
    joined = again.join(decoded, ["msg_partition", "msg_offset"])
    assert joined.count() == objects
    for c in ("user_id", "timestamp", "content", "hashtags", "location", "likes", "retweets"):
        assert joined.where(~again[c].eqNullSafe(decoded[c])).count() == 0, c
    assert joined.where(~F.col("key").eqNullSafe(F.encode(decoded["user_id"], "UTF-8"))).count() == 0


def test_count_messages_carry_all_fields(spark, odd):
    msgs = jobs.encode_count_messages(spark, odd).collect()
    _, [(rows,)] = duckdb_rows("SELECT count(*) FROM tag_counts_log", odd)
    assert len(msgs) == rows
    by_key = {}
    for m in msgs:
        v = json.loads(m.value)
        assert set(v) == {"timestamp", "hashtag", "count", "window_start", "window_end"}
        assert by_key.setdefault(m.key, m.value) == m.value
    assert any(json.loads(m.value)["window_end"] is None for m in msgs)


def test_summary_messages(spark, sf001):
    msgs = jobs.encode_summary_messages(spark, sf001).collect()
    _, want = duckdb_rows("SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S'), total_tweets, "
                          "most_popular_hashtag FROM window_summaries", sf001)
    got = {(m.key, json.loads(m.value)["total_tweets"], json.loads(m.value)["most_popular_hashtag"])
           for m in msgs}
    assert got == set(want)


def test_synthetic_posts_laws(spark):
    a = synthetic_posts(spark, 2500, 7, dt.datetime(2025, 3, 1)).toPandas()
    b = synthetic_posts(spark, 2500, 7, dt.datetime(2025, 3, 1)).repartition(3).toPandas()
    b = b.sort_values("post_id").reset_index(drop=True)
    assert a.sort_values("post_id").reset_index(drop=True).astype(str).equals(b.astype(str))
    a = a.sort_values("post_id")
    assert list(a.post_id) == list(range(2500))
    assert a.timestamp.iloc[0] == "2025-03-01 00:00:00"
    assert list(a.timestamp) == sorted(a.timestamp)
    assert set(a.user_id) <= {f"user{i}" for i in range(1, 101)}
    assert set(a.location) <= set(PLACES)
    assert a.likes.between(0, 1000).all() and a.retweets.between(0, 300).all()
    for tags, content in zip(a.hashtags, a.content):
        assert 1 <= len(tags) <= 5 and len(set(tags)) == len(tags) and set(tags) <= set(TAGS)
        assert " ".join("#" + t for t in tags) in content
    seconds = (dt.datetime.strptime(a.timestamp.iloc[-1], "%Y-%m-%d %H:%M:%S")
               - dt.datetime(2025, 3, 1)).total_seconds()
    assert 0.1 * 2499 - 1 <= seconds <= 0.5 * 2499
