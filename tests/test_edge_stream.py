"""Per-batch mode on a small hand-made stream with edge cases (all rows made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tagpulse.plans import posts as post_jobs
from tagpulse.operators import windows as W
from tagpulse.operators.posts import timed_posts
from tagpulse.schemas import TOPIC_RECORD_SCHEMA
from tagpulse.streaming import pipeline as S


def _post(ts, tags):
    return json.dumps({"user_id": "u1", "timestamp": ts, "hashtags": tags}).encode()


# (batch, raw value): times on 2024-01-01; a broken payload and an unparseable time.
BATCHES = [
    [_post("2024-01-01 10:00:00", ["b", "a"]), _post("2024-01-01 10:05:00", ["a", "b"]),
     _post("2024-01-01 10:05:30", ["b"])],
    [_post("2024-01-01 10:14:59", ["a"]), _post("2024-01-01 10:15:00", ["a", "c"]),
     _post("2024-01-01 10:15:30", [])],
    [_post("2024-01-01 10:40:00", ["c", "c"]), _post("2024-01-01 10:40:10", None), b"{oops",
     _post("bad", ["a"])],
    [_post("2024-01-01 10:41:00", ["c"])],
    [_post("2024-01-01 10:01:00", ["b"])],
    [_post("2024-01-01 11:30:00", [])],
]


def _records(spark, batch, first_offset):
    arrived = dt.datetime(2024, 1, 1, 12, 0)
    rows = [(first_offset + i, 0, "posts.raw", b"u1", value, arrived + dt.timedelta(seconds=first_offset + i))
            for i, value in enumerate(batch)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_deltas_and_cumulative_summaries(spark, tmp_path):
    tables = S.StreamTables(str(tmp_path / "run"))
    run = S.count_batch(tables)
    offset = 0
    for batch_id, batch in enumerate(BATCHES):
        run(_records(spark, batch, offset), batch_id)
        offset += len(batch)
    t = lambda h, m: dt.datetime(2024, 1, 1, h, m)
    deltas = {(r.batch_id, r.window_start, r.hashtag, r["count"])
              for r in spark.read.parquet(tables.counts).collect()}
    assert deltas == {(0, t(10, 0), "a", 2), (0, t(10, 0), "b", 3),
                      (1, t(10, 0), "a", 1), (1, t(10, 15), "a", 1), (1, t(10, 15), "c", 1),
                      (2, t(10, 30), "c", 2), (3, t(10, 30), "c", 1), (4, t(10, 0), "b", 1)}
    posts = {(r.batch_id, r.window_start, r.total_tweets)
             for r in spark.read.parquet(tables.post_counts).collect()}
    assert posts == {(0, t(10, 0), 3), (1, t(10, 0), 1), (1, t(10, 15), 2), (2, t(10, 30), 2),
                     (3, t(10, 30), 1), (4, t(10, 0), 1), (5, t(11, 30), 1)}
    summaries = {(r.window_start, r.total_tweets, r.unique_hashtags, r.most_popular_hashtag)
                 for r in spark.read.parquet(tables.summaries).collect()}
    assert summaries == {(t(10, 0), 5, 2, "b"), (t(10, 15), 2, 2, "a"), (t(10, 30), 3, 1, "c"),
                         (t(11, 30), 1, 0, None)}
    all_records = _records(spark, [v for b in BATCHES for v in b], 0)
    batch_summary = {(r.window_start, r.total_tweets, r.unique_hashtags, r.most_popular_hashtag)
                     for r in W.window_summary(timed_posts(all_records)).collect()}
    assert batch_summary == summaries


def test_approx_distinct_tags_within_bound(spark, sf001):
    exact = post_jobs.window_distinct_tags(spark, sf001)
    approx = post_jobs.window_distinct_tags_approx(spark, sf001)
    both = exact.join(approx, "window_start", "full_outer")
    assert both.where(F.col("unique_hashtags").isNull() | F.col("unique_hashtags_approx").isNull()).count() == 0
    bad = both.where(
        (F.col("unique_hashtags_approx") < F.floor(F.col("unique_hashtags") * 0.85))
        | (F.col("unique_hashtags_approx") > F.ceil(F.col("unique_hashtags") * 1.15))
        | ((F.col("unique_hashtags") == 0) != (F.col("unique_hashtags_approx") == 0)))
    assert bad.count() == 0
