"""Trend alerts of a stream against the trend boards of all posts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tagpulse.operators.posts import timed_posts
from tagpulse.plans.posts import topic_records
from tagpulse.plans.trends import trending_tags
from tagpulse.sources.topic import read_topic_stream
from tagpulse.streaming import pipeline as S
from tagpulse.streaming.alerts import start_alerts
from tests.conftest import data_dir


def test_tags_are_announced_when_they_enter_the_board(spark, tmp_path):
    small = data_dir("sf0.001")
    records = topic_records(spark, small)
    board = trending_tags(spark, small).collect()
    end = timed_posts(records).agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=10)
    window = dt.timedelta(minutes=15)
    on = {(r.normalized_tag, r.window_start) for r in board}
    want = {(r.window_start, r.normalized_tag, r.rank, r.accounts, r.baseline, r.rise) for r in board if r.window_start + window <= end
            and not any((r.normalized_tag, r.window_start - n * window) in on for n in range(1, 97))}

    # posts arrive in order of time, so none is late; the query stops and starts again before the last part
    time = F.try_to_timestamp(F.get_json_object(F.col("msg_value").cast("string"), "$.timestamp"), F.lit("yyyy-MM-dd HH:mm:ss"))
    part = F.coalesce(F.floor(F.dayofmonth(time) / 12), F.lit(0))
    topic, root = f"{tmp_path}/topic", f"{tmp_path}/run"
    for number in range(3):
        records.where(part == number).coalesce(1).write.mode("append").parquet(topic)
        if number:
            S.await_all([start_alerts(read_topic_stream(spark, topic), root)])
    alerts = spark.read.parquet(f"{root}/alerts").drop("batch_id")
    got = alerts.select("window_start", "normalized_tag", "rank", "accounts", "baseline", "rise").collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
    sent = [json.loads(r.value) for r in spark.read.parquet(f"{root}/topic_alerts").collect()]
    assert {(m["window_start"], m["normalized_tag"], m["rise"]) for m in sent} == {(str(r[0]), r[1], r[5]) for r in got} and len(sent) == len(got)
