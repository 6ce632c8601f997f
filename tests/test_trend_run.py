import json

import pytest
from pyspark.sql import functions as F

from tagpulse import schemas
from tagpulse.plans import trend_run as R
from tagpulse.plans.posts import hashtag_window_counts, topic_records, window_summary_recompute
from tagpulse.sources.topic import read_topic_stream
from tagpulse.streaming import pipeline as S
from tests.conftest import data_dir
from tests.oracle import normalized


def test_whole_run_equals_the_batch_results(spark, tmp_path, capsys):
    folder, tables = data_dir("sf0.001"), S.StreamTables(str(tmp_path))
    row = R.run_trends(read_topic_stream(spark, f"{folder}/post_messages.parquet"), tables).first()
    counts = hashtag_window_counts(spark, folder).collect()
    sums, peaks = {}, {}
    for r in counts:
        sums[r.hashtag] = sums.get(r.hashtag, 0) + r["count"]
        peaks[r.hashtag] = max(peaks.get(r.hashtag, 0), r["count"])
    first = lambda found: min(found, key=lambda tag: (-found[tag], tag))
    assert (row.streaming_records, row.batch_records) == (len(counts), len(counts)) and row.same_record_count
    assert (row.streaming_top_hashtag, row.batch_top_hashtag) == (first(sums), first(peaks))
    assert row.same_top_hashtag == (first(sums) == first(peaks)) and row.execution_time > 0
    assert row.window_count == window_summary_recompute(spark, folder).count()
    stored = spark.read.parquet(f"{tmp_path}/count_table").select("window_start", "window_end", "hashtag", F.col("tag_count").alias("count"))
    assert normalized(stored.collect()) == normalized(counts)
    for report in ("batch_results", "comparison"):
        [file] = (tmp_path / report).glob("*.json")
        assert json.loads(file.read_text())
    assert not spark.streams.active
    # all records of a topic in order are few runs of offsets
    runs = spark.read.parquet(tables.seen("counts"))
    assert runs.count() == topic_records(spark, folder).select("msg_partition").distinct().count()


def test_no_posts_give_no_tags(spark, tmp_path):
    spark.createDataFrame([], schemas.TOPIC_RECORD_SCHEMA).write.parquet(f"{tmp_path}/post_messages.parquet")
    row = R.trend_run_end_to_end(spark, str(tmp_path)).first()
    assert (row.streaming_records, row.batch_records, row.window_count) == (0, 0, 0)
    assert (row.streaming_top_hashtag, row.batch_top_hashtag, row.same_top_hashtag) == ("None", "None", True)


def test_a_failing_view_ends_the_counting_and_is_raised(spark, tmp_path, monkeypatch):
    records = read_topic_stream(spark, f"{data_dir('sf0.001')}/post_messages.parquet")
    decode, broken = R.P.decode_posts, F.raise_error(F.lit("made to fail")).alias("x")
    # only the view decodes without naming fields; the counting goes on as ever
    monkeypatch.setattr(R.P, "decode_posts", lambda posts, *fields, **keep: decode(posts, *fields, **keep) if fields else posts.select(broken))
    with pytest.raises(Exception, match="made to fail"):
        R.count_stream(records, S.StreamTables(str(tmp_path)), trigger_interval="1 second")
    assert not spark.streams.active
