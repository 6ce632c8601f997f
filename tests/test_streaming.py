import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tagpulse.operators import windows as W
from tagpulse.plans.posts import counted_posts, decode_post_messages, topic_records
from tagpulse.sources.topic import read_topic_stream
from tagpulse.streaming import pipeline as S
from tests.conftest import data_dir
from tests.oracle import normalized


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def append(df, path):
    """Add ``df`` to a topic as one file, so that it arrives as one micro-batch."""
    df.coalesce(1).write.mode("append").parquet(path)


def drain(spark, topic, tables):
    S.await_all([S.start_counts(read_topic_stream(spark, topic), tables),
                 S.start_ingest(read_topic_stream(spark, topic), tables)])


@pytest.mark.parametrize("split", ["topic partition", "newest first"])
def test_results_do_not_depend_on_the_split(spark, small, tmp_path, split):
    records = topic_records(spark, small)
    week = F.floor(F.unix_seconds("broker_ts") / (8 * 86400))
    part = F.col("msg_partition") if split == "topic partition" else -week
    parts = sorted(r[0] for r in records.select(part).distinct().collect())
    topic, tables = str(tmp_path / "topic"), S.StreamTables(str(tmp_path / "run"))
    append(records.where(part == parts[0]), topic)
    drain(spark, topic, tables)
    # the query restarts here; copies of counted records come with the next batch
    append(records.where(part == parts[1]).unionByName(records.where(part == parts[0]).limit(3)), topic)
    for value in parts[2:]:
        append(records.where(part == value), topic)
    drain(spark, topic, tables)
    got = (spark.read.parquet(tables.counts).groupBy("window_start", "hashtag")
           .agg(F.sum("count").alias("count")))
    want = W.hashtag_window_counts(counted_posts(spark, small)).select("window_start", "hashtag", "count")
    assert normalized(got.collect()) == normalized(want.collect())
    summaries = spark.read.parquet(tables.summaries).drop("window_day")
    assert normalized(summaries.collect()) == normalized(W.window_summary(counted_posts(spark, small)).collect())
    posts = spark.read.parquet(tables.posts).drop("event_day", "batch_id")
    timed = decode_post_messages(spark, small).where("event_time is not null")
    assert normalized(posts.collect()) == normalized(timed.select(posts.columns).collect())


def test_replayed_batch_changes_nothing(spark, small, tmp_path):
    tables = S.StreamTables(str(tmp_path / "run"))
    batch = topic_records(spark, small)

    def written():
        S.count_batch(tables)(S.unseen_records(batch, 0, tables.seen("counts")), 0)
        return [normalized(spark.read.parquet(path).collect())
                for path in (tables.counts, tables.summaries, tables.count_topic, tables.summary_topic)]

    once = written()
    assert once == written() and all(once)
    messages = spark.read.parquet(tables.count_topic)
    assert messages.count() == messages.select("key").distinct().count()


def test_a_batch_writes_one_file_per_small_partition(spark, small, tmp_path):
    tables = S.StreamTables(str(tmp_path))
    S.await_all([S.start_counts(read_topic_stream(spark, f"{small}/post_messages.parquet"), tables),
                 S.start_ingest(read_topic_stream(spark, f"{small}/post_messages.parquet"), tables)])
    for path in (tables.counts, tables.post_counts, tables.posts, tables.summaries):
        folders = [file.parent for file in Path(path).rglob("*.parquet")]
        assert len(folders) == len(set(folders)) > 1


def test_records_are_only_compared_with_copies_that_were_found(spark, small, tmp_path, capsys):
    records, path = topic_records(spark, small).distinct().orderBy("msg_partition", "msg_offset"), str(tmp_path / "seen")
    first, second = records.where("msg_offset % 3 > 0").persist(), records.where("msg_offset % 3 < 2").persist()
    new = S.unseen_records(first, 0, path)
    new.explain()
    assert "Join" not in capsys.readouterr().out and new.count() == first.count()
    # a third of all records has come before, spread over many gaps
    again = S.unseen_records(second.unionByName(second.limit(5)), 1, path)
    assert {r.msg_offset % 3 for r in again.select("msg_offset").distinct().collect()} == {0}
    assert again.select("msg_partition", "msg_offset").distinct().count() == records.where("msg_offset % 3 = 0").count()
    assert S.unseen_records(records, 2, path).isEmpty()
    first.unpersist(), second.unpersist()


def test_gaps_between_offsets_do_not_lengthen_the_table_of_seen_records(spark, tmp_path):
    offsets, path = spark.range(0, 3000, 3).select(F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset")), str(tmp_path)
    assert S.unseen_records(offsets, 0, path).count() == 1000 and spark.read.parquet(path).count() == 1
    more = spark.range(2900, 3100).select(F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"))
    left = {r.msg_offset for r in S.unseen_records(more, 1, path).collect()}
    assert left == {n for n in range(2900, 3100) if n % 3 or n >= 3000}
    assert {r.msg_offset for r in S.unseen_records(more, 1, path).collect()} == left  # the same when replayed


def test_copies_within_a_batch_are_dropped_without_moving_the_other_records(spark, tmp_path, capsys):
    copies = {3: 2, 64: 3, 65: 1, 130: 4, 200: 2, 201: 2}  # of made-up records; the others come once
    rows = [(0, n) for n in range(300) for _ in range(copies.get(n, 1))]
    batch = spark.createDataFrame(rows, "msg_partition int, msg_offset long").repartition(3).persist()
    left = S.unseen_records(batch, 0, str(tmp_path))
    assert sorted(r.msg_offset for r in left.collect()) == list(range(300))
    more = spark.createDataFrame([(0, 3), (0, 3), (0, 400), (0, 400), (0, 401)], batch.schema)
    assert sorted(r.msg_offset for r in S.unseen_records(more, 1, str(tmp_path)).collect()) == [400, 401]
    # the counting itself has one exchange for the copies and one for its groups
    groups = W.window_tag_groups(S.counted_posts(left.withColumns({"event_time": F.current_timestamp(), "hashtags": F.array(F.lit("a"))})))
    capsys.readouterr(), groups.explain("simple")
    printed = capsys.readouterr().out
    assert printed.count("Exchange hashpartitioning(msg_partition") == 1 and "Union" in printed
    batch.unpersist()


def test_many_copies_are_dropped_as_well(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "FEW_COPIES", 0)
    for batch_id, offsets in enumerate([[1, 1, 2, 70, 70, 70], [2, 3, 3, 70]]):
        batch = spark.createDataFrame([(0, n) for n in offsets], "msg_partition int, msg_offset long")
        left = sorted(r.msg_offset for r in S.unseen_records(batch, batch_id, str(tmp_path)).collect())
        assert left == ([3] if batch_id else [1, 2, 70])


def test_a_view_prints_the_first_rows_of_a_batch(spark, small, tmp_path, capsys):
    records = read_topic_stream(spark, f"{small}/post_messages.parquet")
    S.await_all([S.start_console(records.select("topic"), str(tmp_path))])
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and printed.count("posts.raw") == 20


def test_small_cached_results_of_a_batch_have_one_partition(spark, small, tmp_path):
    found = []

    def body(batch, batch_id):
        keys = batch.groupBy("msg_partition").count().persist()
        found.append((keys.count(), keys.rdd.getNumPartitions()))
        keys.unpersist()

    S.await_all([S.start_batches(read_topic_stream(spark, f"{small}/post_messages.parquet"), S.StreamTables(str(tmp_path)), "keys", body)])
    assert found and all(keys > 1 and partitions == 1 for keys, partitions in found)


# Made-up posts: the one at 10:05 comes behind the watermark of 10:12:30, but its window is open;
# the one at 09:50 comes after its window was closed. Both come two batches after the post that
# moves the watermark, since a batch drops by the watermark that the batch before it started with.
ARRIVALS = [[("10:22:30", ["a"])], [("10:23:00", ["a"])], [("10:05:00", ["b", "b"]), ("10:05:00", ["b", "b"]), ("09:50:00", ["late"])],
            [("10:59:00", [])], [("11:30:00", [])]]


def test_queries_run_together_and_a_failure_is_raised(spark, small, tmp_path):
    records = read_topic_stream(spark, f"{small}/post_messages.parquet")
    tables = S.StreamTables(str(tmp_path))
    S.await_all([S.start_console(records.select("msg_offset"), tables.checkpoint("console")), S.start_ingest(records, tables)])
    assert spark.read.parquet(tables.posts).count()
    broken = records.select(F.raise_error(F.lit("made to fail")).alias("x"))
    with pytest.raises(Exception, match="made to fail"):
        S.await_all([S.start_console(records.select("msg_offset"), tables.checkpoint("again"), trigger={"processingTime": "1 second"}),
                     S.start_console(broken, tables.checkpoint("broken"))])
    assert not spark.streams.active
