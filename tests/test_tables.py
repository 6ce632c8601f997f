import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import merge_sql as S
from tagpulse.operators import windows as W
from tagpulse.operators.merge import upsert
from tagpulse.plans import tables as jobs
from tagpulse.plans.posts import counted_posts
from tagpulse.schemas import COUNT_TABLE_SCHEMA, SUMMARY_SCHEMA
from tagpulse.sources.store import commit_parts, read_parts
from tests.oracle import assert_same_rows, normalized

CASES = [
    ("refresh_window_summaries", S.REFRESH_WINDOW_SUMMARIES),
    ("merge_count_totals", S.MERGE_COUNT_TOTALS),
    ("backfill_window_counts", S.BACKFILL_WINDOW_COUNTS),
    ("compact_count_log", S.COMPACTED_COUNT_LOG),
    ("export_window_counts_by_day", S.EXPORT_WINDOW_COUNTS_BY_DAY),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql, odd)


def test_upsert_replaces_only_update_columns_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "x", 10), (2, "y", 20), (3, None, None)],
                                   "k int, label string, n int")
    source = spark.createDataFrame([(2, "Y", None), (4, "z", 40)], "k int, label string, n int")
    once = upsert(target, source, ["k"], update=["n"])
    assert sorted(map(tuple, once.collect())) == [(1, "x", 10), (2, "y", None), (3, None, None),
                                                  (4, "z", 40)]
    twice = upsert(once, source, ["k"], update=["n"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_refresh_and_backfill_repeat_without_change(spark, sf001, tmp_path):
    posts = counted_posts(spark, sf001)
    table = str(tmp_path / "summaries")
    jobs.commit_summaries(jobs.stream_summaries(spark, sf001), table, [])
    recomputed = W.window_summary(posts)
    first = normalized(jobs.refresh_summaries(spark, table, recomputed).collect())
    second = normalized(jobs.refresh_summaries(spark, table, recomputed).collect())
    assert first == second

    totals = str(tmp_path / "totals")
    counts = W.hashtag_window_counts(posts)
    jobs.export_counts_by_day(spark, counts.where(F.col("hashtag") == "no-such-tag"), totals)
    start, end = dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 12)
    jobs.export_counts_by_day(spark, counts, totals)
    once = normalized(jobs.backfill_counts(spark, totals, posts, start, end).collect())
    again = normalized(jobs.backfill_counts(spark, totals, posts, start, end).collect())
    assert once == again == normalized(counts.collect())


def test_backfill_drops_stored_rows_missing_from_recount(spark, sf001, tmp_path):
    posts = counted_posts(spark, sf001)
    totals = str(tmp_path / "totals")
    invented = spark.createDataFrame(  # made-up stored rows inside and outside the range
        [(dt.datetime(2025, 3, 10, 1, 0), dt.datetime(2025, 3, 10, 1, 15), "ghost", 5),
         (dt.datetime(2025, 3, 20, 1, 0), dt.datetime(2025, 3, 20, 1, 15), "ghost", 7)],
        "window_start timestamp, window_end timestamp, hashtag string, count bigint")
    jobs.export_counts_by_day(spark, invented, totals)
    start, end = dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 11)
    after = jobs.backfill_counts(spark, totals, posts.where(F.lit(False)), start, end)
    assert [(r.hashtag, r["count"]) for r in after.collect()] == [("ghost", 7)]


def files(path):
    return {str(f) for f in path.rglob("*.parquet")}


def test_commits_replace_only_their_parts_and_failures_change_nothing(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k int, v string"
    rows = lambda *r: spark.createDataFrame(r, "k int, v string, day string")
    read = lambda *a: sorted(map(tuple, read_parts(spark, table, schema, *a).collect()))
    assert read() == []
    commit_parts(rows((1, "a", "x"), (2, "b", "y"), (3, "c", None)), table, "day", [])
    before = files(tmp_path)
    commit_parts(rows((4, "d", "x")), table, "day")
    assert read() == [(1, "a"), (2, "b"), (3, "c"), (4, "d")] and read("day", ["x"]) == [(1, "a"), (4, "d")]
    commit_parts(read_parts(spark, table, schema, "day", ["x"]).withColumn("day", F.lit("x")).where("k = 4"), table, "day", ["x", "y"])
    assert read() == [(3, "c"), (4, "d")] and before < files(tmp_path)
    with pytest.raises(Exception, match="made to fail"):
        commit_parts(rows((9, "z", "x")).withColumn("v", F.raise_error(F.lit("made to fail"))), table, "day", ["x"])
    (tmp_path / "t" / "_commits" / "000000000009").touch()  # a writer that was cut off
    assert read() == [(3, "c"), (4, "d")]
    commit_parts(rows((5, "e", "z")), table, "day")
    assert read() == [(3, "c"), (4, "d"), (5, "e")]


def test_refresh_writes_only_touched_days(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = lambda *r: spark.createDataFrame([(at(d), at(d), n, n, t) for d, n, t in r], SUMMARY_SCHEMA)
    table = str(tmp_path / "s")
    jobs.commit_summaries(rows((1, 5, "a"), (2, 6, "b")), table, [])
    before = files(tmp_path)
    got = jobs.refresh_summaries(spark, table, rows((2, 7, None), (3, 8, "c")))
    assert sorted((r.window_start.day, r.total_tweets, r.most_popular_hashtag) for r in got.collect()) == [(1, 5, "a"), (2, 7, None), (3, 8, "c")]
    assert all("day=2024-01-01" not in f for f in files(tmp_path) - before)


def test_compaction_merges_late_rows_and_ignores_replays(spark, tmp_path):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    batch = lambda when, *r: spark.createDataFrame([(when, tag, n, start, start and start + dt.timedelta(minutes=15)) for start, tag, n in r], COUNT_TABLE_SCHEMA)
    table = str(tmp_path / "counts")
    read = lambda df: sorted((r.window_start is None, r.window_start, r.hashtag, r.tag_count) for r in df.collect())
    first = batch(at(1, 10), (at(1, 9), "a", 1), (at(1, 9), "b", None), (None, "c", 5))
    last = batch(at(2, 1), (at(1, 9), "a", 2), (at(2, 0), "a", 3))
    for rows in (first, first, last):
        jobs.append_counts(spark, table, rows)
    want = [(False, at(1, 9), "a", 3), (False, at(1, 9), "b", None), (False, at(2, 0), "a", 3), (True, None, "c", 5)]
    assert read(jobs.compact_counts(spark, table)) == want
    jobs.append_counts(spark, table, last)  # replayed
    before = files(tmp_path)
    assert read(jobs.compact_counts(spark, table)) == want and files(tmp_path) == before
    jobs.append_counts(spark, table, batch(at(2, 2), (at(1, 9), "a", 10)))
    assert read(jobs.compact_counts(spark, table))[0] == (False, at(1, 9), "a", 13)
