import datetime as dt

import pytest

from tagpulse.operators import reconcile as R
from tagpulse.operators import reconcile_sql as S
from tagpulse.plans import reports as jobs
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("stream_digest", S.STREAM_DIGEST),
    ("digest_run_stats", S.DIGEST_RUN_STATS),
    ("count_drift", S.COUNT_DRIFT),
    ("summary_drift", S.SUMMARY_DRIFT),
    ("summary_log_consistency", S.SUMMARY_LOG_CONSISTENCY),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql, odd)


def test_batch_digest_job(spark, sf001, capsys):
    row = jobs.batch_digest(spark, sf001).collect()
    assert len(row) == 1
    _, [(total,)] = duckdb_rows("SELECT count(*) FROM tag_counts_log", sf001)
    _, [(top, _)] = duckdb_rows(
        "SELECT hashtag, max(tag_count) m FROM tag_counts_log GROUP BY 1 "
        "ORDER BY m DESC NULLS LAST, hashtag LIMIT 1", sf001)
    assert row[0].total_records == total and row[0].top_hashtag == top
    assert row[0].execution_time > 0
    printed = capsys.readouterr().out
    assert "Top tags by peak count" in printed and "Tag trend sample" in printed


def test_comparison_job(spark, sf001):
    [row] = jobs.stream_batch_comparison(spark, sf001).collect()
    [digest] = jobs.stream_digest(spark, sf001).collect()
    assert tuple(row.streaming) == tuple(digest)
    _, [latest] = duckdb_rows(
        "SELECT total_records, top_hashtag, execution_time FROM batch_digests "
        "ORDER BY finished_at DESC, run_id DESC LIMIT 1", sf001)
    assert tuple(row.batch) == tuple(latest)
    assert row.comparison.same_record_count == (digest.total_records == latest[0])
    assert row.comparison.same_top_hashtag == (digest.top_hashtag == latest[1])
    dt.datetime.strptime(row.timestamp, "%Y-%m-%d %H:%M:%S")


def test_compare_flags_on_equal_and_differing_digests(spark):
    stream = spark.createDataFrame([(8, "a", 4)], "total_records bigint, top_hashtag string, window_count bigint")
    same = spark.createDataFrame([(8, "a", 1.5)], "total_records bigint, top_hashtag string, execution_time double")
    other = spark.createDataFrame([(8, "A", None)], "total_records bigint, top_hashtag string, execution_time double")
    assert tuple(R.compare_digests(stream, same).first().comparison) == (True, True)
    assert tuple(R.compare_digests(stream, other).first().comparison) == (True, False)
