import pytest
from pyspark.sql import functions as F

from tagpulse.operators import count_log as C
from tagpulse.operators import count_log_sql as S
from tagpulse.plans import count_log as jobs
from tagpulse.schemas import COUNT_LOG_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    ("count_log_window_totals", S.COUNT_LOG_WINDOW_TOTALS),
    ("tag_window_stats", S.TAG_WINDOW_STATS),
    ("top_tags_by_peak", S.TOP_TAGS_BY_PEAK),
    ("window_activity", S.WINDOW_ACTIVITY),
    ("most_active_windows", S.MOST_ACTIVE_WINDOWS),
    ("tag_trend_series", S.TAG_TREND_SERIES),
    ("tag_trend_head", S.TAG_TREND_HEAD),
    ("tag_totals", S.TAG_TOTALS),
    ("leading_tag_by_total", S.LEADING_TAG_BY_TOTAL),
    ("leading_tag_by_peak", S.LEADING_TAG_BY_PEAK),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql, odd)


def test_empty_log_gives_none(spark):
    empty = spark.createDataFrame([], COUNT_LOG_SCHEMA)
    assert C.leading_tag_by_total(empty).collect() == [("None", None)]
    assert C.leading_tag_by_peak(empty).collect() == [("None", None)]
    assert C.count_log_digest(empty).collect() == [(0, "None")]


def test_ties_and_null_counts(spark):
    import datetime as dt
    w = dt.datetime(2025, 3, 1, 10, 0)
    rows = [(w, "b", 3, w, None), (w, "a", 3, w, None), (w, "c", None, w, None),
            (w + dt.timedelta(seconds=1), "a", 1, w, None)]
    log = spark.createDataFrame(rows, COUNT_LOG_SCHEMA)
    assert C.leading_tag_by_peak(log).collect() == [("a", 3)]
    assert C.leading_tag_by_total(log).collect() == [("a", 4)]
    top = [tuple(r) for r in C.top_tags_by_peak(log).select("rank", "hashtag", "max_count").collect()]
    assert top == [(1, "a", 3), (2, "b", 3), (3, "c", None)]
    totals = {r.hashtag: (r["count"], r.batches) for r in C.count_log_window_totals(log).collect()}
    assert totals == {"a": (4, 2), "b": (3, 1), "c": (0, 1)}
    assert C.count_log_window_totals(log).where(F.col("window_end").isNull()).count() == 0
