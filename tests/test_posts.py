import pytest

from tagpulse.operators import posts as P
from tagpulse.operators import posts_sql, windows_sql
from tagpulse.plans import posts as jobs
from tagpulse.schemas import TOPIC_RECORD_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    ("decode_post_messages", posts_sql.DECODE_POST_MESSAGES),
    ("quarantine_bad_messages", posts_sql.QUARANTINE_BAD_MESSAGES),
    ("explode_post_tags", posts_sql.EXPLODE_POST_TAGS),
    ("message_quality_report", posts_sql.MESSAGE_QUALITY_REPORT),
    ("hashtag_window_counts", windows_sql.HASHTAG_WINDOW_COUNTS),
    ("window_post_totals", windows_sql.WINDOW_POST_TOTALS),
    ("window_distinct_tags", windows_sql.WINDOW_DISTINCT_TAGS),
    ("window_distinct_tag_arrays", windows_sql.WINDOW_DISTINCT_TAG_ARRAYS),
    ("top_tag_per_window", windows_sql.TOP_TAG_PER_WINDOW),
    ("window_summary_recompute", windows_sql.WINDOW_SUMMARY_RECOMPUTE),
    ("daily_tag_counts", windows_sql.DAILY_TAG_COUNTS),
    ("top3_tags_per_window", windows_sql.TOP3_TAGS_PER_WINDOW),
    ("busiest_windows", windows_sql.BUSIEST_WINDOWS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql, odd)


# Made-up payloads: each is decoded as a post or rejected as a whole.
GOOD = '{"user_id":"u","timestamp":"2024-01-01 10:00:00","likes":3}'
REJECTED = [GOOD + " x", GOOD + GOOD, GOOD + "}", GOOD + "]", GOOD + "," + GOOD, "{'user_id':'u'}", " ", GOOD[:-1], "[1]", "5", "null",
            GOOD + ',"x":1', "NaN", '{"user_id":NaN}', GOOD[:-1] + ",}"]


def test_only_one_complete_object_is_a_post(spark):
    texts = [GOOD, f" {GOOD}\n", *REJECTED]
    rows = [(i, 0, "t", None, t.encode(), None) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    decoded = {r.msg_offset: (r.user_id, r.likes) for r in P.decode_post_messages(records).collect()}
    assert decoded == {i: ("u", 3) if i < 2 else (None, None) for i in range(len(texts))}
    assert {(r.msg_offset, r.reason) for r in P.quarantine_bad_messages(records).collect()} == {
        (i, "not_object") for i in range(2, len(texts))}


def test_text_fields_take_only_strings(spark):
    values = {'"12"': "12", "12": None, "-1.5e3": None, '"true"': "true", "true": None, '{"a": 1}': None, '"[x"': "[x", "[1]": None, "null": None}
    rows = [(i, 0, "t", None, f'{{"location": {v}, "likes": 1}}'.encode(), None) for i, v in enumerate(values)]
    got = P.decode_post_messages(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).orderBy("msg_offset").collect()
    assert [(r.location, r.likes) for r in got] == [(want, 1) for want in values.values()]
