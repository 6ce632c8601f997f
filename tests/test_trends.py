import collections
import datetime as dt
import random
import unicodedata

import pytest

from tagpulse.operators import trends_sql as S
from tagpulse.operators.trends import tag_pair_counts, tag_spelling_variants
from tagpulse.plans import trends as jobs
from tests.oracle import assert_same_rows

CASES = [
    ("tag_momentum", S.TAG_MOMENTUM),
    ("tag_lifespan", S.TAG_LIFESPAN),
    ("tag_pair_counts", S.TAG_PAIR_COUNTS),
    ("tag_share_per_window", S.TAG_SHARE_PER_WINDOW),
    ("approx_top_tags", S.APPROX_TOP_TAGS),
    ("late_post_audit", S.LATE_POST_AUDIT),
    ("late_posts_by_window", S.LATE_POSTS_BY_WINDOW),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES[-2:], ids=[c[0] for c in CASES[-2:]])
def test_lateness_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql, odd)


def test_shares_sum_to_one(spark, sf001):
    from pyspark.sql import functions as F
    sums = jobs.tag_share_per_window(spark, sf001).groupBy("window_start").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_pairs_brute_force(spark):
    arrays = [["b", "a", "a", None], ["a", "c"], [], None, ["c", "b", "a"], ["X", "x"]]
    df = spark.createDataFrame([(a,) for a in arrays], "hashtags array<string>")
    want = collections.Counter()
    for arr in arrays:
        tags = sorted({t for t in (arr or []) if t is not None})
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                want[(a, b)] += 1
    got = {(r.tag_a, r.tag_b): r.posts for r in tag_pair_counts(df).collect()}
    assert got == dict(want)


def test_spelling_variants_brute_force(spark):
    tags = ["Spark", "spark", " spark ", "#spark", "##Spark", "kafka", "Kafka", "solo",
            "Café", "café", "#", "  ", "ÉTÉ", "été"]
    df = spark.createDataFrame([(t,) for t in tags], "hashtag string")
    groups = collections.defaultdict(list)
    for t in tags:
        norm = unicodedata.normalize("NFC", t.strip().lstrip("#")).lower()
        if norm:
            groups[norm].append(t)
    want = {k: (sorted(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    got = {r.normalized_tag: (list(r.spellings), r.mentions)
           for r in tag_spelling_variants(df).collect()}
    assert got == want
