"""Trend boards and engagement against plain versions over the decoded posts."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tagpulse.functions.tags import _normal_form
from tagpulse.plans import trends as jobs
from tagpulse.plans.posts import decode_post_messages
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def posts(spark, folder):
    return [r for r in decode_post_messages(spark, folder).collect() if r.event_time]


def board(scores):
    """The ten highest positive scores, ties by tag."""
    best = sorted((-score, tag) for tag, score in scores.items() if score > 0)[:10]
    return [(rank, tag, -score) for rank, (score, tag) in enumerate(best, 1)]


def normal_tags(post):
    return {_normal_form(t) for t in post.hashtags or [] if t is not None} - {""}


def test_trending_tags(spark, folder, posts):
    accounts = defaultdict(lambda: defaultdict(set))
    for p in posts:
        if p.user_id is not None:
            for tag in normal_tags(p):
                accounts[int(p.event_time.timestamp()) // 900][tag].add(p.user_id)
    counts = {w: {t: len(u) for t, u in tags.items()} for w, tags in accounts.items()}
    want = set()
    for w, tags in counts.items():
        means = {t: Fraction(sum(counts.get(b, {}).get(t, 0) for b in range(w - 96, w)), 96) for t in tags}
        want |= {(w, rank, tag, tags[tag], float(means[tag]), float(rise))
                 for rank, tag, rise in board({t: n - means[t] for t, n in tags.items()})}
    got = jobs.trending_tags(spark, folder).collect()
    assert {(int(r[0].timestamp()) // 900, *r[1:]) for r in got} == want and len(got) == len(want)


def test_local_trends(spark, folder, posts):
    posting, used = defaultdict(set), defaultdict(set)
    for p in posts:
        if p.user_id is not None and p.location is not None:
            day = p.event_time.date()
            posting[day, p.location].add(p.user_id)
            for tag in normal_tags(p):
                used[day, p.location, tag].add(p.user_id)
    of_day, everywhere = Counter(), Counter()
    for (day, _), users in posting.items():
        of_day[day] += len(users)
    for (day, _, tag), users in used.items():
        everywhere[day, tag] += len(users)
    scores = defaultdict(dict)
    expected = lambda day, place, tag: Fraction(everywhere[day, tag] * len(posting[day, place]), of_day[day])
    for (day, place, tag), users in used.items():
        scores[day, place][tag] = len(users) - expected(day, place, tag)
    want = {(*key, rank, tag): (len(used[(*key, tag)]), float(expected(*key, tag)), float(score))
            for key, tags in scores.items() for rank, tag, score in board(tags)}
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.local_trends(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_daily_tag_engagement(spark, folder, posts):
    groups = defaultdict(list)
    for p in posts:
        for tag in {t for t in p.hashtags or [] if t is not None}:
            groups[p.event_time.date(), tag].append(p)
    want = set()
    for key, own in groups.items():
        places = Counter(p.location for p in own if p.location is not None)
        top = min(places, key=lambda x: (-places[x], x), default=None)
        want.add((*key, len(own), len({p.user_id for p in own} - {None}), sum(p.likes or 0 for p in own), sum(p.retweets or 0 for p in own), top))
    got = jobs.daily_tag_engagement(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
