"""Erasure of an account against a plain version over the decoded posts."""

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tagpulse import schemas
from tagpulse.operators import windows as W
from tagpulse.plans import erasure as E
from tagpulse.plans.posts import decode_post_messages, topic_records
from tagpulse.plans.recovery import PostTables, create_post_tables
from tests.oracle import normalized


def contents(tables):
    return [normalized(t.collect()) for t in (tables.posts(), tables.quarantine(), tables.counts(), tables.summaries())]


def test_erasure_equals_a_plain_version_and_repeats_without_change(spark, odd, tmp_path, monkeypatch):
    records = topic_records(spark, odd)
    posts = [p for p in decode_post_messages(spark, odd).collect() if p.event_time]
    sent = Counter(p.user_id for p in posts if p.user_id is not None)
    account = min(sent, key=lambda a: (-sent[a], a))
    keyed = {(r.msg_partition, r.msg_offset) for r in records.collect() if r.msg_key is not None and bytes(r.msg_key) == account.encode()}
    mine = lambda p: p.user_id == account or (p.msg_partition, p.msg_offset) in keyed
    removed, totals, tags = Counter(), Counter(), defaultdict(Counter)
    for p in posts:
        window = p.event_time - dt.timedelta(minutes=p.event_time.minute % 15, seconds=p.event_time.second)
        (removed if mine(p) else totals)[window] += 1
        if not mine(p):
            tags[window].update(t for t in p.hashtags or [] if t is not None)
    want = {(w, w + dt.timedelta(minutes=15), n, totals[w], len(tags[w]), min(tags[w], key=lambda t: (-tags[w][t], t), default=None))
            for w, n in removed.items()}
    got = E.erase_account(spark, odd).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)

    tables = create_post_tables(records, f"{tmp_path}/whole")
    before = tables.quarantine().count()
    assert normalized(E.erase_from(tables, account).collect()) == normalized(got)
    done = contents(tables)
    assert len(done[0]) == len(posts) - sum(removed.values()) and len(done[1]) < before
    assert done[2:] == [normalized(f(tables.posts()).collect()) for f in (W.hashtag_window_counts, W.window_summary)]
    assert not E.erase_from(tables, account).collect() and contents(tables) == done
    # also no replaced file of the posts or the quarantine holds the account
    stored = [str(p) for name in ("posts", "quarantine") for p in Path(f"{tmp_path}/whole/{name}").glob("rows-*/day=*")]
    assert not spark.read.schema("msg_key binary, user_id string").parquet(*stored).where(E.belongs_to(account)).count()

    # the job is cut off before each of its writes (the first attempts finish the quarantine), and started again
    class Cut(Exception):
        pass

    write, broken = PostTables.write, create_post_tables(records, f"{tmp_path}/broken")
    for allowed in range(3):
        left = [allowed]

        def cut(self, *args):
            if not left[0]:
                raise Cut
            left[0] -= 1
            write(self, *args)

        with monkeypatch.context() as patch, pytest.raises(Cut):
            patch.setattr(PostTables, "write", cut)
            E.erase_from(broken, account)
    assert normalized(E.erase_from(broken, account).collect()) == normalized(got) and contents(broken) == done


def test_no_account_and_no_posts(spark, tmp_path):
    empty = create_post_tables(spark.createDataFrame([], schemas.TOPIC_RECORD_SCHEMA), str(tmp_path))
    assert E.busiest_account(empty.posts()) is None
    assert not E.erase_from(empty, None).collect() and not E.erase_from(empty, "nobody").collect()
