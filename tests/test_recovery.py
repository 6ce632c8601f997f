import datetime as dt

import pytest

from tagpulse.operators import windows as W
from tagpulse.operators.posts import decode_post_messages
from tagpulse.plans import recovery as R
from tagpulse.plans.posts import hashtag_window_counts, quarantine_bad_messages, topic_records
from tests.oracle import normalized

FORMATS = {20: "%Y-%m-%dT%H:%M:%SZ", 16: "%d/%m/%Y %H:%M"}


def read_time(text):
    try:
        return dt.datetime.strptime(text, FORMATS[len(text)])
    except (TypeError, KeyError, ValueError):
        return None


def contents(tables):
    return [normalized(t.collect()) for t in (tables.posts(), tables.quarantine(), tables.counts(), tables.summaries())]


def test_repair_equals_a_plain_version_and_repeats_without_change(spark, odd, tmp_path, monkeypatch):
    records = topic_records(spark, odd)
    bad = {(r.msg_partition, r.msg_offset) for r in quarantine_bad_messages(spark, odd).where("reason = 'bad_time'").collect()}
    added = {}
    for p in decode_post_messages(records).collect():
        if (p.msg_partition, p.msg_offset) in bad and (at := read_time(p.timestamp)):
            window = at - dt.timedelta(minutes=at.minute % 15, seconds=at.second)
            for tag in p.hashtags or []:
                if tag is not None:
                    added[window, tag] = added.get((window, tag), 0) + 1
    before = {(r.window_start, r.hashtag): r["count"] for r in hashtag_window_counts(spark, odd).collect()}
    want = {(*key, before.get(key, 0), n, before.get(key, 0) + n) for key, n in added.items()}
    assert want

    whole = R.create_post_tables(records, f"{tmp_path}/whole")
    got = R.recover_posts(whole).collect()
    assert {(r.window_start, r.hashtag, r.previous_count, r.added_count, r["count"]) for r in got} == want and len(got) == len(want)
    done = contents(whole)
    assert done[2] == normalized(W.hashtag_window_counts(whole.posts()).collect())
    assert not R.recover_posts(whole).collect() and contents(whole) == done

    # the job is cut off before each of its four writes, and started again
    class Cut(Exception):
        pass

    write, broken = R.PostTables.write, R.create_post_tables(records, f"{tmp_path}/broken")
    for allowed in range(4):
        left = [allowed]

        def cut(self, *args):
            if not left[0]:
                raise Cut
            left[0] -= 1
            write(self, *args)

        with monkeypatch.context() as patch, pytest.raises(Cut):
            patch.setattr(R.PostTables, "write", cut)
            R.recover_posts(broken)
    again = R.recover_posts(broken).collect()
    assert normalized(again) == normalized(got) and contents(broken) == done
