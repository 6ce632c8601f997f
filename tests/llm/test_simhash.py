import random

import numpy as np
import pytest
import xxhash

from tagpulse.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def brute_force(values):
    """Position of the first fingerprint that links of up to 4 bits lead to."""
    label = np.arange(len(values))
    for i, value in enumerate(values):
        near = np.unique(label[np.bitwise_count(values ^ value) <= 4])
        label[np.isin(label, near)] = near.min()
    return label


def crowd(rng, groups, each):
    """Random fingerprints, each with neighbours that differ by a few bits."""
    return np.unique(np.array([value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
                               for value in (rng.getrandbits(64) for _ in range(groups)) for _ in range(each)], np.uint64))


@pytest.mark.parametrize("groups,each", [(1500, 4), (2, 3000), (40, 60)])
def test_trees_find_all_links(groups, each):
    values = crowd(random.Random(groups), groups, each)
    want = brute_force(values)
    label = np.arange(len(values))
    for part in simhash.PARTS:
        tree = simhash.grow(values[::3] & part, 5)
        for at, home in simhash.visit(tree, values & part, np.ones(len(values), bool)):
            for a, b in simhash.joining_links(values[at], home, part):
                low, high = sorted((label[at[a]], label[at[b]]))
                label[label == high] = low
    assert (label == want).all()


def test_documents_equal_a_plain_version(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "one", "ONE two\tthree", "É é Four words here now", "x " * 70000]
    for _ in range(60):
        words = [f"w{rng.randint(0, 999)}" for _ in range(rng.randint(3, 200))]
        texts += [" ".join(words), " ".join(words + ["end"]), " ".join(words[1:])]
    ids = rng.sample(range(1000), len(texts))
    frame = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)] + [(None, "One", 1)], "doc_id long, text string, component_id int")
    got = simhash.near_duplicates(frame, f"{tmp_path}/n").collect()
    order = np.argsort(ids)
    values = np.array([plain_fingerprint(t) for t in texts], np.uint64)[order]
    want = {ids[order[k]]: (f"{values[k]:016x}", ids[order[first]]) for k, first in enumerate(brute_force(values))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [want[ids[3]][1]] and len(got) == len(texts) + 1
    assert simhash.near_duplicates(frame.limit(0), f"{tmp_path}/none").count() == 0


def test_a_large_shard_is_compared_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 40)
    values = crowd(random.Random(5), 3, 700)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "value long")
    label, place = np.arange(len(values)), {int(v): k for k, v in enumerate(values.view(np.int64))}
    for a, b in simhash.close_links(frame, str(tmp_path / "c")).collect():
        low, high = sorted((label[place[a]], label[place[b]]))
        label[label == high] = low
    assert (label == brute_force(values)).all()
