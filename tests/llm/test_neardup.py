import random

import pytest

from tagpulse.llm import neardup
from tagpulse.llm.components import connected_components


def brute_force(rows, words, percent):
    """The smallest id reachable over all pairs of full sets."""
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def copies(rng, groups, each, n=120):
    """Groups of texts, each text with its own share of words changed."""
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randint(0, 9999)}" for _ in range(rng.randint(30, n))]
        for _ in range(each):
            share = rng.random() * 0.06
            rows.append(" ".join(f"x{rng.randint(0, 9999)}" if rng.random() < share else w for w in base))
    return rows


@pytest.mark.parametrize("cell", [512, 20])
def test_components_equal_brute_force(spark, tmp_path, monkeypatch, cell):
    monkeypatch.setattr(neardup, "CELL", cell)
    rng = random.Random(9)
    texts = copies(rng, 12, 6) + copies(rng, 1, 90) + ["", None, " \n", "One two", "one  TWO", "one two three"] * 2
    ids = rng.sample(range(1000), len(texts))
    frame = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, node int")
    got = neardup.near_duplicates(frame, f"{tmp_path}/n", words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(list(zip(ids, texts)), 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(texts)


def test_bands_larger_than_a_cell_lose_no_link(spark, tmp_path, monkeypatch):
    """All texts share a band, but only those of the same family are alike."""
    monkeypatch.setattr(neardup, "CELL", 8)
    monkeypatch.setattr(neardup, "band_hashes", lambda shingles: [7])
    families = [" ".join(f"{family}{i}" for i in range(100)) for family in "vw"]
    texts = [f"{family} end{i}" for family in families for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = neardup.near_duplicates(frame, f"{tmp_path}/n").collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(list(enumerate(texts)), 5, 80)
    assert {r.component_id for r in got} == {0, 30}


def test_links_do_not_depend_on_how_many_places_are_read_at_once(monkeypatch):
    texts = copies(random.Random(3), 4, 15)
    sets = [neardup.shingle_set(t, 3) for t in texts]
    at_once = neardup.joining_links(sets, 80)
    monkeypatch.setattr(neardup, "PLACES", 50)
    assert at_once and neardup.joining_links(sets, 80) == at_once


def test_near_copies_without_id_are_linked(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(100))
    frame = spark.createDataFrame([(None, text + " end"), (5, text), (6, "another text")], "doc_id long, text string")
    got = neardup.near_duplicates(frame, f"{tmp_path}/n").collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, 5, False), (5, 5, True), (6, 6, True)]


def test_missing_and_repeated_ids(spark, tmp_path):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "g h i j k l"), (4, "m n o"), (None, "alone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = neardup.near_duplicates(frame, f"{tmp_path}/n").collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 3, False), (3, 3, True), (3, 3, True), (4, 4, True), (4, 4, True)]
    assert neardup.near_duplicates(frame.limit(0), f"{tmp_path}/none").count() == 0


def test_long_chains_are_one_component(spark, tmp_path):
    order = random.Random(1).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, f"{tmp_path}/c").collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}
