import os
import random
from collections import Counter

import pytest

from tagpulse.llm import packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(4))
def test_configurations_cover_the_histogram_in_few_sequences(seed):
    rng = random.Random(seed)
    lengths = [min(300, int(rng.paretovariate(1) * 20)) for _ in range(5000)]
    found = packing.solve(Counter(lengths), 300)
    covered = Counter()
    for times, chosen in found:
        assert times > 0 and sum(x * n for x, n in chosen.items()) <= 300
        covered.update({x: times * n for x, n in chosen.items()})
    assert covered == Counter(lengths)
    assert sum(t for t, _ in found) <= 1.02 * sum(lengths) / 300 + 1


@pytest.mark.parametrize("triples", [[(60, 22, 18), (30, 36, 34), (10, 47, 43)], [(51, 26, 23), (44, 33, 23), (57, 31, 12), (38, 35, 27)]])
def test_full_sequences_are_found_where_best_fit_misses_them(triples):
    histogram = Counter({x: 0 for t in triples for x in t})
    for triple in triples:
        histogram.update(dict.fromkeys(triple, 100))
    assert sum(t for t, _ in packing.best_fit(histogram, 100)) > 100 * len(triples)
    assert sum(t for t, _ in packing.solve(histogram, 100)) == 100 * len(triples)


@pytest.mark.parametrize("seed", range(8))
def test_never_more_sequences_than_best_fit(seed):
    rng = random.Random(seed)
    histogram = Counter(rng.randint(1, 60) for _ in range(rng.randint(1, 200)))
    assert sum(t for t, _ in packing.solve(histogram, 60)) <= sum(t for t, _ in packing.best_fit(histogram, 60))


def test_best_configuration_fills_the_room():
    prices = [0.0] * 11
    prices[3], prices[4], prices[7] = 3, 4.1, 6.5
    assert packing.best_configuration(packing.np.array(prices)) == Counter({3: 2, 4: 1})


def check_places(rows, capacity):
    spans = {}
    for r in rows:
        spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for span in spans.values():
        at = 0
        for offset, length in sorted(span):
            assert offset == at
            at += length
        assert at <= capacity
    return len(spans)


def test_pieces_lie_side_by_side(spark, tmp_path):
    rows = [(i, 1 + i * 37 % 50) for i in range(700)] + [(None, 50), (1, 50)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long").repartition(5)
    placed = packing.pack_pieces(pieces, 50, f"{tmp_path}/pieces").collect()
    assert Counter((r.doc_id, r.length) for r in placed) == Counter(rows)
    assert check_places(placed, 50) <= sum(n for _, n in rows) / 50 * 1.03 + 1
    assert packing.pack_pieces(pieces.limit(0), 50, f"{tmp_path}/none").count() == 0


@pytest.mark.skipif(not os.path.isfile(FILE), reason="TOKENIZER_DIR is not set")
def test_long_documents_are_cut_and_others_are_not(spark):
    docs = spark.createDataFrame([(1, "a b c " * 9, 0), (2, None, 0), (3, "a b c", 0)], "doc_id long, text string, length int")
    rows = packing.token_pieces(docs, FILE, 0, 10).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in rows] == [(1, 0, 0, 10), (1, 1, 10, 10), (1, 2, 20, 8), (2, 0, 0, 1), (3, 0, 0, 4)]
    assert all(len(r.ids) == 4 * r.length for r in rows)
