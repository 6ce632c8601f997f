import math
import random
from collections import Counter

import numpy as np
import pytest

from tagpulse.llm import lm


def test_base_scores_equal_plain_counts_and_classes_do_better(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lm, "CHUNK_CHARS", 2000)
    rng = random.Random(10)
    # made-up sentences: nouns follow articles, verbs follow nouns
    kinds = [[f"{k}{i}" for i in range(30)] for k in ("The", "noun", "verb")]
    rows = [(i, i % 5 == 0, " ".join(rng.choice(kinds[j % 3]) for j in range(rng.randint(1, 60)))) for i in range(300)]
    rows += [(1000, True, "never seen"), (1001, False, None), (1002, None, ""), (None, False, "noun1\x1cx É\t\nVERB1")]
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").repartition(3)
    got = lm.score_texts(docs, f"{tmp_path}/lm").collect()
    texts = {i: [*(t or "").encode().lower().split(), b""] for i, _, t in rows}
    counts = Counter(w for i, held, _ in rows if held is False for w in texts[i])
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)
    assert lm.score_texts(docs.limit(0), f"{tmp_path}/none").count() == 0


def test_every_word_but_the_rarest_gets_a_class(spark, tmp_path):
    rng = random.Random(12)
    # made-up sentences of 1800 words: articles, nouns and verbs take turns
    kinds = [[f"{k}{i}" for i in range(600)] for k in ("the", "noun", "verb")]
    rows = [(i, i % 5 == 0, " ".join(rng.choice(kinds[j % 3]) for j in range(60))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").repartition(3)
    held = lm.score_texts(docs, f"{tmp_path}/lm").where("held_out").collect()
    assert sum(r.score for r in held) > 0.88 * sum(r.base_score for r in held)


def test_neighbours_give_the_same_transitions_as_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lm, "CHUNKS_ADDED", 2)
    rng = random.Random(14)
    docs = spark.createDataFrame([(i, i % 4 == 0, " ".join(f"w{int(rng.expovariate(0.2))}" for _ in range(40))) for i in range(90)],
                                 "doc_id long, held_out boolean, text string").repartition(6)
    docs.mapInPandas(lm.cut_into_chunks, lm.CHUNK_SCHEMA).write.parquet(f"{tmp_path}/c")
    chunks = spark.read.parquet(f"{tmp_path}/c")
    words = [r for c in chunks.collect() for r in ((c.chunk, slot, word) for slot, word in enumerate(c.words)) if r[2] % 5]
    # four fifths of the words have classes, and a few of those the last one
    classed = spark.createDataFrame([(c, slot, word % 7 if word % 3 else lm.CLASSES) for c, slot, word in words], "of_chunk long, slot int, class int")
    neighbours = lm.neighbours_of_words(chunks, classed, chunks.count())
    tokens = docs.where("not held_out").count() * 41
    assert (lm.transitions_of(neighbours, tokens) == lm.class_transitions(chunks, classed)).all()
    assert neighbours.count() == len({r.word for r in neighbours.collect()})


def test_exchange_finds_the_classes():
    bigrams = np.zeros((12, 12))
    for a in range(12):
        for b in range(12):
            bigrams[a, b] = 50 if b % 3 == (a + 1) % 3 else 1
    order = np.random.RandomState(1).permutation(12)
    found = lm.exchange_classes(bigrams[order][:, order], 3)
    assert len({(o % 3, c) for o, c in zip(order, found)}) == 3


def test_probabilities_add_up_to_one(spark, tmp_path):
    docs = spark.createDataFrame([(1, False, "a b a c d d d"), (2, False, "b a")], "doc_id long, held_out boolean, text string")
    lm.score_texts(docs, f"{tmp_path}/lm")
    chunks = spark.read.parquet(f"{tmp_path}/lm/chunks")
    counts = spark.read.parquet(f"{tmp_path}/lm/counts").toPandas().sort_values("n", ascending=False)
    model = lm.ClassModel(counts[:3].sort_values("word", ignore_index=True), chunks, 11, 5)
    assert np.allclose((10 ** model.transitions).sum(1), 1)
