import os.path
import random

from tagpulse.llm import fingerprints as fp


def test_spans_and_extensions_equal_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        a, b = ("".join(rng.choices("ab😀", k=rng.randint(0, 40))) for _ in range(2))
        if rng.random() < 0.5:
            b = a[:rng.randint(0, 40)] + b
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        assert fp.PrefixHashes(a).common_extension(fp.PrefixHashes(b), i, j) == len(os.path.commonprefix([a[i:], b[j:]]))


def test_likeness_follows_the_shared_text(spark):
    rng = random.Random(4)
    text, other = ("".join(rng.choices("abcdefgh ", k=3000)) for _ in range(2))
    rows = [(1, text, text), (2, text, text[:2000] + other[:1000]), (3, text, other), (4, None, ""),
            (5, "short text", "short texT"), (6, "", text), (7, "x" * 100_000, "x" * 99_999)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, other string")
    compared = frame.select("doc_id", fp.compare("text", "other").alias("c"), fp.fingerprint("text").alias("own"))
    got = {r.doc_id: r for r in compared.withColumn("like", fp.likeness(compared.c.fingerprint, compared.c.other_fingerprint)).collect()}
    assert all(r.own == r.c.fingerprint for r in got.values())
    assert got[1].like == got[4].like == 1 and got[3].like < 0.05 and got[6].like < 0.05
    assert 0.5 < got[2].like < 0.85 and 0 < got[5].like < 1
    assert [got[i].c.common_prefix for i in (1, 4, 5, 6, 7)] == [3000, 0, 9, 0, 99_999]
    assert frame.limit(0).select(fp.fingerprint("text")).count() == 0
