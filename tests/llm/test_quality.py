import os
import random
import re

import pytest

from tagpulse.llm import quality

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.isfile(FILE), reason="TOKENIZER_DIR is not set")


def plain_measures(text):
    """The same figures, one rule after the other."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(inside)]


def test_measures_equal_plain_rules(spark):
    rng = random.Random(7)
    texts = [None, "", " \n\t", "a\n\na\n a\x1c\na", "é😀 #|<b> x " * 5, "a b c d e f g h " * 3]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "a b c d e f g h i "], k=rng.randint(0, 40))) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in rows.withColumn("q", quality.measure(rows.text, FILE)).collect():
        assert list(r.q)[:5] == plain_measures(r.text)


def test_bands_reject_what_is_odd_for_its_language(spark):
    rng = random.Random(8)
    words = "the house of our neighbour has large windows and green doors while birds sing near old trees every morning".split()
    rows = [(i, " ".join(rng.choices(words, k=60)), ("en", None)[i % 2]) for i in range(100)]
    rows += [(100, " ".join(hex(rng.getrandbits(64)) for _ in range(60)), "en"),
             (101, " ".join(chr(rng.randint(0x2800, 0x28ff)) * 4 for _ in range(60)), None),
             (102, "too short", "en"), (103, None, None), (104, " ".join(words[:9] * 9), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality.judge(docs.withColumn("quality", quality.measure(docs.text, FILE))).collect()
    assert {r.doc_id for r in judged if not r.kept} == {100, 101, 102, 103, 104}
    assert {r.doc_id for r in judged if r.base_failed} == {102, 103, 104}
    assert quality.judge(docs.limit(0).withColumn("quality", quality.measure(docs.text, FILE))).count() == 0
