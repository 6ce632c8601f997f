import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from tagpulse.llm import bpe, idfiles, simple8b, words

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_file = pytest.mark.skipif(not os.path.isfile(FILE), reason="TOKENIZER_DIR is not set")

# Odd texts, made up for these tests.
TEXTS = ["Hello, wörld! it's 12", None, "", " \t\n", "<|endoftext|> Hi<|ENDOFTEXT|>", "J̌ É ΑΣ Σ.",
         "日本語 हिन्दी 😀\x1c\x85z", "ab" * 3000, "don't!!!..'s", "the the the the", "₝仫", "a"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=80), max_size=6))
def test_words_round_trip(docs):
    ids = np.array([x for d in docs for x in d], np.uint64)
    ends = np.cumsum([len(d) for d in docs]).astype(np.int64)
    coded, wide, offsets = simple8b.encode(ids, ends)
    assert simple8b.decode(coded, wide).tolist() == ids.tolist()
    if len(docs) > 1:
        assert simple8b.decode(coded[:offsets[0]], wide).tolist() == docs[0]


def library_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids


@needs_file
def test_files_give_back_all_ids_in_order(spark, tmp_path):
    rows = [(i * 7 % len(TEXTS), t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    idfiles.write_id_files(docs, f"{tmp_path}/ids", FILE, 2)
    got = idfiles.read_id_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    start = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = words.pack([*library_ids(text), 2])
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids) // 4, ids)
        start += row.n_tokens
    idfiles.write_id_files(docs.limit(0), f"{tmp_path}/none", FILE, 2)
    assert idfiles.read_id_files(spark, f"{tmp_path}/none").count() == 0


@needs_file
def test_backtracking_equals_the_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(FILE)
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    coded = docs.withColumn("ids", bpe.encode(docs.text, FILE))
    for row in coded.withColumn("decoded", bpe.decode(coded.ids, FILE)).collect():
        ids = library_ids(row.text)
        assert bytes(row.ids) == words.pack(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
