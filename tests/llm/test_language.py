import random

import pytest

from tagpulse.llm import language

# Made-up words, each language with its own syllables and some in common.
SYLLABLES = {"aa": "ka to ri mi on", "bb": "sch ung ein on ver", "cc": "é la eau ri tion", "dd": "жи во на ми ст"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rng = random.Random(5)
    rows = [(lang, sentence(rng, lang, 50), 1) for lang in SYLLABLES for _ in range(60)] + [(None, "x", 1), ("aa", None, 1)]
    return language.learn(spark.createDataFrame(rows, "lang string, text string, n int"), f"{tmp_path_factory.mktemp('l')}/counts")


def test_held_out_texts_are_recognised(spark, model):
    rng = random.Random(6)
    rows = [(lang, sentence(rng, lang, rng.randint(3, 40)).upper()) for lang in SYLLABLES for _ in range(50)]
    texts = spark.createDataFrame(rows, "lang string, text string")
    got = texts.select("lang", language.predict(texts.text, model).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in got) >= 0.98 * len(rows)
    assert all(0 <= r.p.score <= 1 for r in got)


def test_odd_texts(spark, model):
    texts = spark.createDataFrame([(t,) for t in (None, "", "12 :-) 😀", "K", "katori " * 50_000)], "text string")
    got = [r.p for r in texts.select(language.predict(texts.text, model).alias("p")).collect()]
    assert [p.lang_pred for p in got[:3]] == ["und"] * 3
    assert got[3].lang_pred in SYLLABLES and got[4].lang_pred == "aa" and got[4].score > 0.9
    assert texts.limit(0).select(language.predict(texts.text, model)).count() == 0


def test_nothing_learned_gives_unknown(spark, tmp_path):
    empty = language.learn(spark.createDataFrame([], "lang string, text string"), f"{tmp_path}/counts")
    assert empty.predict("word") == ("und", 0.0)


def test_more_than_eight_languages():
    import pandas as pd
    words = {f"l{i:02}": chr(97 + i) * 6 for i in range(20)}
    grams = pd.concat([pd.DataFrame({"lang": k, "gram": language.gram_hashes(w).astype("int64")}) for k, w in words.items()])
    found = language.GramFilter(grams)
    assert all(found.predict(w)[0] == k for k, w in words.items())
