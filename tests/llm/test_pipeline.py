"""Each stage of the pipeline on made-up documents: what must go goes, what must stay stays as it was."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
needs_files = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

# columns whose names the stages might use themselves
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, quality int, n_dropped int, lost_by int, node string"
WORDS = {"en": "the of and to in that is was for it with as his on be at by had not are but from or have an they which one you were her".split(),
         "fr": "le de la et les des en un du une que est pour qui dans par sur au plus pas avec se son ce il mais nous comme ou leur".split()}


def made_up(rng, lang, n=80):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", ","]) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, lang, "s", t and len(t), "f", 1, 2, 3, "n") for i, (lang, t) in enumerate(texts)], SCHEMA).repartition(3)


def rows(found):
    return {r.doc_id: r for r in found.collect()}


def run(spark, stage, docs):
    found = getattr(corpus_pipeline, stage)(spark, docs, None)
    assert found.schema.names == docs.schema.names
    before, after = rows(docs), rows(found)
    assert all(r.asDict() | {"text": 0, "n_chars": 0} == before[i].asDict() | {"text": 0, "n_chars": 0} for i, r in after.items())
    assert getattr(corpus_pipeline, stage)(spark, docs.limit(0), None).count() == 0
    return {i: r.text for i, r in after.items()}


def test_unknown_languages_go(spark):
    rng = random.Random(1)
    texts = [(lang, made_up(rng, lang)) for lang in ("en", "fr") * 20] + [(None, "ξψ ζω φχ " * 30), ("en", None), ("en", "123 456")]
    assert run(spark, "known_language", frame(spark, texts)) == {i: t for i, (_, t) in enumerate(texts[:40])}


@needs_files
def test_bad_texts_go(spark):
    rng = random.Random(2)
    texts = [("en", made_up(rng, "en", 200)) for _ in range(40)] + [("en", "too short"), ("en", "again and again " * 50), ("en", None)]
    kept = run(spark, "good_quality", frame(spark, texts))
    assert not set(kept) & {40, 41, 42} and len(kept) >= 36


def test_recurring_lines_go(spark):
    rng = random.Random(3)
    own = [made_up(rng, "en", 12) for _ in range(6)]
    texts = [("en", f"{t}\nAll rights reserved by the owners of this site") for t in own] + [("en", "All rights reserved by the owners of this site"), ("en", None)]
    docs = frame(spark, texts)
    assert run(spark, "without_boilerplate", docs) == {0: texts[0][1], 7: None} | {i: own[i] for i in range(1, 6)}
    assert all(r.n_chars == (r.text and len(r.text)) for r in rows(corpus_pipeline.without_boilerplate(spark, docs, None)).values())


def test_near_copies_go(spark):
    rng = random.Random(4)
    own = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(100)) for _ in range(5)]
    texts = [("en", t) for t in own] + [("en", f"{own[0]} end"), ("fr", own[1]), ("en", None), ("en", None)]
    assert run(spark, "without_near_copies", frame(spark, texts)) == {i: t for i, (_, t) in enumerate(texts) if i not in (5, 6)}


@needs_files
def test_all_documents_are_packed(spark):
    rng = random.Random(5)
    docs = frame(spark, [("en", made_up(rng, "en", rng.randint(1, 3000))) for _ in range(30)] + [("en", None)])
    found = corpus_pipeline.packed(spark, docs, None).collect()
    assert {r.doc_id for r in found} == set(range(31)) and max(r.offset + r.length for r in found) <= 2048


def test_a_stage_of_its_own_holds_few_texts_at_a_time(spark):
    setting, docs = "spark.sql.execution.arrow.maxRecordsPerBatch", frame(spark, [("en", None)])
    for stage in ("known_language", "without_boilerplate", "without_near_copies"):
        spark.conf.set(setting, 10_000)
        getattr(corpus_pipeline, stage)(spark, docs, None)
        assert int(spark.conf.get(setting)) <= 2000
