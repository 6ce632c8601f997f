"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept and returns those it keeps, with the same
columns; the last returns their places in training sequences. ``run`` writes every stage's result
to a table under ``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.llm import language, lines, neardup, quality
from tagpulse.llm.queries import PIECE_BPE, apply_text_conf, documents, pack_documents, tokenizer
from tagpulse.session import run_folder

MIN_LANGUAGE_SCORE = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def text_stage(stage: Stage) -> Stage:
    """Let ``stage`` run with the settings for whole texts, also when it is called on its own.

    With Spark's own settings, a Python task would hold 10,000 texts at a time.
    """
    @wraps(stage)
    def applied(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apply_text_conf(spark)
        return stage(spark, docs, sf_dir)

    return applied


@text_stage
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is mostly in one of the languages that the corpus is labelled with."""
    model = language.learn(docs, f"{run_folder(spark, 'known_language')}/grams")
    found = docs.select(F.struct("*").alias("row"), language.predict(docs.text, model).alias("found"))
    return found.where((F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)).select("row.*")


@text_stage
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    table = f"{run_folder(spark, 'good_quality')}/measured"
    (docs.select(F.struct("*").alias("row"), "lang", quality.measure(docs.text, tokenizer(PIECE_BPE)).alias("quality"))
     .write.parquet(table))
    return quality.judge(spark.read.parquet(table)).where("kept").select("row.*")


@text_stage
def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those that had no other lines go. ``n_chars`` follows the text, if there is one."""
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    cleaned = lines.drop_recurring_lines(docs.select("doc_id", "text", others.alias("row")), run_folder(spark, "without_boilerplate"))
    size = F.char_length("text")
    return (cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
            .select(*[c if c in ("doc_id", "text") else size.cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
                      else F.col("row")[c].alias(c) for c in docs.columns]))


@text_stage
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows with equal ids stay or go together."""
    found = neardup.near_duplicates(docs, run_folder(spark, "without_near_copies"))
    copies = found.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


@text_stage
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(docs, f"{run_folder(spark, 'packed')}/pieces", keep_words=False)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("lines", without_boilerplate),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, folder = documents(spark, sf_dir), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
