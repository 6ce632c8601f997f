"""The operators applied to stored tables: ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents.parquet`` (``doc_id, text, lang, source, n_chars``). Tokenizer files
are read from the folder that ``TOKENIZER_DIR`` names on the driver and all executors. Instead of
whole texts and id lists, the results hold digests of them, small enough to compare corpora.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagpulse.llm import bpe, idfiles, language, lines, lm, neardup, packing, quality, simhash, whitening
from tagpulse.session import apply_required_conf, run_folder
from tagpulse.sources.tables import table_path

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
SEQUENCE_IDS = 2048
ROWS_AT_ONCE = 2000  # in a Python task: whole texts are large rows


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_text_conf(spark: SparkSession) -> None:
    """Apply the settings that jobs on whole texts rely on to an existing session."""
    apply_required_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    # every step is written to a table, so its shuffle files can go at once
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    apply_text_conf(spark)
    return spark.read.parquet(table_path(folder, "documents"))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of an id, written as text, falls into a fold; a null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = documents(spark, folder).withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
    model = language.learn(docs.where("not held_out"), f"{run_folder(spark, 'document_languages')}/grams")
    return docs.select("doc_id", "held_out", language.predict(docs.text, model).alias("p")).select("doc_id", "held_out", "p.*")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's BPE ids, and digest of the text decoded from them."""
    file = tokenizer(WORD_BPE)
    coded = documents(spark, folder).select("doc_id", bpe.encode(F.col("text"), file).alias("ids"))
    decoded = coded.withColumn("decoded", bpe.decode(coded.ids, file))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, by the smallest id of their group."""
    return neardup.near_duplicates(documents(spark, folder), run_folder(spark, "near_duplicate_documents"), words=3, percent=85)


def documents_with_close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id among those it is linked with."""
    return simhash.near_duplicates(documents(spark, folder), run_folder(spark, "documents_with_close_fingerprints"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components, scaled to unit variance."""
    apply_required_conf(spark)
    return whitening.whiten(spark.read.parquet(table_path(folder, "embeddings")), run_folder(spark, "whitened_embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    table = f"{run_folder(spark, 'document_quality')}/measures"
    (documents(spark, folder).select("doc_id", "lang", quality.measure(F.col("text"), tokenizer(PIECE_BPE)).alias("quality"))
     .write.parquet(table))
    judged = quality.judge(spark.read.parquet(table))
    return judged.select("doc_id", "quality.*", "base_failed", "kept")


def document_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token id files, and return what the files hold for each of them."""
    path = f"{run_folder(spark, 'document_id_files')}/ids"
    idfiles.write_id_files(documents(spark, folder), path, tokenizer(WORD_BPE), end_id=2)
    read = idfiles.read_id_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document, learned from the six sevenths that are not held out."""
    docs = documents(spark, folder).withColumn("held_out", in_fold(F.col("doc_id"), 7, 2))
    return lm.score_texts(docs, run_folder(spark, "document_log_probabilities"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose templates recur across documents."""
    docs = documents(spark, folder).select("doc_id", "text")
    return lines.drop_recurring_lines(docs, run_folder(spark, "documents_without_recurring_lines"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 ids."""
    return pack_documents(documents(spark, folder), f"{run_folder(spark, 'packed_documents')}/pieces")


def pack_documents(docs: DataFrame, folder: str, keep_words: bool = True) -> DataFrame:
    return packing.pack_texts(docs, tokenizer(WORD_BPE), end_id=0, capacity=SEQUENCE_IDS, folder=folder, keep_words=keep_words)
