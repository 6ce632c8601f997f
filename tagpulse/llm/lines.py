"""Removal of lines that follow a template which recurs across documents.

Boilerplate repeats with small changes: a date, a name, a page number. Lines go down a tree of
fixed depth, by their number of tokens and then by their leading tokens. At the leaf, the rest of
the line is generalised: tokens with digits are fields, and so may be one token of a short line or
one stretch of a longer one. That gives each line a few templates, known from the line alone, so
that any number of lines is grouped by hashes without comparing lines to each other. Each leaf has
one more template: the tokens that most of its lines share, wherever the others stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.llm.words import WordCache

LEADING = 2
STRETCHES = 3
MIN_TOKENS = 3
MIN_SHARED = 3  # tokens of a template beside its changing words: fewer are common in ordinary text
FIELD = "<*>"
_DIGIT = re.compile(r"\d")
_WORD = re.compile(r"[^\W\d_]")


def templates(line: str) -> list[str]:
    """The templates that ``line`` follows; none if it is blank.

    The first keeps all tokens without digits. Each of the others also leaves out one of
    ``STRETCHES`` equal parts after the leading tokens, or one token of a shorter line. A line of fewer than ``MIN_TOKENS`` tokens,
    or mostly of fields, says too little without them: its only template is its own text.
    """
    tokens = line.split()
    if len(tokens) < MIN_TOKENS:
        return [" ".join(tokens)] if tokens else []
    if _DIGIT.search(line):
        fields = [FIELD if _DIGIT.search(t) else t for t in tokens]
        if 2 * fields.count(FIELD) > len(tokens):
            return [" ".join(tokens)]
        tokens = fields
    found, rest = [" ".join(tokens)], len(tokens) - LEADING
    if rest >= 2 * STRETCHES:
        for k in range(STRETCHES):
            start, end = LEADING + rest * k // STRETCHES, LEADING + rest * (k + 1) // STRETCHES
            found.append(" ".join([str(len(tokens)), *tokens[:start], FIELD, *tokens[end:]]))
    elif len(tokens) - tokens.count(FIELD) > MIN_SHARED:
        found += [" ".join([str(len(tokens)), *tokens[:k], FIELD, *tokens[k + 1:]])
                  for k, token in enumerate(tokens) if token != FIELD]
    return found


def leaf_of(tokens: list[str]) -> int | None:
    """The leaf of a line, by its number of tokens and the leading ones; null if it is too short for changing words."""
    if len(tokens) <= MIN_SHARED:
        return None
    return line_hash(" ".join([str(len(tokens)), *[FIELD if _DIGIT.search(t) else t for t in tokens[:LEADING]]]))


def word_hashes(tokens: list[str]) -> list[int]:
    """Hashes of words, 0 for other tokens: fields with digits and mere punctuation."""
    return [xxhash.xxh32_intdigest(t) - 2**31 if _WORD.search(t) and not _DIGIT.search(t) else 0 for t in tokens]


def leaf_templates(documents: DataFrame, lines: DataFrame, folder: str, min_documents: int) -> DataFrame:
    """``doc_id, line, template`` of the ``lines`` that have all tokens which most lines of their leaf share.

    These must hold more than half of the line's words, and ``MIN_SHARED`` or more.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.doc_id, batch.text, batch.found):
                wanted = set(found)
                rows += [(doc_id, number, leaf_of(tokens), word_hashes(tokens)) for line in set(text.split("\n"))
                         if (number := line_hash(line)) in wanted and (tokens := line.split())]
            yield pd.DataFrame(rows, columns=["doc_id", "line", "leaf", "tokens"])
        WordCache.release()

    # most lines are alone in their leaf, so few are read again
    shared = lines.where("leaf is not null").groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    found = lines.join(shared, "leaf").groupBy("doc_id").agg(F.collect_set("line").alias("found"))
    (documents.select("doc_id", "text").dropna().join(found, "doc_id")
     .mapInPandas(read, "doc_id long, line long, leaf long, tokens array<int>").write.parquet(f"{folder}/leaves"))
    leaves = documents.sparkSession.read.parquet(f"{folder}/leaves")
    shared = leaves.groupBy("leaf").agg(F.count("*").alias("lines"))
    counts = (leaves.join(shared, "leaf").select("leaf", "lines", F.posexplode("tokens").alias("position", "token"))
              .groupBy("leaf", "lines", "position", "token").agg(F.count("*").alias("n")).where("2 * n > lines"))
    patterns = (counts.groupBy("leaf").agg(F.map_from_entries(F.collect_list(F.struct("position", "token"))).alias("pattern"),
                                           F.count_if(F.col("token") != 0).alias("words"))
                .where(F.col("words") >= MIN_SHARED))
    follows = F.forall(F.map_entries("pattern"), lambda e: F.get("tokens", e["key"]) == e["value"])
    return (leaves.join(patterns, "leaf").where((2 * F.col("words") > F.size(F.array_remove("tokens", F.lit(0)))) & follows)
            .select("doc_id", "line", F.col("leaf").alias("template")))


def line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line) - 2**63


def recurring_lines(documents: DataFrame, folder: str, min_documents: int = 3) -> DataFrame:
    """``doc_id, lines``: hashes of the lines that each document loses.

    A template recurs if ``min_documents`` documents or more have lines that follow it. Of these,
    the one with the smallest ``doc_id`` keeps its lines, so that no text is lost altogether.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, line_hash(line), [line_hash(t) for t in found], leaf_of(line.split()))
                    for doc_id, text in zip(batch.doc_id, batch.text)
                    for line in set(text.split("\n")) if (found := templates(line))]
            out = pd.DataFrame(rows, columns=["doc_id", "line", "templates", "leaf"], dtype=object)  # floats would round leaves
            yield out.astype({"doc_id": "int64", "line": "int64", "leaf": "Int64"})
        WordCache.release()

    (documents.select("doc_id", "text").dropna().mapInPandas(parse, "doc_id long, line long, templates array<long>, leaf long")
     .write.parquet(f"{folder}/lines"))
    lines = documents.sparkSession.read.parquet(f"{folder}/lines")
    followed = lines.select("doc_id", "line", F.explode("templates").alias("template")).union(leaf_templates(documents, lines, folder, min_documents))
    recurring = (followed.select("template", "doc_id").distinct().groupBy("template")
                 .agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
                 .where(F.col("documents") >= min_documents).select("template", "keeper"))
    return (followed.join(recurring, "template").where("doc_id > keeper")
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines whose hashes are in ``lines``; unchanged if that is null."""
    @F.pandas_udf("string")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, hashes in batches:
            out = []
            for text, lost in zip(texts, hashes):
                if text is not None and lost is not None:
                    gone = set(lost)
                    text = "\n".join([line for line in text.split("\n") if line_hash(line) not in gone])
                out.append(text)
            yield pd.Series(out, dtype=object)
        WordCache.release()

    return cleaned(text, lines)


def drop_recurring_lines(documents: DataFrame, folder: str, min_documents: int = 3) -> DataFrame:
    """``documents`` with their recurring lines taken out of ``text``, and ``n_dropped`` distinct lines.

    Lines are parted by ``\\n``. A null text stays null, and a document without an id keeps its
    text. Rows with equal ids count as one document. Intermediate tables go to ``folder``.
    """
    lost = recurring_lines(documents, folder, min_documents).select(F.col("doc_id").alias("lost_by"), F.col("lines").alias("lost_lines"))
    joined = documents.join(lost, F.col("doc_id") == F.col("lost_by"), "left")
    columns = [without_lines(F.col("text"), F.col("lost_lines")).alias("text") if c == "text" else F.col(c)
               for c in documents.columns]
    return joined.select(*columns, F.coalesce(F.size("lost_lines"), F.lit(0)).alias("n_dropped"))
