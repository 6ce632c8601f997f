"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter holds the letter n-grams of every language. It is bit-sliced: a slot has one bit
per language, so the slots of an n-gram, combined by AND, name all languages that contain it. A
text is counted per language, the hits expected by chance are taken off, and the language that
explains most of the text wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.llm.words import WordCache

GRAM = 4
SLOTS = 1 << 21
SHIFTS = (0, 21, 42)  # of the bits of an n-gram's hash that name its slots
MIN_RATE = 1e-5  # of an n-gram in a language; so a language has at most 1 / MIN_RATE of them
COUNTED_AT_ONCE = 4_000_000  # n-grams of all languages
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter or mark, else a blank; and whether it is a letter."""
    lowered, is_letter = np.full(0x110000, 32, np.uint32), np.zeros(0x110000, bool)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LM":
            lowered[code], is_letter[code] = ord(chr(code).lower()[0]), kind == "L"
    return lowered, is_letter


def gram_hashes(text: str) -> np.ndarray:
    """Hashes of the n-grams of a text's letters, with one blank between words; empty without letters."""
    lowered, is_letter = letter_table()
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not is_letter[codes].any():
        return np.empty(0, np.uint64)
    letters = np.concatenate([[32], lowered[codes], [32] * (GRAM - 1)]).astype(np.uint64)
    blank = letters == 32
    letters = letters[~(blank & np.roll(blank, 1)) | (np.arange(len(letters)) > len(codes))]
    n = len(letters) - GRAM + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(GRAM):
        hashes = (hashes ^ letters[k:n + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


class GramFilter:
    """Learned languages and their filter: one byte per slot for every eight languages."""

    def __init__(self, grams: pd.DataFrame):
        """``grams`` has one row per ``lang`` and ``gram`` that it contains."""
        self.languages = sorted(grams.lang.unique())
        self.slices = np.zeros((-(-len(self.languages) // 8), SLOTS), np.uint8)
        for number, (_, own) in enumerate(grams.groupby("lang")):
            for slots in self.slots(own.gram.to_numpy().astype(np.uint64)):
                self.slices[number // 8, slots] |= np.uint8(1 << number % 8)
        full = np.concatenate([self.popcounts(np.bincount(s, minlength=256)) for s in self.slices] or [[]])
        self.by_chance = (full[:len(self.languages)] / SLOTS) ** len(SHIFTS)

    @staticmethod
    def slots(hashes: np.ndarray) -> list[np.ndarray]:
        return [(hashes >> np.uint64(s)) & np.uint64(SLOTS - 1) for s in SHIFTS]

    @staticmethod
    def popcounts(by_mask: np.ndarray) -> np.ndarray:
        """For each of eight bits, how many of the counted masks have it."""
        return by_mask @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")

    def predict(self, text: str) -> tuple[str, float]:
        hashes = gram_hashes(text)
        if not len(hashes) or not self.languages:
            return UNKNOWN, 0.0
        slots = self.slots(hashes)
        hits = np.concatenate([self.popcounts(np.bincount(
            np.bitwise_and.reduce([s[x] for x in slots]), minlength=256)) for s in self.slices])
        share = hits[:len(self.languages)] / len(hashes)
        share = np.clip((share - self.by_chance) / (1 - self.by_chance), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def learn(labelled: DataFrame, folder: str) -> GramFilter:
    """Learn from all rows of ``labelled`` that have both ``text`` and ``lang``.

    The n-gram counts are written to ``folder``. A language gets the n-grams that make up at
    least ``MIN_RATE`` of its text, which bounds what the driver receives.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def counted(lang: str) -> pd.DataFrame:
            grams, counts = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
            return pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                hashes = gram_hashes(text)
                held.setdefault(lang, []).append(hashes)
                size += len(hashes)
                if size > COUNTED_AT_ONCE:
                    yield from map(counted, list(held))
                    size = 0
        yield from map(counted, list(held))
        WordCache.release()

    (labelled.select("lang", "text").dropna().mapInPandas(count, "lang string, gram long, n long")
     .groupBy("lang", "gram").agg(F.sum("n").alias("n")).write.parquet(folder))
    counts = labelled.sparkSession.read.parquet(folder)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= MIN_RATE * F.col("total"))
    return GramFilter(common.select("lang", "gram").toPandas())


def predict(text: Column, model: GramFilter) -> Column:
    """``lang_pred`` and ``score`` of each text: its language, and the share of the text's n-grams
    that the language contains.

    A text that is null or has no letters gives ``und`` and 0; equal shares, the first language
    by name.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t or "") for t in texts], columns=["lang_pred", "score"])
        WordCache.release()

    return predicted(text)
