"""Quality rules: plain text statistics, and how a public tokenizer copes with a text.

A tokenizer spends few, varied tokens on ordinary text. Broken text, text in the wrong encoding
and lists of symbols or ids need many short tokens or single bytes, and machine-made text repeats
few tokens. What is ordinary differs between languages, so each has bands of its own, taken from
all of its documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.llm.words import WordCache, pack

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = string.punctuation.encode()
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# The least width of a band on either side of the median; bands are BAND_WIDTHS quartile ranges wide.
BANDS = {"chars_per_token": 0.3, "byte_share": 0.05, "token_entropy": 0.1}
BAND_WIDTHS = 5
MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_tokens long, chars_per_token double, byte_share double, token_entropy double"""


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[WordCache, np.ndarray]:
    """The sentencepiece model at ``path`` by words, and which of its ids are single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return WordCache(lambda words: [pack(i) for i in model.encode(words, num_threads=1)], tails=False), is_byte


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n + k]
    _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
    if len(sizes) == n:
        return 0
    found = np.flatnonzero(sizes[group] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[found] += 1
    edges[found + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str, tokens: WordCache, is_byte: np.ndarray) -> tuple:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    punctuation = len(raw) - len(raw.translate(None, PUNCTUATION))
    word_chars = len(text) - (len(raw) - len(raw.translate(None, WHITE)))
    ids = np.frombuffer(tokens.ids([w.decode() for w in words])[0], "<u4")
    distinct, counts = np.unique(ids, return_counts=True)
    shares = counts / max(len(ids), 1)
    entropy = -(shares * np.log2(shares)).sum() / np.log2(len(ids)) if len(ids) > 1 else 1.0
    return (len(words), word_chars, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(ids),
            (word_chars - punctuation) / max(len(ids), 1), float(counts[is_byte[distinct]].sum()) / max(len(ids), 1), entropy)


def measure(text: Column, tokenizer_file: str) -> Column:
    """The measures of each text as a struct, see ``MEASURES``; a null text has no words.

    Words are parted by ASCII white space. ``chars_per_token`` (without ASCII punctuation), ``byte_share`` and
    ``token_entropy`` (as a share of its maximum) are of the words' tokens by the sentencepiece
    model ``tokenizer_file``, which must exist on all executors.
    """
    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens, is_byte = piece_tokenizer(tokenizer_file)
        names = [field.split()[0] for field in MEASURES.split(",")]
        for texts in batches:
            yield pd.DataFrame([measure_text(t or "", tokens, is_byte) for t in texts], columns=names)
        WordCache.release()  # a worker may idle long after its last task

    return measured(text)


def judge(documents: DataFrame, language: str = "lang") -> DataFrame:
    """``documents`` with ``base_failed`` and ``kept``, from their column ``quality``.

    A document fails the base rules with too few words or too much repetition. The others are
    kept unless a token measure lies outside the band of their ``language``: its median and
    ``BAND_WIDTHS`` quartile ranges on both sides. Null is a language of its own. ``documents``
    should be stored, as it is read twice.
    """
    quality = F.col("quality")
    failed = ((quality.n_words < MIN_WORDS)
              | (100 * quality.n_repeat_words > MAX_REPEATED_PERCENT * quality.n_words))
    judged = documents.withColumn("base_failed", failed)
    quartiles = (judged.where("not base_failed").groupBy(F.col(language).alias("band_of"))
                 .agg(*[F.percentile_approx(quality[name], [0.25, 0.5, 0.75], 10_000).alias(f"band_{name}") for name in BANDS]))
    outside = F.lit(False)
    for name, least in BANDS.items():
        low, middle, high = (F.col(f"band_{name}")[i] for i in range(3))
        width = F.greatest(BAND_WIDTHS * (high - low), F.lit(least))
        outside |= F.abs(quality[name] - middle) > width
    return (judged.join(quartiles, F.col(language).eqNullSafe(F.col("band_of")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
            .select(*documents.columns, "base_failed", "kept"))
