"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, modulo a prime, gives the hash of any span in one step. So
spans compare at once wherever they stand, the longest common extension of two texts is found by
binary search, and the hashes of all spans of one length cost a few array operations. A
fingerprint is the hash of the whole text and the smallest of its span hashes, which tell how
much of their text two documents share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

PRIME = (1 << 31) - 1
BASES = (1_000_003, 69_069_007)
INVERSES = tuple(pow(base, -1, PRIME) for base in BASES)
SPAN_CHARS = 12
KEPT_HASHES = 64
COMPARED = (StructType().add("fingerprint", StringType()).add("other_fingerprint", StringType())
            .add("common_prefix", LongType()))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` and maybe more, kept for the next text."""
    known = _powers.get(base, np.ones(1, np.int64))
    while len(known) < n:
        known = np.concatenate([known, known * pow(base, len(known), PRIME) % PRIME])
    _powers[base] = known
    return known


def reduced(x: np.ndarray) -> np.ndarray:
    """``x % PRIME`` for ``x`` from 0 to below 2**62, by shifts, since the prime is 2**31 - 1."""
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    return np.where(x >= PRIME, x - PRIME, x)


class PrefixHashes:
    """Hashes of all prefixes of ``text``, by two bases; positions are code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + 1
        self.n = len(codes)
        self.prefixes = []
        for base in BASES:
            terms = reduced(codes * powers(base, self.n)[:self.n])
            self.prefixes.append(np.concatenate([[0], reduced(np.cumsum(terms))]))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """62-bit hashes of the spans; equal for equal text, whatever its position."""
        parts = [reduced((prefix[ends] - prefix[starts] + PRIME) * powers(inverse, self.n + 1)[starts])
                 for inverse, prefix in zip(INVERSES, self.prefixes)]
        return parts[0] << 31 | parts[1]

    def all_spans(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` characters, and of those that reach over an end."""
        over, parts = size - 1, []
        for inverse, prefix in zip(INVERSES, self.prefixes):
            ends = np.concatenate([prefix[1:], np.full(over, prefix[-1])])
            ends[over:] -= prefix[:-1]
            shift = powers(inverse, self.n)[:self.n]
            parts.append(reduced((ends + PRIME) * np.concatenate([np.ones(over, np.int64), shift])))
        return parts[0] << 31 | parts[1]

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])

    def common_extension(self, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
        """How many characters from the two positions on are equal."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """16 hex digits for the whole text, then 8 for each kept span hash, ascending.

        Spans also reach over both ends of the text, so that short texts have some as well.
        """
        spans = np.sort(self.all_spans(SPAN_CHARS))
        # a repeated span counts as often as it stands in the text: its copies are numbered
        place = np.arange(len(spans))
        new = np.concatenate([[True], spans[1:] != spans[:-1]])
        number = place - np.maximum.accumulate(np.where(new, place, 0))
        mixed = spans.astype(np.uint64) + number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        if len(mixed) > KEPT_HASHES:
            mixed = np.partition(mixed, KEPT_HASHES - 1)[:KEPT_HASHES]
        kept = np.unique(mixed)
        return f"{self.span(0, self.n):016x}" + kept.astype(">u4").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text; a null text is empty."""
    return pd.Series([PrefixHashes(t or "").fingerprint() for t in texts], dtype=object)


@F.pandas_udf(COMPARED)
def compare(texts: pd.Series, others: pd.Series) -> pd.DataFrame:
    """Fingerprints of two texts and the length of the text they begin with in common."""
    rows = []
    for text, other in zip(texts, others):
        a, b = PrefixHashes(text or ""), PrefixHashes(other or "")
        rows.append((a.fingerprint(), b.fingerprint(), a.common_extension(b)))
    return pd.DataFrame(rows, columns=["fingerprint", "other_fingerprint", "common_prefix"])


@F.pandas_udf(DoubleType())
def likeness(ones: pd.Series, others: pd.Series) -> pd.Series:
    """Estimated share of the text that two fingerprints have in common, from 0 to 1.

    The smallest hashes of both texts together are a random sample of their spans. With ``j`` of
    them in both, texts of equal length share ``2j / (1 + j)`` of their spans. Null if either is.
    """
    found = []
    for one, other in zip(ones, others):
        if one is None or other is None or one == other:
            found.append(None if one is None or other is None else 1.0)
            continue
        a, b = ({x[i:i + 8] for i in range(16, len(x), 8)} for x in (one, other))
        sample = sorted(a | b)[:KEPT_HASHES]
        both = len((a & b).intersection(sample)) / len(sample)
        found.append(2 * both / (1 + both))
    return pd.Series(found, dtype="float64")
