"""Token ids of whole texts through a cache of words, for word-level BPE vocabularies.

The vocabulary lower-cases text, drops white space and never joins letters across it, so the ids
of a text are those of its words in order. A corpus repeats its words, so most of them are looked
up. Texts for which cutting at blanks could change the ids go to the tokenizer as a whole.
"""

from __future__ import annotations

import ctypes
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CACHED_CHARS = 5_000_000
CHARS_AT_ONCE = 500_000  # of texts whose new words are encoded together
_TAILED = re.compile(r"([^\W\d_]+)([^\w\s]+)")


def blank_separated_words(text: str) -> list[str] | None:
    """Lower-case words of ``text``; None if special tokens or combining characters need care."""
    if "<|" in text:
        return None
    lowered = text.replace("Σ", "σ").lower()
    if not text.isascii() and not (unicodedata.is_normalized("NFC", text)
                                   and unicodedata.is_normalized("NFC", lowered)):
        return None
    return lowered.replace("\n", " ").split(" ")


class WordCache:
    """Packed ids of words, encoded once. It is emptied beyond ``CACHED_CHARS`` characters.

    A worker process serves many tasks, so using one cache empties the one used before it.

    With ``tails``, punctuation after letters is encoded apart, so that fewer words are new.
    """

    in_use: WordCache | None = None

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], tails: bool):
        self.encode_words, self.tails = encode_words, tails
        self.clear()

    @classmethod
    def release(cls) -> None:
        """Empty the cache in use and hand free memory back to the system, at the end of a task.

        A worker process may idle for long beside those of other stages.
        """
        if cls.in_use:
            cls.in_use.clear()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
            trim(0)

    def clear(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.chars = 0

    def ids(self, *texts: list[str]) -> list[bytes]:
        """The ids of each of some texts, given by their words."""
        if WordCache.in_use is not self:
            if WordCache.in_use:
                WordCache.in_use.clear()
            WordCache.in_use = self
        if self.chars > CACHED_CHARS:
            self.clear()
        if missing := set().union(*texts).difference(self.known):
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]

    def _learn(self, words: set[str]) -> None:
        tailed = {w: m.groups() for w in words if not w.isalpha() and (m := _TAILED.fullmatch(w))} if self.tails else {}
        parts = {p for pair in tailed.values() for p in pair if p not in self.known}
        new = list(parts | (words - tailed.keys()))
        self.known.update(zip(new, self.encode_words(new)))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in tailed.items())
        self.chars += sum(map(len, new)) + sum(map(len, tailed))


class CachedEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids.

    ``encode_words`` gives the packed ids of each of a list of words, ``encode_text`` those of a
    whole text.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]],
                 encode_text: Callable[[str], bytes]):
        self.cache, self.encode_text = WordCache(encode_words, tails=True), encode_text

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a null text is empty."""
        held, chars = [], 0
        for text in texts:
            held.append(text or "")
            chars += len(held[-1])
            if chars > CHARS_AT_ONCE:
                yield from self._encode_together(held)
                held, chars = [], 0
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        words = [blank_separated_words(text) for text in texts]
        cached = iter(self.cache.ids(*[w for w in words if w is not None]))
        for text, known in zip(texts, words):
            yield self.encode_text(text) if known is None else next(cached)


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=4)
def library_encoder(path: str) -> CachedEncoder:
    """The tokenizers library with the vocabulary file at ``path``."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode_text(text: str) -> bytes:
        return pack(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_words(words: list[str]) -> list[bytes]:
        # words of letters are one unit each, so their ids can be told apart in a joined text
        letters = [w for w in words if w.isalpha()]
        joined = tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        cuts = np.flatnonzero(ends[ids]) + 1
        if len(cuts) != len(letters):
            return [encode_text(w) for w in words]
        raw, at = ids.tobytes(), [0, *(4 * cuts).tolist()]
        found = {w: raw[a:b] for w, a, b in zip(letters, at, at[1:])}
        return [found[w] if w in found else encode_text(w) for w in words]

    return CachedEncoder(encode_words, encode_text)
