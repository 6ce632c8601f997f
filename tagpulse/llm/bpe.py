"""BPE encoding by backtracking, and decoding by an offset table.

Applying merges one by one takes a pass over a word per merge. The same tokens are found from left
to right: an Aho-Corasick automaton gives the longest token at every position, and a token may
follow another only if the two would have been left apart by the merges. Where no token fits, the
last one is shortened. Each position is given up at most once, so the time is linear.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F
from tokenizers import Tokenizer

from tagpulse.llm.words import CachedEncoder, pack

WORD_END = "</w>"
# Libraries differ on which characters are letters only where Unicode still grows.
FIRST_RARE_LETTER = "\u0250"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BacktrackingBpe:
    """Encoder and decoder for a byte-level BPE vocabulary whose words end in ``</w>``.

    ``spec`` is the tokenizer file's content. Ids must follow the order of the merges. Text is
    normalised and cut into words by the tokenizers library; the words are encoded here.
    """

    def __init__(self, spec: dict):
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        whole = Tokenizer.from_str(json.dumps(spec))
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        self.letters = byte_letters()
        # a word's last letter and its end mark are one symbol: a letter from a second alphabet
        self.final = {ord(x): chr(ord(x) + 1024) for x in self.letters}
        self.parts = {i: (i, i) for i in range(len(vocab))}
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            whole = vocab[left + right]
            self.parts[whole] = vocab[left], vocab[right]
            self.merged[vocab[left], vocab[right]] = whole
        self.apart: dict[tuple[int, int], bool] = {}
        self.symbols = {self._symbols(token): i for token, i in vocab.items()}
        self.length = {i: len(s) for s, i in self.symbols.items()}
        self.automaton = ahocorasick.Automaton()
        for symbols, i in self.symbols.items():
            self.automaton.add_word(symbols, i)
        self.automaton.make_automaton()
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        raw = [(names[i] + " ").encode() for i in range(len(names))]
        self.offsets = np.cumsum([0, *map(len, raw)])
        self.names = np.frombuffer(b"".join(raw), np.uint8)

    def _symbols(self, token: str) -> str:
        if not token.endswith(WORD_END) or token == WORD_END:
            return token
        token = token.removesuffix(WORD_END)
        return token[:-1] + token[-1].translate(self.final)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave these neighbours apart.

        Going back through the merges of both tokens, latest first, no two parts that touch may
        have a merge that comes before the one undone last.
        """
        pair = left, right
        if (known := self.apart.get(pair)) is not None:
            return known
        before, answer = len(self.parts), True
        while True:
            if self.merged.get((left, right), before) < before:
                answer = False
                break
            a, b = self.parts[left][1], self.parts[right][0]
            if a == left and b == right:
                break
            # of equal merges the left one comes first, so the right one is undone first
            if b == right or (a != left and left > right):
                before, left = left, a
            else:
                before, right = right + 1, b
        self.apart[pair] = answer
        return answer

    def encode_word(self, symbols: str) -> list[int]:
        """Ids of one word, given as symbols."""
        longest: dict[int, int] = {}
        for end, token in self.automaton.iter(symbols):
            longest[end + 1 - self.length[token]] = token
        closed, tokens, at = set(), [], 0
        token = longest[0]
        while at < len(symbols):
            end = at + self.length[token]
            if end not in closed and (not tokens or self.stay_apart(tokens[-1], token)):
                tokens.append(token)
                at, token = end, longest.get(end)
                continue
            while (end := end - 1) > at:
                if (shorter := self.symbols.get(symbols[at:end])) is not None:
                    token = shorter
                    break
            else:
                closed.add(at)
                token = tokens.pop()
                at -= self.length[token]
        return tokens

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of normalised text, given as it is written."""
        letters = "".join([self.letters[b] for b in piece.encode()])
        return self.encode_word(letters[:-1] + letters[-1].translate(self.final))

    def encode_text(self, text: str) -> bytes:
        """Packed ids of any text: special tokens first, then the rest, normalised."""
        ids: list[int] = []
        for part in self.specials.split(text):
            if part in self.special:
                ids.append(self.special[part])
                continue
            plain = self.normalizer.normalize_str(part)
            for piece, _ in self.splitter.pre_tokenize_str(plain):
                ids += self.encode_word(piece[:-1] + piece[-1].translate(self.final))
        return pack(ids)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each of some lower-case words; words of plain letters are one piece."""
        return [pack(self.encode_piece(w)) if w.isalpha() and max(w) < FIRST_RARE_LETTER
                else self.encode_text(w) for w in words]

    def decode(self, ids: bytes) -> str:
        """Token names with blanks between them, copied out of one table by their offsets."""
        at = np.frombuffer(ids, "<u4")
        if not len(at):
            return ""
        starts, sizes = self.offsets[at], self.offsets[at + 1] - self.offsets[at]
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.names[source[:-1]].tobytes().decode()


@lru_cache(maxsize=4)
def load(path: str) -> tuple[BacktrackingBpe, CachedEncoder]:
    with open(path, encoding="utf-8") as file:
        bpe = BacktrackingBpe(json.load(file))
    return bpe, CachedEncoder(bpe.encode_words, bpe.encode_text)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Ids of each text as packed little-endian unsigned 32-bit integers; a null text is empty.

    The file must exist on all executors.
    """
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(list(load(tokenizer_file)[1].encode(texts)), dtype=object)

    return encoded(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of packed ids, special tokens included; null ids give an empty text."""
    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        bpe = load(tokenizer_file)[0]
        return pd.Series([bpe.decode(p or b"") for p in packed], dtype=object)

    return decoded(ids)
