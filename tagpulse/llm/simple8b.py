"""Simple-8b coding of token ids: each 64-bit word holds as many ids as fit.

The top four bits of a word select how many ids it packs and how wide each is; 60 bits are left
for them. An id of more than 60 bits is kept apart, and an escape word holds its place.
"""

from __future__ import annotations

import numpy as np

# Ids in a word, by selector; each gets 60 bits divided by this number. The last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
ESCAPE = len(COUNTS) - 1
PAYLOAD = np.uint64((1 << 60) - 1)


def encode(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the ids too wide for them, and the number of words up to each of ``ends``.

    ``ends`` are ascending positions in ``ids``, the last one its length. A word never crosses
    one, so that what lies between two ends can be decoded alone.
    """
    ids, n = ids.astype(np.uint64), len(ids)
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    chosen = np.full(n, ESCAPE, np.int8)
    too_wide = np.zeros(n + 1, np.int32)  # ids before each position that a selector has no bits for
    for selector in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[selector])
        if count <= n:
            np.cumsum(ids >= np.uint64(1 << 60 // count), out=too_wide[1:])
            fits = (too_wide[count:] == too_wide[:-count]) & (room[:n - count + 1] >= count)
            chosen[:n - count + 1][fits] = selector
    steps, starts, at = COUNTS[chosen].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    selectors = chosen[first].astype(np.int64)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector] if len(own) else 0):
            words[own] |= ids[first[own] + k] << np.uint64(k * (60 // COUNTS[selector]))
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, ids[first[escaped]], np.searchsorted(first, ends)


def decode(words: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """The ids in ``words``; ``wide`` are the ids kept apart."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    ends = np.cumsum(counts)
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selectors == selector)
        width = 60 // int(COUNTS[selector])
        for k in range(COUNTS[selector] if len(own) else 0):
            ids[ends[own] - counts[own] + k] = (words[own] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    escaped = np.flatnonzero(selectors == ESCAPE)
    ids[ends[escaped] - 1] = wide[(words[escaped] & PAYLOAD).astype(np.int64)]
    return ids
