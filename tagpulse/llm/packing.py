"""Packing token pieces into as few fixed-size training sequences as possible.

Only the histogram of piece lengths decides how to pack, so a few thousand numbers are solved in
one place however large the corpus is. A configuration is a set of lengths that fill a sequence.
Multiplicative weights solve the linear program over all configurations: every round, a knapsack
dynamic program finds the best one at the current prices, and lengths get cheaper as they are
covered. What is left after rounding is packed by best fit. The pieces then take their places
by a join on their number among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagpulse.llm.words import WordCache, library_encoder, pack

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
KNAPSACKS = 2048  # rounds of the linear program at most; the fewer the lengths, the smaller the steps
MAX_LAG = 0.3
LONG_BONUS = 0.05  # of full sequences, those with long pieces go first: short ones fit in later


def cut_texts(batches: Iterator[pd.DataFrame], tokenizer_file: str, end_id: int, capacity: int) -> Iterator[pd.DataFrame]:
    """The pieces of some documents, see :func:`token_pieces`."""
    encoder, end = library_encoder(tokenizer_file), pack([end_id])
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.doc_id.astype("Int64"), encoder.encode(batch.text)):
            ids += end
            rows += [(doc_id, at // capacity, at, ids[4 * at:4 * (at + capacity)])
                     for at in range(0, len(ids) // 4, capacity)]
        out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])
        yield out.assign(doc_id=out.doc_id.astype("Int64"), length=out.ids.map(len).astype("int64") // 4,
                         ids_crc32=out.ids.map(zlib.crc32).astype("int64"))


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of ``documents`` in pieces: ``doc_id, piece, start, length, ids, ids_crc32``.

    ``end_id`` closes every document and a null text is empty. Only documents of more than
    ``capacity`` ids are cut; ``start`` counts the document's ids before the piece.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return cut_texts(batches, tokenizer_file, end_id, capacity)

    return documents.select("doc_id", "text").mapInPandas(cut, f"{PIECE_SCHEMA}, ids binary")


def best_configuration(prices: np.ndarray) -> Counter:
    """The lengths of total at most ``len(prices) - 1`` with the highest total price."""
    best, last = np.zeros(len(prices)), np.zeros(len(prices), int)
    backwards = prices[::-1]
    for room in range(1, len(prices)):
        totals = best[:room] + backwards[-room - 1:-1]  # what is left of room, and its complement
        left = int(totals.argmax())
        best[room], last[room] = totals[left], room - left
    found, room = Counter(), len(prices) - 1
    while room and best[room] > 0:
        if prices[last[room]] > 0:
            found[int(last[room])] += 1
        room -= int(last[room])
    return found


def fractional_solution(histogram: dict[int, int], capacity: int) -> list[tuple[float, Counter]]:
    """Configurations and how often each is used, in fractions, covering ``histogram`` nearly evenly.

    Every round takes a small step with the configuration that is best at the current prices. A length
    that lags behind the others gets dearer. The steps taken with a configuration add up.
    """
    counts = np.zeros(capacity + 1)
    for length, count in histogram.items():
        counts[length] = count
    needed, covered = counts > 0, np.zeros(capacity + 1)
    lengths = np.arange(capacity + 1) / capacity
    step = min(1.0, 2 * len(histogram) / KNAPSACKS)
    used: Counter = Counter()
    for _ in range(KNAPSACKS):
        missing = needed & (covered < 1 - 1e-9)
        if not missing.any():
            break
        lag = np.clip(covered[needed].mean() - covered, -MAX_LAG, MAX_LAG)
        chosen = best_configuration(np.where(missing, lengths * (1 + LONG_BONUS * lengths) * np.exp(lag), 0))
        if not chosen:
            break
        times = min(min(step, 1 - covered[x]) * counts[x] / n for x, n in chosen.items())
        for x, n in chosen.items():
            covered[x] += times * n / counts[x]
        used[tuple(sorted(chosen.items()))] += times
    return [(times, Counter(dict(chosen))) for chosen, times in used.items()]


def solve(histogram: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Configurations and how often each is used, covering ``histogram`` exactly.

    The fractional solution is rounded down, then up where lengths are left for it, most used
    configurations first, and the rest is packed by best fit. If best fit alone does better, it is taken.
    """
    left, found = Counter(histogram), []
    fractional = fractional_solution(histogram, capacity)
    for times, chosen in sorted(fractional, key=lambda c: c[0], reverse=True):
        found.append([int(times), chosen])
        left.subtract({x: int(times) * n for x, n in chosen.items()})
    for entry in found:
        if all(left[x] >= n for x, n in entry[1].items()):
            entry[0] += 1
            left.subtract(entry[1])
    packed = [(times, chosen) for times, chosen in found if times] + best_fit(left, capacity)
    return min(packed, best_fit(histogram, capacity), key=lambda c: sum(times for times, _ in c))


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Longest lengths first, each into the fullest sequence that has room; equal ones at once."""
    filled: list[tuple[int, int, Counter]] = []
    open_ones: list[tuple[int, int, Counter]] = []  # room, number of sequences, lengths
    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        while count > 0:
            at = bisect_left(open_ones, length, key=lambda x: x[0])
            room, number, inside = open_ones.pop(at) if at < len(open_ones) else (capacity, count, Counter())
            each = min(room // length, count)
            used = min(number, count // each)
            if used < number and inside:
                insort(open_ones, (room, number - used, inside), key=lambda x: x[0])
            rest = (room - each * length, used, inside + Counter({length: each}))
            insort(open_ones, rest, key=lambda x: x[0]) if rest[0] else filled.append(rest)
            count -= each * used
    return [(number, inside) for _, number, inside in filled + open_ones]


def places(configurations: list[tuple[int, Counter]]) -> pd.DataFrame:
    """Where the pieces of each length go: from ``nth`` on, ``each`` per sequence from ``sequence`` on."""
    rows, taken, sequence = [], Counter(), 0
    for times, chosen in configurations:
        offset = 0
        for length, each in chosen.items():
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    table = pd.DataFrame(rows, columns=["length", "nth", "each", "sequence", "offset"], dtype="int64")
    return table.sort_values(["length", "nth"], ignore_index=True)


def number_equals(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The number of each piece among those of its length; ``seen`` counts them and goes on."""
    order = np.argsort(lengths, kind="stable")
    _, first, sizes = np.unique(lengths[order], return_index=True, return_counts=True)
    nth = np.empty(len(lengths), np.int64)
    nth[order] = np.arange(len(lengths)) - np.repeat(first, sizes)
    nth += seen[lengths]
    seen += np.bincount(lengths, minlength=len(seen))
    return nth


def pack_texts(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int, folder: str,
               keep_words: bool = True) -> DataFrame:
    """The pieces of :func:`token_pieces` without their ids, placed as by :func:`pack_pieces`.

    Pieces are numbered where they are cut, so the ids never leave the task. With ``keep_words``,
    the ids of words stay in memory for the next task, which is faster; without, other jobs get it.
    """
    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for pieces in cut_texts(batches, tokenizer_file, end_id, capacity):
            yield pieces.drop(columns="ids").assign(shard=shard, nth=number_equals(pieces.length.to_numpy(), seen))
        if not keep_words:
            WordCache.release()

    pieces = documents.select("doc_id", "text").mapInPandas(numbered, f"{PIECE_SCHEMA}, shard long, nth long")
    return place_pieces(pieces, capacity, folder)


def pack_pieces(pieces: DataFrame, capacity: int, folder: str) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a training sequence.

    Needs a column ``length`` from 1 to ``capacity`` and none named ``shard``, ``nth``,
    ``sequence_id`` or ``offset``.
    """
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            nth = number_equals(batch.column("length").to_numpy(), seen)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(nth), shard)), pa.array(nth)],
                [*batch.schema.names, "shard", "nth"])

    schema = StructType([*pieces.schema, StructField("shard", LongType()), StructField("nth", LongType())])
    return place_pieces(pieces.mapInArrow(numbered, schema), capacity, folder)


def place_pieces(pieces: DataFrame, capacity: int, folder: str) -> DataFrame:
    """Places for pieces that have their task as ``shard`` and their number there among equal lengths.

    The pieces are written to ``folder`` once, since their numbers must not change between
    counting and placing.
    """
    spark = pieces.sparkSession
    pieces.write.parquet(folder)
    numbered = spark.read.parquet(folder)
    shards = numbered.groupBy("length", "shard").agg(F.count("*").alias("own"))
    earlier = Window.partitionBy("length").orderBy("shard")
    starts = shards.select("length", "shard", (F.sum("own").over(earlier) - F.col("own")).alias("before"))
    histogram = {r.length: r.own for r in shards.groupBy("length").agg(F.sum("own").alias("own")).collect()}
    table = places(solve(histogram, capacity))
    span = max(histogram.values(), default=0) + 1
    keys = (table.length * span + table.nth).to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        row = table.iloc[np.searchsorted(keys, length * span + nth, side="right") - 1]
        number = nth.to_numpy() - row.nth.to_numpy()
        each = row.each.to_numpy()
        return pd.DataFrame({"sequence_id": row.sequence.to_numpy() + number // each,
                             "offset": row.offset.to_numpy() + number % each * length.to_numpy()})

    placed = numbered.join(starts, ["length", "shard"]).withColumn(
        "place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*[c for c in pieces.columns if c not in ("shard", "nth")], "place.*")
