"""Scores of texts by a class-based bigram model with smoothed probabilities.

All words but the rarest are put into classes by exchange: each word moves to the class where it
raises the likelihood of the corpus most. A word's probability is that of its class after the
previous word's class, times that of the word within its class. Words too rare to show where they
belong share one more class, within which every word has its own count in the corpus.

The most frequent words are exchanged first, one by one in one place, which gives the classes their
shape. Then all classed words move in rounds, each by the classes that stand before and after it
throughout the corpus; only the small table of class transitions is the same for all tasks.

The vocabulary grows with the corpus, so no task holds it. Texts are cut into chunks with a small
vocabulary each, the counts of all chunks are added up by word, and every chunk gets back the
totals of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

CHUNK_CHARS = 10_000_000
MIN_COUNT = 5  # a word that occurs less often in training texts gets no class of its own choice
FIRST_WORDS = 1000
CLASSES = 40
ROUNDS = 2
SWEEPS = 8
CHUNKS_ADDED = 1000
SIDES = 128  # room for the classes after a word and those before it
END = b""  # closes every text; no word is empty
CHUNK_SCHEMA = """chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<long>,
    tokens binary, words array<long>, counts array<long>"""
SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def packed(tokens: np.ndarray) -> bytes:
    """Numbers byte by byte: first all their low bytes, at last the high ones, which compress to little."""
    return tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(tokens: bytes) -> np.ndarray:
    return np.frombuffer(tokens, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def cut_into_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as numbers of words in their chunk's vocabulary, with the counts of training texts."""
    number, index, docs, chars = TaskContext.get().partitionId() << 32, {}, [], 0

    def chunk() -> pd.DataFrame:
        lengths = np.array([len(tokens) for _, _, tokens in docs])
        tokens = np.concatenate([tokens for _, _, tokens in docs])
        held_out = np.array([held for _, held, _ in docs])
        counts = np.bincount(tokens[np.repeat(~held_out, lengths)], minlength=len(index))
        return pd.DataFrame([{
            "chunk": number, "doc_ids": [d for d, _, _ in docs], "held_out": held_out, "lengths": lengths,
            "tokens": packed(tokens), "words": list(map(word_hash, index)), "counts": counts}])

    for batch in batches:
        for doc_id, missing, held, text in zip(batch.doc_id, batch.doc_id.isna(), batch.held_out, batch.text):
            words = (text or "").encode().lower().split()
            words.append(END)
            tokens = np.array([index.setdefault(w, len(index)) for w in words], np.int32)
            docs.append((None if missing else int(doc_id), bool(held), tokens))
            chars += len(text or "") + 1
            if chars > CHUNK_CHARS:
                yield chunk()
                number, index, docs, chars = number + 1, {}, [], 0
    if docs:
        yield chunk()


def exchange_classes(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Classes of words by exchange clustering, given how often each word follows each other one."""
    def entropy(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    words = len(bigrams)
    own = np.arange(words) % classes
    member = np.eye(classes)[own]
    between = member.T @ bigrams @ member
    for _ in range(SWEEPS):
        moved = False
        for word in range(words):
            after = bigrams[word] @ member
            before = bigrams[:, word] @ member
            itself, old = bigrams[word, word], own[word]
            after[old] -= itself
            before[old] -= itself
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            rows, columns = between.sum(1), between.sum(0)
            gain = (entropy(between + after) - entropy(between)).sum(1)
            gain += (entropy(between.T + before) - entropy(between.T)).sum(1)
            inside = between.diagonal()
            gain += entropy(inside + after + before + itself) + entropy(inside)
            gain -= entropy(inside + after) + entropy(inside + before)
            gain -= entropy(rows + after.sum() + itself) - entropy(rows)
            gain -= entropy(columns + before.sum() + itself) - entropy(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            member[word, old], member[word, new] = 0, 1
            moved |= new != old
            own[word] = new
        if not moved:
            break
    return own


def count_bigrams(chunks: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (ascending hashes) follows each other one in training texts.

    The last row and column stand for all other words. A text begins after an end.
    """
    size = len(words) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for c in batch.itertuples():
                place = np.minimum(np.searchsorted(words, c.words), size - 2)
                place = np.where(words[place] == c.words, place, size - 1)
                tokens = place[unpacked(c.tokens)]
                trained = np.repeat(~c.held_out.astype(bool), c.lengths)
                total += np.bincount((np.roll(tokens, 1) * size + tokens)[trained], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pairs, "n": total[pairs]})

    pairs = chunks.select("held_out", "lengths", "tokens", "words").mapInPandas(count, "pair long, n long")
    return filled(pairs, size * size).reshape(size, size)


def class_arrays(chunk: pa.Table, classed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a chunk: its words, their classes, which have one of their own, and its training tokens with those before."""
    words = chunk.column("words").combine_chunks().flatten().to_numpy()
    classes, chosen = np.full(len(words), CLASSES), np.zeros(len(words), bool)
    slots = classed.column("slot").to_numpy()
    classes[slots], chosen[slots] = classed.column("class").to_numpy(), True
    held_out, lengths, tokens = (chunk.column(name)[0].as_py() for name in ("held_out", "lengths", "tokens"))
    tokens = unpacked(tokens).astype(np.int64)
    trained = np.repeat(~np.array(held_out), lengths)
    return words, classes, chosen, np.roll(tokens, 1)[trained], tokens[trained]


def class_transitions(texts: DataFrame, classed: DataFrame) -> np.ndarray:
    """How often each class follows each other one in training texts.

    ``texts`` are chunks, and ``classed`` has ``of_chunk, slot, class`` of their classed words.
    """
    def count(chunk: pa.Table, classed: pa.Table) -> pa.Table:
        _, classes, _, before, tokens = class_arrays(chunk, classed)
        n = np.bincount(classes[before] * (CLASSES + 1) + classes[tokens], minlength=(CLASSES + 1) ** 2)
        return pa.table({"pair": np.arange(len(n)), "n": n})

    pairs = texts.groupBy("chunk").cogroup(classed.groupBy("of_chunk")).applyInArrow(count, "pair long, n long")
    return filled(pairs, (CLASSES + 1) ** 2).reshape(CLASSES + 1, CLASSES + 1)


def filled(counts: DataFrame, size: int) -> np.ndarray:
    """The sums of ``n`` by ``pair``, which has ``size`` values, as an array."""
    found, sums = counts.groupBy("pair").agg(F.sum("n").alias("n")).toPandas(), np.zeros(size)
    sums[found.pair] = found.n
    return sums


def neighbours_of_words(texts: DataFrame, classed: DataFrame, chunks: int) -> DataFrame:
    """``word, class, seen``: how often classes stand after and before each classed word in training texts.

    Arguments are as in :func:`class_transitions`. An entry of ``seen`` is ``count * SIDES + class``,
    with ``SIDES // 2`` added for a class before the word. Counts are added up over ``CHUNKS_ADDED``
    of all ``chunks`` at a time, so that a frequent word is not left to one task, and then by word.
    """
    def count(chunk: pa.Table, classed: pa.Table) -> pa.Table:
        words, classes, chosen, before, tokens = class_arrays(chunk, classed)
        sides = np.concatenate([(before * SIDES + classes[tokens])[chosen[before]],
                                (tokens * SIDES + SIDES // 2 + classes[before])[chosen[tokens]]])
        found, n = np.unique(sides, return_counts=True)
        slots, entries = np.unique(found // SIDES, return_counts=True)
        ends = pa.array(np.concatenate([[0], np.cumsum(entries)]), pa.int32())
        # a chunk has too few tokens for larger integers
        seen = pa.ListArray.from_arrays(ends, pa.array((n * SIDES + found % SIDES).astype(np.int32)))
        return pa.table({"word": words[slots], "class": classes[slots].astype(np.int32), "seen": seen,
                         "chunk": np.full(len(slots), chunk.column("chunk")[0].as_py())})

    counted = (texts.groupBy("chunk").cogroup(classed.groupBy("of_chunk"))
               .applyInArrow(count, "word long, class int, seen array<int>, chunk long"))
    group = F.pmod(F.xxhash64("chunk"), F.lit(chunks // CHUNKS_ADDED + 1))
    return added_up(added_up(counted, "word", group), "word")


def sides_seen(seen: pa.Array, group: np.ndarray, groups: int) -> np.ndarray:
    """Counts by group and side from entries of ``seen``; ``group`` numbers its rows."""
    entries, lengths = seen.flatten().to_numpy(), seen.value_lengths().to_numpy()
    return np.bincount(np.repeat(group, lengths) * SIDES + entries % SIDES, entries // SIDES,
                       minlength=groups * SIDES).reshape(-1, SIDES)


def added_up(neighbours: DataFrame, *keys) -> DataFrame:
    """One row for the rows of ``neighbours`` with the same word that ``keys`` deal to the same task."""
    def row_each(words: np.ndarray, classes: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        row, side = np.nonzero(total)
        ends = pa.array(np.concatenate([[0], np.cumsum(np.count_nonzero(total, axis=1))]), pa.int32())
        seen = pa.ListArray.from_arrays(ends, pa.array(total[row, side].astype(np.int64) * SIDES + side))
        return pa.RecordBatch.from_pydict({"word": words, "class": classes, "seen": seen})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # a word may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            words, firsts, group = np.unique(batch.column("word").to_numpy(), return_index=True, return_inverse=True)
            classes, total = batch.column("class").to_numpy()[firsts], sides_seen(batch.column("seen"), group, len(words))
            if last and last[0][0] == words[0]:
                total[0] += last[2][0]
            elif last:
                yield row_each(*last)
            yield row_each(words[:-1], classes[:-1], total[:-1])
            last = words[-1:], classes[-1:], total[-1:]
        if last:
            yield row_each(*last)

    return (neighbours.repartition(*keys).select("word", "class", "seen").sortWithinPartitions("word")
            .mapInArrow(add, "word long, class int, seen array<long>"))


def transitions_of(neighbours: DataFrame, tokens: int) -> np.ndarray:
    """How often each class follows each other one, from :func:`neighbours_of_words`; there are ``tokens`` in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1, SIDES))
        for batch in batches:
            total += sides_seen(batch.column("seen"), batch.column("class").to_numpy().astype(np.int64), CLASSES + 1)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(total.size), "n": total.ravel().astype(np.int64)})

    sides = filled(neighbours.mapInArrow(count, "pair long, n long"), (CLASSES + 1) * SIDES).reshape(-1, SIDES)
    transitions = sides[:, :CLASSES + 1].copy()
    # words without a class of their own have no rows; what follows them is told by the words behind them
    transitions[CLASSES, :CLASSES] = sides[:CLASSES, SIDES // 2 + CLASSES]
    transitions[CLASSES, CLASSES] = 0
    transitions[CLASSES, CLASSES] = tokens - transitions.sum()
    return transitions


def exchange_round(neighbours: DataFrame, model: ClassModel) -> DataFrame:
    """``word, class``: every word in the class where ``model`` finds its neighbours most likely."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = sides_seen(batch.column("seen"), np.arange(batch.num_rows), batch.num_rows)
            yield pa.RecordBatch.from_pydict({"word": batch.column("word"), "class": model.best_classes(seen).astype(np.int32)})

    return neighbours.select("word", "seen").mapInArrow(move, "word long, class int")


def score_texts(documents: DataFrame, folder: str) -> DataFrame:
    """Log10 probabilities of every text of ``documents``, learned from those not ``held_out``.

    Takes ``doc_id, text, held_out`` and returns one row for each row. A-Z are lower-cased, words
    are parted by ASCII white space, and one end follows the last. A null text is empty, and a
    null ``held_out`` counts as true. ``n_known`` tokens occur in training texts, which have
    ``train_tokens`` tokens. ``base_score`` is by word counts alone, each raised by one, and
    ``score`` by the class model. Intermediate tables are written to ``folder``.
    """
    spark = documents.sparkSession
    (documents.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
     .mapInPandas(cut_into_chunks, CHUNK_SCHEMA).write.parquet(f"{folder}/chunks", compression="zstd"))
    chunks = spark.read.parquet(f"{folder}/chunks")
    in_chunks = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("slot", "w")).select(
        "chunk", "slot", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    in_chunks.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    tokens, vocabulary = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())

    top = counts.orderBy(F.desc("n"), "word").limit(FIRST_WORDS).toPandas().sort_values("word", ignore_index=True)
    model = ClassModel(top, chunks, tokens, vocabulary)
    first = spark.createDataFrame([(int(w), int(c)) for w, c in zip(top.word, model.classes)], "word long, class int")
    frequent = counts.where(F.col("n") >= MIN_COUNT).select("word")
    classed = frequent.join(F.broadcast(first), "word", "left").fillna(CLASSES, "class")  # at most FIRST_WORDS rows
    n_classed = frequent.count()
    texts = chunks.select("chunk", "held_out", "lengths", "tokens", "words")
    n_chunks = chunks.count()
    for number in range(ROUNDS + 1):
        placed = in_chunks.where("n > 0").join(classed, "word").select(F.col("chunk").alias("of_chunk"), "slot", "class")
        n_own = n_classed if number else min(n_classed, len(top))
        if number == ROUNDS:
            model.learn(class_transitions(texts, placed), n_own)
            break
        neighbours_of_words(texts, placed, n_chunks).write.parquet(f"{folder}/neighbours-{number}", compression="zstd")
        neighbours = spark.read.parquet(f"{folder}/neighbours-{number}")
        model.learn(transitions_of(neighbours, tokens), n_own)
        exchange_round(neighbours, model).write.parquet(f"{folder}/classes-{number}")
        classed = spark.read.parquet(f"{folder}/classes-{number}")
    known = counts.join(classed, "word", "left")
    totals = in_chunks.select("chunk", "slot", "word").join(known, "word").select(F.col("chunk").alias("of_chunk"), "slot", "n", "class")

    def score(texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        return model.score_chunk(texts, totals)

    texts = chunks.select("chunk", "doc_ids", "held_out", "lengths", "tokens", F.size("words").alias("size"))
    return texts.groupBy("chunk").cogroup(totals.groupBy("of_chunk")).applyInPandas(score, SCORE_SCHEMA)


class ClassModel:
    """Class transitions and what is needed to score a chunk; its size does not follow the corpus."""

    def __init__(self, top: pd.DataFrame, chunks: DataFrame, tokens: int, vocabulary: int):
        self.tokens, self.vocabulary = tokens, vocabulary
        self.rest = CLASSES  # the class of all other words
        self.classes = np.empty(0, int)
        classes = np.zeros((CLASSES + 1, CLASSES + 1))
        if len(top):
            bigrams = count_bigrams(chunks, top.word.to_numpy())
            self.classes = exchange_classes(bigrams[:-1, :-1], CLASSES)
            member = np.eye(CLASSES + 1)[np.append(self.classes, self.rest)]
            classes = member.T @ bigrams @ member
        self.learn(classes, len(top))

    def learn(self, classes: np.ndarray, classed: int) -> None:
        """Take over how often classes follow each other, when ``classed`` words are not in the last one."""
        # one unseen word is thought of beside the known ones, so the last class is never empty
        self.rest_words = self.vocabulary - classed + 1
        self.sizes = classes.sum(0)
        self.sizes[self.rest] += self.rest_words
        alone = self.sizes / self.sizes.sum()
        # the fewer words were seen after a class, the more its transitions lean on class sizes
        followers = (classes > 0).sum(1, keepdims=True) + 1
        self.transitions = np.log10((classes + followers * alone) / (classes.sum(1, keepdims=True) + followers) + 1e-300)

    def best_classes(self, seen: np.ndarray) -> np.ndarray:
        """The likeliest class of each word, given how often each class stands after and before it."""
        after, before = seen[:, :CLASSES + 1], seen[:, SIDES // 2:SIDES // 2 + CLASSES + 1]
        likelihood = after @ self.transitions.T + before @ self.transitions
        likelihood -= before.sum(1, keepdims=True) * np.log10(np.maximum(self.sizes, 1))
        return likelihood[:, :self.rest].argmax(1)

    def score_chunk(self, texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        chunk = texts.iloc[0]
        counts, classes = np.zeros(chunk["size"], np.int64), np.full(chunk["size"], self.rest)
        counts[totals.slot] = totals.n
        classes[totals.slot] = totals["class"].fillna(self.rest)
        base = np.log10((counts + 1) / (self.tokens + self.vocabulary + 1))
        within = np.log10((counts + (classes == self.rest)) / self.sizes[classes])
        tokens = unpacked(chunk.tokens)
        firsts = np.cumsum(chunk.lengths) - chunk.lengths
        follows = classes[tokens]
        # every text ends with the end token, so the one before a text is an end as well
        steps = self.transitions[np.roll(follows, 1), follows] + within[tokens]
        return pd.DataFrame({
            "doc_id": pd.array(list(chunk.doc_ids), "Int64"), "held_out": chunk.held_out, "n_tokens": chunk.lengths,
            "n_known": np.add.reduceat((counts > 0)[tokens].astype(np.int64), firsts), "train_tokens": self.tokens,
            "base_score": np.add.reduceat(base[tokens], firsts), "score": np.add.reduceat(steps, firsts)})
