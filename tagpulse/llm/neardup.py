"""Near-duplicate documents by min-max hashing of word shingles, each link confirmed on full sets.

Every permutation of the shingles gives two values of a signature, the smallest and the largest,
so half as many permutations are evaluated. Documents that agree in a band of their signatures
are compared. The work on copies is kept linear:

* documents with equal sets are one node, however many they are;
* documents that share a band are compared with the first of them, in cells of bounded size, by an
  index of shingles. Nearly all copies are joined by that, however many there are;
* where a band is too large for one cell and not all joined, its documents outside the largest
  component so far are compared with all others of the band, so that no link is lost;
* a cell returns only the links that join its documents, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.llm.components import connected_components
from tagpulse.llm.words import WordCache

BANDS = 32
BAND_VALUES = 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
CELL = 512  # documents compared at once; a long one counts as several
COUNTED_AS_ONE = 2000  # shingles
PLACES = 1_000_000  # of common shingles looked at together
_RANDOM = np.random.RandomState(20_11)
MULTIPLIERS = (_RANDOM.randint(0, 2**31, PERMUTATIONS, np.int64) * 2 + 1).astype(np.uint32)
BAND_KEYS = _RANDOM.randint(0, 2**62, (BANDS, BAND_VALUES), np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
SETS_SCHEMA = "doc_id long, n_shingles long, node binary, bands array<long>, text string"


def shingle_set(text: str, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, ascending; of fewer words, the hash of all.

    Words are parted by ASCII white space, and A to Z are lower-cased.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k:n + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the min-max signature of a set."""
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        permuted = short[at:at + 4096, None] * MULTIPLIERS
        permuted ^= permuted >> np.uint32(15)
        permuted *= np.uint32(0x846CA68B)
        low, high = np.minimum(low, permuted.min(axis=0)), np.maximum(high, permuted.max(axis=0))
    signature = np.concatenate([low, high]).astype(np.uint64).reshape(BANDS, BAND_VALUES)
    return (signature * BAND_KEYS).sum(axis=1, dtype=np.uint64).astype(np.int64)


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough of the links between ``sets`` to join all that are linked, as pairs of positions.

    Two sets are linked if ``100 * intersection >= percent * union``.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(ids, kind="stable")
    holders, counts = owners[order], np.bincount(ids)
    firsts = np.cumsum(counts) - counts
    links, component, at = [], np.arange(len(sets)), 0
    for one, size in enumerate(sizes):
        own = ids[at:at + size]
        at += size
        own = own[counts[own] > 1]
        if not len(own):
            continue
        ends, common = np.cumsum(counts[own]), np.zeros(len(sets), np.int64)
        for part in np.split(own, np.searchsorted(ends, np.arange(PLACES, ends[-1], PLACES))):
            lengths = counts[part]
            places = np.arange(lengths.sum()) + np.repeat(firsts[part] - np.cumsum(lengths) + lengths, lengths)
            common += np.bincount(holders[places], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (size + sizes - common))
        others, examples = np.unique(component[linked], return_index=True)
        for other, example in zip(others, linked[examples]):
            if other != component[one]:
                links.append((one, int(example)))
                component[component == other] = component[one]
    return links


def near_duplicates(documents: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents are linked if their sets of ``words``-word shingles are alike by ``percent`` or
    more. ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks the
    documents that bear it. A text that is null or has no word is linked with nothing. Rows
    without ``doc_id`` take part but name no component and are not kept, unless no document of
    their component has an id. Intermediate tables are written to ``folder``.
    """
    spark = documents.sparkSession

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t or "", words) for t in batch.text]
            yield pd.DataFrame({
                "doc_id": batch.doc_id.astype("Int64"), "n_shingles": [len(s) for s in found],
                "node": [xxhash.xxh3_128_digest(s.tobytes()) for s in found],
                "bands": [band_hashes(s) if len(s) else None for s in found],
                # texts are looked up by id later, so those without one are kept here
                "text": batch.text.where(batch.doc_id.isna(), None)})
        WordCache.release()

    texts = documents.select("doc_id", "text")
    texts.mapInPandas(sets, SETS_SCHEMA).write.parquet(f"{folder}/sets")
    signed = spark.read.parquet(f"{folder}/sets")
    filled = signed.where("n_shingles > 0")
    share_bands(filled).write.parquet(f"{folder}/bands")
    in_bands = spark.read.parquet(f"{folder}/bands")
    around_tops = in_bands.select(F.col("top").alias("group"), "node", "weight", (F.col("node") == F.col("top")).alias("hub")).distinct()
    compare(texts, filled, cells(around_tops), words, percent).write.parquet(f"{folder}/links/step=0")
    joined = connected_components(spark.read.parquet(f"{folder}/links/step=0"), f"{folder}/joined")
    compare(texts, filled, cells(not_joined(in_bands, around_tops, joined)), words, percent).write.parquet(f"{folder}/links/step=1")
    linked = connected_components(spark.read.parquet(f"{folder}/links").select("a", "b"), f"{folder}/components")
    firsts = filled.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(linked, "node", "left")
    component = F.coalesce("component", "node").alias("component")
    smallest = (firsts.groupBy(component).agg(F.min("first_id").alias("component_id")))
    labels = firsts.select("node", component).join(smallest, "component").select("node", "component_id")
    result = signed.join(labels, "node", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return result.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def share_bands(filled: DataFrame) -> DataFrame:
    """``band, top, node, weight``: the nodes of each band value that several have, and the smallest of them.

    Values that the same nodes have count as one ``band``.
    """
    weight = (1 + F.col("n_shingles") / COUNTED_AS_ONE).cast("long")
    nodes = filled.groupBy("node").agg(F.first("bands").alias("bands"), F.max(weight).alias("weight"))
    values = nodes.select("node", "weight", F.posexplode("bands").alias("number", "value"))
    shared = (values.groupBy("number", "value")
              .agg(F.min("node").alias("top"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes")).where("n > 1")
              .select("number", "value", "top", F.xxhash64("top", "n", "nodes").alias("band")))
    return values.join(shared, ["number", "value"]).select("band", "top", "node", "weight").distinct()


def not_joined(in_bands: DataFrame, around_tops: DataFrame, joined: DataFrame) -> DataFrame:
    """``group, node, weight, hub``: bands of several components that no cell has held as a whole.

    Hubs are the nodes outside the band's largest component.
    """
    large = around_tops.groupBy("group").agg(F.sum("weight").alias("size")).where(F.col("size") > CELL)
    members = (in_bands.join(large.select(F.col("group").alias("top")), "top", "left_semi").join(joined, "node", "left")
               .select("band", "node", "weight", F.coalesce("component", "node").alias("component")))
    parts = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    open_bands = (parts.groupBy("band").agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("parts"))
                  .where("parts > 1").drop("parts"))
    return members.join(open_bands, "band").select(
        F.col("band").alias("group"), "node", "weight", (F.col("component") != F.col("largest")).alias("hub"))


def cells(members: DataFrame) -> DataFrame:
    """``node, cell``: places of about ``CELL`` nodes in which each hub meets all members of its group.

    ``members`` are ``group, node, weight, hub``. Small groups share cells and meet as a whole.
    """
    sizes = members.groupBy("group").agg(F.sum("weight").alias("size"), F.sum(F.when(F.col("hub"), F.col("weight")).otherwise(0)).alias("hubs"))
    shared = F.pmod(F.xxhash64("group"), F.lit((members.agg(F.sum("weight")).first()[0] or 0) // CELL + 1))

    def parts(size: str) -> Column:
        return F.ceil(F.col(size) / CELL).cast("int")

    def numbers(size: str) -> Column:
        return F.sequence(F.lit(0), F.greatest(parts(size), F.lit(1)) - 1)

    def own(size: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.greatest(parts(size), F.lit(1))).cast("int")

    as_member = F.transform(numbers("hubs"), lambda hubs: F.xxhash64("group", hubs, own("size")))
    as_hub = F.transform(numbers("size"), lambda part: F.xxhash64("group", own("hubs"), part))
    places = F.when(F.col("size") <= CELL, F.array(shared)).when(F.col("hub"), F.concat(as_member, as_hub)).otherwise(as_member)
    return members.join(sizes, "group").select("node", F.explode(places).alias("cell")).distinct()


def compare(texts: DataFrame, filled: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join the nodes of each cell; ``places`` are ``node, cell``."""
    def resets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t or "", words) for t in batch.text]
            # an id may stand for several texts; only the one that was meant has this node
            right = [xxhash.xxh3_128_digest(s.tobytes()) == node for s, node in zip(found, batch.node)]
            yield pd.DataFrame({"node": batch.node, "cells": batch.cells,
                                "shingles": [s.tobytes() for s in found]})[right]
        WordCache.release()

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("node")
        found = joining_links([np.frombuffer(s, np.uint64) for s in cell.shingles], percent)
        names = cell.node.to_numpy()
        return pd.DataFrame([(names[a], names[b]) for a, b in found], columns=["a", "b"])

    firsts = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("text", ignorenulls=True).alias("without_id"))
    named = (places.groupBy("node").agg(F.collect_list("cell").alias("cells")).join(firsts, "node").join(texts, "doc_id", "left")
             .select("node", "cells", F.when(F.col("doc_id").isNull(), F.col("without_id")).otherwise(F.col("text")).alias("text")))
    return (named.mapInPandas(resets, "node binary, cells array<long>, shingles binary")
            .select("node", "shingles", F.explode("cells").alias("cell"))
            .groupBy("cell").applyInPandas(link, "a binary, b binary"))
