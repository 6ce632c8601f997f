"""Near-duplicate documents by SimHash, with vantage-point trees to find close fingerprints.

A node of such a tree holds a vantage point and a radius. Fingerprints within the radius go to the
inner branch, the others to the outer one. By the triangle inequality, a fingerprint has close ones
in the other branch only if its own distance is near the radius, so only then it visits both.

In a space of 64 dimensions nearly all distances are near any radius. So the bits are cut into three
parts: of up to four differing bits, one part has one at most. Each part has a tree of its own, where
a visit reaches one bit far. The upper levels of the trees, learned from a sample, cut all fingerprints
into shards. In each shard, a tree of its own leads to those that are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.components import connected_components

WORDS = 4
SEED = 42
LIMIT = 4  # differing bits of linked fingerprints
PARTS = tuple(np.uint64(((1 << bits) - 1) << at) for at, bits in ((0, 21), (21, 21), (42, 22)))
REACH = LIMIT // len(PARTS)
SAMPLE = 1 << 16  # fingerprints that the upper levels are learned from
SHARD = 1 << 12  # fingerprints at home in a shard
MAX_LEVELS = 13  # of the upper part, so that a shard has 8 of the sample
COMPARED = 1 << 10  # fingerprints that are compared without a tree
AT_ONCE = 1 << 16


def fingerprint(text: str) -> int:
    """The majority of each bit over the hashes of all runs of four words, as a signed integer.

    Words are parted by ASCII white space, and A to Z are lower-cased. Fewer words are one run,
    and no words give 0.
    """
    words = text.encode().lower().split()
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends + 1).tolist()]
    runs = zip(starts, ends[min(WORDS, len(words)) - 1:].tolist()) if words else ()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs), "<u8")
    ones = sum(np.unpackbits(hashes[at:at + AT_ONCE, None].view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
               for at in range(0, len(hashes), AT_ONCE))
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0]) if words else 0


def grow(points: np.ndarray, levels: int) -> tuple | None:
    """A tree of ``vantage point, radius, inner, outer``; None is a leaf. Equal points stay together."""
    distances = np.bitwise_count(points ^ points[0]) if levels > 0 and len(points) else np.zeros(1, int)
    if not distances.any():
        return None
    radius = min(int(np.median(distances)), int(distances.max()) - 1)
    inner = distances <= radius
    # the next vantage points should be others than this one
    return points[0], radius, grow(points[inner][::-1], levels - 1), grow(points[~inner], levels - 1)


def visit(tree: tuple | None, points: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions of ``points`` in each leaf, and which of them are at home there.

    Any two points at home that differ by ``REACH`` bits or less meet in the home of one of them.
    Points that are not at home visit all leaves where such points can be.
    """
    def walk(node: tuple | None, at: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if node is None:
            yield at, home
            return
        vantage, radius, inner, outer = node
        distances = np.bitwise_count(points[at] ^ vantage).astype(int)
        within = distances <= radius
        goes = np.where(home, within, distances <= radius + REACH)
        yield from walk(inner, at[goes], home[goes])
        goes = distances > radius - REACH
        yield from walk(outer, at[goes], (home & ~within)[goes])

    return walk(tree, np.arange(len(points)), home)


def joining_links(values: np.ndarray, home: np.ndarray, part: np.uint64) -> list[tuple[int, int]]:
    """Enough of the links between fingerprints at home and all others to join those that are linked."""
    label, links = np.arange(len(values)), []
    tree = grow(values & part, int(np.ceil(np.log2(max(len(values) / COMPARED, 1)))))
    for at, at_home in visit(tree, values & part, home):
        own = at[at_home]
        step = max(1, (1 << 20) // max(len(at), 1))
        for k in range(0, len(own), step):
            rows = own[k:k + step]
            a, b = np.nonzero(np.bitwise_count(values[rows, None] ^ values[at]) <= LIMIT)
            a, b = rows[a], at[b]
            while (apart := label[a] != label[b]).any():
                a, b = a[apart], b[apart]
                links.append((int(a[0]), int(b[0])))
                label[label == label[a[0]]] = label[b[0]]
    return links


def near_duplicates(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id, text``).

    Fingerprints, given as 16 hex digits, link documents if they differ by four bits or less.
    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts that are null or have no
    words have the fingerprint 0, which is linked like any other. Rows without ``doc_id`` take part
    but name no component, unless no document of theirs has an id. Tables are written to ``folder``.
    """
    spark = documents.sparkSession

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "value": [fingerprint(t or "") for t in batch.text]})

    documents.select("doc_id", "text").mapInPandas(sign, "doc_id long, value long").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    signed.groupBy("value").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")

    close_links(values, folder).write.parquet(f"{folder}/links")
    linked = connected_components(spark.read.parquet(f"{folder}/links"), f"{folder}/components")
    joined = values.join(linked, values.value == linked.node, "left").select("value", "first_id", F.coalesce("component", "value").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select("value", "component_id")
    return signed.join(named, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))


def close_links(values: DataFrame, folder: str) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints in ``values`` which are close to each other."""
    total = values.count()
    every = -(-total // SAMPLE) or 1
    drawn = values.where(F.pmod(F.xxhash64("value"), F.lit(every)) == 0).select("value").limit(2 * SAMPLE).collect()
    sample = np.random.RandomState(12).permutation(np.array(sorted(r.value for r in drawn), np.int64)).view(np.uint64)
    levels = min(int(np.ceil(np.log2(max(total / SHARD, 1)))), MAX_LEVELS)
    trees = [grow(sample & part, levels) for part in PARTS]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch.value.to_numpy(np.int64)
            for number, (tree, part) in enumerate(zip(trees, PARTS)):
                leaves = visit(tree, points.view(np.uint64) & part, np.ones(len(points), bool))
                for shard, (at, home) in enumerate(leaves):
                    if len(at):
                        yield pd.DataFrame({"part": number, "shard": shard, "value": points[at], "home": home})

    values.select("value").mapInPandas(deal, "part int, shard int, value long, home boolean").write.parquet(f"{folder}/dealt")
    dealt = values.sparkSession.read.parquet(f"{folder}/dealt")
    # at most 3 * 2 ** MAX_LEVELS rows; a shard that is still large is cut into blocks, which meet in pairs
    blocks = dealt.groupBy("part", "shard").agg(F.ceil(F.count("*") / (8 * SHARD)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    cut = dealt.join(F.broadcast(blocks), ["part", "shard"]).withColumn("own", own)
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        points = cell.value.to_numpy(np.int64)
        links = joining_links(points.view(np.uint64), cell.home.to_numpy(bool), PARTS[cell.part.iloc[0]])
        return pd.DataFrame([(points[a], points[b]) for a, b in links], columns=["a", "b"])

    return (met.groupBy("part", "shard", F.least("own", "other"), F.greatest("own", "other"))
            .applyInPandas(compare, "a long, b long"))
