"""Merkle manifest of a dataset: one digest vouches for all rows, and any row is checked by its path.

Every parent in the tree is the SHA-256 of up to eight digests of its children, as hex text. It
retains a copy of the hash state before each child. A row is checked by resuming that state with
its own digest and the siblings to the right only; what stands to the left is not hashed again.

Each language has a tree of its own, in ascending order of ids, and the roots of these trees are
the leaves of a last one. Trees are built in tiers: a group of 4096 neighbours becomes one node in
one task, and these nodes are the next tier. So no task holds more than a group of digests.
Tiers are ``tier_levels`` high: 4 by default, for 8 ** 4 neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

ARITY = 8
DIGEST = 64  # characters
PATH = "array<struct<left:binary,right:binary>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of some values as hex text; each is its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


@dataclass
class Parent:
    children: bytes  # their digests, joined
    states: list  # of the hash, before each child
    digest: bytes

    @classmethod
    def of(cls, children: list[bytes]) -> Parent:
        state, states = hashlib.sha256(), []
        for child in children:
            states.append(state.copy())
            state.update(child)
        return cls(b"".join(children), states, state.hexdigest().encode())

    def left(self, slot: int) -> bytes:
        return self.children[:slot * DIGEST]

    def right(self, slot: int) -> bytes:
        return self.children[(slot + 1) * DIGEST:]


def resume(state, child: bytes, right: bytes) -> bytes:
    """The digest of a parent whose hash had reached ``state`` before ``child``."""
    state = state.copy()
    state.update(child)
    state.update(right)
    return state.hexdigest().encode()


def build_levels(nodes: list[bytes], size: int, tier_levels: int) -> list[list[Parent]]:
    """Parents by level above ``nodes``: one tier, or up to a single parent if they are all ``size`` nodes of their tree."""
    levels: list[list[Parent]] = []
    while len(nodes) > 1 or size > ARITY ** tier_levels and len(levels) < tier_levels:
        levels.append([Parent.of(nodes[at:at + ARITY]) for at in range(0, len(nodes), ARITY)])
        nodes = [parent.digest for parent in levels[-1]]
    return levels


def path_of(slot: int, levels: list[list[Parent]]) -> list[tuple[Parent, int]]:
    """The parents above a node and its slot in each."""
    path = []
    for parents in levels:
        slot, child = divmod(slot, ARITY)
        path.append((parents[slot], child))
    return path


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are cut into ranges, which are counted, so that no tree is sorted in one task.
    """
    rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    ranged = rows.sparkSession.read.parquet(folder)
    trees = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "range").count().select(
        "tree", "range", F.sum("count").over(trees).alias("size"),
        (F.sum("count").over(trees.orderBy("range")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return (ranged.withColumn("place", place).join(counts, ["tree", "range"])
            .withColumn("position", F.col("before") + F.col("place")).drop("range", "place", "before"))


def climb(nodes: DataFrame, folder: str, tier_levels: int) -> DataFrame:
    """``tree, position, top, path``: each node's path of siblings to the top of its tree.

    ``nodes`` have ``tree, position, size, digest``, where ``size`` counts the nodes of the tree.
    """
    def group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        digests = [d.encode() for d in rows.digest]
        levels = build_levels(digests, rows["size"].iloc[0], tier_levels)
        paths = [[{"left": p.left(s), "right": p.right(s)} for p, s in path_of(i, levels)] for i in range(len(rows))]
        top = (levels[-1][0].digest if levels else digests[0]).decode()
        return pd.DataFrame({"tree": rows.tree, "position": rows.position, "size": rows["size"], "top": top, "path": paths})

    tiers, spark, neighbours = [], nodes.sparkSession, ARITY ** tier_levels
    above = (F.col("position") / neighbours).cast("long")
    while not tiers or tiers[-1].where(F.col("size") > neighbours).head(1):
        path = f"{folder}/tier-{len(tiers)}"
        (nodes.groupBy("tree", above.alias("above"))
         .applyInPandas(group, f"tree string, position long, size long, top string, path {PATH}").write.parquet(path))
        tiers.append(spark.read.parquet(path))
        nodes = tiers[-1].groupBy("tree", above.alias("position")).agg(
            F.ceil(F.first("size") / neighbours).alias("size"), F.first("top").alias("digest"))
    climbed = tiers[0].withColumn("above", above)
    for tier in tiers[1:]:
        higher = tier.select("tree", F.col("position").alias("above"), F.col("top").alias("higher"),
                             F.col("path").alias("more"), above.alias("next"))
        climbed = climbed.join(higher, ["tree", "above"]).select(
            "tree", "position", F.col("higher").alias("top"), F.concat("path", "more").alias("path"), F.col("next").alias("above"))
    return climbed.select("tree", "position", "top", "path")


def check_against_manifest(leaves: DataFrame, folder: str, tier_levels: int = 4) -> DataFrame:
    """Build the manifest of ``leaves`` in ``folder`` and check a claim about each of them.

    ``leaves`` have ``doc_id, lang, leaf, claimed``: the digest of the row and another one that is
    claimed for it; a null claim repeats the row's own. Returned for each: ``doc_id, leaf, subroot``
    (of its language), ``root``, ``proof_sha256`` (of its siblings, from the leaf's up to the
    root's, left to right), ``folded_root`` (what the claim and the siblings lead to) and
    ``verified``, whether that is the root.

    Rows without a language have a tree of their own, which comes first. Rows without an id come
    first in theirs, and equal ids are ordered by their digests. An empty table has no result.
    """
    spark, neighbours = leaves.sparkSession, ARITY ** tier_levels
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))  # sorts before any language
    rows = leaves.select("doc_id", "leaf", "claimed", tree.alias("tree"))
    placed = numbered(rows, ["doc_id", "leaf"], f"{folder}/leaves")

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        digests = [d.encode() for d in rows.leaf]
        levels = build_levels(digests, rows["size"].iloc[0], tier_levels)
        return pd.DataFrame([{
            "tree": rows.tree.iloc[0], "position": rows.position.iloc[0] // neighbours, "leaves_in_tree": rows["size"].iloc[0],
            "digest": (levels[-1][0].digest if levels else digests[0]).decode(),
            "doc_ids": [None if pd.isna(i) else int(i) for i in rows.doc_id], "leaves": list(rows.leaf), "claims": list(rows.claimed)}])

    (placed.groupBy("tree", (F.col("position") / neighbours).cast("long").alias("group"))
     .applyInPandas(group, """tree string, position long, leaves_in_tree long, digest string,
                              doc_ids array<long>, leaves array<string>, claims array<string>""")
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")
    in_tree = climb(groups.select("tree", "position", "digest", F.ceil(F.col("leaves_in_tree") / neighbours).alias("size")), f"{folder}/trees", tier_levels)
    subroots = in_tree.groupBy("tree").agg(F.first("top").alias("subroot"))
    listed = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "subroot"), ["name"], f"{folder}/subroots")
    listed.write.parquet(f"{folder}/listed")
    listed = spark.read.parquet(f"{folder}/listed")
    joined = climb(listed.select("tree", "position", "size", F.col("subroot").alias("digest")), f"{folder}/root", tier_levels)
    of_tree = listed.join(joined.drop("tree"), "position").select(
        F.col("name").alias("tree"), "subroot", F.col("top").alias("root"), F.col("path").alias("more"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                digests = [d.encode() for d in row.leaves]
                levels = build_levels(digests, row.leaves_in_tree, tier_levels)
                higher = [(hashlib.sha256(p["left"]), p["right"]) for p in row.path]
                siblings_above = b"".join(p["left"] + p["right"] for p in row.path)
                proofs, folded = [], []
                for slot, (leaf, claim) in enumerate(zip(digests, row.claims)):
                    path = path_of(slot, levels)
                    siblings = b"".join(part for p, s in path for part in (p.left(s), p.right(s)))
                    proofs.append(hashlib.sha256(siblings + siblings_above).hexdigest())
                    node = leaf if claim is None else claim.encode()
                    for parent, child in path:
                        node = resume(parent.states[child], node, parent.right(child))
                    for state, right in higher:
                        node = resume(state, node, right)
                    folded.append(node.decode())
                yield pd.DataFrame({"doc_id": pd.array(list(row.doc_ids), "Int64"), "leaf": row.leaves, "subroot": row.subroot,
                                    "root": row.root, "proof_sha256": proofs, "folded_root": folded})

    whole = (groups.join(in_tree.drop("top"), ["tree", "position"]).join(of_tree, "tree")
             .select("leaves_in_tree", "doc_ids", "leaves", "claims", "subroot", "root", F.concat("path", "more").alias("path")))
    found = whole.mapInPandas(check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
