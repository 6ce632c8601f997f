"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node reachable.

    Every round links each node to its smallest neighbour, and its other neighbours to that one,
    until all links lead to their component's smallest node. No
    round gathers a node's neighbours in one place. Rounds are written to ``folder``, so that a
    lost executor costs one round at most.
    """
    spark = links.sparkSession
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    for number in range(1_000_000):
        path = f"{folder}/round-{number}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        before, state = state, current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # a node and all its neighbours move to its smallest neighbour
        moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = moved.union(smallest).where("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    tops = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
