"""Seeded stand-in posts in the producer's payload shape: a distributed load generator.

Every value is a hash of (seed, post_id, purpose), so a post does not depend
on which task computes it. Event times need a running sum of random gaps;
it is computed per fixed block of post ids (a window per block) plus the
sum of all earlier blocks, so no task holds more than one block and the
result is the same for any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagpulse.functions.codec import time_text

# The producer's fixed vocabularies: 27 tags (two in upper case), 10 places
# and 10 post templates, where {tags} stands for the '#'-prefixed tags.
TAGS = ["tech", "programming", "AI", "datascience", "bigdata", "spark", "kafka",
        "python", "java", "streaming", "analytics", "cloud", "ML", "database",
        "news", "trending", "fashion", "sports", "music", "movies", "food",
        "travel", "health", "fitness", "education", "science", "environment"]
PLACES = ["New York", "San Francisco", "Los Angeles", "Chicago", "Seattle",
          "Boston", "Austin", "Denver", "Miami", "Washington DC"]
TEMPLATES = [
    "Just shared my thoughts on {tags}",
    "Can't believe what's happening with {tags}",
    "Everyone should know about {tags}",
    "Amazing developments in {tags}",
    "Here's my take on {tags}",
    "Learning more about {tags} today",
    "Excited to explore {tags}",
    "What do you think about {tags}?",
    "Interesting perspective on {tags}",
    "Breaking news about {tags}",
]
USERS = 100            # user1 .. user100
MAX_TAGS = 5           # 1 to 5 distinct tags per post
MAX_LIKES, MAX_RETWEETS = 1000, 300
GAP_MS = (100, 500)    # consecutive posts 0.1 to 0.5 s apart
BLOCK = 100_000        # post ids per running-sum block


def _draw(seed: int, purpose: str, modulus: int, *extra) -> F.Column:
    """Deterministic draw in [0, modulus) from (seed, post_id, purpose, extra)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("post_id"), F.lit(purpose), *extra),
                  F.lit(modulus))


def synthetic_posts(spark: SparkSession, n: int, seed: int,
                    start: dt.datetime = dt.datetime(2025, 3, 1)) -> DataFrame:
    """``n`` posts with ids 0..n-1 in the producer's shape, reproducible from ``seed``."""
    ids = spark.range(n).withColumnRenamed("id", "post_id")
    tag_pool = F.array(*[F.lit(t) for t in TAGS])
    scored = F.transform(F.sequence(F.lit(0), F.lit(len(TAGS) - 1)), lambda i: F.struct(
        F.xxhash64(F.lit(seed), F.col("post_id"), F.lit("tag"), i).alias("score"), i.alias("i")))
    k = _draw(seed, "tag_count", MAX_TAGS) + 1
    tags = F.transform(F.slice(F.array_sort(scored), 1, k),
                       lambda s: F.element_at(tag_pool, s["i"] + 1))
    template = F.element_at(F.array(*[F.lit(t) for t in TEMPLATES]),
                            (_draw(seed, "template", len(TEMPLATES)) + 1).cast("int"))
    content = F.replace(template, F.lit("{tags}"),
                        F.array_join(F.transform("hashtags", lambda t: F.concat(F.lit("#"), t)), " "))
    gap = F.when(F.col("post_id") == 0, F.lit(0)).otherwise(
        _draw(seed, "gap", GAP_MS[1] - GAP_MS[0] + 1) + GAP_MS[0])

    posts = (ids.withColumn("hashtags", tags)
             .withColumn("gap_ms", gap)
             .withColumn("block", F.floor(F.col("post_id") / BLOCK)))
    block_sums = posts.groupBy("block").agg(F.sum("gap_ms").alias("block_ms"))
    offsets = block_sums.select(
        "block", F.coalesce(F.sum("block_ms").over(
            Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("offset_ms"))
    in_block = F.sum("gap_ms").over(Window.partitionBy("block").orderBy("post_id")
                                    .rowsBetween(Window.unboundedPreceding, 0))
    start_us = int((start.replace(tzinfo=dt.timezone.utc) if start.tzinfo is None else start)
                   .timestamp() * 1_000_000)
    at = F.timestamp_micros(F.lit(start_us) + (F.col("offset_ms") + F.col("elapsed_ms")) * 1000)
    return (posts.withColumn("elapsed_ms", in_block)
            .join(offsets, "block")
            .select("post_id",
                    F.concat(F.lit("user"), (_draw(seed, "user", USERS) + 1).cast("string"))
                    .alias("user_id"),
                    time_text(at).alias("timestamp"),
                    content.alias("content"),
                    "hashtags",
                    F.element_at(F.array(*[F.lit(p) for p in PLACES]),
                                 (_draw(seed, "place", len(PLACES)) + 1).cast("int")).alias("location"),
                    _draw(seed, "likes", MAX_LIKES + 1).cast("int").alias("likes"),
                    _draw(seed, "retweets", MAX_RETWEETS + 1).cast("int").alias("retweets")))
