"""Event-time window aggregates over posts.

``posts`` is a DataFrame with ``event_time`` (non-null) and ``hashtags``
(array<string>, may be null or hold nulls), one row per post; see
:func:`tagpulse.operators.posts.timed_posts`. Every aggregate here is a
partial (map-side) plus final aggregation, so a tag that appears in a fifth of
all posts is pre-summed in each task before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagpulse.functions.windows import WINDOW, utc_day, window_end, window_start


def ranked_head(df: DataFrame, order: list, k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (a per-task top-k,
    then a merge of k rows per task); the rank is numbered over those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), "*")


def tag_mentions(posts: DataFrame, size: str = WINDOW) -> DataFrame:
    """One row per non-null tag occurrence: (window_start, hashtag)."""
    return (posts
            .select(window_start(F.col("event_time"), size).alias("window_start"),
                    F.explode("hashtags").alias("hashtag"))
            .where(F.col("hashtag").isNotNull()))


def hashtag_window_counts(posts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Mentions of each tag in each window; tags compared exactly as written."""
    return (tag_mentions(posts, size)
            .groupBy("window_start", "hashtag")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("window_start", window_end(F.col("window_start"), size).alias("window_end"),
                    "hashtag", "count"))


def window_post_totals(posts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Posts per window, untagged posts included."""
    return (posts.groupBy(window_start(F.col("event_time"), size).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("total_tweets"))
            .select("window_start", window_end(F.col("window_start"), size).alias("window_end"),
                    "total_tweets"))


def window_tag_groups(posts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per window and tag: ``mentions``, and ``posts``, which add up to the posts of the window.

    Groups over ``posexplode_outer``: a post is counted once, on its element 0 or on its
    single null row when the array is null or empty; the null-tag group holds untagged posts.
    """
    rows = posts.select(window_start(F.col("event_time"), size).alias("window_start"),
                        F.posexplode_outer("hashtags").alias("pos", "hashtag"))
    return (rows.groupBy("window_start", "hashtag")
            .agg(F.count("hashtag").alias("mentions"),
                 F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("posts")))


def window_tag_profile(posts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per window: post total, exact distinct tags and leading tag, in one scan.

    Folds the (window, tag) rows of :func:`window_tag_groups` per window; the
    leading tag is ``min(struct(-count, tag))``: highest count, then the
    smallest tag in code point order.
    """
    per_tag = window_tag_groups(posts, size)
    top = F.min(F.when(F.col("hashtag").isNotNull(),
                       F.struct((-F.col("mentions")).alias("neg"), F.col("hashtag").alias("tag"))))
    return (per_tag.groupBy("window_start")
            .agg(F.sum("posts").alias("total_tweets"),
                 F.count("hashtag").alias("unique_hashtags"),
                 top.alias("top"))
            .select("window_start", window_end(F.col("window_start"), size).alias("window_end"),
                    "total_tweets", "unique_hashtags",
                    F.col("top.tag").alias("most_popular_hashtag")))


def window_summary(posts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Recomputed window summary: total_tweets, unique_hashtags, most_popular_hashtag."""
    return window_tag_profile(posts, size)


def window_distinct_tags(posts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Exact distinct tags per window holding a post (0 when no tags)."""
    return window_tag_profile(posts, size).select("window_start", "unique_hashtags")


def window_distinct_tags_approx(posts: DataFrame, size: str = WINDOW,
                                rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct-tag estimate per window (relative std dev ``rsd``).

    Each task builds one sketch per window and only sketches are shuffled, so
    the cost does not grow with the number of distinct tags.
    """
    return (posts.select(window_start(F.col("event_time"), size).alias("window_start"),
                         F.explode_outer("hashtags").alias("hashtag"))
            .groupBy("window_start")
            .agg(F.approx_count_distinct("hashtag", rsd).alias("unique_hashtags_approx")))


def window_distinct_tag_arrays(posts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Distinct whole tag arrays per window: order matters, [] counts, null does not."""
    return (posts.select(window_start(F.col("event_time"), size).alias("window_start"),
                         F.col("hashtags"))
            .distinct()
            .groupBy("window_start")
            .agg(F.count("hashtags").alias("distinct_arrays")))


def top_tag_per_window(counts: DataFrame) -> DataFrame:
    """Leading tag of each window from (window_start, hashtag, count) rows.

    Highest count wins, ties go to the smallest tag in code point order.
    """
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("hashtag").alias("tag")))
    return (counts.groupBy("window_start").agg(top.alias("top"))
            .select("window_start", F.col("top.tag").alias("most_popular_hashtag"),
                    (-F.col("top.neg")).alias("top_count")))


def top_tags_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` leading tags of each window, ranked 1..k (count desc, tag asc).

    The row_number filter lets Spark insert a WindowGroupLimit before the
    shuffle, so each task sends at most ``k`` rows per window.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc("hashtag"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "hashtag", "count"))


def busiest_windows(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` windows with the most posts (ties: earlier window first)."""
    return ranked_head(totals, [F.desc("total_tweets"), F.asc("window_start")], k).select(
        "rank", "window_start", "window_end", "total_tweets")


def daily_tag_counts(posts: DataFrame) -> DataFrame:
    """Mentions of each tag per UTC day of event time."""
    return (posts.select(utc_day(F.col("event_time")).alias("day"),
                         F.explode("hashtags").alias("hashtag"))
            .where(F.col("hashtag").isNotNull())
            .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("mentions")))
