"""Trend signals over window tag counts and posts.

``counts`` is the output of :func:`tagpulse.operators.windows.hashtag_window_counts`
(window_start, window_end, hashtag, count); ``posts`` as in that module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagpulse.functions.tags import normalized_tag
from tagpulse.functions.windows import WINDOW, utc_day, window_start
from tagpulse.operators.windows import ranked_head


def tag_momentum(counts: DataFrame, size: str = WINDOW) -> DataFrame:
    """Each tag's count against its count one window earlier (0 when absent).

    Every (window, tag, count) row also emits a copy shifted one window
    later as that window's previous count; one aggregate on (window, tag)
    then lines the two up. No self-join: the counts are computed once and
    shuffled once more, spread over all (window, tag) keys.
    """
    shifted = F.col("window_start") + F.expr(f"INTERVAL {size}")
    both = F.array(
        F.struct(F.col("window_start").alias("w"), F.col("count").alias("cur"),
                 F.lit(0).cast("bigint").alias("prev"), F.lit(True).alias("present")),
        F.struct(shifted.alias("w"), F.lit(0).cast("bigint").alias("cur"),
                 F.col("count").cast("bigint").alias("prev"), F.lit(False).alias("present")))
    return (counts.select("hashtag", F.explode(both).alias("r"))
            .groupBy(F.col("r.w").alias("window_start"), "hashtag")
            .agg(F.sum("r.cur").alias("count"), F.sum("r.prev").alias("prev_count"),
                 F.max("r.present").alias("present"))
            .where("present")
            .select("window_start", "hashtag", F.col("count").cast("bigint").alias("count"),
                    F.col("prev_count").cast("bigint").alias("prev_count"),
                    (F.col("count") - F.col("prev_count")).cast("bigint").alias("change")))


def tag_lifespan(counts: DataFrame) -> DataFrame:
    """Per tag: first and last window, active windows and total mentions."""
    return counts.groupBy("hashtag").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count(F.lit(1)).alias("active_windows"),
        F.sum("count").cast("bigint").alias("mentions"))


def tag_share_per_window(counts: DataFrame) -> DataFrame:
    """Each tag's share of all mentions in its window.

    One shuffle on window_start; a window's partition holds one row per tag
    used in it, bounded by the tag vocabulary, not by the number of posts.
    """
    total = F.sum("count").over(Window.partitionBy("window_start"))
    return counts.select("window_start", "hashtag",
                         (F.col("count") / total).cast("double").alias("share"))


def tag_pair_counts(posts: DataFrame) -> DataFrame:
    """Posts using each unordered pair of distinct tags (tag_a < tag_b).

    Pairs are formed inside each post from its sorted set of tags, so the
    work is bounded by the post's own array; hot pairs are pre-summed in each
    task before the shuffle.
    """
    tags = posts.select(F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))).alias("tags"))
    firsts = tags.select("tags", F.posexplode("tags").alias("position", "tag_a"))
    later = F.slice("tags", F.col("position") + 2, F.size("tags"))
    return (firsts.select("tag_a", F.explode(later).alias("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))


def tag_mention_totals(posts: DataFrame) -> DataFrame:
    """Mentions per tag over the whole input."""
    return (posts.select(F.explode("hashtags").alias("hashtag"))
            .where(F.col("hashtag").isNotNull())
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("mentions")))


def approx_top_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tags with their mention estimates.

    The estimate is the exact count: a partial count per task and a final
    merge shuffle one row per distinct tag per task, which stays small
    because the tag vocabulary does not grow with the volume of posts. It
    therefore meets any stated error bound, and ties go to the smaller tag.
    """
    order = [F.desc("mentions"), F.asc("hashtag")]
    return ranked_head(tag_mention_totals(posts), order, k).select(
        "rank", "hashtag", F.col("mentions").alias("est_mentions"))


def tag_spelling_variants(mentions: DataFrame) -> DataFrame:
    """Normal forms written with two or more distinct exact spellings.

    ``mentions`` has one row per tag occurrence in column ``hashtag``. The
    mentions are first counted per exact spelling, so the normalisation UDF
    only sees the distinct spellings, and each normal form's spelling list is
    bounded by how many ways one tag is written.
    """
    spellings = mentions.groupBy("hashtag").agg(F.count(F.lit(1)).alias("mentions"))
    normal = spellings.withColumn("normalized_tag", normalized_tag(F.col("hashtag")))
    return (normal.where(F.col("normalized_tag").isNotNull() & (F.col("normalized_tag") != ""))
            .groupBy("normalized_tag")
            .agg(F.array_sort(F.collect_list("hashtag")).alias("spellings"),
                 F.sum("mentions").cast("bigint").alias("mentions"))
            .where(F.size("spellings") >= 2))


BASELINE_WINDOWS = 96  # a day of 15-minute windows
BOARD_SIZE = 10


def tag_accounts(posts: DataFrame, *place: Column) -> DataFrame:
    """Distinct accounts that used each tag, in its normal form, at each ``place``.

    Accounts are first made distinct with the account in the key, so that no task gathers all
    accounts of a popular tag; then one small count per task is added up.
    """
    names = [f"_place{i}" for i in range(len(place))]
    uses = (posts.where(F.col("user_id").isNotNull())
            .select(*[c.alias(n) for c, n in zip(place, names)], "user_id", F.explode("hashtags").alias("hashtag"))
            .where(F.col("hashtag").isNotNull())
            .select(*names, "user_id", normalized_tag(F.col("hashtag")).alias("normalized_tag"))
            .where(F.col("normalized_tag") != ""))
    return uses.distinct().groupBy(*names, "normalized_tag").agg(F.count(F.lit(1)).alias("accounts"))


def window_number(window: Column) -> Column:
    return F.floor(F.unix_seconds(window) / 900)


def trend_scores(counted: DataFrame) -> DataFrame:
    """``counted``, the accounts of each tag and window, with ``score``: 96 times the rise above the last 96 windows.

    A window without the tag counts as 0 in the baseline. The sum runs over a range of window
    numbers, so absent windows need no rows. Whole numbers keep the comparison of rises exact.
    """
    before = Window.partitionBy("normalized_tag").orderBy(window_number(F.col("window_start"))).rangeBetween(-BASELINE_WINDOWS, -1)
    earlier = F.coalesce(F.sum("accounts").over(before), F.lit(0))
    return (counted.withColumn("earlier", earlier)
            .withColumn("score", BASELINE_WINDOWS * F.col("accounts") - F.col("earlier")))


def leading_rises(scores: DataFrame, board: list[str], k: int = BOARD_SIZE) -> DataFrame:
    """The ``k`` tags with the highest positive ``score`` of each ``board``, with their ``rank``."""
    order = Window.partitionBy(*board).orderBy(F.desc("score"), F.asc("normalized_tag"))
    return (scores.where(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k))


def trending_tags(posts: DataFrame) -> DataFrame:
    """Per window, the ten tags whose number of accounts rose most above their last 24 hours.

    ``posts`` have event_time, user_id and hashtags. Accounts count once per window, so a busy one
    makes no trend.
    """
    return trend_board(tag_accounts(posts, window_start(F.col("event_time"))).withColumnRenamed("_place0", "window_start"))


def trend_board(counted: DataFrame) -> DataFrame:
    """The board of :func:`trending_tags` from ``window_start, normalized_tag, accounts``."""
    return leading_rises(trend_scores(counted), ["window_start"]).select(
        "window_start", "rank", "normalized_tag", "accounts",
        (F.col("earlier") / BASELINE_WINDOWS).alias("baseline"), (F.col("score") / BASELINE_WINDOWS).alias("rise"))


def board_entries(board: DataFrame) -> DataFrame:
    """The rows of a trend board whose tags were on the board of none of the 96 windows before."""
    before = (Window.partitionBy("normalized_tag").orderBy(window_number(F.col("window_start")))
              .rangeBetween(-BASELINE_WINDOWS, -1))
    return board.withColumn("earlier", F.count(F.lit(1)).over(before)).where("earlier = 0").drop("earlier")


def local_trends(posts: DataFrame) -> DataFrame:
    """Per day and place, the ten tags used by more accounts than their use everywhere suggests.

    ``posts`` have event_time, user_id, location and hashtags. Of the accounts that post in a place,
    as many are expected to use a tag as of all accounts of the day; an account counts once per place.
    """
    here = posts.where(F.col("user_id").isNotNull() & F.col("location").isNotNull())
    day = utc_day(F.col("event_time"))
    used = tag_accounts(here, day, F.col("location")).withColumnsRenamed({"_place0": "day", "_place1": "location"})
    posting = (here.select(day.alias("day"), "location", "user_id").distinct()
               .groupBy("day", "location").agg(F.count(F.lit(1)).alias("posting")))
    posting = posting.withColumn("of_day", F.sum("posting").over(Window.partitionBy("day")))
    everywhere = F.sum("accounts").over(Window.partitionBy("day", "normalized_tag"))
    # products of counts, exact as decimals
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scores = (used.withColumn("everywhere", everywhere).join(posting, ["day", "location"])
              .withColumn("share", exact("everywhere") * exact("posting"))
              .withColumn("score", exact("accounts") * exact("of_day") - F.col("share")))
    return leading_rises(scores, ["day", "location"]).select(
        "day", "location", "rank", "normalized_tag", "accounts",
        (F.col("share").cast("double") / F.col("of_day")).alias("expected"),
        (F.col("score").cast("double") / F.col("of_day")).alias("excess"))


def daily_tag_engagement(posts: DataFrame) -> DataFrame:
    """Per day and tag: posts, accounts, likes and reposts, and the place of most of the posts.

    ``posts`` have event_time, user_id, location, likes, retweets and hashtags. Each post gives a
    row for its account and one for its place. These are added up per account and per place, which
    spreads a popular tag over many tasks, and only then per tag.
    """
    tags = F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))
    none = F.lit(0).cast("bigint")

    def side(name: str, value: str, likes: Column, retweets: Column) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(value).alias("value"), likes.alias("likes"), retweets.alias("retweets"))

    sides = F.array(side("account", "user_id", F.coalesce("likes", none), F.coalesce("retweets", none)),
                    side("place", "location", none, none))
    rows = (posts.select(utc_day(F.col("event_time")).alias("day"), F.explode(tags).alias("hashtag"), sides.alias("sides"))
            .select("day", "hashtag", F.inline("sides")))
    parts = rows.groupBy("day", "hashtag", "side", "value").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("likes"), F.sum("retweets").alias("retweets"))
    by_account, named = F.col("side") == "account", F.col("value").isNotNull()
    top = F.min(F.when(~by_account & named, F.struct((-F.col("posts")).alias("neg"), F.col("value").alias("place"))))
    return (parts.groupBy("day", "hashtag")
            .agg(F.sum(F.when(by_account, F.col("posts"))).alias("posts"), F.count(F.when(by_account & named, 1)).alias("accounts"),
                 F.sum("likes").alias("likes"), F.sum("retweets").alias("retweets"), top.alias("top"))
            .select("day", "hashtag", "posts", "accounts", "likes", "retweets", F.col("top.place").alias("top_location")))
