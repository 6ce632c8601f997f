"""Erasure of an account from the stored posts and from all results that counted them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagpulse.functions.windows import window_end, window_start
from tagpulse.operators import posts as P
from tagpulse.plans.posts import topic_records
from tagpulse.plans.recovery import PostTables, create_post_tables, days_of
from tagpulse.session import checkpoint_root, run_folder


def belongs_to(account: str | None) -> Column:
    """Whether a record names ``account`` as its author or in its message key; never for None."""
    name = F.lit(account).cast("string")
    named = (F.col("user_id") == name) | (F.col("msg_key").cast("string") == name)
    return F.coalesce(named, F.lit(False))


def busiest_account(posts: DataFrame) -> str | None:
    """The account with the most ``posts``, ties to the smallest; None if no post names one."""
    counted = posts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    top = counted.orderBy(F.desc("n"), "user_id").first()
    return top and top.user_id


def erase_from(tables: PostTables, account: str | None) -> DataFrame:
    """Remove the records of ``account`` from posts and quarantine, and correct counts and summaries.

    Broken records go by their message key, so none is left behind. The posts are written last:
    until then they tell what is left to do, so the job can be repeated after a failure at any
    point, and once it is done, again changes nothing. Only days with such records are rewritten.

    Replaced folders that ``tables`` itself has written are removed, so no older version of them
    can be read. Those of earlier runs stay, and are for the storage's own retention to remove.

    Returned is a row per window that loses posts: ``removed_posts``, and the summary of those left.
    """
    checkpoint_root(tables.spark)
    mine = belongs_to(account)

    def held(days: list | None = None) -> DataFrame:
        records = tables.quarantine(days).withColumn("msg_value", F.col("raw_value"))
        return P.decode_posts(records, ("user_id",), keep=tables.quarantine([]).columns)

    arrived = days_of(held().where(mine), "broker_ts")
    if arrived:
        tables.write("quarantine", held(arrived).where(~mine).drop("user_id", "event_time"), "broker_ts", arrived)
    removed = (tables.posts().where(mine).groupBy(window_start(F.col("event_time")).alias("window_start"))
               .agg(F.count(F.lit(1)).alias("removed_posts")).checkpoint())
    days = days_of(removed, "window_start")
    if days:
        left = tables.posts(days).where(~mine)
        tables.recount(days, left)
        tables.write("posts", left, "event_time", days)
    tables.remove_replaced()
    none = F.lit(0).cast("bigint")
    return (removed.join(tables.summaries(days).drop("window_end"), "window_start", "left")
            .select("window_start", window_end(F.col("window_start")).alias("window_end"), "removed_posts",
                    F.coalesce("total_tweets", none).alias("total_tweets"),
                    F.coalesce("unique_hashtags", none).alias("unique_hashtags"), "most_popular_hashtag"))


def erase_account(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the account with the most posts from tables of the whole topic."""
    tables = create_post_tables(topic_records(spark, folder), run_folder(spark, "erase_account"))
    return erase_from(tables, busiest_account(tables.posts()))
