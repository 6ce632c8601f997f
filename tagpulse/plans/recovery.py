"""Posts and quarantine as stored tables with their results, and the repair of quarantined posts.

The four tables are kept in parts by UTC day; see :func:`tagpulse.sources.store.commit_parts`. The
quarantine is by day of arrival, the others by event time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse import schemas
from tagpulse.functions.windows import utc_day
from tagpulse.operators import posts as P
from tagpulse.operators import windows as W
from tagpulse.operators.recovery import repaired_posts
from tagpulse.plans.posts import topic_records
from tagpulse.session import checkpoint_root, run_folder
from tagpulse.sources.store import commit_parts, current_folders, read_parts, remove_folder


@dataclass(frozen=True)
class PostTables:
    """The tables of posts, quarantined records, window counts and window summaries below one folder."""

    spark: SparkSession
    root: str
    made: set[str] = field(default_factory=set, compare=False)  # folders that this object has written

    def _read(self, name: str, schema, days: list | None = None) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/{name}", schema, "day", days)

    def posts(self, days: list | None = None) -> DataFrame:
        return self._read("posts", schemas.STORED_POST_SCHEMA, days)

    def quarantine(self, days: list | None = None) -> DataFrame:
        return self._read("quarantine", schemas.QUARANTINE_SCHEMA, days)

    def counts(self, days: list | None = None) -> DataFrame:
        return self._read("counts", schemas.WINDOW_COUNT_SCHEMA, days)

    def summaries(self, days: list | None = None) -> DataFrame:
        return self._read("summaries", schemas.SUMMARY_SCHEMA, days)

    def write(self, name: str, rows: DataFrame, time: str, replaces: list | None = None) -> None:
        """Commit ``rows`` to a table by the day of ``time``; see ``commit_parts`` for ``replaces``."""
        self.made.update(commit_parts(rows.withColumn("day", utc_day(F.col(time))), f"{self.root}/{name}", "day", replaces))

    def remove_replaced(self) -> None:
        """Remove the folders that this object has written and that no table holds any more."""
        current = {f for name in ("posts", "quarantine", "counts", "summaries") for f in current_folders(self.spark, f"{self.root}/{name}")}
        for folder in self.made - current:
            remove_folder(self.spark, folder)
            self.made.remove(folder)

    def recount(self, days: list, posts: DataFrame | None = None) -> None:
        """Replace counts and summaries of ``days`` by those of ``posts``, else of their stored posts."""
        posts = (self.posts(days) if posts is None else posts).select("event_time", "hashtags")
        self.write("counts", W.hashtag_window_counts(posts), "window_start", days)
        self.write("summaries", W.window_summary(posts), "window_start", days)


def days_of(rows: DataFrame, time: str) -> list:
    return [r.day for r in rows.select(utc_day(F.col(time)).alias("day")).distinct().collect()]


def create_post_tables(records: DataFrame, root: str) -> PostTables:
    """The four tables of the topic records, below ``root``."""
    tables = PostTables(records.sparkSession, root)
    tables.write("posts", P.timed_posts(records, schemas.POST_FIELDS, keep=(*P.RECORD_KEY, "broker_ts", "msg_key")), "event_time", [])
    tables.write("quarantine", P.quarantine_bad_messages(records, keep=("msg_key",)), "broker_ts", [])
    tables.recount(days_of(tables.posts(), "event_time"))
    return tables


def recover_posts(tables: PostTables) -> DataFrame:
    """Repair quarantined posts, and add them to the posts, counts and summaries.

    The quarantine is the list of what is left to do, so it is written last. Until then, posts that
    were already added are not added again, and counts and summaries are taken from the posts. So the
    job can be repeated after a failure at any point, and once it is done, again changes nothing.

    Returned is a row per window and tag of the repaired posts: ``previous_count``, ``added_count``
    and their sum ``count``.
    """
    checkpoint_root(tables.spark)
    repaired = repaired_posts(tables.quarantine()).checkpoint()
    days = days_of(repaired, "event_time")
    if days:
        stored = tables.posts(days).select(*P.RECORD_KEY)
        tables.write("posts", repaired.join(stored, P.RECORD_KEY, "left_anti").select(tables.posts([]).columns), "event_time")
        tables.recount(days)
        arrived = days_of(repaired, "broker_ts")
        left = tables.quarantine(arrived).join(repaired.select(*P.RECORD_KEY), P.RECORD_KEY, "left_anti")
        tables.write("quarantine", left, "broker_ts", arrived)
    added = W.hashtag_window_counts(repaired).withColumnRenamed("count", "added_count")
    return (tables.counts(days).join(added.drop("window_end"), ["window_start", "hashtag"])
            .select("window_start", "window_end", "hashtag", (F.col("count") - F.col("added_count")).alias("previous_count"),
                    "added_count", "count"))


def recover_quarantined_posts(spark: SparkSession, folder: str) -> DataFrame:
    return recover_posts(create_post_tables(topic_records(spark, folder), run_folder(spark, "recover_quarantined_posts")))
