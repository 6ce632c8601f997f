"""Jobs that write result tables: summary refresh, count merge, backfill, daily export.

Stored tables given as inputs are read-only here; each job first creates its
own copy of the target table in a fresh run folder (as a deployment would
create the table if absent), then applies its write to that copy and returns
the table as read back after the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tagpulse.functions.windows import utc_day
from tagpulse.operators import count_log as C
from tagpulse.operators import merge as M
from tagpulse.operators import windows as W
from tagpulse.operators.lateness import WATERMARK_DELAY
from tagpulse.plans.count_log import stored_counts
from tagpulse.plans.posts import counted_posts
from tagpulse.plans.reports import stream_summaries
from tagpulse.schemas import COUNT_TABLE_SCHEMA, SUMMARY_SCHEMA
from tagpulse.session import checkpoint_root, run_folder
from tagpulse.sources.store import (clear_day_partitions, commit_parts, read_day_partitioned, read_partitions,
                                    read_parts, write_day_partitions)

WINDOW_COUNTS_BY_DAY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("day", T.DateType()),
])
COUNT_COLUMNS = ["window_start", "window_end", "hashtag", "count"]

# The backfill range of the registered backfill job, [start, end) in UTC.
BACKFILL_START = dt.datetime(2025, 3, 10)
BACKFILL_END = dt.datetime(2025, 3, 12)


def commit_summaries(summaries: DataFrame, table: str, replaces: list) -> None:
    """Write window summaries to a table that is kept in parts by UTC day, replacing these days."""
    commit_parts(summaries.withColumn("day", utc_day(F.col("window_start"))), table, "day", replaces)


def refresh_summaries(spark: SparkSession, summary_table: str, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed summaries into the summary table at ``summary_table``.

    Every metric of a recomputed window is replaced; other windows are kept. Only the days with
    recomputed windows are read and written, and they become current together.
    """
    checkpoint_root(spark)
    recomputed = recomputed.checkpoint()
    days = [r.day for r in recomputed.select(utc_day(F.col("window_start")).alias("day")).distinct().collect()]
    stored = read_parts(spark, summary_table, SUMMARY_SCHEMA, "day", days)
    commit_summaries(M.upsert(stored, recomputed, ["window_start"]), summary_table, days)
    return read_parts(spark, summary_table, SUMMARY_SCHEMA)


def refresh_window_summaries(spark: SparkSession, folder: str) -> DataFrame:
    table = f"{run_folder(spark, 'refresh_window_summaries')}/window_summaries"
    commit_summaries(stream_summaries(spark, folder), table, [])
    return refresh_summaries(spark, table, W.window_summary(counted_posts(spark, folder)))


def merge_counts(spark: SparkSession, totals_table: str, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed (window, tag) counts into the totals table; only count changes.

    The table is partitioned by UTC day of window_start, and only the days with recomputed
    windows are read and rewritten. Their new content is checkpointed before the write.
    """
    checkpoint_root(spark)
    recomputed = recomputed.checkpoint()
    days = [r.day for r in recomputed.select(utc_day(F.col("window_start")).alias("day")).distinct().collect()]
    stored = read_partitions(spark, totals_table, "day", days, WINDOW_COUNTS_BY_DAY)
    merged = M.merge_count_totals(stored, recomputed).withColumn("day", utc_day(F.col("window_start")))
    write_day_partitions(merged.checkpoint(), totals_table)
    return read_day_partitioned(spark, totals_table, WINDOW_COUNTS_BY_DAY).select(*COUNT_COLUMNS)


def stored_totals_by_day(spark: SparkSession, folder: str, job: str) -> str:
    """A fresh totals table for ``job``, by UTC day, filled from the stored count table."""
    table = f"{run_folder(spark, job)}/count_totals"
    totals = C.count_log_window_totals(stored_counts(spark, folder)).select(*COUNT_COLUMNS)
    write_day_partitions(totals.withColumn("day", utc_day(F.col("window_start"))), table)
    return table


def merge_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    table = stored_totals_by_day(spark, folder, "merge_count_totals")
    return merge_counts(spark, table, W.hashtag_window_counts(counted_posts(spark, folder)))


def backfill_counts(spark: SparkSession, totals_table: str, posts: DataFrame,
                    start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Recount the windows of [start, end) from ``posts`` and replace them in the table.

    The totals table is partitioned by UTC day of window_start; only the days
    the range touches are rewritten. The new content of those days is
    checkpointed before the write, so the write never reads the partitions it
    replaces.
    """
    checkpoint_root(spark)
    stored = read_day_partitioned(spark, totals_table, WINDOW_COUNTS_BY_DAY)
    recomputed = W.hashtag_window_counts(posts.where(M.in_range(F.col("event_time"), start, end)))
    rows = M.backfill_rows(stored, recomputed, start, end).checkpoint()
    written = {r.day for r in rows.select("day").distinct().collect()}
    write_day_partitions(rows, totals_table)
    emptied = [d for d in M.days_of_range(start, end) if d not in written]
    clear_day_partitions(spark, totals_table, emptied, T.StructType(WINDOW_COUNTS_BY_DAY.fields[:4]))
    return read_day_partitioned(spark, totals_table, WINDOW_COUNTS_BY_DAY).select(*COUNT_COLUMNS)


def backfill_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    table = stored_totals_by_day(spark, folder, "backfill_window_counts")
    return backfill_counts(spark, table, counted_posts(spark, folder), BACKFILL_START, BACKFILL_END)


def export_counts_by_day(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write window tag counts partitioned by UTC day, replacing only the days written."""
    write_day_partitions(counts.withColumn("day", utc_day(F.col("window_start"))), path)
    return read_day_partitioned(spark, path, WINDOW_COUNTS_BY_DAY).select("day", *COUNT_COLUMNS)


def export_window_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'export_window_counts_by_day')}/window_counts"
    return export_counts_by_day(spark, W.hashtag_window_counts(counted_posts(spark, folder)), path)


def append_counts(spark: SparkSession, table: str, counted: DataFrame) -> None:
    """Add the count rows of a micro-batch to a count table that is kept in parts by UTC day.

    Micro-batches come in order, so a day that already has a row as new as the batch has this batch,
    as it was or merged with others. A batch that is replayed is therefore not counted twice.
    """
    counted = counted.select(*COUNT_TABLE_SCHEMA.fieldNames()).withColumn("day", utc_day(F.col("window_start")))
    stored = read_parts(spark, table, COUNT_TABLE_SCHEMA, "day", [r.day for r in counted.select("day").distinct().collect()])
    known = stored.groupBy(utc_day(F.col("window_start")).alias("known_day")).agg(F.max("processed_at").alias("newest"))
    fresh = counted.join(known, F.col("day").eqNullSafe(F.col("known_day")), "left").where(F.col("newest").isNull() | (F.col("processed_at") > F.col("newest")))
    commit_parts(fresh.select(counted.columns), table, "day")


def compact_counts(spark: SparkSession, table: str) -> DataFrame:
    """Merge the rows of closed days in the count table at ``table``: one row per window and tag.

    Only days that change are written, and they replace the stored ones together. Rows that arrive
    later for such a day are merged by the next run.
    """
    log = read_parts(spark, table, COUNT_TABLE_SCHEMA)
    days = [r.day for r in C.days_to_compact(log, WATERMARK_DELAY).collect()]
    if days:
        merged = C.compacted(read_parts(spark, table, COUNT_TABLE_SCHEMA, "day", days))
        commit_parts(merged.withColumn("day", utc_day(F.col("window_start"))), table, "day", days)
    return read_parts(spark, table, COUNT_TABLE_SCHEMA)


def compact_count_log(spark: SparkSession, folder: str) -> DataFrame:
    table = f"{run_folder(spark, 'compact_count_log')}/tag_counts"
    commit_parts(stored_counts(spark, folder).withColumn("day", utc_day(F.col("window_start"))), table, "day", [])
    return compact_counts(spark, table)
