"""Reports over the stored per-micro-batch tag count table.

``log`` has columns processed_at, hashtag, tag_count, window_start,
window_end, one row per (micro-batch, tag). Tags compare exactly as stored.
Some output names are kept for compatibility with stored reports: on
per-micro-batch rows, ``windows_appeared`` and ``unique_hashtags`` count rows.

All rankings use a total order (ties broken by tag or time) so results are
reproducible, and single-row answers are global aggregates (a partial
``min``/``max`` per task, then one merge), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagpulse.functions.windows import WINDOW, utc_day, window_end
from tagpulse.operators.windows import ranked_head

EMPTY_TAG = "None"


def count_log_window_totals(log: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per-micro-batch deltas collapsed to one total per (window_start, hashtag)."""
    return (log.groupBy("window_start", "hashtag")
            .agg(F.coalesce(F.sum("tag_count"), F.lit(0)).cast("bigint").alias("count"),
                 F.count(F.lit(1)).alias("batches"))
            .select("window_start", window_end(F.col("window_start"), size).alias("window_end"),
                    "hashtag", "count", "batches"))


def tag_window_stats(log: DataFrame) -> DataFrame:
    """Per tag: number of rows and the peak single count."""
    return log.groupBy("hashtag").agg(F.count(F.lit(1)).alias("windows_appeared"),
                                      F.max("tag_count").alias("max_count"))


def top_tags_by_peak(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags with the highest single count (nulls last, then tag)."""
    order = [F.desc_nulls_last("max_count"), F.asc("hashtag")]
    return ranked_head(tag_window_stats(log), order, k)


def window_activity(log: DataFrame) -> DataFrame:
    """Per stored (window_start, window_end): rows and the peak single count."""
    return log.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("unique_hashtags"),
        F.max("tag_count").alias("max_hashtag_count"))


def most_active_windows(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stored windows with the most rows."""
    order = [F.desc("unique_hashtags"), F.asc_nulls_last("window_start"), F.asc_nulls_last("window_end")]
    return ranked_head(window_activity(log), order, k)


def tag_trend_series(log: DataFrame) -> DataFrame:
    """Peak single count per (window_start, hashtag)."""
    return log.groupBy("window_start", "hashtag").agg(F.max("tag_count").alias("count"))


def tag_trend_head(log: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` rows of the trend series by window, then count, then tag."""
    order = [F.asc_nulls_last("window_start"), F.desc_nulls_last("count"), F.asc("hashtag")]
    return ranked_head(tag_trend_series(log), order, k).select(
        "rank", "window_start", "hashtag", "count")


def tag_totals(log: DataFrame) -> DataFrame:
    """Total mentions per tag over every row (null when all counts are null)."""
    return log.groupBy("hashtag").agg(F.sum("tag_count").cast("bigint").alias("total_count"))


def _leader(value: str) -> F.Column:
    """min over (value is null, -value, hashtag): largest value, nulls last, then tag."""
    return F.min(F.struct(F.col(value).isNull().alias("missing"),
                          (-F.col(value)).alias("neg"),
                          F.col("hashtag").alias("tag")))


def leading_tag_by_total(log: DataFrame) -> DataFrame:
    """One row: the tag with the most summed mentions; 'None' when the log is empty."""
    return (tag_totals(log).agg(_leader("total_count").alias("top"))
            .select(F.coalesce(F.col("top.tag"), F.lit(EMPTY_TAG)).alias("top_hashtag"),
                    (-F.col("top.neg")).cast("bigint").alias("total_count")))


def leading_tag_by_peak(log: DataFrame) -> DataFrame:
    """One row: rank 1 of :func:`top_tags_by_peak`; 'None' when the log is empty."""
    return (tag_window_stats(log).agg(_leader("max_count").alias("top"))
            .select(F.coalesce(F.col("top.tag"), F.lit(EMPTY_TAG)).alias("top_hashtag"),
                    (-F.col("top.neg")).cast("int").alias("max_count")))


def count_log_digest(log: DataFrame) -> DataFrame:
    """One row: number of log rows and the leading tag by summed mentions.

    Both come from one pass: per-tag row counts and sums, then one global fold.
    """
    per_tag = log.groupBy("hashtag").agg(F.count(F.lit(1)).alias("rows"),
                                         F.sum("tag_count").alias("total_count"))
    return (per_tag.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_records"),
                        _leader("total_count").alias("top"))
            .select("total_records",
                    F.coalesce(F.col("top.tag"), F.lit(EMPTY_TAG)).alias("top_hashtag")))


def compacted(log: DataFrame, size: str = WINDOW) -> DataFrame:
    """Rows of the same window and tag as one: their summed count and latest ``processed_at``.

    The latest times of different windows are those of different rows, so (processed_at, hashtag)
    stays unique.
    """
    return (log.groupBy("window_start", "hashtag")
            .agg(F.max("processed_at").alias("processed_at"), F.sum("tag_count").alias("tag_count"))
            .select("processed_at", "hashtag", "tag_count", "window_start",
                    window_end(F.col("window_start"), size).alias("window_end")))


def days_to_compact(log: DataFrame, allowed_lateness: str, size: str = WINDOW) -> DataFrame:
    """Closed days (``day``) of ``log`` that :func:`compacted` would change.

    A day is closed once the newest ``processed_at`` of the whole log is ``allowed_lateness`` past its end.
    """
    newest = log.agg(F.max("processed_at")).first()[0]
    end = F.to_timestamp(F.date_add("day", 1)) + F.expr(f"INTERVAL {allowed_lateness}")
    fits = F.col("window_end").eqNullSafe(window_end(F.col("window_start"), size))
    groups = (log.withColumn("day", utc_day(F.col("window_start"))).where(end <= F.lit(newest))
              .groupBy("day", "window_start", "hashtag").agg(F.count(F.lit(1)).alias("rows"), F.min(fits).alias("fits")))
    return groups.where((F.col("rows") > 1) | ~F.col("fits")).select("day").distinct()
