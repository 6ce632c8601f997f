"""Digests and reconciliation between stored stream output and batch recomputation.

Single-row results are global aggregates. Two single-row results are put
side by side by a union and a one-group aggregate (each column is non-null
in exactly one input), which avoids a cartesian join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tagpulse.functions.codec import time_text
from tagpulse.functions.windows import utc_day
from tagpulse.operators.count_log import EMPTY_TAG, count_log_digest


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames with distinct columns."""
    columns = [c for f in frames for c in f.columns]
    if len(set(columns)) != len(columns):
        raise ValueError(f"column names repeat: {columns}")
    types = {f.name: f.dataType for fr in frames for f in fr.schema.fields}
    padded = [fr.select(*[F.col(c) if c in fr.columns else F.lit(None).cast(types[c]).alias(c)
                          for c in columns]) for fr in frames]
    stacked = reduce(DataFrame.unionByName, padded)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def stream_digest(log: DataFrame, summaries: DataFrame) -> DataFrame:
    """Count-table rows, leading tag by summed mentions, and summarised windows."""
    windows = summaries.agg(F.count(F.lit(1)).alias("window_count"))
    return side_by_side(count_log_digest(log), windows).select(
        "total_records", "top_hashtag", "window_count")


def latest_batch_digest(digests: DataFrame) -> DataFrame:
    """The most recent digest: greatest finished_at, ties to the greatest run_id."""
    latest = F.max(F.struct("finished_at", "run_id", "total_records", "top_hashtag",
                            "execution_time"))
    return digests.agg(latest.alias("d")).select(
        F.col("d.total_records").cast("bigint").alias("total_records"),
        F.col("d.top_hashtag").alias("top_hashtag"),
        F.col("d.execution_time").cast("double").alias("execution_time"))


def compare_digests(stream: DataFrame, batch: DataFrame, at=None) -> DataFrame:
    """Stream digest beside a batch digest, with agreement flags.

    ``at`` fixes the report time (a timestamp Column); by default the
    current time. ``same_top_hashtag`` is exact, case-sensitive equality.
    """
    s = stream.select(F.struct("total_records", "top_hashtag", "window_count").alias("streaming"))
    b = batch.select(F.struct("total_records", "top_hashtag", "execution_time").alias("batch"))
    clock = at if at is not None else F.current_timestamp()
    return side_by_side(s, b).select(
        time_text(clock).alias("timestamp"), "streaming", "batch",
        F.struct((F.col("streaming.total_records") == F.col("batch.total_records"))
                 .alias("same_record_count"),
                 (F.col("streaming.top_hashtag") == F.col("batch.top_hashtag"))
                 .alias("same_top_hashtag")).alias("comparison"))


def digest_run_stats(digests: DataFrame) -> DataFrame:
    """Per UTC day of finished_at: runs, mean and max seconds, largest table, empty runs."""
    return digests.groupBy(utc_day(F.col("finished_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("execution_time").alias("mean_seconds"),
        F.max("execution_time").cast("double").alias("max_seconds"),
        F.max("total_records").cast("bigint").alias("max_records"),
        F.count(F.when(F.col("top_hashtag") == EMPTY_TAG, 1)).alias("empty_runs"))


def count_drift(logged: DataFrame, recomputed: DataFrame) -> DataFrame:
    """(window_start, hashtag) keys whose stored total and recomputed count differ.

    ``logged`` and ``recomputed`` have window_start, hashtag, count. A full
    outer join on the key: both sides are hash-partitioned by it, so no key
    group is larger than one row per side.
    """
    lg = logged.select("window_start", "hashtag", F.col("count").alias("logged_count"),
                       F.lit(True).alias("_l"))
    rc = recomputed.select("window_start", "hashtag", F.col("count").alias("recomputed_count"),
                           F.lit(True).alias("_r"))
    status = (F.when(F.col("_r").isNull(), F.lit("only_logged"))
              .when(F.col("_l").isNull(), F.lit("only_recomputed"))
              .when(~F.col("logged_count").eqNullSafe(F.col("recomputed_count")), F.lit("differs")))
    return (lg.join(rc, ["window_start", "hashtag"], "full_outer")
            .select("window_start", "hashtag", status.alias("status"),
                    F.col("logged_count").cast("bigint").alias("logged_count"),
                    F.col("recomputed_count").cast("bigint").alias("recomputed_count"))
            .where(F.col("status").isNotNull()))


SUMMARY_METRICS = ("total_tweets", "unique_hashtags", "most_popular_hashtag")


def summary_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Windows where stored and recomputed summaries disagree (null equals null)."""
    st = stored.select("window_start", *[F.col(c).alias(f"s_{c}") for c in SUMMARY_METRICS],
                       F.lit(True).alias("_s"))
    rc = recomputed.select("window_start", *[F.col(c).alias(f"r_{c}") for c in SUMMARY_METRICS],
                           F.lit(True).alias("_r"))
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")) for c in SUMMARY_METRICS])
    status = (F.when(F.col("_r").isNull(), F.lit("only_stored"))
              .when(F.col("_s").isNull(), F.lit("only_recomputed"))
              .when(differs, F.lit("differs")))
    return (st.join(rc, "window_start", "full_outer")
            .select("window_start", status.alias("status"),
                    F.col("s_total_tweets").cast("bigint").alias("stored_total_tweets"),
                    F.col("r_total_tweets").cast("bigint").alias("recomputed_total_tweets"),
                    F.col("s_unique_hashtags").cast("bigint").alias("stored_unique_hashtags"),
                    F.col("r_unique_hashtags").cast("bigint").alias("recomputed_unique_hashtags"),
                    F.col("s_most_popular_hashtag").alias("stored_most_popular"),
                    F.col("r_most_popular_hashtag").alias("recomputed_most_popular"))
            .where(F.col("status").isNotNull()))


def summary_log_consistency(summaries: DataFrame, log_totals: DataFrame) -> DataFrame:
    """Does each stored summary's top tag lead its window in the stored count totals?"""
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("hashtag").alias("tag")))
    per_window = log_totals.groupBy("window_start").agg(
        top.alias("top"), F.count(F.lit(1)).alias("log_tags"))
    return (summaries.select("window_start", "most_popular_hashtag")
            .join(per_window, "window_start", "left")
            .select("window_start", "most_popular_hashtag",
                    F.col("top.tag").alias("log_top_hashtag"),
                    F.coalesce("log_tags", F.lit(0)).cast("bigint").alias("log_tags"))
            .withColumn("consistent",
                        F.col("most_popular_hashtag").eqNullSafe(F.col("log_top_hashtag"))))
