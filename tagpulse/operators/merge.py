"""Keyed upserts and range backfills, as DataFrame operators.

:func:`upsert` is the merge step only; writing the merged rows back is done
by :mod:`tagpulse.sources.store` (whole-table swap or per-day partitions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from tagpulse.functions.windows import WINDOW, utc_day, window_end


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           update: list[str] | None = None) -> DataFrame:
    """Rows of ``target`` merged with ``source`` on ``keys``.

    A key present in ``source`` takes the source's ``update`` columns (all
    non-key columns by default), even when the source value is null; its
    other columns keep the target's values. Keys only in one side keep that
    side's row. ``source`` must hold at most one row per key. The result has
    ``target``'s columns, and merging the same source again changes nothing.
    """
    others = [c for c in target.columns if c not in keys]
    update = others if update is None else list(update)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in others], F.lit(True).alias("_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in others if c in source.columns],
                      F.lit(True).alias("_s"))
    merged = t.join(s, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(F.col("_s"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in source.columns:
            out.append(F.when(F.col("_t"), F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return merged.select(*out)


def merge_count_totals(totals: DataFrame, recomputed: DataFrame, size: str = WINDOW) -> DataFrame:
    """Collapsed count totals upserted with recomputed counts; only ``count`` is replaced."""
    target = totals.select("window_start", "window_end", "hashtag", F.col("count").cast("bigint"))
    merged = upsert(target, recomputed.select("window_start", "hashtag", "count"),
                    ["window_start", "hashtag"], update=["count"])
    return merged.select("window_start", window_end(F.col("window_start"), size).alias("window_end"),
                         "hashtag", "count")


def days_of_range(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """UTC calendar days that overlap [start, end)."""
    last = (end - dt.timedelta(microseconds=1)).date()
    days, d = [], start.date()
    while d <= last:
        days.append(d)
        d += dt.timedelta(days=1)
    return days


def utc_instant(ts: dt.datetime) -> F.Column:
    """A timestamp literal; naive datetimes are read as UTC (the session time zone)."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp")


def in_range(col: F.Column, start: dt.datetime, end: dt.datetime) -> F.Column:
    return (col >= utc_instant(start)) & (col < utc_instant(end))


def backfill_rows(stored: DataFrame, recomputed: DataFrame, start: dt.datetime,
                  end: dt.datetime) -> DataFrame:
    """New content of the days touched by [start, end).

    ``stored`` is the day-partitioned totals table (with ``day``); its rows of
    the touched days outside the range are kept, rows inside are replaced by
    ``recomputed`` rows inside the range, even where the recomputation lacks
    a stored tag.
    """
    days = days_of_range(start, end)
    cols = ["window_start", "window_end", "hashtag", "count"]
    keep = stored.where(F.col("day").isin(days) & ~in_range(F.col("window_start"), start, end))
    fresh = recomputed.where(in_range(F.col("window_start"), start, end)).select(*cols)
    return (keep.select(*cols).unionByName(fresh)
            .withColumn("day", utc_day(F.col("window_start"))))
