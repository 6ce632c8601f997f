"""Event-time window columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The job's window length: 15-minute tumbling windows aligned to the epoch.
WINDOW = "15 minutes"


def window_start(event_time: Column, size: str = WINDOW) -> Column:
    """Start of the tumbling window holding ``event_time``; [start, start + size)."""
    return F.window(event_time, size).start


def window_end(start: Column, size: str = WINDOW) -> Column:
    """End of the window that starts at ``start``, computed rather than read."""
    return start + F.expr(f"INTERVAL {size}")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(ts)
