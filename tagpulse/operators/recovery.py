"""Repair of quarantined posts whose time was written in another known format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.functions.codec import parse_event_time
from tagpulse.operators.posts import BAD_TIME, RECORD_KEY, decode_posts

# What a time must look like, and the pattern that reads it. Both are UTC.
KNOWN_FORMATS = (
    (r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
    (r"\A\d\d/\d\d/\d{4} \d\d:\d\d\z", "dd/MM/yyyy HH:mm"),
)


def repaired_time(text: Column) -> Column:
    """The time in ``text`` if it has exactly one of the known formats and names a real time, else null."""
    return F.coalesce(*[F.when(text.rlike(form), parse_event_time(text, pattern)) for form, pattern in KNOWN_FORMATS])


def repaired_posts(quarantine: DataFrame) -> DataFrame:
    """The quarantined records that only lacked a readable time, as posts; other fields stay as decoded."""
    bad = quarantine.where(F.col("reason") == BAD_TIME).withColumnRenamed("raw_value", "msg_value")
    posts = decode_posts(bad, keep=(*RECORD_KEY, "broker_ts", "msg_key")).withColumn("event_time", repaired_time(F.col("timestamp")))
    return posts.where(F.col("event_time").isNotNull())
