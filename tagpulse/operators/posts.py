"""From raw topic records to posts: dedupe, decode, quarantine, unnest tags.

A topic record may be redelivered; copies share (msg_partition, msg_offset)
and are identical in every column, so each operator keeps one row per record.
Deduplication runs after the payload is decoded and projected to the columns
a job needs, so the shuffle moves slim rows, not multi-KB payloads, and it is
a hash aggregate spread evenly over the record key whatever the account or
tag skew of the posts.

The payload is parsed once per record: the decoded struct is projected on its
own, so the optimizer neither duplicates nor splits the JSON parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagpulse.functions.codec import parse_event_time, parse_payload, parsed_post, payload_text, post_field
from tagpulse.functions.windows import utc_day
from tagpulse.schemas import POST_FIELDS

RECORD_KEY = ["msg_partition", "msg_offset"]

# Quarantine reasons, in the order they are tested.
NO_VALUE, NOT_OBJECT, BAD_TIME = "no_value", "not_object", "bad_time"


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset).

    ``df`` must carry the record key and only columns derived from the record,
    so redelivered copies are equal rows and ``distinct`` keeps one of each.
    Unlike ``dropDuplicates`` on the key, this plans as a hash aggregate even
    when rows hold arrays.
    """
    missing = set(RECORD_KEY) - set(df.columns)
    if missing:
        raise ValueError(f"record key columns missing: {sorted(missing)}")
    return df.distinct()


def _decoded(records: DataFrame, fields, keep) -> DataFrame:
    """``keep``, the post ``fields`` and ``timestamp``, and ``is_object`` of each record.

    A ``timestamp`` that is not among ``fields`` is only good for reading the time: it is not
    checked for being a JSON string, since no other value has the form of a time.

    The parse is the generator of an ``inline`` over a one-element array.
    Filters on the decoded columns then stop right above it instead of being
    pushed into the scan as extra copies of the parse.
    """
    text = payload_text(F.col("msg_value"))
    parsed = records.select(*keep, text.alias("_text"), F.inline(F.array(parse_payload(text, {*fields, "timestamp"}))))
    post = parsed_post(F.col("parsed"), F.col("mark"))
    found = {"timestamp": post["timestamp"]} | {f: post_field(post, f, F.col("_text")) for f in fields}
    return parsed.select(*keep, *[found[f].alias(f) for f in found], post.isNotNull().alias("is_object"))


def decode_posts(records: DataFrame, fields=POST_FIELDS,
                 keep=("msg_partition", "msg_offset", "broker_ts")) -> DataFrame:
    """Decode each record's payload into post ``fields`` plus ``event_time``.

    Never fails on a bad record: see :func:`parse_payload`. ``event_time``
    is the ``timestamp`` text read as UTC when it matches
    ``yyyy-MM-dd HH:mm:ss`` exactly, else null. Records are not deduplicated.
    """
    decoded = _decoded(records, fields, keep)
    return decoded.select(*keep, *[decoded[f] for f in fields],
                          parse_event_time(decoded["timestamp"]).alias("event_time"))


def decode_post_messages(records: DataFrame) -> DataFrame:
    """Every distinct record decoded into the seven post fields and event_time."""
    return distinct_records(decode_posts(records))


def timed_posts(records: DataFrame, fields=("hashtags",),
                keep=("msg_partition", "msg_offset"), dedupe: bool = True) -> DataFrame:
    """Distinct decoded posts that have an event time: the input of every count.

    Only ``fields`` are decoded, the untimed rows are dropped before the
    deduplication shuffle, and late posts are kept. ``keep`` names the record
    columns carried along (the record key at least). ``dedupe=False`` leaves
    copies to the caller (a stream drops them with bounded state instead).
    """
    posts = decode_posts(records, fields, keep=keep).where(F.col("event_time").isNotNull())
    return distinct_records(posts) if dedupe else posts


def record_outcome(records: DataFrame, fields=("hashtags",)) -> DataFrame:
    """Per record row: decoded ``fields`` and the ``reason`` it is quarantined for.

    ``reason`` is null for a timed post.

    Reasons, first that applies: ``no_value`` (null or zero bytes),
    ``not_object`` (not one complete JSON object), ``bad_time`` (an object
    without a parseable event time).
    """
    keep = [c for c in records.columns if c not in fields]
    decoded = _decoded(records, fields, keep)
    event_time = parse_event_time(F.col("timestamp"))
    reason = (F.when(F.col("msg_value").isNull() | (F.length("msg_value") == 0), F.lit(NO_VALUE))
              .when(~F.col("is_object"), F.lit(NOT_OBJECT))
              .when(event_time.isNull(), F.lit(BAD_TIME)))
    return decoded.select(*keep, reason.alias("reason"), *fields)


def quarantine_bad_messages(records: DataFrame, keep=()) -> DataFrame:
    """Records that cannot become a timed post, with the reason, raw bytes and the columns in ``keep``."""
    bad = (record_outcome(records)
           .where(F.col("reason").isNotNull())
           .select("msg_partition", "msg_offset", "broker_ts", "reason",
                   F.col("msg_value").alias("raw_value"), *keep))
    return distinct_records(bad)


def explode_post_tags(posts: DataFrame) -> DataFrame:
    """One row per non-null tag occurrence with its 0-based array position.

    ``posts`` are decoded posts (one per record). Positions count null
    elements; tags are kept exactly as written.
    """
    return (posts
            .select("msg_partition", "msg_offset", "event_time",
                    F.posexplode("hashtags").alias("position", "hashtag"))
            .where(F.col("hashtag").isNotNull())
            .select("msg_partition", "msg_offset", "position", "hashtag", "event_time"))


def message_quality_report(records: DataFrame) -> DataFrame:
    """Daily counts of raw records by outcome (UTC day of broker time).

    Each record's outcome is computed before the shuffle, so the exchange on
    (partition, offset) carries five small columns. ``untagged`` means an
    object with a good time whose tag array is null, empty or all nulls.
    """
    tagged = F.coalesce(F.size(F.filter("hashtags", lambda t: t.isNotNull())) > 0, F.lit(False))
    outcome = F.coalesce(F.col("reason"),
                         F.when(tagged, F.lit("tagged")).otherwise(F.lit("untagged")))
    per_record = (record_outcome(records)
                  .select(*RECORD_KEY, utc_day(F.col("broker_ts")).alias("day"),
                          outcome.alias("outcome"))
                  .groupBy(*RECORD_KEY)
                  .agg(F.first("day").alias("day"), F.first("outcome").alias("outcome"),
                       F.count(F.lit(1)).alias("copies")))

    def n(name):
        return F.count(F.when(F.col("outcome") == name, 1)).alias(name)

    return (per_record.groupBy("day")
            .agg(F.sum("copies").alias("rows_read"), F.count(F.lit(1)).alias("records"),
                 n(NO_VALUE), n(NOT_OBJECT), n(BAD_TIME), n("untagged"), n("tagged"))
            .select("day", "rows_read", "records",
                    (F.col("rows_read") - F.col("records")).alias("redelivered"),
                    NO_VALUE, NOT_OBJECT, BAD_TIME, "untagged", "tagged"))
