"""JSON decoding and encoding of topic payloads, and time text.

All helpers return Column expressions built from Spark's own JSON and time
functions, so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from tagpulse.schemas import POST_FIELDS, POST_SCHEMA, post_schema

# The producer writes event times as zoneless text in this pattern; the
# session time zone (UTC) gives the instant.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TEXT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def payload_text(value: Column) -> Column:
    """Topic payload bytes as UTF-8 text."""
    return value.cast("string")


# What a JSON value other than a string looks like when it is read as text.
_OTHER_VALUE = r"(?s)^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|[\[{].*)$"
_OTHER_STARTS = tuple("-0123456789tf[{")


def parse_payload(text: Column, fields=POST_FIELDS) -> Column:
    """Strict parse of a JSON post: ``parsed``, the post and a closing mark in an array, and ``mark``.

    The parser stops at the end of the first value and would ignore what follows it. So the text is
    parsed as an element of a list, before a mark that holds the text's own hash. See
    :func:`parsed_post`, which gives the post only if the list holds just these two.
    """
    mark = F.xxhash64(text)
    post = T.StructType([*post_schema(fields).fields, T.StructField("_mark", T.LongType())])
    schema = T.StructType([T.StructField("parsed", T.ArrayType(post))])
    whole = F.concat(F.lit('{"parsed":['), text, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]}"))
    read = F.from_json(whole, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.struct(read["parsed"].alias("parsed"), mark.alias("mark"))


def parsed_post(parsed: Column, mark: Column) -> Column:
    """The post in what :func:`parse_payload` gives; null unless its text is one complete JSON object.

    A field of the wrong JSON type is null while the others are kept, except that text fields take
    any value (see :func:`post_field`); unknown fields are ignored.
    """
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["_mark"] == mark), F.get(parsed, F.lit(0)))


def post_field(post: Column, name: str, text: Column) -> Column:
    """Field ``name`` of a parsed post; a text field that is no JSON string in ``text`` is null.

    Only values that look like a number, a truth value or a nested value are looked up again. The
    steps stand in branches of their own, since Spark may evaluate all of a condition.
    """
    field = post[name]
    if not isinstance(POST_SCHEMA[name].dataType, T.StringType):
        return field
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant"))
    checked = F.when(kind != "STRING", F.lit(None)).otherwise(field)
    suspect = F.when(field.rlike(_OTHER_VALUE), checked).otherwise(field)
    return F.when(F.substring(field, 1, 1).isin(*_OTHER_STARTS), suspect).otherwise(field)


def parse_event_time(text: Column, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Event time from text in exactly ``pattern``; null otherwise (never raises)."""
    return F.try_to_timestamp(text, F.lit(pattern))


def time_text(ts: Column, pattern: str = TEXT_TIME_PATTERN) -> Column:
    """Timestamp as text in the session time zone; null stays null."""
    return F.date_format(ts, pattern)


def to_json_object(*cols: Column | str) -> Column:
    """Columns as one JSON object; null columns are written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def utf8(text: Column) -> Column:
    """Text as UTF-8 bytes (for message keys)."""
    return F.encode(text, "UTF-8")
