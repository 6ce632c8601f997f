"""Chat formatting: every assistant turn becomes a training example of its own.

An example is the conversation up to and including one assistant turn, and only that reply is
trainable. A turn is written as ``### role``, its text and ``</turn>``, each on its own line.
Control strings inside a text get a backslash, which :func:`unescape` takes away again, so that
no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE = "### ", "</turn>"
_CONTROL = rf"(?:{OPEN}|{CLOSE})"


def escape(text: Column) -> Column:
    """``text`` with one more backslash before each control string."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{_CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{_CONTROL})", "$1")


def _write_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _read_role(written: Column) -> Column:
    # a doubled backslash is set aside first, so that its second half starts no line break
    aside = F.replace(written, F.lit("\\\\"), F.lit("\n"))
    return F.replace(F.translate(F.replace(aside, F.lit("\\n"), F.lit("\r\n")), "\n", "\\"),
                     F.lit("\r\\"), F.lit("\n"))


def prefix_target_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, example, text, loss_start, loss_chars``.

    Takes ``conv_id, turn, role, text``; further columns are ignored. Turns are ordered by
    ``turn``, nulls first, and equal turn numbers by role and text; repeated rows are repeated
    turns. A null role or text is empty. ``text`` holds all turns so far, and the loss mask
    covers the ``loss_chars`` characters after the first ``loss_start``: the escaped reply.
    Turns after the last reply come as one more example without any trainable character, so
    that the examples hold the whole conversation. Rows without ``conv_id`` are one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn"), _write_role(role).alias("role"), escape(text).alias("text"))
    turns = (conversations.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (
        (F.element_at("turns", i)["role"] == "assistant") | (i == last)))
    written = F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(f"\n{CLOSE}\n")))
    target = F.element_at("turns", F.col("end"))
    examples = (turns.select("conv_id", "turns", written.alias("written"),
                             F.posexplode(ends).alias("example", "end"))
                .select("conv_id", "example",
                        F.array_join(F.slice("written", 1, F.col("end")), "").alias("text"),
                        F.char_length(target["text"]).alias("reply"),
                        (target["role"] == "assistant").alias("trainable")))
    return examples.select(
        "conv_id", "example", "text",
        (F.char_length("text") - F.col("reply") - len(f"\n{CLOSE}\n")).alias("loss_start"),
        F.when(F.col("trainable"), F.col("reply")).otherwise(0).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of ``role, text``, unescaped."""
    turns = F.split(text, f"\n{CLOSE}\n")
    opened = F.slice(turns, F.lit(1), F.size(turns) - 1)
    return F.transform(opened, lambda t: F.struct(
        _read_role(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text and loss mask.

    ``turns_sha256`` covers role, line break, text and line break of every turn, and
    ``loss_sha256`` all trainable text in order.
    """
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    whole = (examples.withColumn("reply", reply).groupBy("conv_id")
             .agg(F.max_by("text", "example").alias("text"),
                  F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
                  F.sum(F.char_length("text")).alias("formatted_chars")))
    read = whole.select("conv_id", "formatted_chars", read_turns(F.col("text")).alias("turns"),
                        F.array_join("replies.reply", "").alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"), "formatted_chars")
