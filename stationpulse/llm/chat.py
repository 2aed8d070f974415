"""Chat conversations as training text, with a template that can be read back.

A turn is written as ``### role: text</turn>`` and a newline. What is written is
parsed at once by the template's grammar; a turn that does not come back as it
was holds a control string and is escaped, so every conversation can be
recovered from its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.llm.expressions import let

HEAD, COLON, END = "### ", ": ", "</turn>\n"
LEARNED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    """Puts a backslash into each control string and before each backslash."""
    return F.regexp_replace(text, r"\\|(?<=:) |(?<=<)/turn>", r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(HEAD), role, F.lit(COLON), text, F.lit(END))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    def turn(segment: Column) -> Column:
        role = F.substring_index(segment, COLON, 1)
        return F.struct(_unescape(F.substr(role, F.lit(len(HEAD) + 1))).alias("role"),
                        _unescape(F.substr(segment, F.length(role) + len(COLON) + 1)).alias("text"))

    return F.transform(_segments(formatted), turn)


def _segments(formatted: Column) -> Column:
    return let(F.split(formatted, END, -1), lambda parts: F.slice(parts, F.lit(1), F.size(parts) - 1))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return let(_segments(formatted), lambda segments: F.array_join(F.transform(loss_mask, lambda span: _unescape(
        F.substr(F.get(segments, span["turn"]), span["start"] + 1, span["length"]))), ""))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Formats each conversation as one text.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, a row per turn. Returns
    ``conv_id``, ``formatted`` and ``loss_mask``: the spans that a model learns
    to write, which are the texts of assistant turns. A span has ``turn`` (from
    0), ``start`` and ``length`` in code points of that turn's part of the text.

    Rows stand in order of ``turn`` (null first), equal ones by role and text.
    Null roles and texts are empty; rows without ``conv_id`` are one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain, escaped = F.struct(role, text), F.struct(_escape(role), _escape(text))
    fits = parse_chat(_written(role, text)) == source
    turns = conversations.select("conv_id", "turn", role.alias("role"), F.when(fits, plain).otherwise(escaped).alias("safe"))
    turns = turns.select("conv_id", F.struct(
        "turn", "role", F.col("safe.col2").alias("text"), F.length("safe.col1").alias("name_length"),
        _written(F.col("safe.col1"), F.col("safe.col2")).alias("written")).alias("row"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    spans = F.transform("rows", lambda row, i: F.when(row["role"] == LEARNED_ROLE, F.struct(
        i.alias("turn"), (row["name_length"] + len(HEAD + COLON)).alias("start"), F.length(row["text"]).alias("length"))))
    return ordered.select("conv_id", F.array_join(F.transform("rows", lambda row: row["written"]), "").alias("formatted"),
                          F.array_compact(spans).alias("loss_mask"))
