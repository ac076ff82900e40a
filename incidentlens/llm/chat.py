"""Format conversations as training examples, one for each assistant turn.

A turn is ``### role``, a new line, its text, ``</turn>`` and a new line.
These marks cannot occur inside a text: where one would, a backslash and a
letter stand for its first character, and ``unescape`` restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """``text`` (null: empty) without the template's marks: no ``###`` and no ``</turn>`` is left."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"\\(?=[bhln])", r"\\b")
    return F.regexp_replace(F.regexp_replace(text, "#(?=##)", r"\\h"), "<(?=/turn>)", r"\\l")


def unescape(text: Column) -> Column:
    for mark, plain in ((r"\l", "<"), (r"\h", "#"), (r"\n", "\n"), (r"\b", "\\")):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: the conversation up to it, of which only that reply is trainable.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; returns ``conv_id``,
    ``example`` (position of the reply in the conversation, from 1), ``text``
    and the trainable span ``loss_start`` to ``loss_end`` (characters from 0,
    end exclusive). If no assistant speaks last, one more row holds the whole
    conversation and trains nothing. Rows are taken by turn, null turns
    first, equal turns by role and text; repeated rows are turns of their own
    and null ids make one conversation.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(r"\n"))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"))
    held = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    wanted = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.element_at("turns", i)["role"] == ASSISTANT) | (i == F.size("turns")))
    last = F.element_at("turns", F.col("example"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("example") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    cut = held.select("conv_id", "turns", F.explode(wanted).alias("example")).select(
        "conv_id", "example", F.concat(before, last["head"]).alias("context"), last["body"].alias("reply"), (last["role"] == ASSISTANT).alias("trained"))
    start = F.char_length("context")
    return cut.select("conv_id", "example", F.concat("context", "reply", F.lit(CLOSE)).alias("text"), start.alias("loss_start"),
                      F.when(F.col("trained"), start + F.char_length("reply")).otherwise(start).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.filter(F.split(text, CLOSE), lambda x: x != "")
    return F.transform(parts, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(x, r"\A[^\n]*\n", "")).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: a digest of all turns and one of all trainable text, per conversation."""
    examples = training_examples(conversations)
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    found = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.array_sort(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    found = found.select("conv_id", read_turns(F.col("whole")).alias("turns"), F.array_join("replies.reply", "").alias("loss"), "formatted_chars")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
