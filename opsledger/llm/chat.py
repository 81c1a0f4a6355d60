"""Format conversations for training: one example for each assistant turn.

An example holds the formatted turns up to and including one reply, and only that reply
is trainable: ``target_start`` and ``target_length`` mark it in ``text``, in characters.
A turn reads ``### role: text</turn>`` and a line end. Inside roles and texts a backslash
is doubled and another one breaks up every string that marks turns, so that no text can
pass for a turn and ``read_turns`` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLIES = "assistant"
OPEN, BETWEEN, CLOSE = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` with doubled backslashes, and ``###`` and ``</turn>`` broken up by one."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.regexp_replace(doubled, "#(?=##)", r"#\\"), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    """The text before it was escaped."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per assistant turn: conversation, ``example``, ``text``, ``target_start``, ``target_length``.

    ``example`` is the reply's position in its conversation. Turns after the last reply,
    or a conversation without one, give a last example with nothing to train on, so that
    no turn is lost. NULL roles and texts count as empty; rows that share a turn number are
    ordered by role and text, repeated rows all stay, and rows with a NULL conversation
    form one. Every example repeats its context, so a conversation's examples take room
    with the square of its length; they are made one at a time from its turns.
    """
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    head = F.replace(escape(by), F.lit(BETWEEN), F.lit(":\\ "))
    rows = turns.select(
        F.col(conversation).alias("of"),
        F.struct(F.col(turn).alias("turn"), by.alias("role"), said.alias("said"), head.alias("head"), escape(said).alias("body")).alias("one"))
    whole = rows.groupBy("of").agg(F.sort_array(F.collect_list("one")).alias("all"))
    lines = F.transform("all", lambda x: F.concat(F.lit(OPEN), x.head, F.lit(BETWEEN), x.body, F.lit(CLOSE)))
    each = whole.select("of", lines.alias("lines"), F.posexplode("all").alias("example", "one"))
    trained = F.col("one.role") == REPLIES
    each = each.where(trained | (F.col("example") == F.size("lines") - 1))
    context = F.array_join(F.slice("lines", F.lit(1), F.col("example") + 1), "")
    length = F.length("one.body")
    return each.select(
        F.col("of").alias(conversation), "example", context.alias("text"),
        (F.length(context) - length - len(CLOSE)).alias("target_start"), F.when(trained, length).otherwise(0).alias("target_length"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of ``role`` and ``text``."""
    lines = F.filter(F.split(text, CLOSE), lambda x: x != "")

    def read(line: Column) -> Column:
        end = F.instr(line, BETWEEN)
        return F.struct(unescape(F.substring(line, F.lit(len(OPEN) + 1), end - len(OPEN) - 1)).alias("role"),
                        unescape(F.substring(line, end + len(BETWEEN), F.length(line))).alias("text"))

    return F.transform(lines, read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    ``turns_sha256`` covers role and text of every turn, each with a line end, and
    ``loss_sha256`` the trainable texts one after another.
    """
    examples = reply_examples(turns)
    target = unescape(F.expr("substring(text, target_start + 1, target_length)"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", target.alias("target")))).alias("targets"))
    read = read.select("conv_id", read_turns(F.col("longest")).alias("turns"), "formatted_chars",
                       F.array_join(F.col("targets.target"), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"))
