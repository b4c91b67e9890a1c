"""Chat formatting: one training text per conversation, with a loss mask.

A text starts each message with its role and puts a mark between the turns that
the message merges::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Control strings open with ``<|`` and a letter. Inside roles and turns every
``<|`` is written ``<||``, so text cannot pass for a control string and reads
back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Stands for a line break inside a role, whose line it would end.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    """Rewrite ``text`` so that it holds no control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are sorted by turn (null first), and equal ones by role and text. Adjacent
    turns of one role become one message. Null roles and texts are empty, and
    repeated rows are turns of their own. Returns conv_id, formatted, and
    segments: the formatted text in pieces (text, loss), where loss marks the
    turns of ``trained_role``, to train on.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))))
    talks = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    opens = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    talks = talks.withColumn("opens", opens)
    messages = F.transform("opens", lambda first, k: F.struct(
        F.element_at("turns", first)["role"].alias("role"),
        F.transform(F.slice("turns", first, F.coalesce(F.get("opens", k + 1), F.size("turns") + 1) - first),
                    lambda t: t["text"]).alias("texts")))
    talks = talks.select("conv_id", messages.alias("messages"))

    def piece(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def pieces(message: Column) -> Column:
        trained = message["role"] == trained_role
        said = F.flatten(F.transform(message["texts"], lambda text, k: F.array(
            piece(F.when(k == 0, F.lit("")).otherwise(F.lit(SEPARATOR))), piece(escape(text), trained))))
        head = piece(F.concat(F.lit(START), F.replace(escape(message["role"]), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n")))
        return F.concat(F.array(head), said, F.array(piece(F.lit(END))))

    talks = talks.select("conv_id", F.filter(
        F.flatten(F.transform("messages", pieces)), lambda p: p["loss"] | (p["text"] != "")).alias("segments"))
    return talks.select("conv_id", F.array_join(F.transform("segments", lambda p: p["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds, in order."""

    def turns(message: Column) -> Column:
        head = F.instr(message, "\n")  # the first line is the role's
        role = F.replace(F.substring(message, F.lit(1), head - 1), F.lit(ROLE_BREAK), F.lit("\n"))
        return F.transform(F.split(F.substring(message, head + 1, F.length(message)), r"<\|im_sep\|>", -1), lambda text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")))

    messages = F.split(formatted, r"<\|im_end\|>\n", -1)
    bodies = F.transform(F.slice(messages, 1, F.size(messages) - 1),
                         lambda m: F.substring(m, F.lit(len(START) + 1), F.length(m)))
    return F.flatten(F.transform(bodies, turns))
