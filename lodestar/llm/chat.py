"""Rebuild conversations from an event log and render them for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every turn is START role \n text END.
START, END = "<|im_start|>", "<|im_end|>\n"
_NEW_LINE = "<|nl|>"


def escape(text: Column) -> Column:
    """A backslash goes into every ``<|``, and one more into every ``<\\|``, ``<\\\\|``
    and so on, so that no text can hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message_id, position, role, text): the final messages of a log.

    ``events`` has conv_id, message_id, seq (order within the conversation),
    kind, role and text.  Per message, in order of seq: a ``delta`` appends its
    text, an ``edit`` replaces all text so far, a ``regenerate`` discards it.
    A message stands where its first event does and has the first role that an
    event names.  A null text is empty, a null role too, and null keys form
    groups of their own.

    An event that is delivered again, with the same conv_id, message_id and seq,
    counts once; of copies that differ, a delta comes before an edit, then the
    smaller text.  Events without a seq come first and all count.

    Messages are folded before conversations meet, so a long conversation's
    events spread over tasks.
    """
    event = F.struct("seq", (F.col("kind") != "delta").alias("resets"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("position"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("reset"),
        F.array_sort(F.collect_list(event)).alias("log"),
    )
    copy = lambda e, i: F.coalesce((i > 0) & (F.get("log", i - 1)["seq"] == e["seq"]), F.lit(False))
    final = F.filter("log", lambda e, i: (F.col("reset").isNull() | (e["seq"] >= F.col("reset"))) & ~copy(e, i))
    return folded.select(
        "conv_id", "message_id", "position", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text")
    )


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, segments): array<struct<text,loss>>, a row per conversation.

    The segments' texts, joined, are the formatted conversation; those with
    ``loss`` are what a model learns to write: the assistant's texts, without
    the template around them.  Control strings inside texts are escaped.
    """
    turns = F.array_sort(F.collect_list(F.struct("position", "message_id", "role", "text")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = lambda turn: F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_NEW_LINE))
    parts = lambda turn: F.array(
        segment(F.concat(F.lit(START), role(turn), F.lit("\n")), F.lit(False)),
        segment(escape(turn["text"]), turn["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)),
    )
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """array<struct<role,text>> of a formatted conversation, as before escaping."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda turn: turn != "")
    role = lambda turn: unescape(F.replace(F.substring_index(turn, "\n", 1), F.lit(_NEW_LINE), F.lit("\n")))
    body = lambda turn: F.substr(turn, F.instr(turn, F.lit("\n")) + 1, F.length(turn) - F.instr(turn, F.lit("\n")) - len(END))
    return F.transform(turns, lambda turn: F.struct(role(turn).alias("role"), unescape(body(turn)).alias("text")))


def format_conversations(events: DataFrame) -> DataFrame:
    """The rendered conversations of an event log; see fold_events and render."""
    return render(fold_events(events))
