"""Training text for chat models, rebuilt from a log of chat events.

A chat service logs a message as it comes: streamed pieces, edits, and
regenerated answers. Folding the events in order gives the final messages,
which are rendered with turn markers and a mask of the text to learn from.

Markers have the form ``<|name|>``. Inside texts, ``<|`` is written ``<\\|``
and every ``<\\...|`` gains one backslash, so a message can never forge a
marker and reading the output back restores each text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Events whose text replaces what the message held so far; a ``delta`` appends.
REPLACING = ("edit", "regenerate")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final ``text`` and ``role`` of every message in an event log.

    ``events`` has ``conv_id``, ``message`` (position in the conversation),
    ``seq`` (order of the events), ``role``, ``event`` and ``text``. The role
    comes from the message's first event. A message holds the text of its last
    replacing event and of all later pieces; null roles and texts are empty.
    Events with one ``seq`` are taken in order of event name and text.
    """
    folded = events.groupBy("conv_id", "message").agg(
        F.min(F.struct("seq", "role")).alias("first"),
        F.max(F.when(F.col("event").isin(*REPLACING), F.col("seq"))).alias("since"),
        F.sort_array(F.collect_list(F.struct("seq", "event", "text"))).alias("log"),
    )
    valid = F.filter("log", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    return folded.select(
        "conv_id",
        "message",
        F.coalesce("first.role", F.lit("")).alias("role"),
        F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``.

    A span gives the 1-based ``start`` and the ``length``, in code points, of
    an assistant's text in the formatted string. Line breaks in role names are
    written ``%0A``.
    """
    role = F.replace(F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    pieces = messages.withColumn("head", F.concat(F.lit(START), escape(role), F.lit("\n"))).withColumn("body", escape(F.col("text")))
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        "conv_id",
        "message",
        F.concat("head", "body", F.lit(END)).alias("piece"),
        F.when(
            F.col("role") == "assistant",
            F.struct((F.coalesce(before, F.lit(0)) + F.length("head") + 1).alias("start"), F.length("body").cast("long").alias("length")),
        ).alias("span"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("message", "piece", "span")))
    return (
        pieces.groupBy("conv_id")
        .agg(ordered.alias("ordered"))
        .select(
            "conv_id",
            F.array_join("ordered.piece", "").alias("formatted"),
            F.filter("ordered.span", lambda span: span.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def turn(raw: Column) -> Column:
        line_end = F.instr(raw, F.lit("\n"))
        role = unescape(F.substr(raw, F.lit(len(START) + 1), line_end - len(START) - 1))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(F.substr(raw, line_end + 1)).alias("text"))

    return F.transform(turns, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as the messages had it."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format every conversation of the log and describe what the output says when read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break per turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    read = render(fold_messages(events)).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
