"""Chat transcripts from event logs, rendered for training with a loss mask.

A chat service logs what happened: streamed pieces of a message, edits, and
regenerated answers. Events are partitioned by conversation, sorted by
sequence number and folded into final messages; these are rendered as

    <|turn|>ROLE<|text|>TEXT<|end|>

Inside roles and texts every ``<|`` gets a backslash in between (one more
where there are some already), so no text can imitate a mark, and removing
one backslash gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, message, seq, kind, role, text) into conv_id, message, role, text.

    ``kind`` is ``delta`` (text is appended; also when null), ``edit`` (text
    replaces the message) or ``regenerate`` (the message starts again with
    text). Null texts are empty; the role is the first event's. Events with
    equal ``seq`` are taken in order of kind, role and text.
    """
    logs = events.repartition("conv_id").groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(F.struct(
        "seq", F.coalesce("kind", F.lit("delta")).alias("kind"), "role",
        F.coalesce("text", F.lit("")).alias("text")))).alias("log"))
    restart = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1)))
    standing = F.slice("log", F.coalesce(restart, F.lit(1)), F.size("log"))
    return logs.select("conv_id", "message", F.col("log")[0]["role"].alias("role"),
                       F.array_join(F.transform(standing, lambda e: e["text"]), "").alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` lists (start, length) in code points of the assistant texts
    inside ``formatted``. Messages stand in order of ``message``, nulls first.
    Other columns of the events are ignored; no events give no rows.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = (final_messages(events)
             .select("conv_id", "message", "role", F.concat(head, body, F.lit(END)).alias("turn"),
                     F.length(head).alias("head"), F.length(body).alias("length"))
             .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")))
    whole = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("message", "turn", "role", "start", "length"))).alias("turns"))
    trained = F.filter("turns", lambda t: t["role"] == TRAINED_ROLE)
    return whole.select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"),
                        F.transform(trained, lambda t: F.struct(t["start"].cast("int").alias("start"),
                                                                t["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) list that a formatted conversation was made from."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda p: p != "")
    halves = F.transform(pieces, lambda p: F.split(p, r"<\|text\|>", -1))
    return F.transform(halves, lambda h: F.struct(
        unescape(F.substring(h[0], len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(h[1]).alias("text")))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted text gets back: turns, and all text under the loss mask."""
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("read", read_turns(F.col("formatted"))).withColumn("learned", learned).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
