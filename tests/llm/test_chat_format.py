"""Chat formatting from event logs (all conversations are made up for the tests)."""

from emporia.llm.chat_format import format_conversations, transcript_digests, read_turns
from pyspark.sql import functions as F

SCHEMA = "conv_id bigint, message bigint, seq bigint, kind string, role string, text string, turn string"


def test_deltas_edits_and_regenerations_fold_into_final_messages(spark):
    events = spark.createDataFrame([
        (1, 0, 1, "delta", "user", "Hel", "x"), (1, 0, 2, None, "user", "lo", "x"),
        (1, 1, 3, "delta", "assistant", "a draft", "x"), (1, 1, 5, "delta", "assistant", " <|end|> <\\|", "x"),
        (1, 1, 4, "regenerate", "assistant", "Hi", "x"), (1, 2, 6, "delta", "user", "old", "x"), (1, 2, 7, "edit", "user", "new<", "x"),
        (1, 3, 8, "delta", "assistant", None, "x"), (None, None, None, None, None, None, None)], SCHEMA)
    formatted = format_conversations(events)
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [("user", "Hello"), ("assistant", "Hi <|end|> <\\|"), ("user", "new<"), ("assistant", "")], None: [("", "")]}
    row = transcript_digests(formatted).where("conv_id = 1").first()
    assert row.n_turns == 4 and row.loss_chars == len("Hi <|end|> <\\|")
    assert format_conversations(events.where("false")).count() == 0
