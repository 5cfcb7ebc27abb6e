"""Removing passages that already stand in an earlier document.

A passage is any 13 consecutive words. Recompression names every passage by a
symbol inside it, and equal passages by the same one. Symbols that only one
text has are dropped, which is most of them; for the rest, the passages
themselves are compared. Of each passage the document with the smallest
doc_id keeps it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.pretokens import slices
from emporia.llm.recompression import window_symbols
from emporia.llm.staging import staged
from emporia.llm.words import run_hashes, split_words, word_hashes

PASSAGE_WORDS = 13
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class _Texts:
    """Word hashes of some texts, and their passages."""

    def __init__(self, texts: list[str | None]):
        self.words, self.ends = split_words(texts)
        self.starts = np.concatenate(([0], self.ends[:-1])).astype(np.int64)
        self.hashes = word_hashes(self.words)

    def passages(self, i: int) -> slice:
        return slice(self.starts[i], max(self.starts[i], self.ends[i] - PASSAGE_WORDS + 1))

    def symbols(self) -> np.ndarray:
        text = np.repeat(np.arange(len(self.ends)), self.ends - self.starts)
        return window_symbols(self.hashes, text, PASSAGE_WORDS).view(np.int64)

    def kind(self, i: int) -> int:
        """Texts of equal words are of one kind."""
        own = self.hashes[self.starts[i]:self.ends[i]]
        return int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list, _Texts]]:
    for batch in batches:
        texts = batch.column(text).to_pylist()
        for rows in slices(np.fromiter((len(t or "") for t in texts), np.int64, len(texts)), 1 << 20):
            yield batch.slice(rows.start, rows.stop - rows.start), texts[rows], _Texts(texts[rows])


def _lists(keys: pa.Array, key: str, lists: list[np.ndarray], name: str) -> pa.RecordBatch:
    offsets = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in lists]))), pa.int32())
    return pa.RecordBatch.from_arrays(
        [keys, pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *lists]))], [key, name])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, t in _batches(batches):
        words = t.words.to_pylist()
        n = range(len(t.ends))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(t.ends - t.starts, pa.int64()), pa.array(map(t.kind, n), pa.int64()),
            pa.array([sha256(b" ".join(words[t.starts[i]:t.ends[i]])).hexdigest() for i in n])],
            ["doc_id", "n_words", "kind", "words_sha256"])


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct symbols that name the passages of each kind of text."""
    for _, _, t in _batches(batches):
        names, kinds = t.symbols(), {t.kind(i): i for i in range(len(t.ends)) if t.ends[i] - t.starts[i] >= PASSAGE_WORDS}
        yield _lists(pa.array(kinds, pa.int64()), "kind", [np.unique(names[t.passages(i)]) for i in kinds.values()], "symbols")


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct passages of each text that a shared symbol names."""
    for batch, _, t in _batches(batches):
        names, runs, shared = t.symbols(), run_hashes(t.hashes, PASSAGE_WORDS).view(np.int64), batch.column("symbols")
        yield _lists(batch.column("doc_id"), "doc_id", [
            np.unique(runs[t.passages(i)][np.isin(names[t.passages(i)], shared[i].values.to_numpy())])
            for i in range(len(t.ends))], "passages")


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts, t in _batches(batches):
        runs, repeated, out = run_hashes(t.hashes, PASSAGE_WORDS).view(np.int64), batch.column("passages"), []
        for i, text in enumerate(texts):
            found = np.flatnonzero(np.isin(runs[t.passages(i)], repeated[i].values.to_numpy()))
            edges = np.zeros(t.ends[i] - t.starts[i] + 1, np.int64)
            np.add.at(edges, found, 1)
            np.add.at(edges, found + PASSAGE_WORDS, -1)
            kept = np.cumsum(edges[:-1]) == 0
            spans = [m.span() for m in _WORD.finditer(text)]
            words = " ".join(text[a:b] for (a, b), k in zip(spans, kept.tolist()) if k)
            turns = np.flatnonzero(np.diff(kept, prepend=False, append=False)).reshape(-1, 2).tolist()
            rest = "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in turns)
            out.append((int((~kept).sum()), sha256(words.encode("utf-8", "surrogatepass")).hexdigest(), rest))
        yield pa.RecordBatch.from_arrays(
            [batch.column("kind"), *(pa.array(c) for c in zip(*out))], ["kind", "n_removed", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept_text.

    Each word goes that lies in a passage which also starts in a document with
    a smaller ``doc_id``; repeats inside one document stay. ``kept_sha256`` is
    of the remaining words joined by one space. ``kept_text`` is what remains
    of the text, with a line break for each gap; it is null where nothing was
    removed. Null and empty texts have no words. Rows that repeat a
    ``doc_id`` don't count as earlier than each other. No rows give no rows.
    """
    texts = docs.select("doc_id", "text")
    summaries = staged(texts.mapInArrow(
        _summaries, "doc_id bigint, n_words bigint, kind bigint, words_sha256 string"), "word-counts")
    firsts = summaries.groupBy("kind").agg(F.min("doc_id").alias("doc_id"))

    same = Window.partitionBy("symbol")
    symbols = texts.mapInArrow(_symbols, "kind bigint, symbols array<bigint>").select("kind", F.explode("symbols").alias("symbol"))
    shared = staged(symbols.select("*", F.min("kind").over(same).alias("low"), F.max("kind").over(same).alias("high"))
                    .where("low != high").groupBy("kind").agg(F.collect_set("symbol").alias("symbols")), "shared-symbols")
    suspects = staged(texts.join(shared.join(firsts, "kind"), "doc_id"), "shared-texts")

    alike = Window.partitionBy("passage")
    passages = suspects.mapInArrow(_passages, "doc_id bigint, passages array<bigint>").select(
        "doc_id", F.explode("passages").alias("passage"))
    repeated = (passages.withColumn("first", F.min("doc_id").over(alike)).where("doc_id > first")
                .groupBy("doc_id").agg(F.collect_set("passage").alias("passages")))
    changed = staged(suspects.select("doc_id", "kind", "text").join(repeated, "doc_id").mapInArrow(
        _without_passages, "kind bigint, n_removed bigint, kept_sha256 string, kept_text string"), "changed-texts")

    # Later texts of a kind repeat the first one from end to end.
    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= PASSAGE_WORDS)
    return (summaries.join(firsts.withColumnRenamed("doc_id", "first"), "kind")
            .join(changed.dropDuplicates(["kind"]), "kind", "left").select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"),
        F.when(copy, "").otherwise(F.col("kept_text")).alias("kept_text")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """All documents with their columns; ``text`` and ``n_chars`` follow what was removed."""
    changed = remove_repeats(docs).where("n_removed > 0").select(F.col("doc_id").alias("changed_id"), "kept_text").dropDuplicates(["changed_id"])
    joined = docs.join(changed, docs["doc_id"] == changed["changed_id"], "left")
    replaced = {"text": F.coalesce("kept_text", "text"),
                "n_chars": F.when(F.col("changed_id").isNull(), docs["n_chars"]).otherwise(F.length("kept_text"))}
    return joined.select(*(replaced[c].alias(c) if c in replaced else docs[c] for c in docs.columns))
