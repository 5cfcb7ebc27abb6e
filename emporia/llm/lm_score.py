"""Language-model scores of documents by stupid backoff.

A word pair scores its count in the corpus over its first word's count. A pair
that no other document has backs off to 0.4 times its second word's share of
all words: a document's own pairs are left out, or else each text would vouch
for itself. Every word and every pair counts, however rare.

Documents are dealt into slices of a few megabytes. Each slice asks for the
counts of its distinct words and pairs, which are known by 64-bit hashes. The
hashes are divided by ranges; each range adds up what the slices have and
answers them in the order they asked. So a frequent word costs one entry a
slice, and no task or broadcast holds the whole table of counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.pretokens import BATCH_BYTES
from emporia.llm.words import mix, split_words, word_hashes

BACKOFF = 0.4
# Hash ranges: at least 2 to this power, and one for every four slices or fewer.
LEAST_RANGE_BITS = 6

_START = np.uint64(0x5851F42D4C957F2D)  # stands before a text's first word
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes, then all their second bytes and so on, which compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).reshape(-1)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in three rows (each word, the word before it as a context, both as a pair), and where each text ends."""
    words, ends = split_words(texts, lower=True)
    second = word_hashes(words)
    first = np.roll(second, 1)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    first[starts[starts < ends]] = _START
    return np.stack([second, mix(first), mix(first * _STEP + second)]), ends


def _asked(bits: int):
    """A slice's distinct hashes with their counts, one row for each range; hash 0 counts all words."""
    def run(rows: pa.Table) -> pa.Table:
        grams, _ = _grams(rows["text"].to_pylist())
        hashes, counts = np.unique(grams, return_counts=True)
        hashes, counts = np.append(np.uint64(0), hashes), np.append(grams.shape[1], counts)
        cuts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange(1, 1 << bits, dtype=np.uint64))
        parts = [(i, h, c) for i, (h, c) in enumerate(zip(np.split(hashes, cuts), np.split(counts, cuts))) if len(h)]
        return pa.table({
            "slice": pa.array([rows["slice"][0].as_py()] * len(parts), pa.int64()),
            "range": pa.array([i for i, _, _ in parts], pa.int64()),
            "hashes": pa.array([_packed(np.diff(h, prepend=np.uint64(0))) for _, h, _ in parts], pa.binary()),
            "counts": pa.array([_packed(c) for _, _, c in parts], pa.binary())})
    return run


def _answered(rows: pa.Table) -> pa.Table:
    """For each slice's hashes of one range, in their order, the counts over all slices."""
    hashes = [np.cumsum(_unpacked(h), dtype=np.uint64) for h in rows["hashes"].to_pylist()]
    counts = np.concatenate([_unpacked(c) for c in rows["counts"].to_pylist()]).view(np.int64)
    ends = np.cumsum([len(h) for h in hashes])
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, counts)
    answers = [_packed(t) for t in np.split(total[place], ends[:-1])]
    return pa.table({"slice": rows["slice"], "range": rows["range"], "totals": pa.array(answers, pa.binary())})


def _scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of a slice's documents by the counts over all slices."""
    grams, ends = _grams(rows["text"].to_pylist())
    answers = answers.sort_by("range")
    totals = np.concatenate([_unpacked(t) for t in answers["totals"].to_pylist()]).view(np.int64)
    all_words, totals = totals[0], totals[1:]
    places = np.unique(grams, return_inverse=True)[1].reshape(grams.shape)

    ids = rows["doc_id"].combine_chunks().dictionary_encode("encode")
    document = np.repeat(ids.indices.to_numpy(), np.diff(ends, prepend=0)).astype(np.int64)
    # A document's equal pairs are scored once, at the place of the first one.
    _, at, own = np.unique(document * (len(totals) + 1) + places[2], return_index=True, return_counts=True)
    word, context, pair = totals[places[:, at]]
    others = pair - own
    chance = np.where(others > 0, others / context, BACKOFF * word / max(all_words, 1))
    n_words = np.bincount(document, minlength=len(ids.dictionary))
    log_score = np.bincount(document[at], own * np.log(chance), len(ids.dictionary))
    return pa.table({"doc_id": ids.dictionary, "n_words": pa.array(n_words, pa.int64()),
                     "log_score": pa.array(log_score, pa.float64())})


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, log_score, mean_log_score (natural logarithms).

    Words are runs without white space, with A-Z in lower case. Null texts and
    texts without words score 0 and have no mean. Rows that repeat a
    ``doc_id`` are one document. No rows give no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // BATCH_BYTES + 1
    bits = max(LEAST_RANGE_BITS, (slices // 4).bit_length())
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"), F.col("doc_id").cast("bigint"), "text")
    asked = dealt.groupBy("slice").applyInArrow(_asked(bits), "slice bigint, range bigint, hashes binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(_answered, "slice bigint, range bigint, totals binary")
    scored = dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        _scored, "doc_id bigint, n_words bigint, log_score double")
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
