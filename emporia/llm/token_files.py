"""Token ids in compact binary blocks.

Each block holds the ids of consecutive documents. Ids are replaced by their
frequency rank within the block, so most fit one byte. The bytes of each rank
(1 to 4, little-endian) stand in ``data``; ``control`` holds two bits per id
for its length, four ids to a byte, the first in the lowest bits. ``ranked``
lists the ids from the most frequent on. Blocks are rows of Parquet files,
written by Spark's committer to any file system.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.pretokens import encode_texts, library_ids, slices

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, "
                "ranked binary, control binary, data binary")
# Bytes of each of the four ids that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids as (ranked, control, data)."""
    distinct, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(distinct), "<u4")
    rank[order] = np.arange(len(distinct))
    ranks = rank[place]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[:len(ids)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(n: int, ranked: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ``n`` ids of a block, by table lookup of the control bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    at = np.cumsum(lengths) - lengths
    source = np.frombuffer(data + bytes(3), np.uint8)
    ranks = source[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= source[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[ranks]


def _encode_blocks(tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, shard, block = library_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for rows in slices(np.fromiter(map(len, texts), np.int64, len(texts))):
                ids, ends = encode_texts(texts[rows], pieces)
                ids = np.insert(ids, ends, end_id)
                counts = np.diff(ends, prepend=0) + 1
                yield pa.RecordBatch.from_pylist([dict(zip(
                    ("shard", "block", "doc_ids", "doc_tokens", "n_tokens", "ranked", "control", "data"),
                    (shard, block, doc_ids[rows], counts.tolist(), len(ids), *pack_ids(ids))))], schema=BLOCK_ARROW)
                block += 1
    return run


BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("ranked", pa.binary()),
    ("control", pa.binary()), ("data", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode whole texts in ascending ``doc_id`` order, each closed by ``end_id``, and write the blocks.

    Null and empty texts are the end id alone. Rows that repeat a ``doc_id``
    are all written, next to each other, in order of their text; rows without
    ``doc_id`` come first. No rows give files without blocks.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode_blocks(tokenizer_path, end_id), BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit, little-endian)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One small row per block of some million ids; ids themselves stay where they are.
    before = Window.orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    docs = blocks.mapInArrow(_decode_blocks, "shard int, block int, doc_id bigint, at bigint, n_tokens bigint, ids binary")
    return docs.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids")


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            ids = unpack_ids(b["n_tokens"], b["ranked"], b["control"], b["data"]).astype("<u4")
            ends = np.cumsum(b["doc_tokens"])
            starts, n = ends - b["doc_tokens"], len(ends)
            yield pa.RecordBatch.from_arrays([
                pa.array([b["shard"]] * n, pa.int32()), pa.array([b["block"]] * n, pa.int32()),
                pa.array(b["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                pa.array(b["doc_tokens"], pa.int64()),
                pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())],
                ["shard", "block", "doc_id", "at", "n_tokens", "ids"])
