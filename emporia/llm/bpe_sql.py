"""Byte-level BPE encoding and decoding as relational queries.

Inside each task an in-process DuckDB holds the vocabulary and the merge
table (every two tokens whose bytes joined are a token, with its rank).
Encoding is a recursive query over rows (word, position, token): a step joins
neighbours with the merge table and contracts each word's leftmost pair of
minimum rank, until no word has a pair left. Decoding joins ids with the
vocabulary and aggregates their bytes in order of position.
"""

from __future__ import annotations

import base64
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporia.llm.pretokens import PieceIds, encode_texts, slices

# Rows of all steps stay in memory until a query ends: so many steps and bytes of words are taken at once.
STEPS, WORD_BYTES = 64, 400_000

CONTRACT_SQL = f"""
WITH RECURSIVE state AS (
    SELECT 0 AS step, word, pos, token FROM unmerged
    UNION ALL
    SELECT step + 1, word, pos, CASE WHEN pair = best THEN joined ELSE token END
    FROM (SELECT *, lag(pair) OVER (PARTITION BY word ORDER BY pos) AS pair_before,
                 min(pair) OVER (PARTITION BY word) AS best
          FROM (SELECT s.*, m.joined, m.joined::BIGINT << 32 | s.pos AS pair
                FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next FROM state) s
                LEFT JOIN merges m ON s.token = m.first AND s.next = m.second))
    WHERE best IS NOT NULL AND pair_before IS DISTINCT FROM best AND step < {STEPS})
SELECT step, word, pos, token FROM state QUALIFY step = max(step) OVER (PARTITION BY word) ORDER BY word, pos
"""

DECODE_SQL = """
SELECT string_agg(v.bytes, '' ORDER BY t.pos) AS text FROM tokens t JOIN vocabulary v USING (token)
GROUP BY t.doc ORDER BY t.doc
"""


class Vocabulary:
    """One rank file's tables in DuckDB. Bytes are kept as characters from U+0100 on, one each."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB",
                                         "temp_directory": tempfile.gettempdir()})
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        self._table("merges", dict(zip(("first", "second", "joined"), map(np.int32, zip(*merges)))))
        self._table("vocabulary", {"token": np.fromiter(ranks.values(), np.int32),
                                   "bytes": ["".join(chr(0x100 + b) for b in t) for t in ranks]})
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces = PieceIds(self.encode)

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids in order."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        found = [self._encode(b"".join(raw[rows]), sizes[rows]) for rows in slices(sizes, WORD_BYTES)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _encode(self, data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        pos = (np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        token, done = self.of_byte[np.frombuffer(data, np.uint8)], []
        while len(word):
            out = self._query(CONTRACT_SQL, "unmerged", {"word": word, "pos": pos, "token": token})
            step, word, pos, token = (out.column(c).to_numpy() for c in ("step", "word", "pos", "token"))
            more = step == STEPS
            done.append((word[~more], pos[~more], token[~more]))
            word, pos, token = word[more], pos[more], token[more]
        word, pos, token = map(np.concatenate, zip(*done))
        return np.bincount(word, minlength=len(sizes)), token[np.lexsort((pos, word))]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of ids."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        token = np.concatenate(ids).astype(np.int32)
        some = np.flatnonzero(sizes)
        texts = self._query(DECODE_SQL, "tokens", {
            "doc": np.repeat(np.arange(len(ids)), sizes), "pos": np.arange(len(token)), "token": token})
        out = [b""] * len(ids)
        for i, text in zip(some.tolist(), texts.column("text").to_pylist()):
            out[i] = text.encode("utf-16-le")[::2]
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"
DECODED_SCHEMA = ENCODED_SCHEMA + ", decoded binary"


def _encoded(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    known = vocabulary(ranks_path).pieces
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for rows in slices(np.fromiter(map(len, texts), np.int64, len(texts))):
            ids, ends = encode_texts(texts[rows], known)
            starts = np.concatenate(([0], ends[:-1]))
            ids = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows.start:rows.stop], pa.array(ends - starts, pa.int64()),
                 pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())],
                ["doc_id", "n_tokens", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    words = vocabulary(ranks_path)
    for batch in batches:
        ids = [np.frombuffer(b, "<u4") for b in batch.column(2).to_pylist()]
        for rows in slices(np.fromiter(map(len, ids), np.int64, len(ids)), 1 << 20):
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(words.decode(ids[rows]), pa.binary())],
                                             [*part.schema.names, "decoded"])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids (32-bit, little-endian) of the whole text.

    A null text counts as empty and has no ids. Every row gives a row,
    repeated ones too; strings of special tokens are ordinary text.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, ranks_path), ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The encoded rows with ``decoded``, the bytes that their ids stand for."""
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(lambda batches: _decoded(batches, ranks_path), DECODED_SCHEMA)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """What :func:`decode_documents` makes of the encoded documents, in one step: a core runs one worker, not two."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, ranks_path), ranks_path), DECODED_SCHEMA)
