"""Packing documents into fixed windows by minimum bin slack.

A document's whole windows become sequences of their own. What is left of
each document is packed window by window: the longest remainder opens it, and
a subset-sum search over the multiset of remaining lengths finds the
companions that fill it closest to capacity. Reachable sums are the bits of
one integer, and a length's count is split into powers of two, so a search
costs little however many documents share a length. Remainders that no
companions complete are joined end to end and cut at window borders; the last
of these is cut into power-of-two sequences, which need no padding.

Each task packs what it reads, in groups of a few thousand windows, so nothing
is shuffled and no task holds more than one group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from emporia.llm.pretokens import encode_texts, library_ids, slices

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity`` from below."""
    reach, steps, within = 1, [], (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, take = counts[length], 1
        while left and not reach >> capacity:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & within
            left, take = left - take, take * 2
            if length * take > capacity:
                break
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] += take
    return dict(chosen)


def plan(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, from, length) that hold every item; each sums to ``window`` or a power of two."""
    items, sequences, loose = defaultdict(list), [], []
    for i, length in enumerate(lengths):
        if length:
            items[length].append(i)
    counts = {length: len(own) for length, own in items.items()}
    while counts:
        longest = max(counts)
        rest = {k: v for k, v in counts.items() if k != longest} | ({longest: counts[longest] - 1} if counts[longest] > 1 else {})
        chosen = fullest(rest, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        full = sum(k * v for k, v in chosen.items()) == window
        times = min(counts[k] // v for k, v in chosen.items()) if full else counts[longest]
        for _ in range(times):
            if full:
                sequences.append([(items[k].pop(), 0, k) for k, v in chosen.items() for _ in range(v)])
            else:
                loose.append((items[longest].pop(), 0, longest))
        for k in chosen if full else [longest]:
            if items[k]:
                counts[k] = len(items[k])
            else:
                counts.pop(k, None)
    return sequences + cut_joined(loose, window)


def cut_joined(pieces: list[tuple[int, int, int]], window: int) -> list[list[tuple[int, int, int]]]:
    """Pieces end to end, cut into windows and at last into powers of two."""
    left, out, i, done = sum(p[2] for p in pieces), [], 0, 0
    while left:
        room = window if left >= window else 1 << left.bit_length() - 1
        left -= room
        out.append([])
        while room:
            item, start, length = pieces[i]
            take = min(room, length - done)
            out[-1].append((item, start + done, take))
            room, done = room - take, done + take
            if done == length:
                i, done = i + 1, 0
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Whole texts are encoded and closed by ``end_id``; a null or empty text is
    that id alone. Every id lies in exactly one piece; ``ids`` are 32-bit
    little-endian. Rows that repeat a ``doc_id`` are packed like any others.
    ``sequence_id`` is unique but has gaps. No rows give no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sequence = library_ids(tokenizer_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for rows in slices(np.fromiter(map(len, texts), np.int64, len(texts))):
                ids, ends = encode_texts(texts[rows], known)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                counts = np.diff(ends, prepend=0) + 1
                first = np.cumsum(counts) - counts
                sequences = [[(i, at, window)] for i, n in enumerate(counts.tolist())
                             for at in range(0, n - window + 1, window)]
                tails = counts // window * window
                sequences += [[(i, int(tails[i]) + at, n) for i, at, n in s]
                              for s in plan((counts - tails).tolist(), window)]
                own, pieces = doc_ids[rows], []
                for s in sequences:
                    offset = 0
                    for i, at, n in s:
                        begin = first[i] + at
                        pieces.append((own[i], at, n, ids[begin:begin + n].tobytes(), int(counts[i]), sequence, offset))
                        offset += n
                    sequence += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*pieces), PIECE_TYPES)], names=PIECE_NAMES)
    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


PIECE_NAMES = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
PIECE_TYPES = [pa.binary() if n == "ids" else pa.int64() for n in PIECE_NAMES]
