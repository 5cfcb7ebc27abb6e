"""Vectorised splitting of texts into pre-tokens, and byte-pair ids by distinct pre-token.

Byte-level BPE never merges across pre-tokens, so a text's ids are its
pre-tokens' ids one after another. Natural text repeats its words, so each
batch encodes every distinct pre-token once and copies ids by position.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The split pattern these vocabularies are made for; split() below gives the same pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# Text handled at once by one task, in bytes; a longer document is a batch of its own.
BATCH_BYTES = 8 << 20
# Distinct pre-tokens whose ids a Python worker remembers between batches (about 50 MB).
REMEMBERED = 1_000_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    white = {*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
             0x3000}
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[list(white)] = SPACE
    return table


def split(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of the texts in order, and for each text the number of pre-tokens up to its end."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    joined = "".join(texts)
    if not joined:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    n = len(points)
    kind = _classes()[points]
    text_start = np.zeros(n + 1, bool)
    text_start[0] = True
    text_start[ends] = True
    start = text_start.copy()
    start[1:n] |= kind[1:] != kind[:-1]

    # White space before a word: its last character leaves the run, and a plain space joins the word.
    before_word = np.flatnonzero(start[1:n] & ~text_start[1:n] & (kind[:-1] == SPACE))
    start[before_word] = True
    start[before_word[points[before_word] == 0x20] + 1] = False

    # Contractions: an apostrophe that begins a pre-token takes the letters of the first suffix that fits.
    marks = np.flatnonzero((points == 0x27) & start[:n])
    for i in marks[(marks + 1 < n) & (kind[np.minimum(marks + 1, n - 1)] == LETTER)].tolist():
        if text_start[i + 1]:
            continue
        for suffix in CONTRACTIONS:
            end = i + len(suffix)
            if joined.startswith(suffix, i) and not text_start[i + 1:end].any():
                start[i + 1] = False
                start[end] = True
                break

    at = np.flatnonzero(start[:n])
    data = joined.encode("utf-8")
    if len(data) == n:
        offsets = np.append(at, n)
    else:
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        offsets = np.append(np.concatenate(([0], np.cumsum(width)))[at], len(data))
    pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(at, ends)


class PieceIds:
    """Ids of distinct pre-tokens, remembered compactly between batches."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.offsets, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def of(self, distinct: pa.Array) -> np.ndarray:
        """Each pre-token's place in the remembered list."""
        if len(self.known) > REMEMBERED:
            self._forget()
        place = pc.index_in(distinct, value_set=self.known)
        if place.null_count:
            new = distinct.filter(pc.is_null(place))
            counts, ids = self.encode(new.to_pylist())
            self.known = pa.concat_arrays([self.known, new])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            place = pc.index_in(distinct, value_set=self.known)
        return place.to_numpy(zero_copy_only=False)


def copy_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[s:s+l] of every run, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return values[np.arange(total) + np.repeat(starts - before, lengths)]


def encode_texts(texts: list[str], pieces_of: PieceIds) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in order, and for each text the number of ids up to its end."""
    pieces, ends = split(texts)
    coded = pieces.dictionary_encode()
    place = pieces_of.of(coded.dictionary)[coded.indices.to_numpy()]
    starts = pieces_of.offsets[place]
    lengths = pieces_of.offsets[place + 1] - starts
    total = np.concatenate(([0], np.cumsum(lengths)))
    return copy_runs(pieces_of.ids, starts, lengths), total[ends]


@lru_cache(maxsize=2)
def library_ids(path: str) -> PieceIds:
    """Ids by the tokenizers library; strings of special tokens inside a text are ordinary text."""
    import os
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts, ids = np.zeros(len(pieces), np.int64), []
        for at in range(0, len(pieces), 4096):
            for i, e in enumerate(tokenizer.encode_batch_fast(pieces[at:at + 4096], add_special_tokens=False), at):
                found = e.ids
                counts[i] = len(found)
                ids += found
        return counts, np.array(ids, np.uint32)

    return PieceIds(encode)


def slices(sizes: np.ndarray, most: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to about ``most``; at least one row each."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
