"""Fill-in-the-middle: training texts whose middle comes last, so that a model learns to fill gaps.

A text is cut at two random units (a word of letters, or any other
character). Where a unit begins among the text's characters is looked up in a
skip list: its express lanes jump over many units at once and say how many
units and how many characters each jump passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.pretokens import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
# Units that one jump passes on the first express lane; each further lane jumps as many times farther.
STRIDE = 16


def unit_widths(text: str) -> np.ndarray:
    """Characters of each unit of a text: ``[A-Za-z]+`` or any one other character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((points | 32) >= ord("a")) & ((points | 32) <= ord("z")) & (points < 128)
    begins = ~letter
    begins[1:] |= ~letter[:-1]
    begins[:1] = True
    return np.diff(np.flatnonzero(begins), append=len(points))


class SkipList:
    """Units in order; each lane holds, jump by jump, the units and the characters that it passes."""

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths.astype(np.int64))]
        while len(self.lanes[-1][0]) > STRIDE:
            units, chars = self.lanes[-1]
            starts = np.arange(0, len(units), STRIDE)
            self.lanes.append((np.add.reduceat(units, starts), np.add.reduceat(chars, starts)))

    def chars_before(self, rank: int) -> int:
        """How many characters the first ``rank`` units have."""
        at = passed = 0
        for units, chars in reversed(self.lanes):
            at *= STRIDE
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                passed += int(chars[at])
                at += 1
        return passed


def draws(doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the document's id alone."""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def transform(doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and middle, and the training text of one document."""
    widths, (a, b, whether, which) = unit_widths(text), draws(doc_id)
    n = len(widths)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", None, None, text
    units = SkipList(widths)
    start, end = (units.chars_before(rank) for rank in sorted((a % (n + 1), b % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if which % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """One row per document: see ``SCHEMA``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: a tenth of the texts, and those that are empty or hold a mark
    already, stay as they are and have no prefix or middle. A null text counts
    as empty. The cuts depend on ``doc_id`` alone, so rows that repeat one get
    the same draws; rows without one share theirs. No rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for rows in slices(np.fromiter(map(len, texts), np.int64, len(texts))):
                made = [(i, *transform(i, t)) for i, t in zip(ids[rows], texts[rows])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), TYPES)], names=NAMES)
    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
TYPES = [pa.string() if c.endswith("string") else pa.int64() for c in SCHEMA.split(", ")]


def original_text(output: Column, form: Column) -> Column:
    """The document's text, put together again from a training text and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
