"""Near-duplicates by SimHash, found with covering locality-sensitive hashing.

A fingerprint's bits are split among 31 tables, each of which looks at about
half of them. The masks are built so that any 4 bits are all hidden in some
table: two fingerprints that differ in 4 bits or fewer are sure to be equal
there. So the search misses nothing, and only compares fingerprints that meet
in a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.staging import staged

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
# Fingerprints that one step compares at once; a larger group is dealt into parts.
GROUP = 20_000
# Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes) -> int:
    """The 64 bits that most of the text's word shingles have set, as an unsigned number."""
    words = text.lower().split()  # bytes: lowers A-Z only and splits at \x20 and \x09-\x0D
    if not words:
        return 0
    spaced, k = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - k + 1]
    hashes = np.fromiter((xxhash.xxh64_intdigest(spaced[s:e], SEED) for s, e in zip(
        starts.tolist(), ends[k - 1:].tolist())), np.dtype("<u8"), len(starts))
    counts = sum(np.unpackbits(hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), COUNTED))
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed number) of every document; of a text without words, 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or b"") for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of which, for any ``radius`` bits, at least one hides them all.

    Every bit has a number of radius + 1 binary digits, and so has every mask;
    a mask shows the bits whose number shares an odd count of ones with its
    own. For ``radius`` numbers there is always another one, not zero, that
    shares an even count with each of them.
    """
    numbers = (1 << radius + 1) - 1
    return [sum(1 << bit for bit in range(64) if ((bit % numbers + 1) & mask).bit_count() & 1)
            for mask in range(1, numbers + 1)]


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def near_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Enough links between near fingerprints to connect all that are; at most one for each.

    Once a fingerprint is linked, it is compared with the unlinked ones only,
    so a group of similar ones takes few comparisons.
    """
    left = np.unique(prints).view(np.uint64)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= radius
            for other in left[near]:
                yield int(one.view(np.int64)), int(other.view(np.int64))
            queue.extend(left[near])
            left = left[~near]


def _links(groups: DataFrame, radius: int) -> DataFrame:
    """Links inside each row's ``prints``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for row in batch.column(0) for link in near_links(row.values.to_numpy(), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])
    return groups.select("prints").mapInArrow(run, "a bigint, b bigint")


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints within ``radius`` bits of each other.

    Fingerprints meet in the buckets of the covering tables. A bucket of more
    than ``group`` is dealt into parts of about that size, linked each for
    itself, and then in twos. So no task compares more than two parts at once.
    """
    own = F.col("fingerprint")
    marks = distinct.select(own, F.explode(F.array(*[
        F.xxhash64(F.lit(i), own.bitwiseAND(F.lit(signed(mask)))) for i, mask in enumerate(covering_masks(radius))]
    )).alias("bucket"))
    shared = marks.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / F.lit(group))
    dealt = staged(marks.join(shared.hint("merge"), "bucket").groupBy("bucket", F.pmod(F.xxhash64(own), parts).alias("part"), parts.alias("parts"))
                   .agg(F.collect_list(own).alias("prints")), "simhash-buckets")
    large = dealt.where("parts > 1")
    twos = large.join(large.select("bucket", F.col("part").alias("later"), F.col("prints").alias("more")).hint("merge"), "bucket") \
        .where("part < later").select(F.concat("prints", "more").alias("prints"))
    return _links(dealt, radius).unionByName(_links(twos, radius)).distinct()


def near_duplicates(docs: DataFrame, radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest ``doc_id`` that links reach, itself
    included; fingerprints link if they differ in ``radius`` bits or fewer.
    Null and empty texts have the fingerprint zero and link like any others.
    Rows that repeat a ``doc_id`` keep a row each; a null one never names a
    component unless nothing else does. No rows give no rows. Tables of
    fingerprints grow with the documents, so none is broadcast through the driver.
    """
    prints = staged(fingerprints(docs), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    labels = connected_components(link_fingerprints(distinct, radius, group))
    member = distinct.join(labels.hint("merge"), distinct.fingerprint == labels.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    lowest = member.groupBy("component").agg(F.min("low").alias("component_id"))
    named = member.join(lowest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
