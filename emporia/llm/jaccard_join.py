"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents link when their sets of 5-word shingles have a Jaccard similarity
of at least 3/4.

The join is a T-occurrence search (DivideSkip). A set must share three
quarters of its shingles with any partner, so it may set aside its longest
inverted lists, all but one of those it needs, and still meets every partner
in one of its short lists.

Candidates. A first look at the lowest-hashed third of all shingles drops the
sets that share too few of them with others. The rest get lists of their whole
sets; those that share less than three quarters with others go. That settles
texts which merely quote common passages.

Verification. Sets gather by family, the most typical set that they share
short lists with: for near copies mostly the text they were made from. Texts
that don't link with it search inverted lists over the family's whole sets: a
text's short lists are merged, its long ones only probed for what the merge
found. A text that meets other families in its lists is searched for there, too.

Sets that are equal are one class throughout, and a search leaves out what it
already knows to be in the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.pretokens import copy_runs, slices
from emporia.llm.staging import staged
from emporia.llm.words import run_hashes, split_words, word_hashes

SHINGLE_WORDS = 5
# Texts that are searched together in one task's memory.
GROUP_TEXTS = 1000
# What a text does in a group: it is known to link with the family's typical text, is only listed, or seeks its links.
SETTLED, LISTED, SEEKER = range(3)


def least_overlap(a, b):
    """Common shingles that sets of these sizes need for a similarity of 3/4."""
    return -(-3 * (a + b) // 7)


def listed(n: int) -> int:
    """How many of ``n`` shingles go into inverted lists: all that a partner may lack, one and another 8 %."""
    return min(n, n - -(-3 * n // 4) + -(-2 * n // 25))


def least_common(n: Column) -> Column:
    """List entries that a set of ``n`` shingles shares with any partner: 8 % of one at least 3/4 its size."""
    return F.ceil(n * 3 / 50)


def least_shared(n: Column) -> Column:
    """Shingles that a set of ``n`` shares with any partner: three quarters."""
    return F.ceil(n * 3 / 4)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer than 5 words is one shingle, of none has none."""
    words, ends = split_words(texts, lower=True)
    hashes = word_hashes(words)
    runs, start, out = run_hashes(hashes, SHINGLE_WORDS), 0, []
    for end in ends.tolist():
        n = end - start
        own = runs[start:end - SHINGLE_WORDS + 1] if n >= SHINGLE_WORDS else run_hashes(hashes[start:end], n) if n else runs[:0]
        out.append(np.unique(own).view(np.int64))
        start = end
    return out


def _class_id(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for rows in slices(np.fromiter((len(t or "") for t in texts), np.int64, len(texts))):
            yield keys[rows], shingle_sets(texts[rows])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(map(len, sets), pa.int64()),
                                          pa.array(map(_class_id, sets), pa.int64())], ["doc_id", "n_shingles", "class"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class once per slice of texts, however many copies it has there."""
    for _, sets in _sets(batches):
        classes = {_class_id(s): s for s in sets if len(s)}
        # Hashes are spread evenly, so the lowest ones are a choice that all sets make alike.
        yield _with_lists(classes, lambda s: np.sort(s.view(np.uint64))[:listed(len(s))].view(np.int64))


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of the classes that the texts were chosen for; another text under the same id isn't meant."""
    for keys, sets in _sets(batches):
        yield _with_lists({k: s for k, s in zip(keys, sets) if _class_id(s) == k}, lambda s: s)


def _with_lists(sets: dict[int, np.ndarray], part) -> pa.RecordBatch:
    parts = [part(s) for s in sets.values()]
    offsets = pa.array(np.concatenate(([0], np.cumsum([len(p) for p in parts]))), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(sets.keys(), pa.int64()), pa.array(map(len, sets.values()), pa.int64()),
        pa.ListArray.from_arrays(offsets, np.concatenate(parts or [np.zeros(0, np.int64)]))], ["class", "n", "shingles"])


class InvertedLists:
    """The sets of a group of texts as lists of the texts that hold each shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        _, code = np.unique(np.concatenate(sets), return_inverse=True)
        text = np.repeat(np.arange(len(sets)), self.sizes)
        self.texts = text[np.argsort(code, kind="stable")]
        self.lengths = np.bincount(code)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.split(code, np.cumsum(self.sizes)[:-1])

    def search(self, query: int, among: np.ndarray) -> np.ndarray:
        """The texts of mask ``among`` that link with text ``query``: a T-occurrence search by DivideSkip.

        Whatever shares ``least`` lists with the query is in one of its short
        lists, even if ``least - 1`` long ones are set aside. The short ones
        are merged; the long ones are probed for the texts found there.
        """
        fits = among & (self.sizes * 4 >= self.sizes[query] * 3) & (self.sizes * 3 <= self.sizes[query] * 4)
        own = self.codes[query][np.argsort(self.lengths[self.codes[query]], kind="stable")]
        least = -(-3 * len(own) // 4)
        short, long = own[:len(own) - least + 1], own[len(own) - least + 1:]
        merged = copy_runs(self.texts, self.starts[short], self.lengths[short])
        found, totals = np.unique(merged[fits[merged]], return_counts=True)
        needed = least_overlap(len(own), self.sizes[found])
        for done, code in enumerate(long.tolist() if len(found) else []):
            entries = self.texts[self.starts[code]:self.starts[code] + self.lengths[code]]
            at = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            totals = totals + (entries[at] == found)
            if done % 32 == 31:
                able = totals + len(long) - done - 1 >= needed
                found, totals, needed = found[able], totals[able], needed[able]
        return found[totals >= needed]


def _linked(classes: list[int], sets: list[np.ndarray], roles: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the seekers of a group with all they link with; those inside a component are not sought twice."""
    lists, component, links = InvertedLists(sets), np.where(roles == SETTLED, -1, np.arange(len(sets))), []
    for query in np.flatnonzero(roles == SEEKER).tolist():
        others = (roles != SEEKER) | (np.arange(len(sets)) < query)
        for hit in lists.search(query, others & (component != component[query])).tolist():
            if component[hit] != component[query]:
                links.append((classes[query], classes[hit]))
                component[component == component[query]] = component[hit]
    return links


def _group_links(group: pa.Table) -> pa.Table:
    links = _linked(group["class"].to_pylist(), [s.values.to_numpy() for s in group["shingles"]], group["role"].to_numpy())
    return pa.table({k: pa.array([x[i] for x in links], pa.int64()) for i, k in enumerate("ab")})


def _pair_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common = [len(np.intersect1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True)) >=
                  least_overlap(len(a), len(b)) for a, b in zip(batch["a_set"], batch["b_set"])]
        yield batch.select(["a", "b"]).filter(pa.array(common, pa.bool_()))


def _families(lists: DataFrame) -> DataFrame:
    """Each class with the most typical class of the lists it is in (family), by most lists."""
    typical = F.max(F.struct("typical", "class")).over(Window.partitionBy("shingle"))["class"]
    return (lists.withColumn("family", typical).groupBy("class", "family").count()
            .groupBy("class").agg(F.max_by("family", F.struct("count", "family")).alias("family")))


def _merged(families: DataFrame) -> DataFrame:
    """Families whose most typical class is itself in another family join that one."""
    onward = families.select(F.col("class").alias("family"), F.col("family").alias("onward"))
    return staged(families.join(onward, "family", "left").select("class", F.coalesce("onward", "family").alias("family")),
                  "families")


def _with_guests(lists: DataFrame, families: DataFrame) -> DataFrame:
    """Families, joined by each text that meets them in a list where most texts are theirs: a row per text and family.

    Any two texts that meet in a list are then together in its main family.
    """
    rows = lists.join(families, "class").select("shingle", "class", "family")
    main = rows.groupBy("shingle", "family").count().groupBy("shingle").agg(
        F.max_by("family", F.struct("count", "family")).alias("main"), F.count(F.lit(1)).alias("families"))
    guests = rows.join(main.where("families > 1"), "shingle").where("family != main").select("class", F.col("main").alias("family"))
    return staged(families.unionByName(guests.distinct()), "families")


def _links_in_families(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare each family with its most typical text; only texts that don't link with it are searched for.

    Copies of one text are settled by the comparison, one by one. Each block
    of the others then seeks among blocks of the whole family.
    """
    typical = sets.select(F.col("class").alias("b"), F.col("shingles").alias("b_set"))
    settled = staged(families.where("class != family").join(sets, "class").join(typical, F.col("family") == F.col("b")).select(
        F.col("class").alias("a"), "b", F.col("shingles").alias("a_set"), "b_set").mapInArrow(_pair_links, "a bigint, b bigint"),
        "typical-links")

    members = families.join(settled.select(F.col("a").alias("class"), F.col("b").alias("family"), F.lit(True).alias("settled")),
                            ["class", "family"], "left").select(
        "class", "family", (F.col("settled").isNotNull() | (F.col("class") == F.col("family"))).alias("settled"))
    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / GROUP_TEXTS).alias("blocks"),
                                           F.ceil(F.count_if(~F.col("settled")) / GROUP_TEXTS).alias("seeking"))
    members = members.join(blocks.where("seeking > 0"), "family")
    listed_in = members.select("class", "family", F.when(F.col("settled"), SETTLED).otherwise(LISTED).alias("role"),
                               F.pmod("class", "blocks").alias("block"),
                               F.explode(F.sequence(F.lit(0), F.col("seeking") - 1)).alias("seeker"))
    seekers = members.where(~F.col("settled")).select(
        "class", "family", F.lit(SEEKER).alias("role"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod("class", "seeking").alias("seeker"))
    return settled.unionByName(listed_in.unionByName(seekers).join(sets, "class").groupBy("family", "block", "seeker").applyInArrow(
        _group_links, "a bigint, b bigint").where("a != b"))


def _suspects(texts: DataFrame) -> DataFrame:
    """The classes that share enough of their lowest-hashed shingles with others to have a partner."""
    same = Window.partitionBy("shingle")
    entries = texts.mapInArrow(_entries, "class bigint, n bigint, shingles array<bigint>").select(
        "class", "n", F.explode("shingles").alias("shingle"))
    shared = entries.select("*", F.min("class").over(same).alias("low"), F.max("class").over(same).alias("high")).where("low != high")
    return staged(shared.groupBy("class", "n").agg(F.count_distinct("shingle").alias("shared"))
                  .where(F.col("shared") >= least_common(F.col("n"))).select("class"), "suspects")


def _short_lists(sets: DataFrame) -> DataFrame:
    """The short lists of all sets that share three quarters of their shingles with others.

    Shingles that no other set has are the shortest lists and are left out.
    A set is the more ``typical`` the longer its lists are.
    """
    own = Window.partitionBy("class")
    lengths = sets.select("class", "n", F.explode("shingles").alias("shingle")).withColumn(
        "length", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("length > 1")
    return staged(lengths.withColumn("place", F.row_number().over(own.orderBy("length", "shingle")))
                  .withColumn("shared", F.count(F.lit(1)).over(own))
                  .withColumn("typical", F.sum("length").over(own) / F.col("n"))
                  .where(F.col("place") <= F.col("shared") - least_shared(F.col("n")) + 1)
                  .select("shingle", "class", "n", "typical"), "short-lists")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable by links. Null texts and
    texts without words link with nothing, not even each other. Equal texts
    are linked; rows that repeat a ``doc_id`` give a row each. Rows without a
    ``doc_id`` link only through an equal text that has one. No rows give no
    rows.
    """
    texts = docs.select("doc_id", "text")
    summaries = staged(texts.mapInArrow(_summaries, "doc_id bigint, n_shingles bigint, class bigint"), "shingle-counts")

    chosen = summaries.join(_suspects(texts), "class", "left_semi").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    sets = staged(texts.join(chosen, "doc_id").select("class", "text").mapInArrow(
        _whole_sets, "class bigint, n bigint, shingles array<bigint>"), "shingle-sets")
    lists = _short_lists(sets)

    families = _merged(_merged(staged(_families(lists), "families")))
    components = connected_components(_links_in_families(_with_guests(lists, families), sets))

    placed = (summaries.join(components, F.col("class") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "class")))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that are the smallest of their near-duplicate component, with all their columns."""
    dropped = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
