"""Exact deduplication that keeps very frequent texts out of the shuffle.

A Misra-Gries pass finds every digest that could hold more than a set share
of the rows. Its candidates are counted exactly; the few that remain are
broadcast, and their copies are settled where they are read. All other
digests are rare enough to be grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.staging import staged

# A digest with more than this share of all rows is frequent; so at most 1,000 digests are broadcast.
FREQUENT_SHARE = 0.001


def copy_groups(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; a null text counts as empty. Of equal
    texts the row with the largest ``doc_id`` stays. Rows that repeat a
    ``doc_id`` together with its text share one fate; a null ``doc_id`` stays
    only where its whole group has none. No rows give no rows.
    """
    # As text, not binary: freqItems tells binary values apart by reference.
    digests = staged(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), "digests")
    winner = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    suspects = digests.freqItems(["digest"], frequent_share).select(F.explode("digest_freqItems").alias("digest"))
    total = digests.count()
    frequent = F.broadcast(staged(
        digests.join(F.broadcast(suspects), "digest").groupBy("digest").agg(*winner)
        .where(F.col("group_size") > frequent_share * total), "frequent-digests"))

    same = Window.partitionBy("digest")
    rare = digests.join(frequent, "digest", "left_anti").select("*", *(c.over(same).alias(n) for c, n in (
        (F.max("doc_id"), "keep_id"), (F.count(F.lit(1)), "group_size"))))
    return digests.join(frequent, "digest").unionByName(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = copy_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
