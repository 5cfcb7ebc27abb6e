"""Document fingerprints by spot signatures.

A signature is a common word and the next two content words after it, with
any further common words between them. Running prose has one at nearly every
common word. Where common words are missing, as in tables and lists, runs of
three words are signatures too. Both depend on a few words around them only,
so unchanged parts keep theirs whatever is edited elsewhere. A document's
fingerprint is its set of signatures, kept as sorted 32-bit hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish prose.
ANCHORS = (
    "a an and are as at be by for from has he in is it of on or that the this to was were what with you "
    "auf das dem den der des die ein eine für im ist mit nicht sie und von zu "
    "au avec dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al como con del el ella es los las más no para por se su una y").split()

# Common words are marked with "_", which no prepared word contains.
_BEFORE_COMMON = "(?<![^ ])(?=(?:" + "|".join(dict.fromkeys(ANCHORS)) + ") )"
# At most four common words in a row belong together; in longer rows the next one counts as content.
_SPOT = "(?:_[^ ]++ ){1,4}+[^ ]++ (?:_[^ ]++ ){0,4}+[^ ]++"
_CONTENT = "[^_ ][^ ]*+"
# Three content words, with no common word among the next three either.
_RUN = f"{_CONTENT} {_CONTENT} {_CONTENT}(?!(?: {_CONTENT}){{0,2}} _)"
_SIGNATURE = f"(?<![^ ])(?=({_SPOT}|{_RUN}))"
_THREE_WORDS = "(?<![^ ])(?=([^ ]+ [^ ]+ [^ ]+))"


def signatures(text: Column) -> Column:
    """The text's set of signatures as a sorted array of 32-bit hashes.

    Case, punctuation and white space don't count. A text too short for any
    signature takes all runs of three words instead, and a shorter one all its
    words as one. Null, empty and wordless texts have the empty set.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    words = F.regexp_replace(words, _BEFORE_COMMON, "_")

    def hashed(found: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(found, lambda s: F.hash(s))))

    # A one-element array and transform() bind the prepared words and each list once.
    found = F.transform(F.array(words), lambda w: F.struct(
        w.alias("words"), F.regexp_extract_all(w, F.lit(_SIGNATURE), F.lit(1)).alias("local")))
    plain = F.transform(found, lambda s: F.struct(s["words"].alias("words"), F.when(F.size(s["local"]) > 0, s["local"]).otherwise(
        F.regexp_extract_all(s["words"], F.lit(_THREE_WORDS), F.lit(1))).alias("found")))
    return F.transform(plain, lambda p: hashed(F.when(F.size(p["found"]) > 0, p["found"]).when(
        p["words"] == "", F.array().cast("array<string>")).otherwise(F.array(p["words"]))))[0]


def fingerprint(signature_set: Column) -> Column:
    """The signature set as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(signature_set, lambda h: F.lower(F.lpad(F.hex(
        h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are equal.

    Sets are compared only where their lengths allow ``least``: the shorter is
    at most that share of the longer, or else the result is 0.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(longer == 0, 1.0).when((shorter == 0) | (shorter / longer < least), 0.0)
            .otherwise(F.transform(F.array(common), lambda c: c / (shorter + longer - c))[0]))


def similar_pairs(sets: DataFrame, least: float) -> DataFrame:
    """All pairs of documents with a likeness of ``least`` (above 0) or more: shorter_id, longer_id, likeness.

    ``sets`` has a unique ``doc_id`` and its ``signatures``; empty sets have no
    pair. Sets are partitioned by length so that similar ones lie in the same
    or in neighbouring partitions. There they meet if they share one of their
    rarest signatures: so many that sets without a common one can't be similar.
    """
    length = F.size("signatures")
    # The small addition keeps rounding from putting a partition between two similar sets.
    partition = F.floor(F.log(length) / (math.log(1 / least) + 1e-9))
    each = sets.select("doc_id", length.alias("length"), partition.alias("partition"), F.explode("signatures").alias("signature"))
    frequency = each.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    needed = F.col("length") - F.ceil(F.col("length") * least - 1e-6).cast("int") + 1
    rarest = (each.join(frequency, "signature").groupBy("doc_id", "length", "partition")
              .agg(F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("by_n"))
              .select("doc_id", "length", "partition", F.explode(F.slice("by_n", F.lit(1), needed)).alias("rare"))
              .where("rare.n > 1").select("doc_id", "length", "partition", F.col("rare.signature").alias("signature")))
    shorter = rarest.select("signature", "partition", F.struct("length", "doc_id").alias("shorter"))
    longer = rarest.select("signature", F.explode(F.array(F.col("partition"), F.col("partition") - 1)).alias("partition"),
                           F.struct("length", "doc_id").alias("longer"))
    met = (shorter.join(longer, ["signature", "partition"])
           .where((F.col("shorter") < F.col("longer")) & (F.col("shorter.length") / F.col("longer.length") >= least))
           .select(F.col("shorter.doc_id").alias("shorter_id"), F.col("longer.doc_id").alias("longer_id")).distinct())
    return (met.join(sets.select(F.col("doc_id").alias("shorter_id"), F.col("signatures").alias("a")), "shorter_id")
            .join(sets.select(F.col("doc_id").alias("longer_id"), F.col("signatures").alias("b")), "longer_id")
            .select("shorter_id", "longer_id", likeness(F.col("a"), F.col("b"), least).alias("likeness"))
            .where(F.col("likeness") >= least))
