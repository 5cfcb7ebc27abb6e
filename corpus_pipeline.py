"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. All but the last
return documents with their columns; the last returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import exact_dedup, jaccard_join, language_id, packing, substring_dedup
from emporia.llm.queries import BYTE_BPE, read_documents, tokenizer_file
from emporia.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in languages that no labelled document has, and those without a letter."""
    return language_id.in_known_language(docs, language_id.fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are nearly the same."""
    return jaccard_join.one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of texts that stand in an earlier document."""
    return substring_dedup.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_BPE), end_id=0).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
