"""Each operator over a whole table folder, with digests that make results easy to compare."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (bpe_sql, exact_dedup, fill_in_middle, jaccard_join, language_id, lm_score, packing, simhash,
                         substring_dedup, token_files, whitening)
from emporia.session import shared_dir

BYTE_BPE, MULTI_BPE_RANKS = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, word by word."""
    return lm_score.score_documents(read_documents(spark, base_dir))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of equal documents stays, how many there are, and the text's SHA-256."""
    return exact_dedup.copy_groups(read_documents(spark, base_dir))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum there."""
    path = f"{shared_dir(spark)}/emporia/llm/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_documents(spark, base_dir), path, tokenizer_file(BYTE_BPE), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned without the third of them that is held out for evaluation."""
    docs = read_documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's byte-pair ids and what they decode to, as digests."""
    return bpe_sql.encode_and_decode(read_documents(spark, base_dir), tokenizer_file(MULTI_BPE_RANKS)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 1,024 tokens."""
    return packing.pack_documents(read_documents(spark, base_dir), tokenizer_file(BYTE_BPE), end_id=0).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least three quarters the same."""
    return jaccard_join.near_duplicates(read_documents(spark, base_dir))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in an earlier one, and what is left."""
    return substring_dedup.remove_repeats(read_documents(spark, base_dir)).drop("kept_text")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the eight strongest components, each of unit variance."""
    return whitening.whiten(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))


def similar_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits or fewer."""
    return simhash.near_duplicates(read_documents(spark, base_dir))


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and the text put together again from it, as digests."""
    made = fill_in_middle.fill_in_middle(read_documents(spark, base_dir))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))
