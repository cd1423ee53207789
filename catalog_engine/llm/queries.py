"""Reports over a folder of tables that apply the corpus operators with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm import (byte_pairs, exact_dedup, infilling, languages, licenses, mixing, nearest, packing, repeats, resampling,
                                similar, token_counts)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of each document under a unigram model over a public vocabulary."""
    scores = token_counts.piece_scores(model_path or tokenizer_file("piece_bpe_32k.model"))
    return token_counts.token_counts(table(spark, tables_dir, "documents"), scores)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of each document."""
    return licenses.license_labels(licenses.license_hits(table(spark, tables_dir, "documents")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training order of the documents with large sources held back."""
    return mixing.mixed_order(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Documents as token pieces with their places in sequences of 4,096 tokens."""
    return packing.packed_documents(table(spark, tables_dir, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.similar_groups(table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier in the corpus."""
    return repeats.without_repeats(table(spark, tables_dir, "documents")).drop("kept_text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones.

    ``held_out`` marks the other quarter, on which the accuracy can be measured.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = languages.languages(docs.select("doc_id", "text", "lang"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their middle lines moved to the end, as digests of the output and of the text rebuilt from it."""
    made = infilling.fill_in_middle(table(spark, tables_dir, "documents"), seed=7)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weights of the documents towards the benchmark texts, and the tenth drawn by them."""
    return resampling.resampled(spark, table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), seed=2024)


def byte_pair_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's byte-pair token ids and of the text decoded from them."""
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    tokens = byte_pairs.encoded(table(spark, tables_dir, "documents"), path)
    texts = byte_pairs.decoded(tokens, path)
    return texts.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
