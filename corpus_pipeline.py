"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of the session, the
documents that the step before left, and the tables folder; all but the last
return documents with the columns they came with.  ``run`` applies them,
writing each step's result to the shared checkpoint folder before the next
one reads it, so that lost executors cost one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.llm import exact_dedup, languages, mixing, packing, queries, similar
from catalog_engine.settings import new_run_dir

#: Documents are rejected if labelled texts have less than this share of their words' features.
LEAST_LANGUAGE_FIT = 0.5


def _of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is among the chosen ``doc_id``."""
    ids = chosen.select(F.col("doc_id").alias("_chosen_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_chosen_id"]), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in one or more of the languages that the labelled ones have.

    Null texts and texts without a letter go.  Without any label all others stay.
    """
    found = languages.languages(docs, F.lit(True))
    return _of(docs, found.where(F.coalesce("fit", F.lit(1.0)) >= LEAST_LANGUAGE_FIT))


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _of(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _of(docs, similar.similar_groups(docs, shingle_words=5, percent=80).where("component_id <=> doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order in which their sources follow their target weights."""
    order = mixing.mixed_order(docs).groupBy("doc_id").agg(F.min("position").alias("position"))
    placed = docs.select("doc_id", F.struct(*docs.columns).alias("row")).alias("d").join(
        order.alias("o"), F.col("d.doc_id").eqNullSafe(F.col("o.doc_id"))).select("row", "position")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(parts, "position").sortWithinPartitions("position").select("row.*")


def in_file_order(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``place``: the number, from 0, of each row of a written table in the order it was written in."""
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count("*").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "file").select("doc_id", "text", (F.col("before") + F.col("row")).alias("place"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences, which follow the order of the written documents."""
    return packing.packed_in_order(in_file_order(docs), queries.tokenizer_file("word_bpe_49k.json"), "place")


STAGES = [
    ("known_language", known_language),
    ("one_of_equal", one_of_equal),
    ("one_of_similar", one_of_similar),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs, folder = queries.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
