"""Draws the documents that are most like a target text collection.

Each document is weighed by how much more often its words occur in the target
than in the corpus (hashed n-gram importance weights); Gumbel noise on the
weights makes taking the highest scores a draw without replacement.  The cut
between drawn and left rows is found by counting, never by sorting all rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.llm.words import lower_ascii, split_words, text_blocks
from catalog_engine.settings import new_run_dir

#: Bytes that no word holds: ASCII other than digits and letters.
BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: Values at which one job counts the rows above.
PROBES = 32
#: Bits of a generated row number that count the rows of one partition.
ROW_BITS = 33


def word_features(data: np.ndarray, at: np.ndarray, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length up to ``longest``: the bucket of each run of words, and the first run of each text, with the end last.

    A bucket is the CRC-32 of the run's words, joined by one space, modulo ``buckets``.
    """
    data = lower_ascii(data)
    words = split_words(data, at, BETWEEN)
    ends = np.append(0, np.cumsum(words.ends - words.starts))
    single = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(data[~BETWEEN[data]])])
    text = words.text_of()
    for n in range(1, longest + 1):
        m = max(len(words) - n + 1, 0)
        whole = text[:m] == text[len(text) - m:]
        runs = pc.binary_join_element_wise(*(single[k:m + k] for k in range(n)), pa.scalar(b" ", pa.large_binary())) if n > 1 else single
        table = runs.filter(pa.array(whole)).dictionary_encode()
        bucket = np.fromiter(map(zlib.crc32, table.dictionary.to_pylist()), np.int64, len(table.dictionary)) % buckets
        yield bucket[table.indices.to_numpy()], np.append(0, np.cumsum(np.bincount(text[:m][whole], minlength=len(at) - 1)))


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; only these ``buckets`` sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for _, data, at in text_blocks(batches):
            for bucket, _ in word_features(data, at, longest, buckets):
                sums += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["bucket", "n"])

    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, with one added to each count."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of the gains of its features) of each document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_blocks(batches):
            sizes, weight = [], np.zeros(rows.num_rows, np.int64)
            for bucket, bounds in word_features(data, at, longest, len(gains)):
                sizes.append(np.diff(bounds))
                weight += np.diff(np.append(0, np.cumsum(gains[bucket]))[bounds])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, (sizes[0], sum(sizes), weight))], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(weigh, ", ".join(f"{c} long" for c in names)))


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel number that follows from the seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296))).cast("long")


def cut_value(rows: DataFrame, value: Column, n: int) -> int:
    """The largest value that at least ``n`` rows reach.

    Each job counts the rows at or above some values between the bounds left,
    and the next one looks between the two that enclose the cut.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        probes = sorted({low + -(-(high - low) * k // PROBES) for k in range(1, PROBES + 1)})
        reached = rows.agg(*[F.count_if(value >= p) for p in probes]).first()
        enough = sum(r >= n for r in reached)
        low, high = probes[enough - 1] if enough else low, probes[enough] - 1 if enough < len(probes) else high
    return low


def first_rows(rows: DataFrame, order: list[Column], n: int) -> Column:
    """True for the ``n`` rows with the largest values of ``order``, where later columns decide among equals."""
    if n <= 0:
        return F.lit(False)
    chosen, tied = F.lit(False), F.lit(True)
    for value in order:
        among = rows.where(tied)
        cut = cut_value(among, value, n)
        above, equal = among.agg(F.count_if(value > cut), F.count_if(value == cut)).first()
        chosen, tied, n = chosen | (tied & (value > cut)), tied & (value == cut), n - above
        if equal == n:
            break
    return chosen | tied


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``, the place (from 1) of each row in ``order``.

    Ranges of the order are sorted apart; the sizes of the ranges before it
    complete a row's place.  One row per range is broadcast.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
             .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (placed.join(F.broadcast(sizes), part == F.col("_part"))
            .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1) + 1)
            .drop("_place", "_part", "_before"))


def resampled(spark: SparkSession, docs: DataFrame, target: DataFrame, seed: int, percent: int = 10, least_words: int = 20,
              longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Every document with its score, and the rank of those drawn.

    ``percent`` per cent of the documents with at least ``least_words`` words
    are drawn by their score, ties to the smaller ``doc_id``.  Columns:
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null
    if not drawn).  A null text has no words.  A null id comes last among equal
    scores, and rows with the same id and score are drawn one by one.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    folder = new_run_dir(spark, "resampled")
    (weights(docs, gains, longest).withColumns({"score": F.col("weight") + noise(seed), "_row": F.monotonically_increasing_id()})
     .write.parquet(folder))
    scored = spark.read.parquet(folder)
    able = F.col("n_words") >= least_words
    order = [F.col("score"), -F.coalesce("doc_id", F.lit(2**63 - 1)), -F.col("_row")]
    candidates = scored.where(able)
    drawn = able & first_rows(candidates, order, candidates.count() * percent // 100)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    best = ranked(scored.where(drawn), [c.desc() for c in order], "rank")
    return best.select(columns).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(columns))
