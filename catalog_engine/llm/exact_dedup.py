"""Exact deduplication of documents by content-defined chunk recipes.

Texts are cut where a rolling hash of the last 32 bytes has a fixed pattern,
so equal passages give equal chunks wherever they stand.  A chunk's identifier
is its SHA-256, which verifies its content.  A document is then its recipe:
the ordered list of its chunk identifiers, 32 bytes for about 4 kB of text.
Two texts are equal exactly if their recipes are, and only recipes are
shuffled and compared; the texts stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.llm.words import WHITE_SPACE, text_blocks

#: Bytes of the shortest and longest chunk; chunks end on average after SHORTEST + 2**12 bytes.
SHORTEST, LONGEST = 1 << 10, 1 << 16
_GEAR = np.random.default_rng(6).integers(0, 2**32, 256, dtype=np.uint32)


def one_space(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each run of white space replaced by one space."""
    white = WHITE_SPACE[data]
    repeated = white.copy()
    repeated[1:] &= white[:-1]
    edges = at[:-1][np.diff(at) > 0]
    repeated[edges] = False
    kept = ~repeated
    before = np.concatenate([[0], np.cumsum(kept)])
    return np.where(white, 32, data).astype(np.uint8)[kept], before[at]


def chunk_ends(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """For each text the ends of its chunks, as positions in ``data``; an empty text has none."""
    h = _GEAR[data]
    for s in (1, 2, 4, 8, 16):
        h[s:] += h[:-s] << np.uint32(s)
    marks = np.flatnonzero(h >> np.uint32(20) == 0) + 1
    out = []
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        ends = []
        while hi - lo > SHORTEST:
            k = np.searchsorted(marks, lo + SHORTEST)
            lo = min(int(marks[k]) if k < len(marks) else hi, hi, lo + LONGEST)
            ends.append(lo)
        if hi > lo:
            ends.append(hi)
        out.append(ends)
    return out


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``recipe`` (32 bytes per chunk), ``text_sha256``.

    Runs of ASCII white space count as one space.  A null text is an empty
    one, whose recipe is empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_blocks(batches):
            data, at = one_space(data, at)
            held = memoryview(np.ascontiguousarray(data))
            lists, digests = [], []
            for lo, hi, ends in zip(at[:-1].tolist(), at[1:].tolist(), chunk_ends(data, at), strict=True):
                digests.append(hashlib.sha256(held[lo:hi]).hexdigest())
                lists.append(b"".join(hashlib.sha256(held[a:b]).digest() for a, b in zip([lo, *ends], ends)))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(lists, pa.binary()), pa.array(digests, pa.string())],
                ["doc_id", "recipe", "text_sha256"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(cut, "doc_id long, recipe binary, text_sha256 string"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of each group of equal texts.

    One row per input row: ``doc_id``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept``, ``text_sha256`` (of the text with single spaces).
    Null and empty texts are equal.  Rows without an id stay only if no row of
    their group has one; rows that repeat the kept id all count as kept, since
    they are the same document.  Other columns are ignored; an empty table
    gives an empty result.

    Each group is dealt over many shares by document id.  Shares are counted
    first and only their counts come together, so a group that holds a third of
    all rows is spread over many tasks.
    """
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    made = recipes(docs, id_col, text_col).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(shares))).checkpoint()
    counted = made.groupBy("recipe", "share").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    groups = counted.groupBy("recipe").agg(
        F.min("least").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_list("share").alias("shares"))
    of_share = groups.select("recipe", F.explode("shares").alias("share"), "keep_id", "group_size")
    return made.join(of_share, ["recipe", "share"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
