"""Removes passages that earlier documents already hold, with prefix-partitioned suffix trees.

A passage of ``WINDOW`` words is removed where the same words stand earlier in
the corpus.  The suffixes that start at each word, cut to ``WINDOW`` words,
are split by range: the bounds are prefixes as long as it takes to give each
task about as many suffixes.  A task sorts its suffixes, which lists the leaves
of its suffix tree from left to right; the leaves below an internal node of
full depth are the places of one repeated passage, and all but the earliest go.
Edges below the top of a tree are shortened to a hash of the whole suffix.

Only suffixes that can repeat enter the trees.  Each window has an anchor, the
lowest hash of its short word runs; equal windows have equal anchors, so a
window whose anchor stands nowhere else is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.llm.steps import settled
from catalog_engine.llm.words import Words, mixed, run_hashes, split_words, text_blocks

WINDOW = 20
#: Words of the runs among which a window's anchor is chosen.
RUN = 5
#: Words of a suffix that stand for themselves, by a byte each; a hash of all its words follows.
TOP_WORDS = 8
BLOCK_BYTES = 4 << 20


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of one text: its first word, its anchor's first word and its anchor."""
    run = min(RUN, window)
    runs = run_hashes(words.hashes, run)
    n = len(words) - window + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    low, at = runs[:n].copy(), np.zeros(n, np.int64)
    for k in range(1, window - run + 1):
        here = runs[k:n + k]
        lower = here < low
        low[lower] = here[lower]
        at[lower] = k
    text = words.text_of()
    inside = np.flatnonzero(text[:n] == text[window - 1:])
    return inside, (np.arange(n) + at)[inside], low[inside]


def _runs(at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of consecutive words of one text, from sorted words."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(text[at]) != 0)
    first = np.flatnonzero(new)
    return at[first], np.diff(np.append(first, len(at)))


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's words without those in passages that also start earlier.

    One row per id: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the
    kept words joined by one space) and its ``kept_sha256``.  Words are
    separated by ASCII white space.  Earlier means in a document with a smaller
    id, or before in the same one; what is judged is the input, not what is
    left of it.  Null and empty texts have no words.  Rows that repeat an id
    are one document, of whose texts one is taken; rows without an id are left
    out.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    mark = F.xxhash64("text")
    # Equal texts: the first stands for all, as every window of the others starts earlier in it.
    marks = rows.select("doc_id", mark.alias("mark")).groupBy("doc_id").agg(F.max("mark").alias("mark")).checkpoint()
    firsts = marks.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    copies = marks.join(firsts, "mark").select("doc_id", "first_id", "mark").checkpoint()
    texts = rows.groupBy("doc_id").agg(F.max_by("text", mark).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_blocks(batches):
            words = split_words(data, at)
            _, place, _ = window_anchors(words, window)
            place = np.unique(place)
            anchor = run_hashes(words.hashes, min(RUN, window))[place] if len(place) else np.empty(0, np.uint64)
            text = words.text_of()[place]
            order = np.lexsort((text, anchor))
            anchor, text = anchor[order], text[order]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            twice = np.diff(np.append(first, len(anchor))) > 1
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(text[first])), pa.array(anchor[first].view(np.int64)), pa.array(twice)],
                                             ["mark", "anchor", "twice"])

    found = rows.select(mark.alias("mark"), "text").mapInArrow(anchors, "mark long, anchor long, twice boolean")
    part = F.shiftrightunsigned("mark", 24)
    repeated = (found.groupBy("anchor").agg(F.min(part).alias("lo"), F.max(part).alias("hi"), F.max("twice").alias("twice"))
                .where("lo <> hi or twice").select("anchor"))
    wanted = settled(found.select("mark", "anchor").join(repeated, "anchor").groupBy("mark").agg(F.collect_set("anchor").alias("anchors"))
                     .join(copies.where("doc_id = first_id"), "mark").select("doc_id", "anchors"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_blocks(batches, block_bytes=BLOCK_BYTES):
            words = split_words(data, at)
            start, _, anchor = window_anchors(words, window)
            text = words.text_of()
            lists = rows.column(2)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(np.asarray(lists.offsets)))
            known = np.unique(mixed(np.asarray(lists.flatten()).view(np.uint64)) + owner.astype(np.uint64))
            own = mixed(anchor) + text[start].astype(np.uint64)
            k = np.searchsorted(known, own).clip(max=len(known) - 1)
            start = start[known[k] == own] if len(known) else start[:0]
            ids = np.asarray(rows.column(0))
            codes = (words.hashes >> np.uint64(56)).astype(np.uint8)
            hashes = run_hashes(words.hashes, window)
            # Within the block only the earliest of equal windows goes on; runs of the others are known repeats.
            order = np.lexsort((start, ids[text[start]]))
            start = start[order]
            whole = hashes[start]
            _, first = np.unique(whole, return_index=True)
            later = np.ones(len(start), bool)
            later[first] = False
            run, length = _runs(np.sort(start[later]), text)
            start = np.sort(start[first])
            for lo in range(0, len(start), 100_000):
                some = start[lo:lo + 100_000]
                held = np.hstack([codes[some[:, None] + np.arange(top)], hashes[some, None].view(np.uint8)]).tobytes()
                yield made(held, top + 8, ids[text[some]], some - words.bounds[text[some]], np.zeros(len(some), np.int64))
            if len(run):
                yield made(mixed(whole[:1] + run.astype(np.uint64)).tobytes(), 8, ids[text[run]], run - words.bounds[text[run]], length)

    def made(held: bytes, width: int, ids: np.ndarray, word: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
        ends = pa.py_buffer((np.arange(len(ids) + 1) * width).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.Array.from_buffers(pa.binary(), len(ids), [None, ends, pa.py_buffer(held)]), pa.array(ids), pa.array(word, pa.int32()), pa.array(known, pa.int32())],
            ["suffix", "doc_id", "word", "known"])

    def tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for b in batches:
            if not b.num_rows:
                continue
            suffix = b.column(0)
            same = np.zeros(b.num_rows, bool)
            same[0] = suffix[0].as_py() == before
            same[1:] = pc.equal(suffix[1:], suffix[:-1]).to_numpy(zero_copy_only=False)
            before = suffix[-1].as_py()
            known = np.asarray(b.column(3))
            out = pa.array(same | (known > 0))
            yield pa.RecordBatch.from_arrays([b.column(1), b.column(2), pa.array(np.maximum(known, 1), pa.int32())], ["doc_id", "word", "n"]).filter(out)

    top = min(TOP_WORDS, window)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = (texts.join(wanted, "doc_id").select("doc_id", "text", "anchors")
              .mapInArrow(suffixes, "suffix binary, doc_id long, word int, known int")
              .repartitionByRange(parts, "suffix").sortWithinPartitions("suffix", "doc_id", "word"))
    removed = settled(leaves.mapInArrow(tree, "doc_id long, word int, n int")
                      .groupBy("doc_id").agg(F.collect_list(F.struct("word", "n")).alias("removed")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo in range(0, b.num_rows, 500):
                rows = b.slice(lo, 500)
                total, gone, kept, digests = [], [], [], []
                for text, runs in zip(rows.column(1), rows.column(2), strict=True):
                    words = text.as_py().encode().split()
                    total.append(len(words))
                    if runs.is_valid and len(runs):
                        at, n = (np.asarray(runs.values.field(i)).astype(np.int64) for i in (0, 1))
                        step = np.zeros(len(words) + 1, np.int64)
                        np.add.at(step, at, 1)
                        np.add.at(step, at + n + window - 1, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(step[:-1]) == 0).tolist()]
                    gone.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                    digests.append(hashlib.sha256(kept[-1]).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                    ["first_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    schema = "first_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    cleaned = texts.join(removed, "doc_id", "left").select("doc_id", "text", "removed").mapInArrow(keep, schema)
    gone = (F.col("doc_id") != F.col("first_id")) & (F.col("n_words") >= window)
    return (copies.select("doc_id", "first_id").join(cleaned, "first_id")
            .select("doc_id", "n_words", F.when(gone, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
                    F.when(gone, "").otherwise(F.col("kept_text")).alias("kept_text"),
                    F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256")))
