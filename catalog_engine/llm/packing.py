"""Packs tokenised documents into training sequences of a fixed length.

Best-fit decreasing needs only the number of pieces of each length, at most
``SEQUENCE_TOKENS`` figures however large the corpus is.  The plan made from
them says, for ranges of ranks within a length, to which sequences and at
which offset the pieces go; each piece then finds its place by its rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.llm.ranks import with_rank
from catalog_engine.llm.words import lower_ascii, split_words, spread, text_blocks

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: New words that the tokenizer gets as one text.
JOINED_WORDS = 256
#: Documents that are packed with each other where their order is kept.
STRETCH_DOCS = 8192

_ALNUM = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_STOPS = np.isin(np.arange(256), list(b".,"))


class WordEncoder:
    """Token ids of whole texts from a tokenizer that never joins words across white space.

    Each distinct word is given to the tokenizer once per task.  A full stop
    or comma between a letter or digit and white space is a word of its own,
    as the tokenizer splits it off anyway.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: k for k, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip)}
        self.mark, self.mark_id = next(iter(special.items()), ("", -1))
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words one after the other, and how many each has.

        Many words go to the tokenizer as one text, each with a special token
        behind it, which the tokenizer takes out before it looks at the rest.
        """
        if self.mark:
            joined = [self.mark.join([*texts[k:k + JOINED_WORDS], ""]) for k in range(0, len(texts), JOINED_WORDS)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            marks = np.flatnonzero(ids == self.mark_id)
            if len(marks) == len(texts):
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        # There is no such token, or a word has it in itself.
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def __call__(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the start of each text in them, with the end last."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        if b"<|" not in data.tobytes():  # special tokens are told by their case
            data = lower_ascii(data)
        stop = np.zeros(len(data), bool)
        if len(data):
            after = np.append(_WHITE[data[1:]], True)
            after[at[1:][np.diff(at) > 0] - 1] = True
            stop[1:] = _STOPS[data[1:]] & _ALNUM[data[:-1]] & after[1:]
        words = split_words(data, at, cut_before=stop)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.fromiter((self.known.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        if len(new):
            held = data.tobytes()
            ids, sizes = self.encode([held[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())])
            place[new] = np.arange(len(self.sizes), len(self.sizes) + len(new))
            self.known.update(zip(distinct[new].tolist(), place[new].tolist()))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, ids)
        place = place[which]
        sizes = self.sizes[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[spread(self.starts[place], sizes)], ends[words.bounds]


def token_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text", place_col: str | None = None) -> DataFrame:
    """Documents as token ids, the longer ones cut into pieces of ``sequence_tokens``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers) and, if asked for, ``ids`` and ``place`` (the
    document's ``place_col``).  Each document ends with ``end_id``; a null or
    empty text has only that.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer)
        for rows, data, at in text_blocks(batches):
            ids, bounds = encode(data, at)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            pieces = -(-np.diff(bounds) // sequence_tokens)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = spread(np.zeros(len(pieces), np.int64), pieces)
            lo = bounds[doc] + piece * sequence_tokens
            hi = np.minimum(lo + sequence_tokens, bounds[doc + 1])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(lo.tolist(), hi.tolist())]
            out = [rows.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * sequence_tokens),
                   pa.array(hi - lo), pa.array(crc, pa.int64())]
            if with_ids:
                out.append(pa.ListArray.from_arrays(pa.array(np.append(lo, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
            if place_col:
                out.append(rows.column(2).take(pa.array(doc)))
            yield pa.RecordBatch.from_arrays(out, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids + ", place long" * bool(place_col)
    names = [c.split()[0] for c in schema.split(", ")]
    place = [F.col(place_col).cast("long").alias("place")] if place_col else []
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *place)
            .mapInArrow(cut, schema))


def best_fit_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over the number of pieces of each length.

    Returns runs ``(length, first_rank, n, sequence, each, offset)``: the
    ``n`` pieces of a length from ``first_rank`` on go, ``each`` to a sequence,
    into the sequences from ``sequence`` on, the first at ``offset``.
    Sequences with the same room left are kept as ranges, never one by one.
    """
    runs, opened = [], 0
    rooms: list[int] = []  # sorted, without repeats
    ranges: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, number of sequences)

    def free(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in ranges:
                insort(rooms, room)
            ranges.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, n = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], rooms[k]
            else:
                room, first, n = size, opened, -(-left // (size // length))
                opened += n
            each = room // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, full * each, first, each, size - room))
                free(room - each * length, first, full)
            rest = left - full * each
            if full < n and rest:
                runs.append((length, rank + full * each, rest, first + full, rest, size - room))
                free(room - rest * length, first + full, 1)
                full, placed = full + 1, full * each + rest
            else:
                placed = full * each
            free(room, first + full, n - full)
            rank, left = rank + placed, left - placed
    return runs


def sorted_runs(counts: dict[int, int], size: int) -> np.ndarray:
    """The best-fit plan, a row per run, by length and first rank."""
    return np.array(sorted(best_fit_plan(counts, size)), np.int64).reshape(-1, 6)


def places(runs: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, by their ranks within their lengths."""
    run = runs[np.searchsorted(runs[:, 0] << 48 | runs[:, 1], length << 48 | rank, "right") - 1]
    at = rank - run[:, 1]
    return run[:, 3] + at // run[:, 4], run[:, 5] + at % run[:, 4] * length


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    Sequences are filled from offset 0 without gaps and hold at most
    ``sequence_tokens``.  ``pieces`` is read three times, so it should be
    checkpointed.  Only the number of pieces of each length reaches the driver.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted_runs(counts, sequence_tokens)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                sequence, offset = places(runs, f["length"].to_numpy(), f.pop("_rank").to_numpy())
                yield f.assign(sequence_id=sequence, offset=offset)

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return with_rank(pieces, "length", ["doc_id", "piece"], "_rank").mapInPandas(place, schema)


def packed_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's pieces with their places in sequences of at most ``sequence_tokens`` ids.

    Columns are those of ``token_pieces`` plus ``sequence_id`` and ``offset``.
    Other input columns are ignored, repeated rows are packed each, and an
    empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, sequence_tokens, end_id, id_col=id_col, text_col=text_col)
    return pack(pieces.checkpoint(), sequence_tokens)


def packed_in_order(docs: DataFrame, tokenizer: str, place_col: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                    stretch_docs: int = STRETCH_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``packed_documents``, with sequences that follow the order of the documents.

    ``place_col`` numbers the documents from 0 in their order.  Each stretch of
    ``stretch_docs`` documents is packed by itself, as best fit would else put
    the longest documents of the whole corpus first; this leaves at most a few
    more sequences a stretch with room.  The sequences of a stretch follow
    those of the one before, by the first document in each.
    """
    pieces = token_pieces(docs, tokenizer, sequence_tokens, end_id, id_col=id_col, text_col=text_col, place_col=place_col)
    columns = [c for c in pieces.columns if c != "place"]

    def pack_stretch(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values(["place", "piece"], ignore_index=True)
        runs = sorted_runs(f["length"].value_counts().to_dict(), sequence_tokens)
        sequence, offset = places(runs, f["length"].to_numpy(), f.groupby("length").cumcount().to_numpy())
        return f.assign(sequence_id=pd.factorize(sequence)[0], offset=offset)

    stretches = pieces.withColumn("_stretch", F.floor(F.col("place") / stretch_docs))
    schema = stretches.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    packed = stretches.groupBy("_stretch").applyInPandas(pack_stretch, schema).checkpoint()
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    first = (packed.groupBy("_stretch").agg((F.max("sequence_id") + 1).alias("_n"))
             .select("_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    return packed.join(first, "_stretch").select(*columns, (F.col("_first") + F.col("sequence_id")).alias("sequence_id"), "offset")
