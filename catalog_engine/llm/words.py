"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Python loops over single words are too slow for whole corpora.  The functions
here take the Arrow batches that Spark hands to ``mapInArrow``, look at blocks
of a few megabytes of text, and return the words of the block as arrays of
byte positions and 64-bit hashes.  Texts are never cut: a text longer than a
block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_STEP, _LONG_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(1 << 16, _STEP, np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the start of each row in them, with the end last."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``block_bytes`` of text, each with its bytes and row starts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = utf8(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + block_bytes, "right")) - 1)
            yield batch.slice(lo, hi - lo), data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
            lo = hi


@dataclass
class Words:
    """Words of a block: byte positions, hashes, and the first word of each text, with the end last."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self) -> np.ndarray:
        """The text each word belongs to, by its place in the block."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(data: np.ndarray, at: np.ndarray, between: np.ndarray = WHITE_SPACE,
                cut_before: np.ndarray | None = None) -> Words:
    """Longest runs of bytes that are not in ``between``.

    ``cut_before`` marks bytes at which a new word starts even within a run.
    """
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[:-1][np.diff(at) > 0]
    first[edges] = inside[edges]
    if cut_before is not None:
        first |= cut_before & inside
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.empty(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(at), np.int64))
    body = data[inside]
    packed = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(packed, len(body)))
    place = np.arange(len(body)) - np.repeat(packed, lengths)
    value = _BYTE_CODES[body] * _POWERS[place & 0xFFFF]
    if lengths.max() > 1 << 16:
        value = mixed(value + (place >> 16).astype(np.uint64) * _LONG_STEP)
    hashes = mixed(np.add.reduceat(value, packed) + lengths.astype(np.uint64) * _LONG_STEP)
    return Words(starts, starts + lengths, hashes, np.searchsorted(starts, at))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive values; shorter by ``n - 1`` than the input."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:m].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k:m + k]
    return mixed(out)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
