"""Byte-pair token ids of whole texts, and texts from token ids.

A byte-level tokenizer never joins bytes across the borders of its words.  So
each block of text is cut into words, the distinct ones form a table that the
tokenizer encodes once, and every position in the texts takes the ids of its
word from there.  Decoding takes the bytes of each id from a table of pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.llm.packing import WordEncoder
from catalog_engine.llm.words import spread, text_blocks

#: Text whose distinct words are encoded together.
TABLE_BYTES = 8 << 20
#: Words given to the tokenizer in one call.
CALL_WORDS = 8192

_LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: White space outside ASCII.
_SPACES = [c.encode() for c in [*"\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]]


def _borders() -> np.ndarray:
    """For each byte and the one after it, whether a word surely ends between them.

    The tokenizer's words are an optional space and letters, digits or signs,
    contractions such as ``'ll``, or white space.  Around other bytes than
    printable ASCII the kind of character isn't looked up and no word ends,
    except before white space.
    """
    kind = np.zeros(256, np.int8)
    kind[33:127] = 3
    kind[list(_LETTERS)], kind[list(b"0123456789")], kind[list(b" \t\n\v\f\r")] = 1, 2, 4
    before, after = kind[:, None], kind[None, :]
    ends = (before != after) & (before > 0) & (before < 4) & (after > 0)
    ends[ord("'")] &= kind != 1
    ends[128:] = kind == 4
    return ends.ravel()


_BORDERS = _borders()
_LAST, _NEXT_TO_LAST = (np.isin(np.arange(256), [c[k] for c in _SPACES]) for k in (-1, -2))


def words_of(data: np.ndarray, at: np.ndarray, whole: list[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Words that can be encoded apart, and the first word of each text, with the end last.

    ``whole`` are strings that are never cut.
    """
    first = np.zeros(len(data) + 1, bool)
    first[1:-1] = _BORDERS[data[:-1].astype(np.int32) * 256 + data[1:]]
    first[2:-1] &= ~(_LAST[data[1:-1]] & _NEXT_TO_LAST[data[:-2]])  # white space outside ASCII
    held = data.tobytes()
    for token in whole:
        k = held.find(token)
        while k >= 0:
            first[k + 1:k + len(token)] = False
            k = held.find(token, k + 1)
    first[at] = True
    starts = np.flatnonzero(first)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return words, np.searchsorted(starts, at)


class ByteEncoder(WordEncoder):
    """Token ids of texts from a byte-level tokenizer without a normalizer."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        made = json.loads(self.tokenizer.to_str())
        kind, added = made["pre_tokenizer"] or {}, made["added_tokens"]
        if (made["normalizer"] or kind.get("type") != "ByteLevel" or kind["add_prefix_space"] or not kind["use_regex"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.whole = [t["content"].encode() for t in added]

    def __call__(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the start of each text in them, with the end last."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(at), np.int64)
        words, bounds = words_of(data, at, self.whole)
        table = words.dictionary_encode()
        distinct = table.dictionary.cast(pa.large_string())
        found = [self.encode(distinct[k:k + CALL_WORDS].to_pylist()) for k in range(0, len(distinct), CALL_WORDS)]
        ids, sizes = (np.concatenate(parts) for parts in zip(*found))
        starts, word = np.cumsum(sizes) - sizes, table.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[word]))
        return ids[spread(starts[word], sizes[word])], ends[bounds]


def encoded(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers) of each document.

    Strings of special tokens in a text become these tokens.  A null or empty
    text has no ids.  Repeated rows give equal rows, other columns are ignored,
    and an empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer)
        for rows, data, at in text_blocks(batches, block_bytes=TABLE_BYTES):
            ids, bounds = encoder(data, at)
            column = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((4 * bounds).astype(np.int32)),
                                                                          pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(bounds)), column], ["doc_id", "n_tokens", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, "doc_id long, n_tokens long, ids binary"))


def pieces(tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens by id, one after the other, and the start of each, with an empty one last.

    In a vocabulary, printable bytes stand for themselves and the others, in
    their order, for the characters from 256 on.
    """
    from tokenizers import Tokenizer

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    vocabulary = {i: t for t, i in Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).items()}
    found = [vocabulary.get(i, "") for i in range(max(vocabulary) + 2)]
    found = [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in found]
    return np.frombuffer(b"".join(found), np.uint8), np.cumsum([0, *map(len, found)])


def decoded(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``text``, what the ids stand for, to rows of ``encoded``; special tokens are included.

    Bytes that are no UTF-8 become replacement characters; ids outside the
    vocabulary give nothing, and null gives an empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, at = pieces(tokenizer)
        sizes = np.diff(at)
        for batch in batches:
            texts = []
            for held in batch.column("ids").to_pylist():
                ids = np.minimum(np.frombuffer(held or b"", "<u4"), len(sizes) - 1)
                texts.append(data[spread(at[ids], sizes[ids])].tobytes().decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:3]), pa.array(texts, pa.string())], names)

    names = ["doc_id", "n_tokens", "ids", "text"]
    return tokens.select(names[:3]).mapInArrow(decode, "doc_id long, n_tokens long, ids binary, text string")
