"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A text is cut into lines.  Two of the places between lines are drawn from the
document's id; what stands before, between and after them is put in another
order behind marks, so that a model learns to write the middle from both sides.
Batches are transformed as Arrow columns, without a Python step per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_engine.llm.words import text_blocks

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def draws(seed: int, id_col: str = "doc_id") -> list[Column]:
    """Four numbers below 2**32 that follow from the seed and the document's id; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def joined(*parts: pa.Array | pa.Scalar) -> pa.LargeStringArray:
    """The parts of each row, one after the other."""
    return pc.binary_join_element_wise(*parts, _text(""))


def lines(texts: pa.LargeStringArray) -> pa.LargeListArray:
    """The lines of each text, each with its line feed; the last may lack one, and an empty text has none."""
    pieces = pc.split_pattern(texts, "\n")
    last = np.zeros(len(pieces.values), bool)
    last[pieces.offsets.to_numpy()[1:] - 1] = True
    ended = joined(pieces.values, pc.if_else(pa.array(last), _text(""), _text("\n")))
    return relisted(ended, pc.list_parent_indices(pieces), pc.not_equal(ended, ""), len(texts))


def relisted(values: pa.Array, parents: pa.Array, chosen: pa.Array, n: int) -> pa.LargeListArray:
    """``n`` lists of the chosen values, each value in the list of its parent."""
    counts = np.bincount(parents.filter(chosen).to_numpy(), minlength=n)
    return pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int64()), values.filter(chosen))


def transformed(texts: pa.LargeStringArray, draw: list[np.ndarray], rate: int, suffix_rate: int) -> list[pa.Array]:
    """Number of lines, form, characters of prefix and middle, and output of each text."""
    units = lines(texts)
    n = np.diff(units.offsets.to_numpy())
    parents = pc.list_parent_indices(units)
    place = np.arange(len(parents)) - units.offsets.to_numpy()[:-1].repeat(n)
    ends = np.sort([draw[0] % (n + 1), draw[1] % (n + 1)], axis=0)
    part = (place >= ends[0].repeat(n)).astype(np.int8) + (place >= ends[1].repeat(n))
    prefix, middle, suffix = (pc.binary_join(relisted(units.values, parents, pa.array(part == k), len(texts)), _text("")) for k in range(3))

    plain = pa.array((n == 0) | (draw[2] % 100 >= rate))
    for mark in MARKS:
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    suffix_first = pa.array(draw[3] % 100 < suffix_rate)
    marked = [joined(_text(m), t) for m, t in zip(MARKS, (prefix, suffix, middle))]
    output = pc.if_else(suffix_first, joined(marked[1], marked[0], marked[2]), joined(*marked))
    none = pa.scalar(None, pa.int64())
    return [pa.array(n), pc.if_else(plain, PLAIN, pc.if_else(suffix_first, SUFFIX_FIRST, PREFIX_FIRST)),
            *(pc.if_else(plain, none, pc.utf8_length(t).cast(pa.int64())) for t in (prefix, middle)),
            pc.if_else(plain, texts, output)]


def fill_in_middle(docs: DataFrame, seed: int, rate: int = 100, suffix_rate: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the text to train on.

    ``rate`` per cent of the texts are transformed, ``suffix_rate`` per cent of
    these with the suffix first.  Columns: ``doc_id``, ``n`` (lines), ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars``, ``middle_chars`` (null if
    plain) and ``output``.  Null and empty texts and texts that hold a mark stay
    as they are.  Repeated rows give equal rows, other columns are ignored, and
    an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches):
            texts = pc.fill_null(rows.column("text"), "").cast(pa.large_string())
            out = transformed(texts, [rows.column(f"draw{k}").to_numpy() for k in range(4)], rate, suffix_rate)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *out[:-1], out[-1].cast(pa.string())], names)

    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       *[d.alias(f"draw{k}") for k, d in enumerate(draws(seed, id_col))]).mapInArrow(run, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(MARKS))
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))
