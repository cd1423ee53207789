"""Finds license statements in documents with a positional rare-token index.

Each template has a key phrase that must stand word for word.  The index
holds, for the rarest word of each key phrase, the template and the word's
place in it.  A document is scanned for these few words only; each occurrence
fixes where the template would start, and there the key phrase is verified and
the rest of the template compared.  How rare a word is comes from the number
of documents that hold it, counted over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.llm.words import lower_ascii, split_words, text_blocks

#: Words are digits, a-z and all characters beyond ASCII.
BETWEEN = np.array([b < 128 and not (48 <= b <= 57 or 97 <= b <= 122) for b in range(256)])
#: Share of a template's words that must stand in their places.
LEAST_SHARE = 0.6


@dataclass(frozen=True)
class Template:
    """A license statement in lower-case words; ``key`` is the phrase that must stand exactly."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_at(self) -> int:
        key, words = self.key.split(), self.words
        return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def phrase(label: str, text: str) -> Template:
    return Template(label, text, text)


#: Short statements whose every occurrence is reported.
PHRASES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)

#: Passages of well-known licenses and notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted", "permission to use copy modify and or distribute this software"),
    phrase("gpl-2", "gnu general public license version 2"),
    phrase("gpl-3", "gnu general public license version 3"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("agpl", "gnu affero general public license"),
    phrase("mpl-2", "mozilla public license version 2"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc-by-nc", "creative commons attribution noncommercial"),
    phrase("cc-by-sa", "creative commons attribution sharealike"),
)


def hash_of(words: Sequence[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), BETWEEN).hashes


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def document_frequencies(docs: DataFrame, words: Sequence[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each of the given words stands; only these counts reach the driver."""
    wanted = hash_of(words)
    order = np.argsort(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for _, data, at in text_blocks(batches):
            found = split_words(lower_ascii(data), at, BETWEEN)
            k = np.searchsorted(wanted[order], found.hashes).clip(max=len(wanted) - 1)
            here = wanted[order][k] == found.hashes
            pairs = np.unique(found.text_of()[here] * len(wanted) + order[k[here]])
            total += np.bincount(pairs % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word long, n long")
    return {words[r["word"]]: r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def license_hits(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All places where a license statement stands, one row per document.

    ``doc_id``, ``n_words`` and ``hits``, an array of ``label``, ``is_phrase``
    (from ``phrases``, not ``notices``), ``word`` (start, from 0) and ``score``
    (share of the template's words that stand in place), in text order.  Null
    and empty texts have no words and no hits; repeated rows are scanned each;
    other columns are ignored.
    """
    templates = [*phrases, *notices]
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    seen = document_frequencies(docs, vocabulary, text_col)
    index: dict[str, list[tuple[int, int]]] = {}
    for i, t in enumerate(templates):
        key = t.key.split()
        k = min(range(len(key)), key=lambda k: (seen.get(key[k], 0), k))
        index.setdefault(key[k], []).append((i, t.key_at + k))
    postings = list(zip(hash_of(list(index)).tolist(), index.values(), strict=True))
    coded = [hash_of(t.words) for t in templates]

    def places(words, texts: np.ndarray, anchor: int, i: int, k: int) -> Iterator[tuple[int, int, int, float]]:
        t, code = templates[i], coded[i]
        start = np.flatnonzero(words.hashes == np.uint64(anchor)) - k
        for lo in range(0, len(start), 100_000):
            at = start[lo:lo + 100_000, None] + np.arange(len(code))
            inside = (at >= words.bounds[texts[start[lo:lo + 100_000] + k]][:, None]) & (at < words.bounds[texts[start[lo:lo + 100_000] + k] + 1][:, None])
            same = inside & (words.hashes[at.clip(0, len(words) - 1)] == code)
            key = same[:, t.key_at:t.key_at + len(t.key.split())].all(1)
            share = same.mean(1)
            for j in np.flatnonzero(key & (share >= LEAST_SHARE)).tolist():
                text = int(texts[start[lo + j] + k])
                yield text, max(0, int(start[lo + j] - words.bounds[text])), i, float(share[j])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_blocks(batches):
            words = split_words(lower_ascii(data), at, BETWEEN)
            texts = words.text_of()
            hits: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            for text, word, i, score in sorted(h for anchor, held in postings for i, k in held for h in places(words, texts, anchor, i, k)):
                hits[text].append({"label": templates[i].label, "is_phrase": i < len(phrases), "word": word, "score": score})
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(words.bounds)), pa.array(hits, kind)], ["doc_id", "n_words", "hits"])

    kind = pa.list_(pa.struct([("label", pa.string()), ("is_phrase", pa.bool_()), ("word", pa.int64()), ("score", pa.float64())]))
    return _texts(docs, id_col, text_col).mapInArrow(
        scan, "doc_id long, n_words long, hits array<struct<label:string,is_phrase:boolean,word:bigint,score:double>>")


def license_labels(hits: DataFrame) -> DataFrame:
    """Per document the phrase places and the labels found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from
    phrases alone; ``labels`` from all hits, and ``score`` is the best hit's.
    Labels are distinct, sorted and joined by commas.
    """
    base = F.filter("hits", lambda h: h["is_phrase"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda h: h["label"]))), ",")
    return hits.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda h: h["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda h: h["word"])).alias("last_word"),
        joined(base).alias("base_labels"), joined("hits").alias("labels"),
        F.coalesce(F.array_max(F.transform("hits", lambda h: h["score"])), F.lit(0.0)).alias("score"))
