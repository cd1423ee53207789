"""Language identification of words by a linear-chain conditional random field.

Each word is scored for each language by its byte n-grams, those at its start
and end (affixes) apart from those inside, and by itself (lexicon).  Learned
transitions say how likely the language changes between words.  The
forward-backward algorithm then gives each word's probability of each
language, so that a foreign quotation changes its own words only.

The field is fitted on a bounded sample of labelled documents, spliced into
sequences that switch languages; every document is then labelled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.llm.words import Words, lower_ascii, split_words, spread, text_blocks

UNKNOWN = "und"
#: Documents per language and characters of each that the field is fitted on.
FIT_DOCS, FIT_CHARS = 400, 3000
#: Languages that are learned at most, those with the most labelled documents, and documents of all of them together.
MOST_LANGUAGES, ALL_FIT_DOCS = 256, 8000
#: Parts over which a language's documents are dealt to choose them.
FIT_SHARES = 16
#: Training sequences, their words, words between two switches on average, and passes.
SEQUENCES, SEQUENCE_WORDS, SWITCH_WORDS, STEPS = 4000, 48, 24, 120
FEATURE_BITS = 18
BLOCK_BYTES, PART_WORDS = 2 << 20, 40_000
_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))


def word_features(data: np.ndarray, words: Words, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words ``lo`` to ``hi`` and the start of each word in them.

    A word stands between two spaces; its features are the pairs and triples
    of bytes in that, and the whole word.
    """
    size = words.ends[lo:hi] - words.starts[lo:hi]
    start = np.cumsum(size + 1) - size - 1
    text = np.full(int(size.sum()) + len(size) + 3, 32, np.uint32)
    text[spread(start + 1, size)] = data[spread(words.starts[lo:hi], size)]
    n = len(text) - 3
    pair = text[:n] << np.uint32(8) | text[1:n + 1]
    triple = pair << np.uint32(8) | text[2:n + 2]
    triple[start + size] = 0  # those would reach into the next word
    both = np.empty((n, 2), np.int64)
    both[:, 0] = (pair + np.uint32(1 << 24)) * np.uint32(2654435769) >> np.uint32(32 - FEATURE_BITS)
    both[:, 1] = triple * np.uint32(2654435769) >> np.uint32(32 - FEATURE_BITS)
    whole = (words.hashes[lo:hi] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    at = 2 * start
    return np.insert(both.reshape(-1), at, whole), at + np.arange(len(at))


@dataclass
class Field:
    """Weights by feature and language, transition scores from one language to the next, and the features of the labelled texts."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray
    known: np.ndarray

    def emissions(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word by language, and the share of its features that labelled texts have."""
        out, known = np.empty((len(words), len(self.languages)), np.float32), np.empty(len(words), np.float32)
        for lo in range(0, len(words), PART_WORDS):
            hi = min(lo + PART_WORDS, len(words))
            features, at = word_features(data, words, lo, hi)
            out[lo:hi] = np.add.reduceat(self.weights[features], at)
            known[lo:hi] = np.add.reduceat(self.known[features], at) / np.diff(np.append(at, len(features)))
        return out, known


def both_ways(emission: np.ndarray, change: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's own, forward and backward values, up to a factor, for texts that lie one after the other.

    All texts take a step at once; those that have ended drop out.
    """
    own = np.exp(emission - emission.max(1, keepdims=True)) + 1e-30
    step = np.exp(change - change.max())
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    size, start = size[order], bounds[:-1][order]
    live = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    ahead, back = np.empty_like(own), np.ones_like(own)
    for t, n in enumerate(live.tolist()):
        at = start[:n] + t
        a = own[at] if t == 0 else (a[:n] @ step) * own[at]
        a /= a.sum(1, keepdims=True)
        ahead[at] = a
    b = np.empty((0, own.shape[1]), own.dtype)
    for t in range(len(live) - 2, -1, -1):
        n = live[t + 1]
        at = start[:n] + t
        if len(b) < n:
            b = np.concatenate([b, np.ones((n - len(b), own.shape[1]), own.dtype)])
        b = (b * own[at + 1]) @ step.T
        b /= b.sum(1, keepdims=True)
        back[at] = b
    return own, ahead, back


def marginals(emission: np.ndarray, change: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each word's probability of each language."""
    _, ahead, back = both_ways(emission, change, bounds)
    both = ahead * back
    return both / both.sum(1, keepdims=True)


def expected_changes(own: np.ndarray, ahead: np.ndarray, back: np.ndarray, change: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each language is expected to follow each other one in the texts."""
    before = np.delete(np.arange(len(own)), bounds[1:][np.diff(bounds) > 0] - 1)
    joint = ahead[before][:, :, None] * np.exp(change - change.max()) * (own * back)[before + 1][:, None, :]
    return (joint / joint.sum((1, 2), keepdims=True)).sum(0)


def fit(texts: list[str], labels: list[str], steps: int = STEPS) -> Field:
    """Fits the field by gradient steps on the log-likelihood of spliced sequences."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(9)
    encoded = [t.encode() for t in texts]
    data = lower_ascii(np.frombuffer(b"".join(encoded), np.uint8))
    words = split_words(data, np.cumsum([0, *map(len, encoded)]))
    k = len(languages)
    field = Field(languages, np.zeros((1 << FEATURE_BITS, k), np.float32), np.zeros((k, k), np.float32), np.zeros(1 << FEATURE_BITS, np.float32))
    if len(words):
        features, at = word_features(data, words, 0, len(words))
        field.known[features] = 1
    size = np.diff(words.bounds)
    of = {x: [i for i, l in enumerate(labels) if l == x and size[i]] for x in languages}
    usable = [x for x in languages if of[x]]
    if not usable or k < 2:
        return field
    picked, truth = np.empty((SEQUENCES, SEQUENCE_WORDS), np.int64), np.empty((SEQUENCES, SEQUENCE_WORDS), np.int64)
    for s in range(SEQUENCES):
        n = 0
        while n < SEQUENCE_WORDS:
            language = usable[rng.integers(len(usable))]
            text = of[language][rng.integers(len(of[language]))]
            run = min(int(rng.geometric(1 / SWITCH_WORDS)), SEQUENCE_WORDS - n, int(size[text]))
            first = words.bounds[text] + rng.integers(size[text] - run + 1)
            picked[s, n:n + run] = np.arange(first, first + run)
            truth[s, n:n + run] = languages.index(language)
            n += run
    length = np.diff(np.append(at, len(features)))
    past, past_change = np.full_like(field.weights, 1e-6), np.full_like(field.change, 1e-6)
    batch = 128
    bounds = np.arange(batch + 1) * SEQUENCE_WORDS
    for _ in range(steps):
        some = rng.integers(SEQUENCES, size=batch)
        word, want = picked[some].reshape(-1), truth[some].reshape(-1)
        own = features[spread(at[word], length[word])]
        ends = np.cumsum(length[word])
        emission = np.add.reduceat(field.weights[own], ends - length[word])
        own_value, ahead, back = both_ways(emission, field.change, bounds)
        p = ahead * back
        p /= p.sum(1, keepdims=True)
        error = np.eye(k, dtype=np.float32)[want] - p
        grad = np.zeros_like(field.weights)
        np.add.at(grad, own, np.repeat(error, length[word], 0))
        grad = grad / batch - 1e-5 * field.weights
        past += grad * grad
        field.weights += 0.3 * grad / np.sqrt(past)
        change = -expected_changes(own_value, ahead, back, field.change, bounds)
        want = want.reshape(batch, SEQUENCE_WORDS)
        np.add.at(change, (want[:, :-1], want[:, 1:]), 1)
        past_change += (change / batch) ** 2
        field.change += 0.1 * change / batch / np.sqrt(past_change)
    return field


def labelled_sample(docs: DataFrame, is_training: Column, text_col: str, lang_col: str, id_col: str) -> tuple[list[str], list[str]]:
    """Up to ``FIT_DOCS`` documents of each language, ``FIT_CHARS`` characters of each.

    Where many labels occur, the ``MOST_LANGUAGES`` most frequent are learned,
    from ``ALL_FIT_DOCS`` documents together.

    A language's documents are dealt over ``FIT_SHARES`` parts by a hash, and
    each part gives the same number, so no task ranks a whole language.
    """
    order = Window.partitionBy("lang", "share").orderBy("order", "text")
    long_ = F.greatest(F.char_length(text_col) - FIT_CHARS, F.lit(0)) + 1
    usable = docs.where(is_training & F.col(lang_col).isNotNull() & (F.trim(text_col) != ""))
    learned = [r[0] for r in usable.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).limit(MOST_LANGUAGES).collect()]
    each = min(FIT_DOCS, ALL_FIT_DOCS // max(1, len(learned)))
    rows = (usable.where(F.col(lang_col).isin(learned))
            .select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("order"),
                    F.substring(F.col(text_col), (F.pmod(F.xxhash64(F.lit(1), id_col), long_) + 1).cast("int"), F.lit(FIT_CHARS)).alias("text"))
            .withColumn("share", F.pmod("order", F.lit(FIT_SHARES)))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= -(-each // FIT_SHARES))
            .orderBy("lang", "order", "text").collect())
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def languages(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The main language of each whole text: ``doc_id``, ``lang_pred``, ``score``, ``shares``, ``fit``.

    ``shares`` holds the languages in the order of ``languages`` by the mean
    probability over all words; ``lang_pred`` has the largest share, which is
    ``score``.  ``fit`` is the share of the text's word features that labelled
    texts have, however many languages they are in: high for clean texts, also
    in several languages, and low for others.  Null texts and texts without a
    letter get ``und`` and score and fit 0.  If no labelled row can be learned
    from, all get ``und``, and texts with a letter have no fit (null).  An empty
    table gives an empty result.  Labels are used for
    fitting only, and only of rows for which ``is_training`` holds.  Repeated
    rows are labelled each; other columns are ignored.
    """
    field = fit(*labelled_sample(docs, is_training, text_col, lang_col, id_col))
    session = docs.sparkSession
    held = session.sparkContext.broadcast(field)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = held.value
        names = np.array([*field.languages, UNKNOWN], object)
        for rows, data, at in text_blocks(batches, block_bytes=BLOCK_BYTES):
            data = lower_ascii(data)
            words = split_words(data, at)
            share, fit = np.zeros((rows.num_rows, len(field.languages))), np.zeros(rows.num_rows)
            if len(words) and field.languages:
                emission, known = field.emissions(data, words)
                p = marginals(emission, field.change, words.bounds)
                text = words.text_of()
                for k in range(p.shape[1]):
                    share[:, k] = np.bincount(text, p[:, k], rows.num_rows)
                share /= np.maximum(np.diff(words.bounds), 1)[:, None]
                fit = np.bincount(text, known, rows.num_rows) / np.maximum(np.diff(words.bounds), 1)
            seen = np.concatenate([[0], np.cumsum(_LETTERS[data])])[at]
            lettered = np.diff(seen) > 0
            for i in np.flatnonzero(~lettered & (np.diff(at) > 0)).tolist():
                lettered[i] = has_letter(data[at[i]:at[i + 1]].tobytes().decode())
            share[~lettered], fit[~lettered] = 0, 0
            best = share.argmax(1) if len(field.languages) else np.zeros(rows.num_rows, np.int64)
            score = share.max(1) if len(field.languages) else np.zeros(rows.num_rows)
            best[score == 0] = len(field.languages)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(score.clip(0, 1)), pa.array(share.tolist(), pa.list_(pa.float64())), pa.array(fit.clip(0, 1), mask=lettered & (len(field.languages) == 0))],
                ["doc_id", "lang_pred", "score", "shares", "fit"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(label, "doc_id long, lang_pred string, score double, shares array<double>, fit double"))
