"""Links between documents whose word shingles overlap, by prefix filters under several token orders.

If two sets are similar enough, then under any fixed order of all tokens the
first few tokens of one set share a token with the first few of the other.
Pairs must pass this test under two orders before their whole sets are fetched
and compared: by document frequency, rarest first, which gives the pairs
(without those that have too few tokens after the first shared one), and by
hash, from the short prefixes alone.

Counting frequencies takes all tokens of a set, so sets without a similar one
are left out first.  Two similar sets differ in few tokens; cut into more parts
than that, by ranges of the tokens' hashes, they have a part in common.  Such a
part holds several tokens, and unlike a single token it isn't shared by chance,
however many documents there are.  For low thresholds parts would be hardly
larger than tokens, so there a set must share enough of its first tokens by hash.

Documents with equal sets count as one.  What is wanted are groups of linked
documents, so a pair that would only connect two members of one group again
need not be looked at: members are first compared with one of their common
neighbours, then the pairs between different groups are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.operators.components import components
from catalog_engine.llm.steps import settled
from catalog_engine.llm.words import lower_ascii, mixed, run_hashes, split_words, spread, text_blocks

#: Sets are cut into parts if these hold so many tokens on average.
PART_TOKENS = 6

_OTHER_ORDER = np.uint64(0xA5A5F00DCAFE1234)


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the start of each text in them, with the end last.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words = split_words(lower_ascii(data), at)
    n = np.diff(words.bounds)
    runs = run_hashes(words.hashes, size)
    text = words.text_of()
    inside = np.flatnonzero(text[:len(runs)] == text[size - 1:]) if len(runs) else np.empty(0, np.int64)
    short = np.flatnonzero((n > 0) & (n < size))
    whole = [int(run_hashes(words.hashes[words.bounds[t]:words.bounds[t + 1]], int(n[t]))[0]) ^ int(n[t]) for t in short.tolist()]
    hashes = np.concatenate([runs[inside], np.array(whole, np.uint64)])
    text = np.concatenate([text[inside], short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def prefix_length(n, percent: int):
    """Tokens of a set of ``n`` of which a similar set must share one."""
    return n - -(-n * percent // 100) + 1


def size_classes(percent: int) -> np.ndarray:
    """The smallest size of each class of set sizes; similar sets are in the same class or in neighbouring ones."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4, -(-edges[-1] * 10_000 // percent**2)))
    return np.array(edges)


def part_keys(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the parts of each set, the set of each key, and whether a set must be kept without a common part.

    The parts follow from the size class of the smaller of two similar sets, so
    a set near the lower end of its class is also cut like those of the class
    below.  Parts with too few tokens, which other sets share by chance, have no
    key; a set with so many of them that they may be all that it has in common
    with a similar one must be kept.
    """
    least = max(1, percent // max(1, 100 - percent) // 3)
    n, edges = np.diff(bounds), size_classes(percent)
    size_class = np.maximum(np.searchsorted(edges, n, "right") - 1, 0)
    keys, owners, unsure = [], [], np.zeros(len(n), bool)
    for below, cut in ((0, n > 0), (1, (size_class > 0) & (-(-n * percent // 100) < edges[size_class]))):
        level = size_class - below
        differing = (edges[level + 1] - 1) * (100 - percent) // percent
        parts = differing + 1 + differing // 8
        inside = np.repeat(cut, n)
        owner = np.repeat(np.arange(len(n)), n)[inside]
        part = ((hashes[inside] >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        first = np.ones(len(owner), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
        starts = np.flatnonzero(first)
        if len(starts):
            sums = np.add.reduceat(mixed(hashes[inside]), starts)
            enough = np.diff(np.append(starts, len(owner))) >= least
            sums, starts = sums[enough], starts[enough]
            keys.append(mixed(sums ^ mixed(part[starts] << np.uint64(8) | level[owner[starts]].astype(np.uint64))))
            owners.append(owner[starts])
            filled = np.bincount(owners[-1], minlength=len(n))
            unsure |= cut & (parts - filled >= parts - differing)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *keys]), np.concatenate([none.astype(np.int64), *owners]), unsure


def marks(hashes: np.ndarray, bounds: np.ndarray, percent: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys that tell whether a set may have a similar one, the set of each key, and how many of them similar sets share at least.

    These are the parts of the sets, or half as many tokens again as the prefix
    by hash has.  Fewer tokens are looked at in smaller sets, so the least
    similar size counts; one is left off, as tokens are shortened to ``bits``
    and two may become equal.  A single part lets a set pass, so parts are not.
    """
    n = np.diff(bounds)
    if percent >= PART_TOKENS * (100 - percent):
        keys, owners, unsure = part_keys(hashes, bounds, percent)
        return keys, owners, np.where(unsure, 0, 1)

    def looked_at(size: np.ndarray) -> np.ndarray:
        return np.minimum(size, prefix_length(size, percent) * 3 // 2) * (size > 0)
    taken, least = looked_at(n), -(-n * percent // 100)
    return (hashes[spread(bounds[:-1], taken)] >> np.uint64(64 - bits), np.repeat(np.arange(len(n)), taken),
            np.maximum(1, looked_at(least) - prefix_length(least, percent)))


def _sums(hashes: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    """A sum of mixed hashes for each text: equal for equal sets."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(salt)))])[bounds]).view(np.int64)


def _batch(values: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(values, names)


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` Jaccard similarity.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links reach, its own included).  Words are separated by
    ASCII white space and compared with A-Z in lower case.  Null texts and
    texts without words have no shingles and no links.  Rows that repeat an id
    give repeated results; rows without an id form groups of their own (null).
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_blocks(batches):
            hashes, bounds = shingle_sets(data, at, shingle_words)
            sums = [_sums(hashes, bounds, s) for s in (1, 2)]
            needed = marks(hashes, bounds, percent)[2]
            yield _batch([rows.column(0), pa.array(np.diff(bounds)), *map(pa.array, (*sums, needed))], ["doc_id", "n", "sum1", "sum2", "needed"])

    described = texts.mapInArrow(describe, "doc_id long, n long, sum1 long, sum2 long, needed long").checkpoint()
    same = ["n", "sum1", "sum2"]
    firsts = described.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.first("needed").alias("needed")).checkpoint()

    # Shingles are shortened to what keeps all of them apart but for one in 256.
    bits = min(63, max(32, int(described.agg(F.sum("n")).first()[0] or 1).bit_length() + 6))

    def marked_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, at in text_blocks(batches):
            hashes, bounds = shingle_sets(data, at, shingle_words)
            keys, owners, _ = marks(hashes, bounds, percent, bits)
            yield _batch([pa.array(_sums(hashes, bounds, 1)[owners]), pa.array(keys.view(np.int64))], ["sum1", "mark"])

    # A set is named by one of its sums here; sets that share it by chance only pass the filter together.
    marked, part = texts.mapInArrow(marked_sets, "sum1 long, mark long"), F.shiftrightunsigned("sum1", 24)
    common = settled(marked.groupBy("mark").agg(F.min(part).alias("lo"), F.max(part).alias("hi")).where("lo <> hi").select("mark"))
    found = marked.join(common, "mark").distinct().groupBy("sum1").agg(F.count("*").alias("found"))
    left = settled(firsts.join(found, "sum1", "left").where("coalesce(found, 0) >= needed").select(F.col("first_id").alias("doc_id")))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_blocks(batches):
            hashes, bounds = shingle_sets(data, at, shingle_words)
            n = np.diff(bounds)
            other = mixed(hashes ^ _OTHER_ORDER)
            other = other[np.lexsort((other, np.repeat(np.arange(len(n)), n)))]
            taken = np.where(n > 0, prefix_length(n, percent), 0)
            lists = ((bounds, hashes), (np.append(0, np.cumsum(taken)), other[spread(bounds[:-1], taken)]))
            yield _batch([rows.column(0), pa.array(n), *(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(v.view(np.int64))) for at, v in lists)],
                         ["doc_id", "n", "shingles", "prefix"])

    sets = settled(texts.join(left, "doc_id", "left_semi").mapInArrow(whole_sets, "doc_id long, n long, shingles array<long>, prefix array<long>"))
    candidates = settled(_rare_tokens(sets, percent, bits))

    hubs = candidates.groupBy("token").agg(F.min(F.struct("doc_id", "n", "after")).alias("hub"))
    near = (candidates.alias("b").join(hubs, "token").where((F.col("b.doc_id") != F.col("hub.doc_id")) & _can_overlap("hub", "b", percent))
            .select(F.col("hub.doc_id").alias("a"), F.col("b.doc_id").alias("b")))
    links = settled(_verified(near, sets, percent))
    groups = components(links)

    named = candidates.join(groups, candidates.doc_id == groups.node, "left").select(
        "token", "doc_id", "n", "after", F.coalesce("component", "doc_id").alias("group"))
    sizes = named.groupBy("token", "group").agg(F.count("*").alias("members"))
    largest = (sizes.groupBy("token").agg(F.max(F.struct("members", "group")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("token", F.col("top.group").alias("top")))
    mixed_tokens = named.join(largest, "token").checkpoint()
    outside = mixed_tokens.where(F.col("group") != F.col("top"))
    a, b = outside.alias("a"), mixed_tokens.alias("b")
    between = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.group") != F.col("b.group"))
                      & _can_overlap("a", "b", percent)
                      & ((F.col("b.group") == F.col("b.top")) | (F.col("a.doc_id") < F.col("b.doc_id"))))
               .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")))
    more = settled(_verified(between, sets, percent))
    joined = components(links.union(more))
    grouped = firsts.join(joined, firsts.first_id == joined.node, "left").select(*same, F.coalesce("component", "first_id").alias("component"))
    return (described.join(grouped, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id")).alias("component_id")))


def _rare_tokens(sets: DataFrame, percent: int, bits: int) -> DataFrame:
    """Each set's first tokens by rising document frequency, without those that no other set has.

    ``after`` counts the tokens of the set from this one on.
    """
    tokens = (sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
              .select("doc_id", "n", F.shiftrightunsigned("shingle", 64 - bits).alias("token")))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    order = Window.partitionBy("doc_id").orderBy(F.desc("df"), F.desc("token"))
    return (tokens.join(frequent, "token").withColumn("after", F.row_number().over(order))
            .where(F.col("after") >= F.ceil(F.col("n") * percent / 100)).select("token", "doc_id", "n", "after"))


def _can_overlap(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar if the token they share here is their first.

    One is added, as two tokens of a set may be equal after shortening.
    """
    return (F.least(F.col(f"{a}.after"), F.col(f"{b}.after")) + 1) * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that share a token of their prefixes by hash and whose whole sets are similar enough."""
    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            both = np.array([np.intersect1d(x, y, True).size for x, y in zip(f["x"], f["y"], strict=True)], np.int64)
            either = f["x"].map(len).to_numpy(np.int64) + f["y"].map(len).to_numpy(np.int64) - both
            yield f.loc[100 * both >= percent * either, ["a", "b"]]

    def with_lists(pairs: DataFrame, column: str) -> DataFrame:
        x, y = (sets.select(F.col("doc_id").alias(side), F.col(column).alias(name)) for side, name in (("a", "x"), ("b", "y")))
        return pairs.join(y, "b").join(x, "a").select("a", "b", "x", "y")

    wanted = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    near = with_lists(wanted, "prefix").where(F.arrays_overlap("x", "y")).select("a", "b")
    return with_lists(near, "shingles").mapInPandas(check, "a long, b long")
