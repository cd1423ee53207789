"""Orders documents so that their sources follow target weights throughout.

Each source's documents form blocks.  Block ``i`` of a source with weight
``w`` is released at slot ``floor(i / w)`` and due at ``ceil((i + 1) / w)``
(Pfair scheduling).  Each slot takes, of the released blocks, the one that is
due first.  So every block meets its deadline, and no source is ever a whole
block off its target.

The slots are cut into stretches, which Spark schedules in parallel.  The
driver only works out how many blocks of each source every stretch starts
with: all blocks due by then, and of the others those that the rule would
have taken.

When a source runs out, the others go on with their weights scaled up; nothing
is repeated or dropped.

The largest sources are scheduled one by one.  The others are joined in
classes of nearly equal size, which run out together; a class weighs as much as
its sources do, and they take turns within its slots.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.llm.ranks import with_rank

#: Weights are whole parts of this, so that rounding moves no source by a block within a billion blocks.
PARTS = 1 << 30
#: Slots that one task schedules at a time.
STRETCH = 1 << 16
BLOCK_DOCS = 64
#: Sources that are scheduled one by one; smaller ones are joined in classes.
OWN_WEIGHTS = 500
#: Classes for each doubling of a source's size.
CLASSES = 8


@dataclass
class Stretch:
    """Slots in a row with the blocks that fill them; ``source``, ``parts``, ``done``, ``first`` and ``last`` have one value per source."""

    #: The slot from which releases and deadlines are counted, and the first slot after it that is in the stretch.
    origin: int
    start: int
    source: np.ndarray
    #: Weights.
    parts: np.ndarray
    #: Blocks before the origin, and those since then at the start and at the end of the stretch.
    done: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def schedule(self) -> pd.DataFrame:
        """Each block's ``slot``, with its source and number."""
        which, block = _numbered(self.first, self.last)
        release, due = _window(self.parts, which, block)
        jobs = np.lexsort((which, due, release))
        released, due, waiting, taken, at = release[jobs].tolist(), due[jobs].tolist(), [], [], 0
        which, block = which[jobs], block[jobs]
        ties = which.tolist()
        for slot in range(self.start, self.start + len(jobs)):
            while at < len(jobs) and released[at] <= slot:
                heapq.heappush(waiting, (due[at], ties[at], at))
                at += 1
            taken.append(heapq.heappop(waiting)[2])
        which = which[taken]
        return pd.DataFrame({"group": self.source[which], "block": self.done[which] + block[taken],
                             "slot": self.origin + self.start + np.arange(len(jobs))})


def _numbered(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Source and number of the blocks from ``first`` to before ``last`` of each source."""
    n = last - first
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) - (np.cumsum(n) - n - first)[which]


def _window(parts: np.ndarray, which: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot in which each block is released, and the one before which it is due."""
    total = int(parts.sum())
    return block * total // parts[which], -(-(block + 1) * total // parts[which])


def _blocks_at(end: int, start: int, first: np.ndarray, left: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """How many blocks of each source are taken before slot ``end``, if ``first`` are before ``start``.

    All blocks due by then are.  The slots that these leave free go to blocks due later, the earliest
    deadline first, as long as each finds a free slot after its release.
    """
    last = np.maximum(first, end * parts // int(parts.sum()))
    release, _ = _window(parts, *_numbered(first, last))
    taken = np.bincount(np.maximum(release - start, 0), minlength=end - start)
    free = np.arange(end - start, 0, -1) - np.cumsum(taken[::-1])[::-1]  # from each slot on
    more = np.flatnonzero((last < left) & (last * int(parts.sum()) // parts < end))
    release, due = _window(parts, more, last[more])
    for k in np.lexsort((more, due)):
        if not free[0]:
            break
        before = free[:max(release[k] - start, 0) + 1]
        if before.min():
            before -= 1
            last[more[k]] += 1
    return last


def stretches(blocks: Mapping[int, int], weights: Mapping[int, float], sharing: frozenset[int] = frozenset(), shared: float = 0,
              size: int = STRETCH) -> Iterator[Stretch]:
    """The order of the sources' blocks; releases and deadlines are counted anew when a source has run out.

    The sources in ``sharing`` have the weight ``shared`` together as long as one of them is left.
    """
    source = np.array(sorted(k for k, n in blocks.items() if n), np.int64)
    left = np.array([blocks[k] for k in source.tolist()], np.int64)
    done, origin = np.zeros_like(left), 0
    while len(source):
        weight = np.array([weights[k] for k in source.tolist()], float)
        together = np.isin(source, list(sharing))
        weight[together] *= shared / weight[together].sum() if together.any() else 1
        parts = np.maximum(1, np.rint(PARTS * (weight / weight.sum()))).astype(np.int64)
        length = int((-(-left * int(parts.sum()) // parts)).min())
        first = np.zeros_like(left)
        for start in range(0, length, size):
            last = _blocks_at(min(start + size, length), start, first, left, parts)
            yield Stretch(origin, start, source, parts, done, first, last)
            first = last
        origin, done, left = origin + length, done + first, left - first
        source, done, left = source[left > 0], done[left > 0], left[left > 0]


def mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, rest_weight: float = 1.0,
                block_docs: int = BLOCK_DOCS, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The place of each document in the mixed order.

    One row per input row: ``doc_id``, ``source``, ``block`` (of its source),
    ``slot`` (``block_docs`` places of the order) and ``position`` (from 0,
    without gaps).

    Each source, null included, weighs the square root of its number of
    documents.  ``weights`` gives other relative weights by source; all sources
    not named there share ``rest_weight`` in the proportion of those roots.
    The driver sees the sizes of the named and the ``OWN_WEIGHTS`` largest
    other sources, and of classes of the rest.  Repeated rows keep a place
    each; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"))
    given = {k: float(w) for k, w in (weights or {}).items() if w > 0}
    named = spark.createDataFrame([(k,) for k in given], "_name string")
    sizes = rows.groupBy("source").agg(F.count("*").alias("n"))
    chosen = sizes.join(F.broadcast(named), F.col("source") == F.col("_name"), "left_semi").collect() if given else []
    others = sizes.join(F.broadcast(named), F.col("source") == F.col("_name"), "left_anti") if given else sizes
    largest = others.orderBy(F.desc("n"), "source").limit(OWN_WEIGHTS).collect()
    own = [*chosen, *largest]
    number = spark.createDataFrame([(r["source"], k) for k, r in enumerate(own)], "_name string, _group int")
    is_own = F.col("source").eqNullSafe(F.col("_name"))
    counts = {k: r["n"] for k, r in enumerate(own)}
    weight = {k: given.get(r["source"], r["n"] ** 0.5) for k, r in enumerate(own)}

    ranked = with_rank(rows, "source", ["doc_id", "source"], "_in_source")
    grouped = ranked.join(F.broadcast(number), is_own).withColumn("_rank", F.col("_in_source"))
    columns = ["doc_id", "source", "_in_source", "_group", "_rank"]
    if len(largest) == OWN_WEIGHTS:
        size_class = F.floor(F.log2("n") * CLASSES).cast("int")
        small = (others.join(F.broadcast(number), is_own, "left_anti")
                 .select(F.col("source").alias("_source"), "n", (size_class + len(own)).alias("_group")))
        for r in small.groupBy("_group").agg(F.sum("n").alias("n"), F.sum(F.sqrt("n")).alias("w")).collect():
            counts[r["_group"]], weight[r["_group"]] = r["n"], r["w"]
        # Each block has its turn between its release and its deadline, at a point that differs by source.
        phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
        turn = (F.floor(F.col("_in_source") / block_docs) + phase) / F.sqrt("n")
        least = F.pow(F.lit(2.0), (F.col("_group") - len(own)) / CLASSES)
        last = (least * 2 ** (1 / CLASSES) / block_docs + 2) / F.sqrt(least)
        taken = (ranked.join(small, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_turn", turn))
        taken = with_rank(taken, "_group", ["_turn", "source", "_in_source"], "_rank", progress=F.col("_turn") / last)
        grouped = grouped.select(columns).unionByName(taken.select(columns))

    sharing = frozenset(counts) - frozenset(range(len(chosen))) if given else frozenset()
    blocks = {k: -(-n // block_docs) for k, n in counts.items()}
    plan = [*stretches(blocks, weight, sharing, rest_weight)]

    def scheduled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for k in f["id"]:
                yield plan[k].schedule()

    tasks = max(1, min(len(plan), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    slots = spark.range(0, len(plan), 1, tasks).mapInPandas(scheduled, "group int, block long, slot long")
    # Only a source's last block can be short; later places move up by what it lacks.
    lasts = spark.createDataFrame([(k, n - 1, n * block_docs - counts[k]) for k, n in blocks.items()], "group int, block long, lacks long")
    short = slots.join(F.broadcast(lasts), ["group", "block"]).where("lacks > 0").orderBy("slot").select("slot", "lacks").collect()
    short_slots = np.array([r["slot"] for r in short], np.int64)
    missing = np.concatenate([[0], np.cumsum([r["lacks"] for r in short])]).astype(np.int64)

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in scheduled(frames):
            yield f.assign(start=f["slot"] * block_docs - missing[np.searchsorted(short_slots, f["slot"])])

    slots = spark.range(0, len(plan), 1, tasks).mapInPandas(placed, "group int, block long, slot long, start long").alias("s")
    own_block = (F.col("_group") == F.col("s.group")) & (F.floor(F.col("_rank") / block_docs) == F.col("s.block"))
    return grouped.select(columns).join(slots, own_block).select(
        "doc_id", "source", F.floor(F.col("_in_source") / block_docs).alias("block"), "slot",
        (F.col("start") + F.col("_rank") % block_docs).alias("position"))
