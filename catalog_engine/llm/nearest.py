"""Approximate nearest neighbours by cosine with an inverted multi-index.

Unit vectors are split into two halves, each quantised to its own centroids; a
pair of centroids is a cell.  A query visits cells in the order of the summed
distance of its halves to the pair, taken from a heap, until the cells hold
enough entries.  A cell full of copies is searched whole but counts only as a
few cells, so that it does not end the search before the cells around it.  The
entries are then reranked by their exact cosine.

How many entries are enough depends on the data: few where vectors form
clusters, a large share where they have no structure.  So some queries are first
compared with all vectors, and the search goes as far as it takes to find
nearly all of their true neighbours.

Cells are grouped into shards by their first centroids.  Queries are sent to the
shards that they visit; a shard is copied only if more queries visit it than
one task should hold.  Each task returns only the best few of each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors used to place the centroids; every vector is indexed.
FIT_ROWS = 20_000
#: Centroids of each half, at most; their square bounds the table of cell sizes.
MOST_CENTROIDS = 512
#: Queries that are compared with all vectors, and the share of their neighbours that the search has to find.
CONTROLS, RECALL = 256, 0.97
#: A query visits cells until they hold at least this many vectors.
VISITED_LEAST = 2000
#: A cell counts towards these with at most so many times the mean size of a cell.
COUNTED_CELL = 4
SHARD_ROWS, QUERY_ROWS = 4096, 4096


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced distinct rows."""
    distinct = np.unique(x, axis=0)
    c = distinct[np.random.default_rng(2).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        near = distances(x, c).argmin(1)
        n = np.bincount(near, minlength=len(c))
        sums = np.zeros_like(c)
        np.add.at(sums, near, x)
        c = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], c)
    return c


def distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centroids."""
    return (x * x).sum(1)[:, None] - 2 * x @ c.T + (c * c).sum(1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, counted: np.ndarray, enough: int) -> list[int]:
    """Cells by rising summed distance until they have ``enough`` counted entries, numbered row by row."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, out, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if sizes[a[i], b[j]]:
            out.append(int(a[i]) * len(b) + int(b[j]))
            held += int(counted[a[i], b[j]])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return out


def entries_before(first: np.ndarray, second: np.ndarray, counted: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How many counted entries a query meets before it comes to each of ``cells`` (pairs of centroids)."""
    distance = first[:, None] + second
    return np.array([counted[distance < distance[a, b]].sum() for a, b in cells])


def unit(vectors: pd.Series | list) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each query, by score, then smaller id."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.append(True, np.diff(query[order]) != 0)) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL, visited_least: int = VISITED_LEAST) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` (from 1), the id, ``score``.

    Queries are the rows for which ``is_query`` holds; all rows but the query's
    own id are candidates.  ``score`` is the cosine in double precision of the
    original vectors; ties go to the smaller id.  Vectors that are null, zero,
    or hold nulls or numbers that are not finite take no part, nor do rows
    without an id or of another length than most.  Repeated ids count once, by
    any of their rows.  Without usable vectors the result is empty.  ``recall`` is
    the share of true neighbours to find, as measured on ``CONTROLS`` queries.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    schema = f"query_id long, rank int, {id_col} long, score double"
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    if widths is None:
        return spark.createDataFrame([], schema)
    width, total = widths["width"], widths["n"]
    half = max(1, width // 2)
    rows = rows.where(F.size("vector") == width)
    sample = rows.select("vector").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * 1.5 * FIT_ROWS / total).limit(FIT_ROWS).toPandas()
    if sample.empty:
        sample = rows.select("vector").limit(FIT_ROWS).toPandas()
    fitted = unit(sample["vector"])
    n_centroids = int(min(MOST_CENTROIDS, max(1, (total / 16) ** 0.5)))
    left, right = centroids(fitted[:, :half], n_centroids), centroids(fitted[:, half:], n_centroids) if width > 1 else np.zeros((1, 0))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                x = unit(f["vector"])
                yield f.assign(first=distances(x[:, :half], left).argmin(1).astype("int32"),
                               second=distances(x[:, half:], right).argmin(1).astype("int32"))

    indexed = rows.mapInPandas(assign, "id long, vector array<double>, is_query boolean, first int, second int").checkpoint()
    sizes = np.zeros((len(left), len(right)), np.int64)
    for r in indexed.groupBy("first", "second").agg(F.count("*").alias("n")).collect():
        sizes[r["first"], r["second"]] = r["n"]
    counted = np.minimum(sizes, COUNTED_CELL * -(-int(sizes.sum()) // max(1, np.count_nonzero(sizes))))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    queries = indexed.where("is_query").repartition(tasks, "id").dropDuplicates(["id"]).select("id", "vector")
    controls = queries.orderBy(F.xxhash64("id"), "id").limit(CONTROLS).toPandas()
    if controls.empty:
        return spark.createDataFrame([], schema)
    control, own_id = unit(controls["vector"]), controls["id"].to_numpy()

    def true_neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"query": [], "id": [], "score": [], "first": [], "second": []})
        for f in frames:
            for lo in range(0, len(f), 4096):
                some = f.iloc[lo:lo + 4096]
                score = np.where(own_id[:, None] != some["id"].to_numpy(), control @ unit(some["vector"]).T, -np.inf)
                top = np.argsort(-score, 1, kind="stable")[:, :k]
                q, e = np.repeat(np.arange(len(control)), top.shape[1]), top.ravel()
                found = some.iloc[e][["id", "first", "second"]].assign(query=q, score=score[q, e])
                kept = pd.concat([kept, found[found["score"] > -np.inf]]) if len(kept) else found[found["score"] > -np.inf]
                kept = kept.iloc[best(kept["query"].to_numpy(), kept["id"].to_numpy(), kept["score"].to_numpy(), k)]
        yield kept[["query", "id", "score", "first", "second"]]

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    true = (indexed.mapInPandas(true_neighbours, "query int, id long, score double, first int, second int")
            .withColumn("rank", rank).where(F.col("rank") <= k).toPandas())
    a, b = distances(control[:, :half], left), distances(control[:, half:], right)
    before = [entries_before(a[q], b[q], counted, cells[["first", "second"]].to_numpy()) for q, cells in true.groupby("query")]
    enough = max(visited_least, int(np.quantile(np.concatenate(before), recall, method="higher")) + 1 if before else 0)

    # Centroids in a row share a shard until it is full.
    held = sizes.sum(1)
    shard = np.unique((np.cumsum(held) - held) // SHARD_ROWS, return_inverse=True)[1].astype("int32")

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if not len(f):
                continue
            x, out = unit(f["vector"]), []
            for i, v, p, q in zip(f["id"], f["vector"], distances(x[:, :half], left), distances(x[:, half:], right)):
                cells = np.sort(visited_cells(p, q, sizes, counted, enough))
                at, starts = np.unique(shard[cells // len(right)], return_index=True)
                out.append((i, v, at, [c.tolist() for c in np.split(cells, starts[1:])]))
            yield pd.DataFrame(out, columns=["query_id", "vector", "shard", "cells"])

    visits = queries.mapInPandas(visit, "query_id long, vector array<double>, shard array<int>, cells array<array<int>>").checkpoint()
    asked = visits.select("query_id", "vector", F.inline(F.arrays_zip("shard", "cells")))
    rows_of = np.bincount(shard, held)
    shards = F.broadcast(spark.createDataFrame(
        [(r["shard"], -(-int(rows_of[r["shard"]]) // SHARD_ROWS), -(-r["count"] // QUERY_ROWS)) for r in asked.groupBy("shard").count().collect()],
        "shard int, shares int, parts int"))
    shard_of = spark.createDataFrame([(c, int(n)) for c, n in enumerate(shard)], "first int, shard int")

    def rerank(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        if entries.empty or asked.empty:
            return empty
        x, ids, cell = unit(entries["vector"]), entries["id"].to_numpy(), (entries["first"] * len(right) + entries["second"]).to_numpy()
        here, cell = np.unique(cell, return_inverse=True)
        column, found = np.full(sizes.size, len(here)), []
        column[here] = np.arange(len(here))
        for lo in range(0, len(asked), 256):
            some = asked.iloc[lo:lo + 256]
            y, own = unit(some["vector"]), some["query_id"].to_numpy()
            seen = np.zeros((len(some), len(here) + 1), bool)
            for i, cells in enumerate(some["cells"]):
                seen[i, column[cells]] = True
            near = np.where(seen[:, cell] & (own[:, None] != ids), y @ x.T, -np.inf)
            edge = -np.partition(-near, min(k, near.shape[1]) - 1, 1)[:, min(k, near.shape[1]) - 1]
            q, e = np.nonzero((near >= edge[:, None] - 1e-9) & (near > -np.inf))
            for a in range(0, len(q), 50_000):  # summed pair by pair, so that equal vectors get equal scores
                i, j = q[a:a + 50_000], e[a:a + 50_000]
                found.append((own[i], ids[j], (y[i] * x[j]).sum(1)))
        q, i, s = (np.concatenate(c) for c in zip(*found))
        top = best(q, i, s, k)
        return pd.DataFrame({"query_id": q[top], "id": i[top], "score": s[top]})

    def dealt(rows: DataFrame, id_name: str, split: str, to: str, copied: str, over: str) -> DataFrame:
        """Rows dealt by their id over one number of their shard, with a copy for each value of the other."""
        return (rows.join(shards, "shard").withColumn(to, F.pmod(F.xxhash64(id_name), F.col(split)).cast("int"))
                .withColumn(over, F.explode(F.sequence(F.lit(0), F.col(copied) - 1))).drop("shares", "parts"))

    entries = dealt(indexed.drop("is_query").join(F.broadcast(shard_of), "first"), "id", "shares", "share", "parts", "part")
    asked = dealt(asked, "query_id", "parts", "part", "shares", "share")
    keys = ["shard", "share", "part"]
    found = entries.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(rerank, "query_id long, id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", order).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
