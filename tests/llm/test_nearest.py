import numpy as np
from pyspark.sql import functions as F

from catalog_engine.llm.nearest import entries_before, nearest, visited_cells

SCHEMA = "vec_id long, embedding array<float>, label int, id string, first int"


def exact(rows, queries, k=5):
    x = {i: np.array(v, np.float32).astype(float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    x = {i: v / np.linalg.norm(v) for i, v in x.items()}
    return {q: [i for _, i in sorted((-round(float(x[q] @ x[i]), 12), i) for i in x if i != q)[:k]] for q in queries if q in x}


def test_few_vectors_are_searched_exactly_and_odd_ones_left_out(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(9)] + [(200, None), (201, [0.0] * 8), (202, [None] + [1.0] * 7), (203, [float("nan")] * 8), (204, [float("inf")] + [1.0] * 7)]
    df = spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows], SCHEMA)
    got = nearest(df, F.col("vec_id") % 50 == 3).union(nearest(df, F.col("vec_id") % 100 == 0)).collect()
    want = exact(rows, [3, 53, 0, 100, 103, 200])
    for q, ids in want.items():
        assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == ids
    assert {r["query_id"] for r in got} == set(want)
    assert nearest(df.limit(0), F.lit(True)).collect() == [] and nearest(df.where("vec_id > 199"), F.lit(True)).collect() == []


def test_recall_on_many_vectors(spark, sf01):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))
    x = centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 32))
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    df = spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows], SCHEMA)
    want = exact(rows, range(0, 6000, 50))
    got = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert np.mean([len(got[q] & set(ids)) / 5 for q, ids in want.items()]) >= 0.9


def test_recall_beside_a_cell_of_copies(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(21_000, 8)).astype(np.float32)
    x[14_000:] = x[0]
    # Queries around the copies, which are not among their nearest.
    x[1:14_000:50] = x[0] + 1.2 * rng.normal(size=(280, 8))
    df = spark.createDataFrame([(i, v, None, "x", 1) for i, v in enumerate(x.tolist())], SCHEMA)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    got = {}
    for r in nearest(df, (F.col("vec_id") % 50 == 1) & (F.col("vec_id") < 14_000)).collect():
        got.setdefault(r["query_id"], []).append(r["score"])
    recall = []
    for q in range(1, 14_000, 50):
        score = np.delete(u @ u[q], q)
        recall.append(np.mean(np.array(got[q]) >= np.partition(score, -5)[-5] - 1e-9))
    assert np.mean(recall) >= 0.95


def test_recall_without_any_structure(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(12_000, 48)).astype(np.float32).tolist())]
    df = spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows], SCHEMA)
    want = exact(rows, range(0, 12_000, 50))
    got = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert np.mean([len(got[q] & set(ids)) / 5 for q, ids in want.items()]) >= 0.9


def test_cells_are_visited_by_distance_until_they_hold_enough():
    rng = np.random.default_rng(5)
    first, second, sizes = rng.random(7), rng.random(9), rng.integers(0, 6, (7, 9))
    order = np.argsort((first[:, None] + second).ravel(), kind="stable")
    for cell in order[sizes.ravel()[order] > 0]:
        before = entries_before(first, second, sizes, np.array([divmod(cell, 9)]))[0]
        visited = visited_cells(first, second, sizes, sizes, before + 1)
        assert visited == [c for c in order if sizes.ravel()[c]][:len(visited)] and visited[-1] == cell
