import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_engine.operators.components import components
from catalog_engine.llm.similar import part_keys, similar_groups
from tests.llm.rows import ODD_TEXTS, clashing, documents, random_text


def brute_force(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in texts}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            lo, hi = sorted((find(a), find(b)))
            group[hi] = lo
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = [*ODD_TEXTS, "OF THE of the", "a", "A b", "a  B"]
    common = random_text(rng, 60)
    for _ in range(12):
        base = random_text(rng, rng.choice([8, 40, 150]), 3000)
        texts += [base, *(edited(rng, base, rng.randrange(7)) for _ in range(6)), base.upper()]
        chain = base
        for _ in range(4):
            chain = edited(rng, chain, 2)
            texts.append(chain)
        texts.append(common + random_text(rng, rng.choice([3, 10, 60]), 3000))
    rows = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    got = similar_groups(clashing(documents(spark, list(rows.items()))), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows, size, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_just_similar_enough_have_a_part_in_common(percent):
    rng = np.random.default_rng(percent)
    for _ in range(3000):
        n = int(rng.integers(1, 400))
        most = n * (100 - percent) // percent
        added = int(rng.integers(0, most + 1))
        lost = max(0, (n * 100 - percent * (n + added)) // 100)
        a = rng.integers(0, 2**64, n, dtype=np.uint64)
        b = np.concatenate([a[lost:], rng.integers(0, 2**64, added, dtype=np.uint64)])
        assert 100 * (n - lost) >= percent * (n + added)
        keys, owners, unsure = part_keys(np.concatenate([np.sort(a), np.sort(b)]), np.array([0, n, n + len(b)]), percent)
        assert unsure.all() or set(keys[owners == 0]) & set(keys[owners == 1])


def test_few_other_sets_have_a_part_in_common():
    """Sets of frequent tokens, as in large tables: nearly each token stands in many others."""
    rng = np.random.default_rng(1)
    sets = [np.sort(rng.choice(20_000, 300, replace=False).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(5000)]
    keys, _, unsure = part_keys(np.concatenate(sets), np.arange(5001) * 300, 90)
    assert unsure.mean() < 0.05 and len(set(keys.tolist())) >= len(keys) - 5


def test_odd_tables(spark):
    assert similar_groups(documents(spark, [])).collect() == []
    got = similar_groups(documents(spark, [(None, "a b"), (4, "a b"), (4, "a b"), (9, "a b")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (4, 4), (4, 4), (9, 4)]


def test_long_chains_are_one_component(spark):
    ids = random.Random(1).sample(range(1000), 40)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (2000, 2001)], "a long, b long")
    got = components(links).groupBy("component").agg(F.count("*")).collect()
    assert sorted(map(tuple, got)) == [(min(ids), 40), (2000, 2)]
