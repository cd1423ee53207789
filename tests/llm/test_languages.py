import random

import numpy as np
from pyspark.sql import functions as F

from catalog_engine.llm.languages import both_ways, expected_changes, fit, languages, marginals
from tests.llm.rows import ODD_TEXTS, clashing, documents


def words_of(rng, language, n):
    """Made-up words; each language has syllables of its own."""
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "ung", "eit"], "cc": ["ño", "ción", "que", "es"]}[language]
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_marginals_equal_a_sum_over_all_label_sequences():
    from itertools import product

    rng = np.random.default_rng(1)
    sizes, k = [3, 0, 1, 4], 2
    emission, change = rng.normal(size=(sum(sizes), k)), rng.normal(size=(k, k))
    bounds, changes = np.cumsum([0, *sizes]), np.zeros((k, k))
    got = marginals(emission, change, bounds)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        total, pairs = np.zeros((hi - lo, k)), np.zeros((k, k))
        for labels in product(range(k), repeat=hi - lo):
            p = np.exp(sum(emission[lo + i, x] for i, x in enumerate(labels)) + sum(change[a, b] for a, b in zip(labels, labels[1:])))
            for i, x in enumerate(labels):
                total[i, x] += p
            for pair in zip(labels, labels[1:]):
                pairs[pair] += p
        changes += pairs / max(total[:1].sum(), 1e-9)
        if hi > lo:
            assert np.allclose(got[lo:hi], total / total.sum(1, keepdims=True))
    assert np.allclose(expected_changes(*both_ways(emission, change, bounds), change, bounds), changes)


def test_held_out_and_code_switched_documents(spark):
    rng = random.Random(5)
    rows = [(i, words_of(rng, x, rng.randrange(3, 80)), x) for i, x in enumerate(["aa", "bb", "cc"] * 60)]
    held = [(1000 + i, words_of(rng, x, 30), x) for i, x in enumerate(["aa", "bb", "cc"] * 20)]
    switched = [(2000, words_of(rng, "aa", 30) + " " + words_of(rng, "bb", 10), "cc")]
    odd = [(3000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    df = clashing(documents(spark, [(*r, None) for r in rows + held + switched + odd]))
    got = {r["doc_id"]: r for r in languages(df, F.col("doc_id") < 1000).collect()}
    assert len(got) == df.count()
    assert sum(got[i]["lang_pred"] == x for i, _, x in held) >= 0.95 * len(held)
    assert got[2000]["lang_pred"] == "aa" and abs(got[2000]["shares"][1] - 0.25) < 0.1
    for i, t in enumerate(ODD_TEXTS, 3000):
        assert (got[i]["lang_pred"] == "und") == (t is None or not any(c.isalpha() for c in t))
        assert 0 <= got[i]["score"] <= 1


def test_nothing_to_learn_from(spark):
    assert languages(documents(spark, []), F.lit(True)).collect() == []
    assert [r["lang_pred"] for r in languages(documents(spark, [(1, "a")]), F.lit(True)).collect()] == ["und"]
    assert fit(["a b"], ["x"]).languages == ["x"]


def test_only_the_most_frequent_of_many_labels_are_learned(spark, monkeypatch):
    from catalog_engine.llm import languages as module

    monkeypatch.setattr(module, "MOST_LANGUAGES", 2)
    rows = [(i, "ka lo", "aa", None) for i in range(5)] + [(9 + i, "ung eit", "bb", None) for i in range(5)] + [(50 + i, "x", f"dirty{i}", None) for i in range(30)]
    assert {r["lang_pred"] for r in languages(documents(spark, rows), F.lit(True)).collect()} == {"aa", "bb"}
