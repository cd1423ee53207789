import random

import numpy as np
import pytest

from catalog_engine.llm.mixing import OWN_WEIGHTS, STRETCH, mixed_order, stretches
from tests.llm.rows import clashing, documents


def most_off(weights, size, slots):
    """How far any source is from its target at most, in blocks, over the first slots."""
    share = np.array(weights) / sum(weights)
    plan = stretches(dict.fromkeys(range(len(weights)), 10**8), dict(enumerate(weights)), size=size)
    parts = [s.schedule() for s, _ in zip(plan, range(-(-slots // size)))]
    group = np.concatenate([p["group"] for p in parts])
    assert np.array_equal(np.concatenate([p["slot"] for p in parts]), np.arange(len(group)))
    off = 0.0
    for k, w in enumerate(share):
        at = np.flatnonzero(group == k)
        assert np.array_equal(np.concatenate([p["block"][p["group"] == k] for p in parts]), np.arange(len(at)))
        done = np.arange(len(at))
        off = max(off, np.abs(done - at * w).max(initial=0), np.abs(done + 1 - (at + 1) * w).max(initial=0))
    return off


@pytest.mark.parametrize("weights", [[5.0, 3.3, 1.0, 0.01], [1.0, 0.0001], [1.0] * 7, [(k + 1) ** -0.5 for k in range(60)],
                                     [30.0, 12.0, 37.0, 2.0, 34.0, 30.0, 23.0, 10.0]])
def test_no_source_is_a_block_off_its_given_weight_on_long_tables(weights):
    assert most_off(weights, STRETCH, 300_000) < 1 + 1e-3  # weights are rounded to parts of a billion


def test_no_source_is_a_block_off_for_uneven_weights_and_short_stretches():
    rng = random.Random(3)
    for _ in range(300):
        weights = [rng.paretovariate(0.6) for _ in range(rng.randrange(1, 30))]
        assert most_off(weights, rng.randrange(1, 60), 600) < 1 + 1e-5


def earliest_deadline_first(blocks, weights):
    """The sources in the order of the rule, slot by slot, from whole-number weights."""
    left, order = dict(blocks), []
    while left := {k: n for k, n in left.items() if n}:
        total, done, start = sum(weights[k] for k in left), dict.fromkeys(left, 0), len(order)
        length = min(-(-n * total // weights[k]) for k, n in left.items())
        for slot in range(length):
            ready = [k for k in left if done[k] < left[k] and done[k] * total // weights[k] <= slot]
            k = min(ready, key=lambda k: (-(-(done[k] + 1) * total // weights[k]), k))
            done[k] += 1
            order.append(k)
        left = {k: n - done[k] for k, n in left.items()}
    return order


def test_stretches_join_to_the_order_of_the_rule_until_all_sources_have_run_out():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randrange(1, 9)
        weights = rng.choices([1, 2, 4, 8, 16, 32], k=n)
        weights[0] += 64 - sum(weights) % 64  # a power of two in all, so that no weight is rounded at first
        blocks = {k: rng.randrange(0, 40) for k in range(n)}
        got = [k for s in stretches(blocks, dict(enumerate(map(float, weights))), size=rng.randrange(1, 20)) for k in s.schedule()["group"]]
        want = earliest_deadline_first(blocks, weights)
        assert sorted(got) == sorted(want) == sorted(k for k, m in blocks.items() for _ in range(m))
        if sum(weights) & (sum(weights) - 1) == 0 and all(blocks.values()):
            first = min(-(-m * sum(weights) // weights[k]) for k, m in blocks.items())
            assert got[:first] == want[:first]


def test_equal_sources_are_treated_equally_however_many(spark):
    n = OWN_WEIGHTS + 300
    rows = [(i, None, None, f"s{i % n:04}") for i in range(n * 20)]
    got = mixed_order(documents(spark, rows), block_docs=2).collect()
    assert sorted(r["position"] for r in got) == [*range(len(rows))]
    for part in (0.25, 0.5, 0.75):
        done = dict.fromkeys((r[3] for r in rows), 0)
        for r in got:
            done[r["source"]] += r["position"] < part * len(rows)
        assert max(abs(d - 20 * part) for d in done.values()) <= 2 * 2


def test_every_row_has_its_own_place_and_the_mix_holds_until_a_source_runs_out(spark):
    rows = [(i, "t", None, "big") for i in range(900)] + [(1000 + i, "t", None, "small") for i in range(100)] + [(2000 + i, "t", None, None) for i in range(50)]
    got = mixed_order(clashing(documents(spark, rows)), {"big": 2.0, "small": 1.0}, rest_weight=1.0, block_docs=10).collect()
    assert sorted(r["position"] for r in got) == list(range(1050))
    assert {r["doc_id"] for r in got} == {r[0] for r in rows}
    for t in range(10, 200, 10):
        early = [r["source"] for r in got if r["position"] < t]
        assert abs(early.count("big") - t / 2) <= 10 and abs(early.count("small") - t / 4) <= 10


def test_odd_tables(spark):
    assert mixed_order(documents(spark, [])).collect() == []
    got = mixed_order(documents(spark, [(None, None), (1, "a", None, "s"), (1, "a", None, "s")]), block_docs=1).collect()
    assert sorted(r["position"] for r in got) == [0, 1, 2]
