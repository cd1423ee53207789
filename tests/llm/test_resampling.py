import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalog_engine.llm.resampling import cut_value, ranked, resampled
from tests.llm.rows import ODD_TEXTS, clashing, documents, random_text


def features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, seed, percent, least_words, longest, buckets):
    """Weights, scores and ranks worked out document by document."""
    bucket = {i: [zlib.crc32(f) % buckets for f in features(t, longest)[1]] for i, t in docs}
    s = Counter(b for bs in bucket.values() for b in bs)
    t = Counter(zlib.crc32(f) % buckets for x in target for f in features(x, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + buckets) / ((s[b] + 1) * (sum(t.values()) + buckets)))) for b in range(buckets)]
    out = {}
    for i, _ in docs:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bucket[i])
        out[i] = (len(bucket[i]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, x in docs if features(x, 1)[0] >= least_words), key=lambda i: (-out[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(able[:len(able) * percent // 100])}
    return {i: (*v, rank.get(i)) for i, v in out.items()}


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (2, 50, 35)])
def test_scores_and_ranks_equal_those_worked_out_one_by_one(spark, longest, buckets, percent):
    rng = random.Random(5)
    docs = list(enumerate([*ODD_TEXTS, *(random_text(rng, rng.randrange(60), 40) for _ in range(300)), *["W1 w2, w3É "] * 50, "w1 w2 " * 20_000]))
    target = ["w1 w2 w3 w4", None, "w5-W6", "É w7"]
    got = resampled(spark, clashing(documents(spark, docs)), documents(spark, list(enumerate(target))), 9, percent, 10, longest, buckets)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == expected(docs, target, 9, percent, 10, longest, buckets)


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(1, "a b c")] * 10 + [(None, "a b c")] * 10
    got = resampled(spark, documents(spark, rows), documents(spark, []), 1, percent=45, least_words=1).collect()
    assert len(got) == 20 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 10))
    assert resampled(spark, documents(spark, []), documents(spark, []), 1).collect() == []


def test_cut_value_is_the_nth_largest(spark):
    rng = random.Random(2)
    for values in ([rng.randrange(-10**9, 10**9) for _ in range(99)], [3] * 60 + [4] * 39, [-2**62, *[2**62] * 98]):
        rows = spark.createDataFrame([(v,) for v in values], "v long")
        for n in (1, 40, 99):
            assert cut_value(rows, F.col("v"), n) == sorted(values, reverse=True)[n - 1]


def test_ranks_of_many_ranges_follow_the_order(spark):
    rows = ranked(spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")), [F.col("v").desc()], "rank").collect()
    assert sorted((r["rank"], r["v"]) for r in rows) == [(k + 1, 4999 - k) for k in range(5000)]
