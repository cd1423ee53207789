import hashlib
import random
import re

import pytest

from catalog_engine.llm.repeats import without_repeats
from tests.llm.rows import ODD_TEXTS, clashing, documents, random_text


def brute_force(texts, window):
    seen, out = set(), {}
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        gone = set()
        for k in range(len(words) - window + 1):
            here = tuple(words[k:k + window])
            if here in seen:
                gone.update(range(k, k + window))
            seen.add(here)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("window", [20, 6, 2])
def test_kept_words_match_a_plain_search(spark, window):
    rng = random.Random(window)
    passages = [random_text(rng, n, 5000) for n in (19, 20, 21, 70)]
    texts = [*ODD_TEXTS, "a b " * 40, "a b " * 41, "A b " * 40]
    for _ in range(40):
        parts = [random_text(rng, rng.randrange(30), 5000), *rng.sample(passages, rng.randrange(3)), random_text(rng, rng.randrange(30), 5000)]
        texts.append("".join(parts))
    texts += rng.sample(texts, 15) + [t + " end" for t in rng.sample(texts[20:], 5)]
    rows = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    got = without_repeats(clashing(documents(spark, list(rows.items()))), window).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"], r["kept_sha256"]) for r in got} == brute_force(rows, window)


def test_odd_tables(spark):
    assert without_repeats(documents(spark, [])).collect() == []
    text = " ".join(map(str, range(30)))
    got = without_repeats(documents(spark, [(None, text), (4, text), (4, text), (9, text)])).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(4, 0), (9, 30)]
