import hashlib
import random
import re

import numpy as np

from catalog_engine.llm.exact_dedup import chunk_ends, exact_duplicates
from tests.llm.rows import ODD_TEXTS, clashing, documents, random_text


def test_groups_match_a_plain_grouping(spark):
    rng = random.Random(1)
    base = [*ODD_TEXTS, *(random_text(rng, n) for n in (3, 50, 4000))]
    texts = base + [re.sub(" ", "\n ", t) if t else t for t in base] + [t + "!" for t in base if t]
    df = clashing(documents(spark, list(enumerate(texts, 100))))
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(texts, 100)}
    got = {r["doc_id"]: r for r in exact_duplicates(df).collect()}
    assert len(got) == len(texts)
    for i, t in norm.items():
        group = [j for j, u in norm.items() if u == t]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(group), len(group), i == min(group))
        assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = documents(spark, [(1, "a b"), (1, "a b"), (None, "a  b"), (None, "only")])
    got = sorted((str(r["doc_id"]), r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(df).collect() if r["doc_id"] or r["group_size"] > 1)
    assert got == [("1", 1, 3, True), ("1", 1, 3, True), ("None", 1, 3, False)]
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_chunks_of_a_passage_do_not_depend_on_what_stands_before():
    rng = np.random.default_rng(1)
    passage = rng.integers(97, 123, 60_000).astype(np.uint8)
    found = []
    for before in (0, 777):
        data = np.concatenate([rng.integers(97, 123, before).astype(np.uint8), passage])
        (ends,) = chunk_ends(data, np.array([0, len(data)]))
        found.append({e - before for e in ends})
    assert len(found[0] & found[1]) > 0.7 * len(found[0]) > 5
