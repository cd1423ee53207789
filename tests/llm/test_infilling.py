import hashlib
import random
import re

from pyspark.sql import functions as F

from catalog_engine.llm.infilling import fill_in_middle, restored
from tests.llm.rows import ODD_TEXTS, clashing, documents


def expected(doc_id, text, seed, rate, suffix_rate):
    """The rules applied to one text at a time."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_rate:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(1)
    made = ["".join(rng.choice(["a", "é b", "\n", "\n", "<", "P>", "\r", "😀"]) for _ in range(rng.randrange(40))) for _ in range(200)]
    return [*ODD_TEXTS, "\n", "\n\n", "a\n", "<M>", "x<P>\ny", "<P\n>", "line\n" * 50_000, *made, *["same\ntext"] * 20]


def test_outputs_follow_the_rules_and_give_the_text_back(spark):
    rows = list(enumerate(texts()))
    for rate, suffix_rate in ((100, 50), (60, 20)):
        made = fill_in_middle(clashing(documents(spark, rows)), 7, rate, suffix_rate)
        got = {r["doc_id"]: r for r in made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()}
        assert len(got) == len(rows)
        for i, text in rows:
            assert tuple(got[i])[1:6] == expected(i, text, 7, rate, suffix_rate), repr(text)[:80]
            assert got[i]["back"] == (text or "")


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = fill_in_middle(documents(spark, [(None, "a\nb"), (1, "a\nb\n"), (1, "a\nb\n")]), 7).collect()
    assert len(rows) == 3 and len(set(rows)) == 2
    assert fill_in_middle(documents(spark, []), 7).collect() == []
