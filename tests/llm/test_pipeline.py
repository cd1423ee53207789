import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from catalog_engine.llm import packing
from tests.llm.rows import ODD_TEXTS, clashing, documents, random_text


def test_stages_keep_columns_and_one_of_each_group(spark, scratch):
    rng = random.Random(8)
    clean = [random_text(rng, 60, 5000) for _ in range(30)]
    near = [t + " more" for t in clean[:5]]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate([*clean, *clean[:7], *near, *ODD_TEXTS])]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    docs = clashing(spark.read.parquet(f"{scratch}/documents.parquet")).withColumns({c: F.lit("x") for c in ("_position", "position", "place", "file", "row", "before", "n")})
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == columns
        left.append({r["doc_id"] for r in docs.collect()})
    assert {*range(42)} <= left[0] and len(left[0]) < len(rows)
    assert left[1] & {*range(42)} == {*range(30), *range(37, 42)}
    assert left[2] & {*range(42)} == {*range(30)} and left[3] == left[2]
    docs.write.parquet(f"{scratch}/mixed")
    name, stage = corpus_pipeline.STAGES[-1]
    assert {r["doc_id"] for r in stage(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect()} == left[3]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == left[3]


def test_sequences_follow_the_mixed_order(spark, scratch):
    rows = [(i, "word " * (i % 40), "en", "small" if i % 5 == 0 else "big") for i in range(40_000)]
    stages, sources = dict(corpus_pipeline.STAGES), {i: s for i, _, _, s in rows}
    stages["mixed"](spark, documents(spark, rows), scratch).write.parquet(f"{scratch}/mixed")
    got = stages["packed"](spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect()
    assert sorted(r["doc_id"] for r in got) == [*range(40_000)]
    by_sequence = [sources[r["doc_id"]] for r in sorted(got, key=lambda r: r["sequence_id"])]
    # The weights are 2 to 1 by size, so the smaller source lasts for 24,000 documents.
    stretch = packing.STRETCH_DOCS
    for k in range(0, 24_000 - stretch, stretch):
        assert abs(by_sequence[k:k + stretch].count("small") / stretch - 1 / 3) < 0.01
    assert by_sequence[4 * stretch:].count("small") == 0


def test_clean_text_in_several_languages_stays(spark, scratch):
    # Made-up languages, told apart by their letters; the last text has nothing of any.
    rng = random.Random(5)
    letters = {"xa": "abcde", "xb": "fghij", "xc": "klmno", "xd": "pqrst"}
    text = {k: [" ".join("".join(rng.choices(v, k=5)) for _ in range(60)) for _ in range(21)] for k, v in letters.items()}
    rows = [(i, t, k) for i, (k, t) in enumerate((k, t) for k in letters for t in text[k][:20])]
    rows += [(100, " ".join(text[k][20] for k in ("xa", "xb", "xc")), None), (101, "щщщ ъъъ " * 40, None)]
    kept = corpus_pipeline.known_language(spark, documents(spark, [(*r, None) for r in rows]), scratch)
    ids = {r["doc_id"] for r in kept.collect()}
    assert 100 in ids and 101 not in ids


@pytest.mark.parametrize("labelled", [0, 1, 2, 4])
def test_clean_texts_stay_and_junk_goes_with_any_number_of_labels(spark, scratch, labelled):
    # Made-up languages as above; junk has none of their letters.
    rng = random.Random(6)
    letters = {"xa": "abcde", "xb": "fghij", "xc": "klmno", "xd": "pqrst"}
    used = [*letters][:labelled] or ["xa"]
    text = lambda k: " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(60))
    rows = [(i, text(k), k if labelled else None, None) for i, k in enumerate(used * 20)]
    clean, junk = [(1000 + i, text(k), None, None) for i, k in enumerate(used * 3)], [(2000, "щщщ ъъъ " * 40, None, None), (2001, "%% 12", None, None), (2002, None, None, None)]
    ids = {r["doc_id"] for r in corpus_pipeline.known_language(spark, documents(spark, rows + clean + junk), scratch).collect()}
    assert {r[0] for r in rows + clean} <= ids and not ids & {2001, 2002}
    assert (2000 in ids) == (labelled == 0)


def test_an_empty_table_passes_all_stages(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
