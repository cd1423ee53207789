"""Small document tables for the corpus tests; all texts are made up."""

import random

#: Odd texts that every operator must take.
ODD_TEXTS = [None, "", " ", "\t\n", "a", ".", "é", "　x y", "x" * 3000, "😀 \x00 z", "of the of the of the"]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """rows: (doc_id, text) or (doc_id, text, lang, source)."""
    full = [(*r, None, None)[:4] for r in rows]
    return spark.createDataFrame([(i, t, l, s, len(t) if t is not None else None) for i, t, l, s in full], SCHEMA)


def clashing(df):
    """The table with extra columns named like those the operators use within."""
    from pyspark.sql import functions as F

    return df.withColumns({c: F.lit("x") for c in ("keep_id", "recipe", "length", "_rank", "_part", "id", "n", "hits", "words", "group_size", "score", "component_id")})


def random_text(rng: random.Random, n: int, vocabulary: int = 200) -> str:
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice([' ', ' ', '  ', chr(10), '. '])}" for _ in range(n))
