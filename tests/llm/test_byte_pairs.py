import os
import random

import numpy as np
import pytest

from catalog_engine.llm.byte_pairs import ByteEncoder, decoded, encoded
from tests.llm.rows import ODD_TEXTS, clashing, documents, random_text

pytest.importorskip("tokenizers")

PARTS = ["a", "Bc", "é", "1", "٣", "'", "'s", "'ll", "'S", ".", "!!", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "　",
         " ", " ", "“", "р", "汉字", "😀", "\x00", "\x7f", "<|endoftext|>", "<|endo", "́", "ª", "²"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_those_of_the_tokenizer(spark, path):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [*ODD_TEXTS, *("".join(rng.choices(PARTS, k=rng.randrange(1, 12))) for _ in range(6000)),
             *(random_text(rng, 50) for _ in range(50)), "ab " * 200_000, "文" * 20_000, *["same text"] * 30]
    want = Tokenizer.from_file(path)
    rows = {r["doc_id"]: r for r in decoded(encoded(clashing(documents(spark, list(enumerate(texts)))), path), path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = want.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids, repr(text)[:80]
        assert rows[i]["n_tokens"] == len(ids) and rows[i]["text"] == want.decode(ids, skip_special_tokens=False) == (text or "")


def test_ids_cut_within_a_character_decode_like_the_tokenizer(spark, path):
    from tokenizers import Tokenizer

    want = Tokenizer.from_file(path)
    ids = [want.encode("x 😀汉", add_special_tokens=False).ids[:k] for k in range(1, 7)]
    rows = spark.createDataFrame([(k, len(v), np.array(v, "<u4").tobytes()) for k, v in enumerate(ids)] + [(9, 0, None), (10, 1, b"\xff" * 4)],
                                 "doc_id long, n_tokens long, ids binary")
    got = {r["doc_id"]: r["text"] for r in decoded(rows, path).collect()}
    assert got == {k: want.decode(v, skip_special_tokens=False) for k, v in enumerate(ids)} | {9: "", 10: ""}


def test_empty_tables_and_other_tokenizers(spark, path):
    assert decoded(encoded(documents(spark, []), path), path).collect() == []
    with pytest.raises(ValueError):
        ByteEncoder(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
