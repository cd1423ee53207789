import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_engine.llm.packing import WordEncoder, best_fit_plan, packed_documents
from tests.llm.rows import ODD_TEXTS, clashing, documents, random_text

pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_the_tokenizer(path):
    from tokenizers import Tokenizer

    texts = [t or "" for t in ODD_TEXTS] + ["The cat's, hat. 3.14 A.B. x.,", "<|endoftext|> <|ENDOFTEXT|>", "é. ́a É.É, n\x1c! 12 345",
                                            "we'll we'LL 'S it's.\n", "a.", ".a", "Σας ΑΣ. İi", "…. ok."]
    encode, want = WordEncoder(path), Tokenizer.from_file(path)
    for group in (texts, texts[:-7], [*reversed(texts)]):
        data = "".join(group).encode()
        at = np.cumsum([0, *(len(t.encode()) for t in group)])
        ids, bounds = encode(np.frombuffer(data, np.uint8), at)
        for t, a, b in zip(group, bounds[:-1], bounds[1:]):
            assert ids[a:b].tolist() == want.encode(t, add_special_tokens=False).ids, repr(t)


def test_pieces_fill_sequences_without_gaps(spark, path):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(random_text(rng, rng.randrange(200)) for _ in range(40)), *["same text"] * 30]
    got = packed_documents(clashing(documents(spark, list(enumerate(texts)))), path, sequence_tokens=64).collect()
    want = Tokenizer.from_file(path)
    total = 0
    for i, t in enumerate(texts):
        ids = [*want.encode(t or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        own = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [(r["start"], r["length"]) for r in own] == [(k, min(64, len(ids) - k)) for k in range(0, len(ids), 64)]
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(np.array(ids[k:k + 64], "<u4").tobytes()) for k in range(0, len(ids), 64)]
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-total // 64) + 1
    assert packed_documents(documents(spark, []), path).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_uses_as_many_sequences_as_best_fit_on_single_pieces(lengths):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        r = min(fitting) if fitting else 20
        if fitting:
            rooms.remove(r)
        rooms.append(r - n)
    runs = best_fit_plan({n: lengths.count(n) for n in set(lengths)}, 20)
    used, placed = {}, {}
    for length, rank, n, sequence, each, offset in runs:
        for k in range(n):
            used.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
            placed.setdefault(length, []).append(rank + k)
    assert {n: sorted(p) for n, p in placed.items()} == {n: list(range(lengths.count(n))) for n in set(lengths)}
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 20
    assert len(used) == len(rooms)
