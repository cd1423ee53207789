import functools
import random

import pytest

from catalog_engine.llm.token_counts import SPACE, TRIE_DEPTH, PieceTrie, token_counts
from tests.llm.rows import ODD_TEXTS, clashing, documents


def brute_force(word, scores, missing):
    @functools.cache
    def best(end):
        if not end:
            return 0.0, 0
        size = len(word[end - 1].encode("utf-8", "surrogatepass"))
        options = [(best(end - 1)[0] + missing * size, best(end - 1)[1] + size)]
        starts = range(max(0, end - max(map(len, scores))), end)
        options += [(best(k)[0] + scores[word[k:end]], best(k)[1] + 1) for k in starts if word[k:end] in scores]
        return min(options, key=lambda o: (-round(o[0], 7), o[1]))
    return [best(end) for end in range(len(word) + 1)][-1]  # from the left, so that calls don't nest deeply


def test_shared_prefix_scores_equal_the_best_split_of_each_word():
    rng = random.Random(4)
    pieces = {SPACE, "a", "b", *("".join(rng.choices(SPACE + "abé", k=rng.randrange(2, 5))) for _ in range(40))}
    scores = {p: -rng.random() * 5 for p in sorted(pieces)}
    words = ["".join(rng.choices("abéc😀", weights=[9, 9, 3, 1, 1], k=rng.randrange(1, 14))) for _ in range(300)]
    trie = PieceTrie(scores)
    n, score = trie.count(words)
    for w, tokens, s in zip(words, n, score):
        want = brute_force(SPACE + w, scores, trie.missing)
        assert (tokens, s) == (want[1], pytest.approx(want[0]))
        assert trie._alone(SPACE + w) == (want[1], pytest.approx(want[0]))


def test_text_without_spaces_is_counted_whole():
    rng = random.Random(9)
    scores = {SPACE: -1.0, **{"".join(rng.choices("ab", k=rng.randrange(1, 6))): -rng.random() * 9 for _ in range(30)}}
    words = ["".join(rng.choices("abc", weights=[9, 9, 1], k=n)) for n in (TRIE_DEPTH - 1, TRIE_DEPTH, 100_000)]
    trie = PieceTrie(scores)
    for w, tokens, s in zip(words, *trie.count(words)):
        want = brute_force(SPACE + w, scores, trie.missing)
        assert (tokens, s) == (want[1], pytest.approx(want[0]))


def test_document_totals(spark):
    scores = {SPACE: -1.0, SPACE + "of": -2.0, "the": -2.5, "t": -3.0}
    texts = [*ODD_TEXTS, "of the"]
    trie = PieceTrie(scores)
    for r in token_counts(clashing(documents(spark, list(enumerate(texts)))), scores).collect():
        words = (texts[r["doc_id"]] or "").encode().split()
        assert r["n_words"] == len(words)
        assert r["n_tokens"] == sum(brute_force(SPACE + w.decode(), scores, trie.missing)[1] for w in words)
    assert token_counts(documents(spark, []), scores).collect() == []
