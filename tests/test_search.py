"""Search counts against a brute-force scan, and the search reports."""

from collections import Counter

from catalog_engine.operators import search

# Made-up catalog titles and queries, with Unicode, padding and short terms.
TITLES = ["Feral Signal", "FERAL signal II", "Nana's Voyage", "Ōmura Gate", "Δρόμος 2", "Signal", "signal",
          "A", "The Long Road Home", "Café Ñandú", "Café Ñandú", "ΔΡΌΜΟΣ III"]
QUERIES = ["signal", "SIGNAL", "feral s", " feral", "", "a", "al", "nal", "ōmura", "ΔΡΌΜΟΣ", "δρόμος", "nana's",
           "zz", "the long road home!", "é ñ", "ñandú", "road home", None]


def _brute(q):
    if q is None:
        return None
    lq = q.lower()
    return sum(1 for t in TITLES if lq in t.lower())


def test_query_counts_match_brute_force(spark):
    titles = spark.createDataFrame([(t,) for t in TITLES], "title string")
    queries = spark.createDataFrame([(q,) for q in QUERIES], "q string")
    got = {r.q: r.n for r in search.query_counts(queries, titles).collect()}
    want = {q: _brute(q) for q in QUERIES if q is not None}
    assert got == want


def test_search_log_counts_once_per_search(spark):
    titles = spark.createDataFrame([(t,) for t in TITLES], "title string")
    rows = [(1, "u1", "signal"), (1, "u1", "signal"), (2, None, None), (3, "u2", "zz"), (4, "u2", "")]
    searches = spark.createDataFrame(
        [(i, u, q) for i, u, q in rows], "search_id bigint, user_id string, search_query string") \
        .selectExpr("*", "timestamp_ntz'2026-03-01 00:00:00' as search_datetime")
    got = {r.search_id: r.search_results_count for r in search.search_log(searches, titles).collect()}
    assert got == {1: 4, 2: 0, 3: 0, 4: len(TITLES)}


def test_word_final_sigma_lower_cases_to_final_form(spark):
    # Python and Java both lower-case a word-final capital sigma to "ς"
    titles = spark.createDataFrame([("ΔΡΌΜΟΣ III",)], "title string")
    queries = spark.createDataFrame([("δρόμος",)], "q string")
    assert "ΔΡΌΜΟΣ III".lower().startswith("δρόμος")
    assert search.query_counts(queries, titles).collect()[0].n == 1


def test_top_terms_and_heavy_hitters(spark):
    # 2,530 distinct rare terms: the sketch (1,000 counters) must prune.
    terms = ["a"] * 300 + ["b"] * 120 + ["c"] * 50 + [f"rare{i}" for i in range(2530)]
    rows = [(i, "u", f"  {t.upper()} ") for i, t in enumerate(terms)]
    # shuffle deterministically so every task sees a mix of terms
    rows = rows[::7] + rows[1::7] + rows[2::7] + rows[3::7] + rows[4::7] + rows[5::7] + rows[6::7]
    searches = spark.createDataFrame(rows, "search_id bigint, user_id string, search_query string") \
        .selectExpr("*", "timestamp_ntz'2026-03-01 00:00:00' as search_datetime").repartition(4)
    top = search.top_search_terms(searches, 3).collect()
    assert [(r.rank_no, r.term, r.n_searches) for r in top] == [(1, "a", 300), (2, "b", 120), (3, "c", 50)]
    approx = {r.term: r.est_count for r in search.approx_top_search_terms(searches, counters=1000).collect()}
    n = len(terms)
    true = Counter(terms)
    assert {t for t, c in true.items() if c >= 0.01 * n} <= set(approx)
    for t, est in approx.items():
        assert true[t] >= 0.005 * n
        assert abs(est - true[t]) <= 0.005 * n
