"""Linked listings against a comparison of all pairs, on made-up listings."""

import random
from datetime import date, timedelta
from itertools import combinations

from catalog_engine.operators.linking import linked_listings, links

SCHEMA = "store string, game_id string, game_title string, developer string, publisher string, game_release_date date"


def all_pairs(rows):
    game = {r[:2]: r[:2] for r in rows}

    def find(x):
        while game[x] != x:
            x = game[x]
        return x
    for a, b in combinations(rows, 2):
        same_title = None not in (a[2], b[2]) and a[2].strip().lower() == b[2].strip().lower()
        credit = any(None not in (a[k], b[k]) and a[k] == b[k] for k in (3, 4))
        if same_title and credit and None not in (a[5], b[5]) and abs((a[5] - b[5]).days) <= 1:
            game[find(a[:2])] = find(b[:2])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[:2]), []).append(r[:2])
    return {m: (min(":".join(x) for x in g), len(g), "Yes" if any(s == "gog" for s, _ in g) else "No") for g in groups.values() for m in g}


def test_games_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    rows = [(s, str(i), rng.choice(["Aé", " aÉ", "AÉ　", "b", "B ", None]), rng.choice(["x", "y", "z", "N/A", None]), rng.choice(["p", "q", "r", None]),
             rng.choice([None, date(2020, 1, 1) + timedelta(rng.randrange(40))])) for s in ("steam", "gog") for i in range(90)]
    rows += [("gog", f"chain{k}", "Chain", f"d{k // 2}", f"p{(k + 1) // 2}", date(2021, 1, 1) + timedelta(k)) for k in range(30)]
    got = {(r.store, r.game_id): (r.real_game_id, r.n_listings, r.is_drm_free) for r in linked_listings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == all_pairs(rows)


def test_a_title_of_thousands_of_listings_gives_no_pairs_of_all(spark):
    rows = [("steam", str(i), "Same", "d", f"p{i}", date(2020, 1, 1) + timedelta(i % 3)) for i in range(5000)]
    df = spark.createDataFrame(rows, SCHEMA)
    nodes = df.selectExpr("concat(store, ':', game_id) AS node", "game_title AS title", "developer", "publisher", "game_release_date AS day")
    assert links(nodes, "developer").count() < 5000
    assert {r.n_listings for r in linked_listings(df).collect()} == {5000}
    assert linked_listings(df.limit(0)).collect() == []
