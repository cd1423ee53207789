"""Updates of stored games, fetch plans and changed answers, on made-up records."""

import json
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from catalog_engine.operators.compare import KEY
from catalog_engine.plans import days, loads, updates
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import Warehouse
from catalog_engine.settings import DEFAULTS
from catalog_engine.sources import schemas

from tests.helpers import T0, pages, product, responses, steam_body, steam_data

D = date(2022, 3, 5)


def test_stored_games_take_the_latest_good_values_once(spark, scratch):
    later = [T0 + timedelta(days=n) for n in range(4)]
    asked = responses(spark, [
        ("1", 200, steam_body("1", steam_data(1, name="New", price="$3.00")), later[1], "f"),
        ("1", 200, steam_body("1", steam_data(1, name="Newest", price="$2.00", pub=())), later[2], "f"),
        ("1", 200, steam_body("1", steam_data(1, name="Newest", price="$1.00", pub=())), later[2], "g"),
        ("1", 200, steam_body("1", steam_data(1, name="Invalid", genres=())), later[3], "f"),
        ("2", 200, steam_body("2", steam_data(2, name="Same", price="$9.99")), later[1], "f"), ("3", 500, None, later[1], "f")])
    listed = pages(spark, [(1, 200, [product("1", title="Of the other store")], T0)])
    stored = [("steam", "1", "Old", "Dev", "Known", D, 5.0), ("steam", "1", "Old", "Dev", "Known", D, 5.0), ("steam", "2", "Same", "Dev", "Pub", D, 9.99),
              ("steam", "3", "Gone", None, None, None, None)]
    prior = spark.createDataFrame([(*p, "l", ["windows"], [], T0, "f") for p in stored], schemas.PRIOR_GAMES)
    wh, views = Warehouse(spark, scratch), StoreViews(spark, None, DEFAULTS, asked, listed)
    loads.seed_final(wh, prior, "steam")
    columns = ["game_id", *KEY, "final_price", "source_fetched_at", "updated"]
    want = [("1", "Newest", "Dev", "Known", D, 1.0, later[2])] * 2 + [("2", "Same", "Dev", "Pub", D, 9.99, later[1]), ("3", "Gone", None, None, None, None, None)]
    for changed in ({"1"}, set()):
        got = sorted(map(tuple, updates.update_stored(wh, views, "steam").select(columns).collect()))
        assert got == [(*w, w[0] in changed) for w in want]
        assert sorted(map(tuple, wh.read("steam_games").select(columns[:-2]).collect())) == [w[:-1] for w in want]
    assert {tuple(r.operating_systems) for r in wh.read("steam_games").collect()} == {("windows",)}


def test_fetch_plan_names_new_failed_and_stale_ids(spark):
    as_of = date(2026, 3, 10)
    at = [datetime(2026, 3, n, 12) for n in range(1, 12)]
    good, refused = (lambda a: steam_body(a, steam_data(int(a)))), (lambda a: steam_body(a, success=False))
    asked = responses(spark, [
        ("1", 200, good("1"), at[8], "f"), ("1", 200, good("1"), at[8], "f"),                                 # a day old
        ("2", 200, good("2"), at[9], "f"), ("3", 200, refused("3"), at[9], "f"),                              # answered today
        ("4", 200, good("4"), at[3], "f"), ("4", 500, None, at[4], "f"), ("4", 500, None, at[4], "g"), ("4", 200, "[", at[5], "f"),
        ("5", 404, None, at[2], "f"), ("5", 200, good("9"), at[3], "f"), ("6", 200, good("6"), at[10], "f")])  # the last one is later than the plan
    prior = spark.createDataFrame([(s, i, "t", None, None, None, None, None, None, None, None, None) for s, i in (("steam", "7"), ("gog", "8"), ("steam", "2"))],
                                  schemas.PRIOR_GAMES)
    game = json.dumps({"steam_game_id": 70, "steam_game_name": "n", "price": 1.5})
    submitted = spark.createDataFrame([(1, "steam", game, "u", at[1]), (2, "steam", game.replace("70", "71"), "u", at[10]), (3, "steam", "{}", "u", at[1])], schemas.SUBMISSIONS)
    got = {r.app_id: tuple(r)[1:] for r in updates.fetch_plan(asked, prior, submitted, as_of).collect()}
    assert got == {"1": ("stale", at[8], 0), "4": ("failed", at[3], 2), "5": ("failed", None, 2), "7": ("new", None, 0), "70": ("new", None, 0)}
    assert "1" not in {r.app_id for r in updates.fetch_plan(asked, prior, submitted, as_of, max_age_days=2).collect()}


def test_answers_that_a_later_load_changed(spark):
    key, on = "game_title string, developer string, publisher string, game_release_date date", [date(2026, 3, n) for n in range(1, 6)]

    def final(rows):
        return spark.createDataFrame([(t, "d", "p", D, day) for t, day in rows], key + ", load_day date")
    steam, gog = final([("a", None), ("b", on[2]), ("c", on[1]), ("d", None)]), final([("a", on[2]), ("b", on[0]), ("d", None), ("e", None)])
    asked = [(n, t, "d", "p", D, datetime(2026, 3, day, 23)) for n, (t, day) in enumerate(
        [("a", 3), ("a", 4), ("b", 1), ("b", 3), ("b", 4), ("c", 2), ("c", 3), ("d", 1), ("e", 1), ("A", 1)])] + [(99, "a", None, "p", D, T0), (98, "a", "d", "p", None, T0)]
    got = {r.request_id: tuple(r)[1:] for r in days.outdated_answers(
        spark.createDataFrame(asked, "request_id long, " + key + ", requested_at timestamp_ntz"), steam, gog).collect()}
    none, one, both = "Game not found", "Exclusive on Steam", "Available on both platforms"
    assert got == {0: (one, both, on[2]), 2: (none, both, on[2]), 3: (none, both, on[2]), 5: (none, one, on[1])}


def test_flattened_copies_are_gone_after_a_load(spark, sf001, scratch):
    import glob

    from catalog_engine import jobs
    from catalog_engine.settings import work_root

    root = work_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/catalog_engine/flattened-*/*"))
    assert jobs.gog_daily_load(spark, sf001, root=scratch).count() > 0
    assert set(glob.glob(f"{root}/catalog_engine/flattened-*/*")) == before
