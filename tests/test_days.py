"""Loads of many days at once against a loop over the days, on made-up records."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from catalog_engine.operators.compare import KEY
from catalog_engine.plans import days, loads
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import Warehouse
from catalog_engine.settings import DEFAULTS
from catalog_engine.sources import schemas

from tests.helpers import pages, product, responses, steam_body, steam_data

FIRST = datetime(2026, 3, 1, 12)


def test_first_come_equals_inserting_row_by_row(spark):
    rng = random.Random(3)
    rows, seen = [], set()
    for day in range(25):
        for _ in range(12):
            game, title = str(rng.randrange(40)), rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"])
            if not {(day, "id", game), (day, "key", title)} & seen:
                seen |= {(day, "id", game), (day, "key", title)}
                rows.append((game, title, "d", None, date(2020, 1, 1), date(2026, 3, 1) + timedelta(day)))
    ids, keys, want = set(), set(), set()
    for row in sorted(rows, key=lambda r: r[5]):
        if row[0] not in ids and row[1] not in keys:
            ids.add(row[0]), keys.add(row[1]), want.add(row)
    schema = "game_id string, game_title string, developer string, publisher string, game_release_date date, load_day date"
    got = days.first_come(spark.createDataFrame(rng.sample(rows, len(rows)), schema)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.fixture(scope="module")
def feed(spark):
    """Responses and pages of five days: new prices, renamed games, titles that move to another id, failures."""
    rng = random.Random(7)
    asked, listed = [], []
    for day in (0, 1, 2, 4, 5):
        at = FIRST + timedelta(days=day)
        for n in range(14):
            app = str(rng.randrange(1, 12))
            data = steam_data(int(app), name=f"Game {rng.randrange(9)}", price=rng.choice(["$5.00", "$9.00", "free"]), date=rng.choice(["Mar 5, 2022", "Mar 3, 2026"]),
                              genres=rng.choice([(("1", "Action"),), ()]))
            asked.append((app, rng.choice([200, 200, 200, 500]), steam_body(app, data), at + timedelta(minutes=n), f"f{day}-{n}"))
        listed.append((1, 200, [product(str(rng.randrange(1, 9)), title=f"Game {rng.randrange(9)}", release="2022-03-05", tags=rng.choice([("a",), (5,)]))
                                for _ in range(9)], at))
        listed.append((2, rng.choice([200, 502]), rng.choice([None, "[1", "[]"]), at))
    prior = [("steam", "3", "Old", "Dev", "Pub", date(2022, 3, 5)), ("gog", "900", "Game 1", "Dev", "Pub", date(2022, 3, 5))]
    prior = spark.createDataFrame([(*p, 1.0, "l", [], [], datetime(2026, 1, 1), "f") for p in [*prior, prior[0]]], schemas.PRIOR_GAMES)
    return responses(spark, asked), pages(spark, listed), prior


def stored(wh, run_day):
    rows = [wh.read(loads.final_table(s)).select(F.lit(s), "game_id", *KEY, "final_price", run_day) for s in loads.STORES]
    return sorted(map(tuple, rows[0].union(rows[1]).collect()), key=repr)


def test_all_days_at_once_equal_one_load_after_the_other(spark, scratch, feed):
    asked, listed, prior = feed
    loop, whole = Warehouse(spark, f"{scratch}/loop"), Warehouse(spark, f"{scratch}/whole")
    audits, errors = {}, {}
    for day in (0, 1, 2, 4, 5):
        d = (FIRST + timedelta(days=day)).date()
        s = DEFAULTS.with_(as_of=d, load_id=f"day-{d}")
        views = StoreViews(spark, None, s, asked.where(F.to_date("landed_at") == F.lit(d)), listed.where(F.to_date("fetched_at") == F.lit(d)))
        for store in loads.STORES:
            loads.seed_final(loop, prior, store)
            r = loads.run_store_load(loop, views, store)
            audits[f"day-{d}:{store}"] = (r.records_loaded, r.records_failed)
    days.load_days(whole, asked, listed, prior)
    day = days.day_of_run(F.col("run_id"))
    assert stored(whole, day) == stored(loop, day) and len(stored(whole, day)) > 12
    assert {r.load_id: (r.records_loaded, r.records_failed) for r in whole.read("data_load_metadata").collect()} == audits

    def logged(wh):
        return sorted(map(tuple, wh.read("etl_errors").select("run_id", "error_level", "affected_record_id", "error_message").collect()))
    assert logged(whole) == logged(loop) and {e[3].split(":")[0] for e in logged(whole)} >= {"http_status", "no_data", "bad_price", "invalid", "id_conflict"}
    ids = whole.read("etl_errors").select("error_id")
    assert ids.distinct().count() == ids.count()
    for table in ("steam_games_staging", "gog_games_staging"):
        assert whole.read(table).count() == loop.read(table).count() > 0

    stats = {r.stat_id: tuple(r)[1:4] for r in whole.read("game_statistics").collect()}
    assert len(stats) == 5
    final = stored(whole, day)
    for stat_id, counts in stats.items():
        held = [{r[2:6] for r in final if r[0] == s and (r[7] is None or f"day-{r[7]}" <= stat_id)} for s in loads.STORES]
        assert counts == (len(held[0]), len(held[1]), len(held[0] & held[1]))


def test_stopping_and_going_on_gives_the_same_rows(spark, scratch, feed):
    parts, whole = Warehouse(spark, f"{scratch}/parts"), Warehouse(spark, f"{scratch}/whole")
    days.load_days(whole, *feed)
    tables = ("steam_games", "gog_games", "steam_games_staging", "etl_errors", "game_statistics")

    def content(wh):
        return {t: sorted(map(repr, wh.read(t).collect())) for t in tables}
    for until in (date(2026, 3, 2), date(2026, 3, 4), None, None):
        days.load_days(parts, *feed, until=until)
    assert content(parts) == content(whole)
    assert parts.read("data_load_metadata").count() == 10


def test_day_from_which_both_stores_had_a_game(spark):
    def final(rows):
        schema = "game_title string, developer string, publisher string, game_release_date date, load_day date"
        return spark.createDataFrame([(t, d, "p", date(2020, 1, 1), day) for t, d, day in rows], schema)
    one, two, three = (date(2026, 3, n) for n in (1, 2, 3))
    steam = final([("a", "d", three), ("a", "d", two), ("b", "d", None), ("b", "d", one), ("c", "d", None), ("e", None, one), ("f", "d", one)])
    gog = final([("a", "d", one), ("b", "d", three), ("c", "d", None), ("e", None, one), ("F", "d", one)])
    got = {r.game_title: (r.steam_day, r.gog_day, r.both_since) for r in days.shared_since(steam, gog).collect()}
    assert got == {"a": (two, one, two), "b": (None, three, three), "c": (None, None, None)}
