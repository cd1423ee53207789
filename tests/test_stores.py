"""Both store chains on small landed tables built here (made-up games)."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from catalog_engine.operators import gog
from catalog_engine.plans.stores import StoreViews
from catalog_engine.settings import DEFAULTS

from tests.helpers import T0, pages, product, responses, steam_body, steam_data

AS_OF = DEFAULTS.as_of


def _steam_views(spark, rows):
    return StoreViews(spark, None, DEFAULTS, responses=responses(spark, rows))


def test_unwrap_keeps_only_successful_requested_entries(spark):
    rows = [
        ("1", 200, steam_body("1", steam_data(1)), T0, "a"),
        ("2", 500, None, T0, "b"),
        ("3", 200, "<html>busy</html>", T0, "c"),
        ("4", 200, steam_body("4", steam_data(4))[:30], T0, "d"),          # truncated JSON
        ("5", 200, json.dumps({"applist": {"apps": []}}), T0, "e"),        # wrong shape
        ("6", 200, steam_body("6", steam_data(6), key="7"), T0, "f"),      # another app's envelope
        ("8", 200, steam_body("8", steam_data(8), success=False), T0, "g"),
        ("9", 200, json.dumps({"9": {"success": "true", "data": steam_data(9)}}), T0, "h"),
        ("10", 200, json.dumps({"10": {"data": steam_data(10)}}), T0, "i"),
        ("11", 200, steam_body("11", None), T0, "j"),
        ("1", 200, steam_body("1", steam_data(1)), T0, "a"),               # file read twice
    ]
    v = _steam_views(spark, rows)
    got = sorted((r.app_id, r.has_data) for r in v.steam_unwrapped.collect())
    assert got == [("1", True), ("1", True), ("11", False)]
    assert sorted(r.app_id for r in v.steam_dropped.collect()) == sorted(["3", "4", "5", "6", "8", "9", "10"])


def test_flatten_defaults_and_types(spark):
    rows = [
        ("1", 200, steam_body("1", steam_data(1, price="$1,299.00")), T0, "a"),
        ("2", 200, steam_body("2", steam_data("2", price=None, dev=None, pub=[], genres=None,
                                              platforms={"windows": True, "linux": "yes"},
                                              required_age="18")), T0, "b"),
        ("3", 200, steam_body("3", steam_data("x3", name=None, price="", required_age=16)), T0, "c"),
        ("4", 200, steam_body("4", steam_data(4, date="Coming soon", platforms={})), T0, "d"),
    ]
    got = {r.app_id: r for r in _steam_views(spark, rows).steam_flat.collect()}
    assert got["1"].steam_game_id == 1 and got["1"].price is None and got["1"].release_date == date(2022, 3, 5)
    r2 = got["2"]
    assert (r2.steam_game_id, r2.price, r2.developer, r2.publisher, r2.genre1_id, r2.genre1_name) == \
        (2, 0.0, "N/A", "N/A", "N/A", "N/A")
    assert (r2.required_age, r2.on_windows_pc_platform, r2.on_apple_mac_platform, r2.on_linux_platform) == \
        (18, 1, 0, 0)
    assert r2.linux_flag_ok is False and r2.mac_flag_ok is True
    r3 = got["3"]
    assert (r3.steam_game_id, r3.steam_game_name, r3.price, r3.required_age) == (None, "", 0.0, 16)
    assert got["4"].release_date is None and got["4"].on_windows_pc_platform == 0


def test_dedup_prefers_lowest_price_then_latest_fetch(spark):
    later = datetime(2026, 3, 2)
    rows = [
        ("5", 200, steam_body("5", steam_data(5, price="$9.99", name="old")), T0, "f1"),
        ("5", 200, steam_body("5", steam_data(5, price="$4.99", name="cheap")), T0, "f2"),
        ("5", 200, steam_body("5", steam_data(5, price="$4.99", name="cheap-later")), later, "f3"),
        ("5", 200, steam_body("5", steam_data(5, price="$4.99", name="cheap-later")), later, "f3"),
        ("6", 200, steam_body("6", steam_data(6, is_free=True)), T0, "f4"),
        ("7", 200, steam_body("7", steam_data(7, date="Jan 1, 2099")), T0, "f5"),
        ("8", 200, steam_body("8", steam_data(8, price="$0.00")), T0, "f6"),
    ]
    games = _steam_views(spark, rows).steam_games.collect()
    assert [(g.steam_game_id, g.steam_game_name, g.file_name) for g in games] == [(5, "cheap-later", "f3")]


def test_hot_id_gives_one_row(spark):
    rows = [("4000", 200, steam_body("4000", steam_data(4000, price=f"${p}.99")), T0, f"f{p}")
            for p in range(1, 60)]
    games = _steam_views(spark, rows).steam_games.collect()
    assert len(games) == 1 and games[0].price == 1.99


def test_conform_arrays_and_link(spark):
    rows = [("1", 200, steam_body("1", steam_data(1, platforms={"windows": True, "mac": True, "linux": False},
                                                  genres=None)), T0, "a")]
    c = _steam_views(spark, rows).steam_conformed.collect()[0]
    assert c.game_id == "1" and c.store_link == DEFAULTS.link_prefix + "1"
    assert c.operating_systems == ["windows", "mac"] and c.tags == []
    assert c.price_currency == "USD" and c.store_release_date is None


def _gog_views(spark, rows):
    return StoreViews(spark, None, DEFAULTS, pages=pages(spark, rows))


def test_gog_pages_explode_and_flatten(spark):
    tags = [f"t{i}" for i in range(11)]
    rows = [
        (1, 200, [product("101", tags=tags, oses=("windows", "mac", "linux", "os4")),
                  product("102", release="07/22/2019", final="9,99", dev=())], T0),
        (2, 502, None, T0),
        (3, 200, json.dumps({"productCount": 3}), T0),
        (4, 200, "{bad", T0),
        (5, 200, [product(103, tags=("Strategy", 5, 0)), product("104", final="", discount="10",
                                                                 discountAmount="")], T0),
    ]
    v = _gog_views(spark, rows)
    read = {r.page: r.n_products for r in v.gog_read.collect()}
    assert read == {1: 2, 3: 0, 5: 2}
    flat = {r.id: r for r in v.gog_flat.collect()}
    assert set(flat) == {"101", "102", "103", "104"}
    assert (flat["101"].os3, flat["101"].tag10) == ("linux", "t9")
    assert flat["102"].release_date is None and flat["102"].final_price is None and flat["102"].developer is None
    assert (flat["103"].tag2, flat["103"].tag3, flat["103"].id_kind) == ("5", "0", "integer")
    assert (flat["104"].final_price, flat["104"].discount_pct, flat["104"].discount_amount) == (None, 10.0, 0.0)
    assert flat["101"].discount_pct == 0.0


def test_gog_filter_and_cross_page_dedup(spark):
    later = datetime(2026, 3, 5)
    rows = [
        (1, 200, [product("1", final="9.99"), product("2", state="Active"), product("3", final="0.00")], T0),
        (2, 200, [product("1", final="9.99", title="again"), product("4", state="inactive")], later),
        (2, 200, [product("1", final="9.99", title="again"), product("4", state="inactive")], later),
    ]
    games = _gog_views(spark, rows).gog_games.collect()
    assert [(g.id, g.title, g.page) for g in games] == [("1", "again", 2)]
    assert gog.union_pages(_gog_views(spark, rows).gog_flat).count() == 3


def test_page_plan(spark):
    def plan(counts):
        rows = [(i + 1, 200, json.dumps({"productCount": n, "products": []}), datetime(2026, 3, 1 + i))
                for i, n in enumerate(counts)]
        return [r.page for r in gog.page_plan(gog.successful_pages(pages(spark, rows))).orderBy("page").collect()]

    assert plan([0]) == []
    assert plan([47]) == [1]
    assert plan([48]) == [1, 2]
    assert plan([100, 49]) == [1, 2]
    assert plan([]) == []


def test_gog_conform_folds_slots(spark):
    rows = [(1, 200, [product("9", tags=[f"t{i}" for i in range(11)], oses=("windows",))], T0)]
    c = _gog_views(spark, rows).gog_conformed.collect()[0]
    assert c.operating_systems == ["windows"] and len(c.tags) == 10 and c.game_release_date == date(2020, 1, 15)


def test_steam_chain_counts_on_tables(spark, sf01):
    v = StoreViews(spark, sf01, DEFAULTS)
    flat = v.steam_flat
    assert flat.where(F.col("steam_game_id").isNull()).count() >= 0
    games = v.steam_games
    assert games.count() == games.select("steam_game_id").distinct().count()
    assert v.gog_games.count() == v.gog_games.select("id").distinct().count()


def test_gog_hot_id_across_many_pages(spark):
    rows = [(p, 200, [product("77", final=f"{p}.49"), product(f"x{p}", final="1.00")], T0) for p in range(1, 40)]
    games = {g.id: g for g in _gog_views(spark, rows).gog_games.collect()}
    assert games["77"].final_price == 1.49 and games["77"].page == 1
    assert len(games) == 40
