"""Validation rules: each rule has a record that fails it first."""

import json
from datetime import date

from pyspark.sql import functions as F

from catalog_engine.operators import validation
from catalog_engine.plans.stores import StoreViews
from catalog_engine.settings import DEFAULTS

from tests.helpers import T0, pages, product, responses, steam_body, steam_data

AS_OF = DEFAULTS.as_of


def test_each_steam_rule_can_fail_first(spark):
    cases = {
        None: steam_data(1),
        "steam_game_id": steam_data("abc"),
        "steam_game_name": steam_data(1, name="　\t"),
        "price": steam_data(1, price="14,99€"),
        "release_date": steam_data(1, date="Jan 1, 2099"),
        "developer": steam_data(1, dev=[" "]),
        "publisher": steam_data(1, pub=[""]),
        "genre1_id": steam_data(1, genres=None),
        "genre1_name": steam_data(1, genres=[("7", " ")]),
        "on_windows_pc_platform": steam_data(1, platforms={"windows": "yes"}),
        "on_apple_mac_platform": steam_data(1, platforms={"windows": True, "mac": None}),
        "on_linux_platform": steam_data(1, platforms={"windows": True, "mac": False, "linux": 1}),
    }
    rows = [(str(i), 200, steam_body(str(i), d), T0, f"f{i}") for i, d in enumerate(cases.values())]
    v = StoreViews(spark, None, DEFAULTS, responses=responses(spark, rows))
    checked = validation.validate_steam(v.steam_flat, AS_OF).orderBy(F.col("app_id").cast("int")).collect()
    assert [r.failed_field for r in checked] == list(cases)
    assert [r.is_valid for r in checked] == [k is None for k in cases]


def test_each_gog_rule_can_fail_first(spark):
    cases = {
        None: product("1"),
        "id": product("1a"),
        "title": product("2", title=" "),
        "FinalPrice": product("3", final="NaN"),
        "releaseDate": product("4", release="2099-01-01"),
        "Developer": product("5", dev=()),
        "Publisher": product("6", pub=("\t",)),
        "OperatingSystem1": product("7", oses=()),
        "Tag2": product("8", tags=("a", 5)),
        "Tag1": product("9", tags=(True,)),
    }
    prods = list(cases.values())
    prods.append(product(10, tags=("x", 0, False, None)))
    v = StoreViews(spark, None, DEFAULTS, pages=pages(spark, [(1, 200, prods, T0)]))
    checked = validation.validate_gog(v.gog_flat, AS_OF).orderBy("item_pos").collect()
    assert [r.failed_field for r in checked] == list(cases) + [None]


def test_duplicate_ids_and_batch_verdict(spark):
    ids = spark.createDataFrame([("steam", "1"), ("gog", "1"), ("steam", "2")], "store string, id string")
    seen = spark.createDataFrame([("2",), ("3",)], "id string")
    got = {r.id: (r.n, r.seen_before) for r in validation.duplicate_ids(ids, seen).collect()}
    assert got == {"1": (2, False), "2": (1, True), "3": (0, True)}


def test_batch_verdict(spark):
    def verdict(steam, gog):
        return tuple(validation.batch_verdict(spark.createDataFrame(steam, "steam_game_id bigint, is_valid boolean"),
                                              spark.createDataFrame(gog, "id string, is_valid boolean")).first())

    assert verdict([], []) == (True, True, True, True)
    assert verdict([(1, True), (2, True)], []) == (True, True, True, True)
    assert verdict([(1, True), (2, True)], [("1", True)]) == (True, True, False, False)
    assert verdict([(1, True), (2, False)], [("3", True)]) == (False, True, True, False)
    assert verdict([(1, True)], [("3", False), ("3", True)]) == (True, False, False, False)


def test_date_verdicts_boundary(spark):
    df = spark.createDataFrame([("2026-06-01",), ("2026-06-02",), ("junk",)], "date_text string")
    got = {r.date_text: (r.parsed_date, r.is_valid) for r in validation.date_verdicts(df, AS_OF).collect()}
    assert got == {"2026-06-01": (date(2026, 6, 1), True), "2026-06-02": (date(2026, 6, 2), False),
                   "junk": (None, False)}
