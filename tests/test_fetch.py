"""Live fetchers driven by a made-up transport (no network)."""

import json

from catalog_engine.operators import gog
from catalog_engine.plans.stores import StoreViews
from catalog_engine.settings import DEFAULTS
from catalog_engine.sources import fetch

from tests.helpers import product, steam_data


def fake_transport(url: str):
    """Answers like the two stores would; made up for the test."""
    if "appids=" in url:
        app_id = url.rsplit("=", 1)[1]
        if app_id == "500":
            return 500, None
        return 200, json.dumps({app_id: {"success": True, "data": steam_data(int(app_id))}})
    page = int(url.split("page=")[1].split("&")[0])
    products = [product(str(page * 100 + i), title=f"T{page}-{i}") for i in range(3)] if page < 3 else []
    return 200, json.dumps({"productCount": 6, "products": products})


def test_fetch_app_details_lands_store_a_rows(spark):
    ids = spark.createDataFrame([("10",), ("11",), ("500",), ("10",)], "app_id string")
    got = fetch.fetch_app_details(ids, "https://shop-a.example.invalid/details?appids={app_id}",
                                  fake_transport, concurrency=2)
    rows = {r.app_id: r for r in got.collect()}
    assert set(rows) == {"10", "11", "500"} and rows["500"].status == 500
    views = StoreViews(spark, None, DEFAULTS, responses=got)
    assert sorted(r.steam_game_id for r in views.steam_flat.collect()) == [10, 11]


def test_fetch_catalog_pages_follows_the_plan(spark):
    planned = spark.createDataFrame([(1,), (2,), (3,)], "page bigint")
    got = fetch.fetch_catalog_pages(planned, "https://shop-b.example.invalid/catalog?limit={limit}&page={page}",
                                    fake_transport, concurrency=3)
    assert got.columns == ["page", "status", "body", "fetched_at", "file_name"]
    views = StoreViews(spark, None, DEFAULTS, pages=got)
    assert views.gog_products.count() == 6
    assert [r.page for r in gog.page_plan(views.gog_read).orderBy("page").collect()] == [1]


def test_one_run_asks_lands_and_loads(spark, scratch):
    from datetime import datetime, timedelta

    from catalog_engine.plans import fetching
    from catalog_engine.plans.warehouse import Warehouse
    from catalog_engine.sources import schemas
    from tests.helpers import T0, pages, product, responses, steam_body

    # Made-up landed rows: the later answer counts, also if it failed.
    asked = responses(spark, [("1", 200, steam_body("1", steam_data(1, name="Old")), T0, "a"),
                              ("1", 200, steam_body("1", steam_data(1, name="New")), T0 + timedelta(1), "b"),
                              ("2", 200, steam_body("2", steam_data(2)), T0, "a"), ("2", 500, None, T0 + timedelta(1), "a")])
    listed = pages(spark, [(1, 200, [product("7", title="Seven")], T0), (2, 502, None, T0)])
    wanted = spark.createDataFrame([(1,), (2,), (3,)], "page bigint")
    wh, calls = Warehouse(spark, scratch), []

    def counted(answers):
        def ask(requests):
            calls.append(1)
            return answers(requests)
        return ask
    for _ in range(2):
        got = fetching.fetch_and_load(wh, asked.select("app_id"), wanted, counted(fetch.recorded_answers(asked, "app_id")),
                                      counted(fetch.recorded_answers(listed, "page")), spark.createDataFrame([], schemas.PRIOR_GAMES), DEFAULTS)
        assert sorted((r.store, r.game_id, r.game_title) for r in got.collect()) == [("gog", "7", "Seven"), ("steam", "1", "New")]
    assert len(calls) == 2  # the second run finds all answers landed
    assert sorted((r.affected_record_id, r.error_message) for r in wh.read("etl_errors").collect()) == [
        ("2", "http_status"), ("2", "http_status"), ("3", "http_status")]
    assert wh.read("data_load_metadata").count() == 2

    live = fetching.fetch_and_load(
        Warehouse(spark, f"{scratch}/live"), asked.select("app_id"), wanted,
        lambda r: fetch.fetch_app_details(r, "https://shop-a.example.invalid/details?appids={app_id}", fake_transport),
        lambda r: fetch.fetch_catalog_pages(r, "https://shop-b.example.invalid/catalog?limit={limit}&page={page}", fake_transport),
        spark.createDataFrame([], schemas.PRIOR_GAMES), DEFAULTS.with_(load_time=datetime(2026, 6, 1)))
    assert sorted({r.store for r in live.collect()}) == ["gog", "steam"]
