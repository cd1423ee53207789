"""Catalog paging, lookups, search and dashboard counts."""

from datetime import datetime

from pyspark.sql import functions as F

from catalog_engine.operators import catalog

# Made-up listings with case differences, Unicode and equal titles.
TITLES = ["b", "B", "a", "Ä", "a", "zeta", "Zeta", "émile", "Émile", "a b", "a", "ä"] * 7


def _listing(spark):
    rows = [(f"id{i:03d}", t) for i, t in enumerate(TITLES)]
    return spark.createDataFrame(rows, "game_id string, game_title string")


def test_stored_pages_follow_the_order_and_read_their_ranges_only(spark, scratch):
    from catalog_engine.plans import listings
    from catalog_engine.plans.warehouse import Warehouse

    listing, wh = _listing(spark).repartition(5), Warehouse(spark, scratch)
    want = sorted((r.game_title.encode(), r.game_id) for r in listing.collect())
    assert not listings.is_stored(wh, "l")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        listings.store_listing(wh, "l", listing)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert listings.is_stored(wh, "l") and spark.read.parquet(wh.path("l/ranges")).count() > 3
    seen = []
    for p in range(1, 7):
        page = listings.stored_page(wh, "l", p, 20)
        seen += sorted(tuple(r) for r in page.collect())
        assert len(page.inputFiles()) <= 8 if p < 5 else True
    assert [(n, t.encode(), i) for n, i, t in seen] == [(n + 1, *x) for n, x in enumerate(want[:120])]


def test_title_search_null_empty_and_case(spark):
    listing = _listing(spark).withColumn("store", F.lit("steam"))
    assert catalog.title_search(listing, None).count() == 0
    assert catalog.title_search(listing, "").count() == len(TITLES)
    assert catalog.title_search(listing, "ÉMILE").count() == catalog.title_search(listing, "émile").count() == 14


def test_statistics_row(spark):
    status = spark.createDataFrame([
        ("Steam", "1", "Yes", "Available on both platforms"), ("GOG", "g1", "Yes", "Available on both platforms"),
        ("Steam", "2", "No", "Exclusive on Steam"), ("GOG", "g2", "Yes", "Exclusive on GOG"),
    ], "platform string, game_id string, is_drm_free string, game_status string")
    row = catalog.game_statistics(status, "s1", datetime(2026, 6, 1)).collect()[0]
    assert (row.total_steam_games, row.total_gog_games, row.games_with_drm_free_gog_version) == (2, 2, 1)
    counts = {(r.platform, r.game_status): r.n for r in
              catalog.availability_counts(status, ["Exclusive on Steam", "Exclusive on GOG"]).collect()}
    assert counts == {("Steam", "Exclusive on Steam"): 1, ("GOG", "Exclusive on GOG"): 1}


def test_latest_sighting_decides_whether_a_game_is_on_sale(spark):
    early, late = datetime(2026, 3, 1), datetime(2026, 3, 2)
    stored = spark.createDataFrame([("steam", i) for i in "12344"] + [("gog", "1")], "store string, game_id string")
    seen = spark.createDataFrame([
        ("steam", "1", early, True), ("steam", "1", late, False),
        ("steam", "2", early, False), ("steam", "2", late, True),
        ("steam", "3", late, True), ("steam", "3", late, False), ("steam", "9", late, True),
    ], "store string, game_id string, fetched_at timestamp_ntz, on_sale boolean")
    got = {(r.store, r.game_id): (r.sale_state, r.seen_at) for r in catalog.sale_states(stored, seen).collect()}
    assert got == {("steam", "1"): ("delisted", late), ("steam", "2"): ("on sale", late), ("steam", "3"): ("on sale", late),
                   ("steam", "4"): ("unknown", None), ("gog", "1"): ("unknown", None)}


def test_late_pages_ignore_second_deliveries(spark):
    landings = spark.createDataFrame([
        ("a", datetime(2026, 3, 1, 23, 59, 59), datetime(2026, 3, 2, 0, 0, 0, 500000)),
        ("b", datetime(2026, 3, 1, 8), datetime(2026, 3, 1, 9)), ("b", datetime(2026, 3, 1, 8), datetime(2026, 3, 9)),
        ("b", datetime(2026, 3, 3, 8), datetime(2026, 3, 3, 8)),
    ], "file_name string, fetched_at timestamp_ntz, landed_at timestamp_ntz")
    day = lambda n: datetime(2026, 3, n).date()
    assert sorted(map(tuple, catalog.late_pages(landings).collect())) == [(day(1), 2, 1, 3600.0, day(2)), (day(3), 1, 0, 0.0, day(3))]


def test_popular_games_count_requests_and_break_ties_by_title(spark):
    games = spark.createDataFrame([
        ("steam:1", "B", True, True), ("steam:2", "A", True, False), ("gog:3", "C", False, True), ("gog:4", "D", False, True),
    ], "game_id string, game_title string, on_steam boolean, on_gog boolean")
    key = {"developer": F.lit("d"), "publisher": F.lit("p"), "game_release_date": F.lit("2020-01-01").cast("date")}
    asked = spark.createDataFrame([(t,) for t in ["C", "C", "B", "A", "b", None]], "game_title string").withColumns(key)
    got = catalog.popular_games(games.withColumns(key), asked, 3).orderBy("rank_no").collect()
    assert [tuple(r) for r in got] == [
        (1, "gog:3", "C", "Available only on GOG", 2), (2, "steam:2", "A", "Available only on Steam", 1),
        (3, "steam:1", "B", "Available on Steam and GOG", 1)]
