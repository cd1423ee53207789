"""Comparison invariants and brute-force checks of the key joins."""

from datetime import date

from pyspark.sql import functions as F

from catalog_engine.operators import compare
from catalog_engine.plans.stores import StoreViews
from catalog_engine.settings import DEFAULTS

SIDE = "game_id string, game_title string, developer string, publisher string, game_release_date date, " \
       "store_link string, final_price double, price_currency string"


def _side(spark, rows):
    """A conformed side with the columns not given here left empty."""
    return spark.createDataFrame(rows, SIDE).withColumns({
        "store_release_date": F.lit(None).cast("date"), "original_price": F.lit(None).cast("double"),
        "product_state": F.lit(None).cast("string"),
        "operating_systems": F.array().cast("array<string>"), "tags": F.array().cast("array<string>")})


def test_invariants_on_tables(spark, sf01):
    v = StoreViews(spark, sf01, DEFAULTS)
    s, g = v.steam_keyed, v.gog_keyed
    n_cmp = compare.catalog_comparison(s, g).count()
    both = compare.available_on_both(s, g).count()
    only_s = compare.steam_exclusive(s, g).count()
    only_g = compare.gog_exclusive(s, g).count()
    unified = compare.unified_catalog(s, g).count()
    assert n_cmp == both + only_s == s.count()
    assert unified == both + only_s + only_g
    status = compare.availability_status(s, g)
    assert status.count() == s.count() + g.count()
    assert status.where("platform = 'Steam' and is_drm_free = 'Yes'").count() == both


def test_first_match_equals_fanned_out_join(spark):
    d = date(2020, 1, 1)
    steam = _side(spark, [("3", "A", "D", "P", d, "s3", 1.0, "USD"), ("1", "A", "D", "P", d, "s1", 1.0, "USD"),
                          ("2", "B", None, "P", d, "s2", 1.0, "USD"), ("4", "B", None, "P", d, "s4", 1.0, "USD"),
                          ("5", "C", "D", "P", d, "s5", 1.0, "USD")])
    gog = _side(spark, [("g9", "A", "D", "P", d, "l9", 1.0, "USD"), ("g7", "A", "D", "P", d, "l7", 1.0, "USD"),
                        ("g8", "B", None, "P", d, "l8", 1.0, "USD")])
    got = sorted(tuple(r) for r in compare.first_match(steam, gog).collect())
    # brute force: the un-deduplicated join, first row per store-A KEY
    rows = []
    for s in steam.collect():
        matches = [g for g in gog.collect() if all(
            s[k] is not None and s[k] == g[k] for k in compare.KEY)]
        for g in matches or [None]:
            rows.append((tuple(s[k] for k in compare.KEY), s.game_id, g.game_id if g else None,
                         (s.game_id, s.game_title, s.store_link, g.game_title if g else None,
                          g.store_link if g else None)))
    first = {}
    for key, sid, gid, out in sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or "")):
        first.setdefault(key, out)
    assert got == sorted(first.values())


def test_null_key_parts_never_match(spark):
    d = date(2020, 1, 1)
    steam = _side(spark, [("1", "A", None, "P", d, "s1", 1.0, "USD")])
    gog = _side(spark, [("g1", "A", None, "P", d, "l1", 1.0, "USD")])
    assert compare.available_on_both(steam, gog).count() == 0
    assert compare.unified_catalog(steam, gog).count() == 2


def test_unified_takes_store_b_block(spark):
    d = date(2020, 1, 1)
    steam = compare.key_dedup(_side(spark, [("1", "A", "D", "P", d, "s1", 5.0, "USD")]).withColumns({
        "operating_systems": F.array(F.lit("windows")), "tags": F.array(F.lit("x"))}))
    gog = compare.key_dedup(_side(spark, [("g1", "A", "D", "P", d, "l1", 7.0, "EUR")]).withColumns({
        "store_release_date": F.lit(d), "original_price": F.lit(9.0), "product_state": F.lit("active"),
        "operating_systems": F.array(F.lit("mac")), "tags": F.array(F.lit("y"))}))
    r = compare.unified_catalog(steam, gog).collect()[0]
    assert (r.game_id, r.steam_link, r.gog_link, r.final_price, r.price_currency, r.tags) == \
        ("steam:1", "s1", "l1", 7.0, "EUR", ["y"])


def test_near_misses_match_brute_force(spark):
    d = date(2020, 1, 1)
    steam = _side(spark, [("1", "Game", "D", "P", d, "", 1.0, "USD"), ("2", "Other", "D", "P", d, "", 1.0, "USD"),
                          ("3", "Same", "D", "P", d, "", 1.0, "USD"), ("4", "Nul", None, "P", d, "", 1.0, "USD")])
    gog = _side(spark, [("a", "GAME ", "D", "P", d, "", 1.0, "USD"), ("b", "Game", "D", "P", date(2020, 1, 2), "", 1.0, "USD"),
                        ("c", "GAME", "D", "P", date(2019, 12, 31), "", 1.0, "USD"),
                        ("d", "Game", "D", "Q", d, "", 1.0, "USD"), ("e", "Same", "D", "P", d, "", 1.0, "USD"),
                        ("f", "Game", "D", "P", date(2020, 1, 3), "", 1.0, "USD"), ("g", "nul", None, "P", d, "", 1.0, "USD")])
    got = {(r.steam_game_id, r.gog_game_id): r.reason for r in compare.key_near_misses(steam, gog).collect()}
    assert got == {("1", "a"): "title", ("1", "b"): "date", ("1", "c"): "both"}
