"""Loads: idempotent reruns, insert-if-absent rules, errors and audit."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from catalog_engine.plans import loads
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import Warehouse
from catalog_engine.settings import DEFAULTS
from catalog_engine.sources import landed

FINAL = "game_id string, game_title string, developer string, publisher string, game_release_date date, " \
        "final_price double, store_link string, operating_systems array<string>, tags array<string>, " \
        "file_name string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_load_twice_equals_once(spark, sf001, scratch):
    wh = Warehouse(spark, scratch).create()
    prior = landed.prior_games(spark, sf001)
    views = StoreViews(spark, sf001, DEFAULTS).materialized(f"{scratch}/flattened")
    once = _rows(loads.daily_load(wh, views, prior, "steam"))
    twice = _rows(loads.daily_load(wh, views, prior, "steam"))
    assert once == twice
    final = loads.final_after_load(wh, "steam")
    inserted = final.where(F.col("stage_record_loaded_datetime") == F.lit(DEFAULTS.load_time))
    keys = inserted.select("game_title", "developer", "publisher", "game_release_date")
    assert keys.count() == keys.distinct().count()
    assert inserted.select("game_id").distinct().count() == inserted.count()
    stored_ids = prior.where("store = 'steam'").select("game_id")
    assert inserted.join(stored_ids, "game_id").count() == 0
    audit = wh.read("data_load_metadata").collect()
    assert len(audit) == 1 and audit[0].load_status == "success"
    assert audit[0].records_loaded == inserted.count()
    errors = wh.read("etl_errors")
    assert errors.count() == errors.select("error_id").distinct().count()


def test_insert_if_absent_rules(spark):
    d = date(2020, 1, 1)
    final = spark.createDataFrame([
        ("1", "A", "D", "P", d, 9.0, "l", [], [], "f"),
        ("2", "B", None, "P", d, 9.0, "l", [], [], "f"),
    ], FINAL)
    staged = spark.createDataFrame([
        ("9", "A", "D", "P", d, 1.0, "l", [], [], "n"),      # stored KEY
        ("8", "B", None, "P", d, 1.0, "l", [], [], "n"),     # stored KEY with a NULL part
        ("1", "A2", "D", "P", d, 1.0, "l", [], [], "n"),     # known id, new title
        ("7", "C", "D", "P", d, 1.0, "l", [], [], "n"),
        ("6", "C", "D", "P", d, 2.0, "l", [], [], "n"),      # same KEY, lower id wins
        ("5", "E", "D", "P", None, 2.0, "l", [], [], "n"),
    ], FINAL)
    got = sorted(r.game_id for r in loads.insert_rows(staged, loads.stored_matches(staged, final)).collect())
    assert got == ["5", "6"]
    conflicts = loads.id_conflicts(staged, final).collect()
    assert [(r.game_id, r.current_title, r.stored_title) for r in conflicts] == [("1", "A2", "A")]


def test_staging_replay_adds_nothing(spark, sf001, scratch):
    wh = Warehouse(spark, scratch).create()
    conformed = StoreViews(spark, sf001, DEFAULTS).gog_conformed
    for _ in range(2):
        loads.staging_append(wh, "gog", conformed, "L1", DEFAULTS.load_time)
    assert wh.read("gog_games_staging").count() == conformed.count()
    loads.staging_append(wh, "gog", conformed, "L2", DEFAULTS.load_time)
    staged = wh.read("gog_games_staging")
    assert staged.count() == 2 * conformed.count()
    assert staged.select("stage_record_id").distinct().count() == staged.count()


def test_strict_run_writes_nothing_on_invalid_batch(spark, sf001, scratch):
    wh = Warehouse(spark, scratch).create()
    views = StoreViews(spark, sf001, DEFAULTS.with_(strict=True)).materialized(f"{scratch}/flattened")
    result = loads.etl_run(wh, views, landed.prior_games(spark, sf001))
    assert not result.batch_valid  # the tables hold ids that repeat
    assert [r.load_status for r in result.loads] == ["failure", "failure"]
    for table in ("steam_games_staging", "gog_games_staging", "steam_games", "gog_games", "duplicate_ids"):
        assert wh.read(table).isEmpty(), table


def test_new_unified_table_is_readable_and_kept(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    empty = spark.read.parquet(wh.path("game_data"))
    assert empty.isEmpty() and empty.columns[:4] == ["game_id", "game_title", "steam_link", "gog_link"]
    wh.replace("game_data", spark.createDataFrame([("steam:1",)], "game_id string"))
    assert wh.create().read_whole("game_data").count() == 1


def test_failed_refresh_leaves_the_version_before(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(FileNotFoundError):
        wh.read_whole("game_data")
    games = spark.createDataFrame([("steam:1",), ("steam:2",)], "game_id string")
    wh.replace("game_data", games)
    before = wh.read_whole("game_data")
    with pytest.raises(Exception, match="no such game"):
        wh.replace("game_data", games.select(F.when(F.col("game_id") == "steam:1", "x").otherwise(F.raise_error(F.lit("no such game"))).alias("game_id")))
    assert wh.read_whole("game_data").count() == 2
    wh.replace("game_data", games.limit(1))
    assert wh.read_whole("game_data").count() == 1 and before.count() == 2


def test_reconciliation_laws(spark, sf001, scratch):
    from catalog_engine.plans.reconcile import reconciliation

    views = StoreViews(spark, sf001, DEFAULTS).materialized(scratch)
    for r in reconciliation(views, landed.prior_games(spark, sf001)).collect():
        assert r.n_input == r.n_filtered + r.n_dedup + r.n_rejected + r.n_accepted
        assert r.n_accepted == r.n_key_dups + r.n_existing + r.n_inserted
        assert min(r[1:]) >= 0


def test_etl_run_rerun_writes_nothing_twice(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    prior = landed.prior_games(spark, sf001)
    views = StoreViews(spark, sf001, DEFAULTS).materialized(f"{scratch}/flattened")

    def snapshot():
        return {t: wh.read(t).count() for t in ("steam_games", "gog_games", "steam_games_staging",
                                                "gog_games_staging", "etl_errors", "data_load_metadata",
                                                "duplicate_ids")}

    first = loads.etl_run(wh, views, prior)
    after_first = snapshot()
    second = loads.etl_run(wh, views, prior)
    assert snapshot() == after_first
    assert [(r.store, r.records_loaded, r.records_failed) for r in first.loads] == \
        [(r.store, r.records_loaded, r.records_failed) for r in second.loads]
    assert after_first["data_load_metadata"] == 2


def test_availability_refresh_replaces_and_counts(spark, sf001, scratch):
    from catalog_engine.plans.refresh import refresh_availability

    wh = Warehouse(spark, scratch)
    views = StoreViews(spark, sf001, DEFAULTS)
    for _ in range(2):
        refresh_availability(wh, views)
    stats = wh.read("game_statistics").collect()
    assert len(stats) == 1
    s = stats[0]
    unified = wh.read_whole("game_data").count()
    assert s.games_with_drm_free_gog_version <= min(s.total_steam_games, s.total_gog_games)
    assert s.total_steam_games + s.total_gog_games - s.games_with_drm_free_gog_version == unified


def test_rerun_without_rows_leaves_none_and_created_tables_can_be_read(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    tables = ["steam_games", "gog_games_staging", "etl_errors", "user_search_logs", "game_statistics"]
    assert all(spark.read.parquet(wh.path(t)).count() == 0 for t in tables)
    rows = spark.createDataFrame([("7", 2, False)], wh.schema("duplicate_ids"))
    wh.write_run("duplicate_ids", rows, "load: a/b")
    assert wh.read_run("duplicate_ids", "load: a/b").count() == 1
    wh.write_run("duplicate_ids", rows.limit(0), "load: a/b")
    assert wh.read("duplicate_ids").count() == 0


def test_second_day_meets_the_first_days_games(spark, sf001, scratch):
    from catalog_engine import jobs

    first = jobs.gog_daily_load(spark, sf001, root=scratch, load_id="day-1").count()
    second = jobs.gog_daily_load(spark, sf001, root=scratch, load_id="day-2").count()
    assert first == second > 0
    assert Warehouse(spark, scratch).read_run("gog_games", "day-2").count() == 0


def test_small_batch_leaves_the_final_table_in_place(spark, sf001, scratch):
    """The stored table is filtered by the broadcast batch before anything is exchanged."""
    import contextlib
    import io

    wh = Warehouse(spark, scratch)
    for store in loads.STORES:
        loads.seed_final(wh, landed.prior_games(spark, sf001), store)
    batch = loads.staging_append(wh, "steam", StoreViews(spark, sf001, DEFAULTS).steam_conformed, "L1", DEFAULTS.load_time)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        loads.stored_matches(batch, wh.read("steam_games")).explain()
    plan = out.getvalue()
    assert plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_one_error_row_per_kind_of_event(spark, scratch):
    from datetime import date, timedelta

    from catalog_engine.sources import schemas
    from tests.helpers import T0, pages, product, responses, steam_body, steam_data

    # Made-up records, one for each thing that can go wrong, and one good game per store.
    asked = responses(spark, [
        ("1", 200, steam_body("1", steam_data(1, name="Good")), T0, "f"),
        ("2", 404, None, T0, "f"),
        ("3", 200, steam_body("3", success=False), T0, "f"),
        ("4", 200, steam_body("4", steam_data(4, price="soon")), T0, "f"),
        ("5", 200, steam_body("5", steam_data(5, genres=())), T0, "f"),
        ("6", 200, steam_body("6", steam_data(6, name="Renamed")), T0, "f")])
    listed = pages(spark, [(1, 200, [product("7", title="Good"), product("8", oses=())], T0), (2, 502, None, T0), (3, 200, None, T0),
                           (4, 200, "[1, 2]", T0), (5, 200, "{\"products\"", T0), (5, 200, "{\"products\"", T0), (6, 200, "{}", T0 + timedelta(1))])
    prior = spark.createDataFrame([("steam", "6", "Name", "Dev", "Pub", date(2022, 3, 5), 1.0, "l", [], [], T0, "f")], schemas.PRIOR_GAMES)
    wh = Warehouse(spark, scratch)
    loads.etl_run(wh, StoreViews(spark, None, DEFAULTS, asked, listed), prior)
    rows = wh.read("etl_errors").collect()
    assert sorted((r.affected_record_id, r.error_level, r.error_message) for r in rows) == [
        ("2", "ERROR", "http_status"), ("2", "ERROR", "http_status"), ("3", "ERROR", "no_data"), ("3", "WARNING", "no_data"),
        ("4", "ERROR", "bad_price"), ("4", "ERROR", "no_data"), ("5", "ERROR", "invalid:genre1_id"), ("5", "ERROR", "no_data"), ("5", "ERROR", "no_data"),
        ("6", "WARNING", "id_conflict"), ("8", "ERROR", "invalid:OperatingSystem1")]
    assert len({r.error_id for r in rows}) == len(rows)


def test_declared_tables_are_created_once(spark, sf001, scratch):
    from catalog_engine import jobs

    first = {r.table_name: r for r in jobs.create_tables(spark, sf001, root=scratch).collect()}
    prior = landed.prior_games(spark, sf001)
    assert {t: r.n_rows for t, r in first.items() if r.n_rows} == {f"{s}_games": prior.where(F.col("store") == s).count() for s in loads.STORES}
    assert first["steam_games"].column_names[:4] == ["game_id", "game_title", "steam_link", "game_release_date"]
    assert len(first) == 9 and len(first["game_data"].column_names) == 18 and "store_link" not in first["gog_games"].column_names
    assert {r.table_name: r for r in jobs.create_tables(spark, sf001, root=scratch).collect()} == first
