"""Streams: batching and restarts give the batch jobs' results."""

import os

from pyspark.sql import functions as F

from catalog_engine.operators import search
from catalog_engine.plans import loads
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import Warehouse
from catalog_engine.settings import DEFAULTS
from catalog_engine.sources import landed
from catalog_engine.streaming import refresh, searches as ss


def _land(df, folder, n_files, order_col):
    """Writes ``df`` as ``n_files`` Parquet files in ``order_col`` order."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.toPandas().sort_values(order_col, kind="stable").reset_index(drop=True)
    size = -(-len(pdf) // n_files)
    names = []
    for i in range(n_files):
        part = pdf.iloc[i * size:(i + 1) * size]
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        part.to_parquet(name, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        names.append(name)
    return names


def _keys(df):
    return sorted(tuple(r) for r in df.select("game_title", "developer", "publisher", "game_release_date",
                                              "game_id").collect())


def test_steam_refresh_batches_and_restart(spark, sf001, scratch):
    responses = landed.steam_responses(spark, sf001)
    prior = landed.prior_games(spark, sf001)
    staging = os.path.join(scratch, "all")
    files = _land(responses, staging, 4, "landed_at")

    def run(root, landing, max_files):
        return refresh.run_incremental_load(
            spark, landed.stream(spark, landing, "steam_responses", max_files=max_files), prior, root,
            "steam", DEFAULTS)

    whole = _keys(run(os.path.join(scratch, "whole"), staging, 1))
    # the same batches, stopped after two files and restarted
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    root = os.path.join(scratch, "restart")
    run(root, landing, 1)
    for f in files[2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    restarted = _keys(run(root, landing, 1))
    assert restarted == whole

    keys = [k[:4] for k in whole]
    ids = [k[4] for k in whole]
    assert len(set(keys)) == len(keys) and len(set(ids)) == len(ids)
    stored = {r.game_id for r in prior.where("store = 'steam'").select("game_id").collect()}
    assert not stored & set(ids)
    views = StoreViews(spark, sf001, DEFAULTS)
    valid_ids = {str(r.steam_game_id) for r in views.steam_checked.where("is_valid").collect()}
    assert set(ids) <= valid_ids


def test_search_log_stream_matches_batch(spark, sf001, scratch):
    s = landed.searches(spark, sf001)
    # repeats land in a later file than their first copy
    ordered = s.withColumn("_copy", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("search_id").orderBy("search_datetime")))
    landing = os.path.join(scratch, "searches")
    _land(ordered.orderBy("_copy", "search_datetime").drop("_copy"), landing, 3, "search_datetime")
    views = StoreViews(spark, sf001, DEFAULTS)
    index = tuple(df.checkpoint(eager=True) for df in search.title_index(views.catalog_titles))
    wh = Warehouse(spark, os.path.join(scratch, "wh")).create()
    q = ss.start_search_log(landed.stream(spark, landing, "searches", max_files=1), index, wh, "run",
                            os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    assert all(not p.stateOperators for p in q.recentProgress) and len(q.recentProgress) >= 3
    streamed = sorted(tuple(r) for r in ss.logged_searches(wh, "run").select(*search.LOG_COLUMNS).collect())
    batch = sorted(tuple(r) for r in search.search_log(s, views.catalog_titles).collect())
    assert streamed == batch


def test_daily_volume_matches_exact_counts(spark, sf001, scratch):
    s = landed.searches(spark, sf001)
    landing = os.path.join(scratch, "searches")
    _land(s, landing, 3, "search_datetime")
    out = os.path.join(scratch, "daily")
    q = ss.start_daily_volume(landed.stream(spark, landing, "searches", max_files=1), out,
                              os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in s.groupBy(F.to_date("search_datetime").alias("d")).agg(
        F.count_distinct("search_id"), F.count_distinct("user_id")).collect())
    assert got == want


def test_gog_refresh_laws(spark, sf001, scratch):
    pages = landed.gog_pages(spark, sf001)
    prior = landed.prior_games(spark, sf001)
    landing = os.path.join(scratch, "pages")
    _land(pages, landing, 2, "fetched_at")
    inserted = refresh.run_incremental_load(
        spark, landed.stream(spark, landing, "gog_pages", max_files=1), prior, os.path.join(scratch, "run"),
        "gog", DEFAULTS)
    rows = _keys(inserted)
    keys = [r[:4] for r in rows]
    ids = [r[4] for r in rows]
    assert len(set(keys)) == len(keys) and len(set(ids)) == len(ids)
    stored = {r.game_id for r in prior.where("store = 'gog'").select("game_id").collect()}
    assert not stored & set(ids)
    views = StoreViews(spark, sf001, DEFAULTS)
    valid = {r.id for r in views.gog_checked.where("is_valid").collect()}
    assert set(ids) <= valid


def test_stream_reads_a_table_that_is_a_folder_and_goes_on_after_a_restart(spark, sf001, scratch):
    from catalog_engine import jobs

    for name in ("submissions", "prior_games"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = jobs.submission_stream(spark, sf001).count()
    assert want == spark.read.parquet(f"{sf001}/submissions.parquet").count() > 0
    for _ in range(2):
        assert jobs.submission_stream(spark, scratch, root=f"{scratch}/lasting").count() == want
