"""One run that requests both stores' records, lands the answers and loads them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.operators import gog, steam
from catalog_engine.plans import loads
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import Warehouse, run_folder
from catalog_engine.settings import RunSettings, new_run_dir, ts_lit
from catalog_engine.sources import fetch, schemas

#: From a table of requests to their answers in the landed form of the store.
Answers = Callable[[DataFrame], DataFrame]


def landed_answers(wh: Warehouse, table: str, requests: DataFrame, answers: Answers, settings: RunSettings) -> DataFrame:
    """Lands one answer per request under the load id and returns what was landed.

    A service answers anew each time, so a load id whose answers are all landed
    asks nothing again.
    """
    folder = f"landing/{table}"
    if not wh.has_run(folder, settings.load_id):
        got = answers(requests)
        fetch.land(got.withColumns({
            "fetched_at": F.coalesce("fetched_at", ts_lit(settings.load_time)),
            "file_name": F.coalesce("file_name", F.concat(F.lit(f"{folder}/"), F.col(got.columns[0]).cast("string")))}),
            wh.path(folder), settings.load_id)
    schema = schemas.STEAM_RESPONSES if table == "steam_responses" else schemas.GOG_PAGES
    return wh.spark.read.schema(schema).parquet(f"{wh.path(folder)}/{run_folder(settings.load_id)}")


def fetch_and_load(wh: Warehouse, app_ids: DataFrame, pages: DataFrame, ask_steam: Answers, ask_gog: Answers,
                   prior: DataFrame, settings: RunSettings) -> DataFrame:
    """Asks for ``app_ids`` and ``pages``, loads what was landed and returns the inserted games.

    ``ask_steam`` and ``ask_gog`` may be live (``sources.fetch``) or recorded
    answers.  A failed answer gives an error row and no game.
    """
    responses = landed_answers(wh, "steam_responses", app_ids, ask_steam, settings)
    listed = landed_answers(wh, "gog_pages", pages, ask_gog, settings)
    inserted = []
    with StoreViews(wh.spark, None, settings, responses, listed).materialized(new_run_dir(wh.spark, "flattened")) as views:
        for store in (steam.STORE, gog.STORE):
            loads.seed_final(wh, prior, store)
            loads.run_store_load(wh, views, store)
            inserted.append(wh.read_run(loads.final_table(store), settings.load_id).select(
                F.lit(store).alias("store"), "game_id", "game_title", "developer", "publisher", "game_release_date", "final_price"))
    return inserted[0].unionByName(inserted[1])
