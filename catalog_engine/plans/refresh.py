"""Daily availability refresh: unified catalog, dashboard relation and the
per-load statistics row, all from the same cleaned, KEY-deduplicated sides."""

from __future__ import annotations

from catalog_engine.operators import catalog
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import Warehouse, as_declared
from catalog_engine.settings import ts_lit
from catalog_engine.sources import schemas


def replace_game_data(wh: Warehouse, views: StoreViews) -> None:
    """Writes the unified catalog as the ``game_data`` table in place of the version before."""
    games = views.unified.withColumn("stage_record_loaded_datetime", ts_lit(views.settings.load_time))
    wh.replace("game_data", as_declared(games.withColumnRenamed("file_name", "stage_record_filename"), schemas.GAME_DATA))


def refresh_availability(wh: Warehouse, views: StoreViews) -> None:
    """Replaces ``game_data`` and ``availability_status`` and writes the
    statistics row under its stat id (a rerun replaces it).

    The statistics are counted from the written relation, so all three
    outputs describe the same snapshot.
    """
    s = views.settings
    replace_game_data(wh, views)
    wh.replace("availability_status", views.availability)
    status = wh.read_whole("availability_status")
    wh.write_run("game_statistics", catalog.game_statistics(status, s.stat_id, s.load_time), s.stat_id)

