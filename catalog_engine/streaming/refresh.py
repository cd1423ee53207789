"""Incremental store loads over a landing folder.

Each micro-batch of newly landed responses (or pages) runs the daily load's
rules on its own rows -- dedup by id and by KEY within the batch -- against
the final table as it stands, so a game is inserted by the first batch that
brings it.  The final table is the stream's state; no streaming state store
is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.operators import steam
from catalog_engine.plans import loads
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import RUN, Warehouse
from catalog_engine.settings import RunSettings

INSERTED_COLUMNS = ["game_id", "game_title", "developer", "publisher", "game_release_date"]


def batch_run_id(load_id: str, batch_id: int) -> str:
    return f"{load_id}:batch-{batch_id:08d}"


def load_batch(wh: Warehouse, store: str, settings: RunSettings):
    """The ``foreachBatch`` function of an incremental load."""
    def run(batch: DataFrame, batch_id: int) -> None:
        s = settings.with_(load_id=batch_run_id(settings.load_id, batch_id))
        kw = {"responses": batch} if store == steam.STORE else {"pages": batch}
        with StoreViews(batch.sparkSession, None, s, **kw).materialized(wh.path(f"flattened/{s.load_id}"), store) as views:
            loads.run_store_load(wh, views, store)
    return run


def start_incremental_load(stream: DataFrame, wh: Warehouse, store: str, settings: RunSettings,
                           checkpoint: str, available_now: bool = True):
    """Starts the incremental load of ``store``; returns the query."""
    writer = stream.writeStream.foreachBatch(load_batch(wh, store, settings)) \
        .option("checkpointLocation", checkpoint).queryName(f"{store}_incremental_refresh")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def inserted_rows(wh: Warehouse, store: str, load_id: str) -> DataFrame:
    """Rows the incremental run inserted into the final table."""
    final = wh.read(loads.final_table(store))
    return final.where(F.col(RUN).startswith(f"{load_id}:batch-")).select(*INSERTED_COLUMNS)


def run_incremental_load(spark: SparkSession, stream: DataFrame, prior: DataFrame, root: str, store: str,
                         settings: RunSettings) -> DataFrame:
    """Seeds the final table from ``prior`` (once), streams everything
    landed so far through the load and returns the inserted rows."""
    wh = Warehouse(spark, f"{root}/tables")
    loads.seed_final(wh, prior, store)
    q = start_incremental_load(stream, wh, store, settings, f"{root}/checkpoints/{store}")
    q.awaitTermination()
    return inserted_rows(wh, store, settings.load_id)
