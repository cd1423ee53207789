"""The cleaned views of both stores, built lazily from the landed tables.

``StoreViews`` names each intermediate DataFrame of the two store chains
once, so jobs and reports compose the same plans instead of re-deriving
them.  Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.operators import compare, gog, steam, validation
from catalog_engine.settings import DEFAULTS, RunSettings
from catalog_engine.sources import landed


#: Day whose load a landed row belongs to.
DAY = "load_day"


class StoreViews:
    """Derived DataFrames of one tables folder under one set of settings.

    With ``by_day`` each view holds the rows of many daily loads side by side:
    rows carry their ``load_day``, ids repeat once per day at most, and each
    day is the as-of date of its own rows.

    ``responses`` and ``pages`` may be given to run the chains over other
    input (a streaming micro-batch, a test table).
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 settings: RunSettings = DEFAULTS, responses: DataFrame | None = None,
                 pages: DataFrame | None = None, by_day: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.settings = settings
        self._responses = responses
        self._pages = pages
        self._written: list[str] = []
        self.per = (DAY,) if by_day else ()
        self.as_of = F.col(DAY) if by_day else settings.as_of

    # store A -----------------------------------------------------------
    @cached_property
    def responses(self) -> DataFrame:
        if self._responses is not None:
            return self._responses
        return landed.steam_responses(self.spark, self.tables_dir)

    @cached_property
    def steam_ok(self) -> DataFrame:
        return steam.successful_responses(self.responses)

    @cached_property
    def steam_envelopes(self) -> DataFrame:
        """Status-200 responses with ``data`` and the ``unwrapped`` flag."""
        return steam.with_data(steam.with_envelope(self.steam_ok))

    @cached_property
    def steam_unwrapped(self) -> DataFrame:
        return self.steam_envelopes.where("unwrapped").drop("unwrapped")

    @cached_property
    def steam_flat_all(self) -> DataFrame:
        """Flattened status-200 responses, unwrapped or not (``unwrapped``)."""
        return steam.flatten(self.steam_envelopes)

    @cached_property
    def steam_flat(self) -> DataFrame:
        return self.steam_flat_all.where("unwrapped").drop("unwrapped")

    @cached_property
    def steam_dropped(self) -> DataFrame:
        """Status-200 responses that unwrapping drops."""
        return self.steam_flat_all.where(~F.col("unwrapped")).drop("unwrapped")

    @cached_property
    def steam_games(self) -> DataFrame:
        """steam_dedup rows."""
        return steam.dedup(self.steam_flat, self.as_of, self.per)

    @cached_property
    def steam_checked(self) -> DataFrame:
        return validation.validate_steam(self.steam_games, self.as_of)

    @cached_property
    def steam_conformed(self) -> DataFrame:
        return steam.conform(self.steam_games, self.settings.link_prefix, self.per)

    @cached_property
    def steam_keyed(self) -> DataFrame:
        return compare.key_dedup(self.steam_conformed, self.per)

    # store B -----------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        if self._pages is not None:
            return self._pages
        return landed.gog_pages(self.spark, self.tables_dir)

    @cached_property
    def gog_read(self) -> DataFrame:
        return gog.successful_pages(self.pages)

    @cached_property
    def gog_products(self) -> DataFrame:
        return gog.explode_products(self.gog_read)

    @cached_property
    def gog_flat(self) -> DataFrame:
        return gog.flatten(self.gog_products)

    @cached_property
    def gog_games(self) -> DataFrame:
        """gog_dedup rows."""
        return gog.dedup(self.gog_flat, self.per)

    @cached_property
    def gog_checked(self) -> DataFrame:
        return validation.validate_gog(self.gog_games, self.as_of)

    @cached_property
    def gog_conformed(self) -> DataFrame:
        return gog.conform(self.gog_games, self.per)

    @cached_property
    def gog_keyed(self) -> DataFrame:
        return compare.key_dedup(self.gog_conformed, self.per)

    # both --------------------------------------------------------------
    @cached_property
    def batch_ids(self) -> DataFrame:
        return validation.batch_ids(self.steam_games, self.gog_games)

    @cached_property
    def comparison(self) -> DataFrame:
        return compare.comparison(self.steam_keyed, self.gog_keyed)

    @cached_property
    def unified(self) -> DataFrame:
        return compare.unified_catalog(self.steam_keyed, self.gog_keyed)

    @cached_property
    def availability(self) -> DataFrame:
        return compare.availability_status(self.steam_keyed, self.gog_keyed)

    @cached_property
    def catalog_titles(self) -> DataFrame:
        """Titles of both stores' cleaned games (one row per game)."""
        return self.steam_games.select(F.col("steam_game_name").alias("title")).unionByName(
            self.gog_games.select("title"))

    _DERIVED = ("steam_flat", "steam_dropped", "steam_games", "steam_checked", "steam_conformed",
                "steam_keyed", "gog_games", "gog_checked", "gog_conformed", "gog_keyed", "batch_ids",
                "comparison", "unified", "availability", "catalog_titles")

    def materialized(self, folder: str, store: str | None = None) -> "StoreViews":
        """Writes the flattened tables (of both stores, or of ``store``) as
        Parquet under ``folder`` and continues from them, so jobs that run
        several actions parse the landed documents once.  ``folder`` must be
        new to this run (it is overwritten) and on shared storage.  As a context
        manager, the views delete these tables at the end; what the block returns
        must not read them."""
        if store in (None, steam.STORE):
            path = f"{folder}/steam_flat"
            self._written.append(path)
            self.steam_flat_all.write.mode("overwrite").parquet(path)
            self.__dict__["steam_flat_all"] = self.spark.read.parquet(path)
        if store in (None, gog.STORE):
            path = f"{folder}/gog_flat"
            self._written.append(path)
            self.gog_flat.write.mode("overwrite").parquet(path)
            self.__dict__["gog_flat"] = self.spark.read.parquet(path)
        for name in self._DERIVED:
            self.__dict__.pop(name, None)
        return self

    def __enter__(self) -> "StoreViews":
        return self

    def __exit__(self, *_) -> None:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        while self._written:
            path = hadoop(self._written.pop())
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def conformed(self, store: str) -> DataFrame:
        if store == steam.STORE:
            return self.steam_conformed
        if store == gog.STORE:
            return self.gog_conformed
        raise ValueError(f"unknown store {store!r}")

    def checked(self, store: str) -> DataFrame:
        return self.steam_checked if store == steam.STORE else self.gog_checked
