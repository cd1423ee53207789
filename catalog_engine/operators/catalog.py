"""Catalog listings, paging, id lookups, title search and dashboard counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.operators.compare import KEY, STATUSES
from catalog_engine.operators.gog import is_active_paid
from catalog_engine.settings import ts_lit

LIST_COLUMNS = ["game_id", "game_title", "final_price", "store_link"]


def catalog_list(conformed: DataFrame) -> DataFrame:
    return conformed.select(*LIST_COLUMNS)


def tagged_lists(steam_conformed: DataFrame, gog_conformed: DataFrame) -> DataFrame:
    """Both stores' listings in one table with a ``store`` column."""
    return catalog_list(steam_conformed).withColumn("store", F.lit("steam")).unionByName(
        catalog_list(gog_conformed).withColumn("store", F.lit("gog")))


def games_by_id(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Requested (store, game_id) pairs that are listed, with the current
    name and price; each request answered once."""
    return (
        requests.select("store", "game_id").distinct()
        .join(listings, ["store", "game_id"], "inner")
        .select("store", "game_id", F.col("game_title").alias("name"), F.col("final_price").alias("price"))
    )


def title_search(listings: DataFrame, q: str | None) -> DataFrame:
    """Listings whose title contains ``q``, ignoring case (Unicode lower
    case on both sides; nothing trimmed).  NULL finds nothing."""
    if q is None:
        return listings.where(F.lit(False)).select("store", "game_id", "game_title")
    return listings.where(F.lower(F.coalesce("game_title", F.lit(""))).contains(F.lower(F.lit(q)))) \
        .select("store", "game_id", "game_title")


def availability_counts(status: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Dashboard counts by platform and status for the selected statuses."""
    chosen = STATUSES if statuses is None else list(statuses)
    return (
        status.where(F.col("game_status").isin(*chosen))
        .groupBy("platform", "game_status").agg(F.count(F.lit(1)).alias("n"))
    )


def game_statistics(status: DataFrame, stat_id: str, load_time: datetime) -> DataFrame:
    """Per-load totals from the dashboard relation (one row)."""
    steam = F.col("platform") == "Steam"
    return status.agg(
        F.count_if(steam).alias("total_steam_games"),
        F.count_if(F.col("platform") == "GOG").alias("total_gog_games"),
        F.count_if(steam & (F.col("is_drm_free") == "Yes")).alias("games_with_drm_free_gog_version"),
    ).select(F.lit(stat_id).alias("stat_id"), "*", ts_lit(load_time).alias("load_datetime"))


def extract_counts(products: DataFrame, steam_games: DataFrame) -> DataFrame:
    """Surviving distinct product ids per read store-B page (0 when none),
    plus the size of the store-A batch.

    ``products`` are the flattened products with a row of nulls for each
    empty page, so one pass over the pages gives all counts."""
    gog = products.groupBy("page").agg(F.count_distinct(F.when(is_active_paid(), F.col("id"))).alias("n")).select(
        F.lit("gog").alias("store"), "page", "n")
    steam = steam_games.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("steam").alias("store"), F.lit(None).cast("bigint").alias("page"), "n")
    return gog.unionByName(steam)


def price_history(steam_flat: DataFrame, gog_flat: DataFrame) -> DataFrame:
    """Every distinct price each game was seen at, per store, with when it
    was first and last fetched at that price and how many fetches saw it.

    The final tables keep the first price loaded and never change, so this
    is where price changes between fetch days show.  Grouping by (game,
    price, fetch) aggregates partially in each task, and a file that landed
    twice counts as one fetch.  Responses without a price are left out.
    """
    s = steam_flat.where(F.col("steam_game_id").isNotNull() & F.col("price_text").isNotNull() & F.col("price").isNotNull()).select(
        F.lit("steam").alias("store"), F.col("steam_game_id").cast("string").alias("game_id"),
        "price", F.lit("USD").alias("currency"), "fetched_at")
    g = gog_flat.where(F.col("id").isNotNull() & F.col("final_price").isNotNull()).select(
        F.lit("gog").alias("store"), F.col("id").alias("game_id"), F.col("final_price").alias("price"),
        "currency", "fetched_at")
    return s.unionByName(g).groupBy("store", "game_id", "price", "currency").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct("fetched_at").alias("n_fetches"))


def duplicate_listings(conformed: DataFrame) -> DataFrame:
    """Games one store lists under more than one id: KEYs shared by several
    cleaned listings, with the number of ids and the lowest and highest id.

    The load keeps only the lowest id of such a KEY; this report shows the
    others.  Grouping by KEY aggregates partially before the shuffle.
    """
    return conformed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_ids"), F.min("game_id").alias("kept_id"),
        F.max("game_id").alias("max_id")).where(F.col("n_ids") > 1)


def late_landings(responses: DataFrame) -> DataFrame:
    """Per fetch day of store A, how many responses landed on a later day
    and how many days the latest one lagged: a daily run can tell from it
    when a past day's landing folder is complete.

    One aggregation by fetch day; partial aggregation keeps a busy day
    cheap."""
    fetched = F.to_date("fetched_at")
    lag = F.datediff(F.to_date("landed_at"), fetched)
    return responses.groupBy(fetched.alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(lag > 0).alias("n_late"),
        F.max(lag).alias("max_lag_days"),
    )


def late_pages(landings: DataFrame) -> DataFrame:
    """Per fetch day of store B, how many pages landed on a later day, the
    largest lag in seconds and the day from which nothing is outstanding.

    A page file delivered again counts once, by its first arrival."""
    fetches = landings.groupBy("file_name", "fetched_at").agg(F.min("landed_at").alias("landed_at"))
    fetch_day, landing_day = F.to_date("fetched_at"), F.to_date("landed_at")
    lag = F.max(F.col("landed_at") - F.col("fetched_at"))
    return fetches.groupBy(fetch_day.alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(landing_day > fetch_day).alias("n_late"),
        lag.cast("interval second").cast("decimal(20,6)").cast("double").alias("max_lag_seconds"),
        F.max(landing_day).alias("complete_day"),
    )


def sale_states(stored: DataFrame, evidence: DataFrame) -> DataFrame:
    """Whether each stored game (``store``, ``game_id``) is still on sale.

    ``evidence`` has a row per sighting: ``store``, ``game_id``,
    ``fetched_at`` and ``on_sale``.  The latest sighting decides, and of
    several at the same time one that is on sale.  Games without any are
    'unknown'.  Sightings are reduced to one per game before the join."""
    last = evidence.groupBy("store", "game_id").agg(F.max(F.struct("fetched_at", "on_sale")).alias("last"))
    state = (F.when(F.col("last").isNull(), "unknown")
             .when(F.col("last.on_sale"), "on sale").otherwise("delisted"))
    return (stored.select("store", "game_id").distinct().join(last, ["store", "game_id"], "left")
            .select("store", "game_id", state.alias("sale_state"), F.col("last.fetched_at").alias("seen_at")))


def popular_games(unified: DataFrame, requests: DataFrame, k: int) -> DataFrame:
    """The ``k`` games of the unified catalog that most requests ask for.

    ``requests`` has the KEY columns.  They are counted per KEY before the
    join, so a game that everybody asks for is one row in it."""
    asked = requests.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_lookups"))
    top = (unified.join(asked, KEY)
           .orderBy(F.desc("n_lookups"), "game_title", "game_id").limit(k))
    stores = (F.when(F.col("on_steam") & F.col("on_gog"), "Available on Steam and GOG")
              .when(F.col("on_steam"), "Available only on Steam").otherwise("Available only on GOG"))
    # The window without partitions holds k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("n_lookups"), "game_title", "game_id"))
    return top.select(rank.alias("rank_no"), "game_id", "game_title", stores.alias("availability"), "n_lookups")
