"""Entry points: one function per report or job, taking ``(spark,
tables_dir)``.

``tables_dir`` holds the landed tables as ``<name>.parquet``.  Optional
keyword parameters default to ``settings.DEFAULTS`` (as-of date
2026-06-01, the store-A link prefix, the load id and load time of that
day's run).  Jobs that write tables do so in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.functions import dates, numbers, text
from catalog_engine.functions import json as J
from catalog_engine.operators import catalog, compare, gog, linking, search, shape, steam, submissions, validation
from catalog_engine.plans import days, fetching, listings, loads, refresh, updates
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import DECLARED_TABLES, STORAGE_COLUMNS, Warehouse
from catalog_engine.settings import DEFAULTS, RunSettings, new_run_dir
from catalog_engine.sources import fetch, landed


def _views(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, **kw) -> StoreViews:
    s = settings or DEFAULTS
    if kw:
        s = s.with_(**{k: v for k, v in kw.items() if v is not None})
    return StoreViews(spark, tables_dir, s)


# store A ---------------------------------------------------------------------

def steam_response_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-200 store-A responses, body unparsed, repeats kept."""
    return steam.successful_responses(landed.steam_responses(spark, tables_dir)).select(
        "app_id", "body", "fetched_at", "file_name")


def steam_envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose entry for the requested app id reports success."""
    return _views(spark, tables_dir).steam_unwrapped.select("app_id", "fetched_at", "file_name", "has_data")


def steam_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per unwrapped store-A response."""
    return _views(spark, tables_dir).steam_flat.select(*steam.FLATTEN_COLUMNS)


def parse_price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct formatted price text of store A with its number."""
    texts = _views(spark, tables_dir).steam_flat.select(F.col("price_text")).where(
        F.col("price_text").isNotNull()).distinct()
    return texts.select("price_text", numbers.parse_price_text(F.col("price_text")).alias("price"))


def parse_steam_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct store-A release-date text with its parsed date."""
    texts = _views(spark, tables_dir).steam_flat.select(F.col("release_text").alias("date_text")).where(
        F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", dates.parse_steam_date(F.col("date_text")).alias("release_date"))


def first_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First developer and publisher of every store-A and store-B record."""
    v = _views(spark, tables_dir)
    s = v.steam_flat.select(F.lit("steam").alias("store"), F.col("app_id").alias("record_id"),
                            "developer", "publisher")
    g = v.gog_flat.select(F.lit("gog").alias("store"), F.col("id").alias("record_id"),
                          "developer", "publisher")
    return s.unionByName(g)


def platform_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-A platform flags as 0/1."""
    return _views(spark, tables_dir).steam_flat.select(
        "app_id", "fetched_at", "on_windows_pc_platform", "on_apple_mac_platform", "on_linux_platform")


def first_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and name of each store-A record's first genre."""
    return _views(spark, tables_dir).steam_flat.select("app_id", "fetched_at", "genre1_id", "genre1_name")


def steam_paid_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-A rows that are priced and not free."""
    return steam.paid(_views(spark, tables_dir).steam_flat).select(
        "app_id", "fetched_at", "steam_game_id", "steam_game_name", "price", "is_free", "release_date")


def steam_released_filter(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Store-A rows released on or before the as-of date."""
    v = _views(spark, tables_dir, as_of=as_of)
    return steam.released(v.steam_flat, v.settings.as_of).select(
        "app_id", "fetched_at", "steam_game_id", "release_date")


def steam_dedup(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """One cleaned store-A game per id."""
    return _views(spark, tables_dir, as_of=as_of).steam_games.select(
        "steam_game_id", "price", "steam_game_name", "developer", "publisher", "release_date",
        "genre1_id", "genre1_name")


def steam_project(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Cleaned store-A games as the twelve published columns."""
    return steam.project(_views(spark, tables_dir, as_of=as_of).steam_games)


def steam_conform(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                  link_prefix: str | None = None) -> DataFrame:
    """Cleaned store-A games in the shared staging columns."""
    return _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix).steam_conformed.drop("file_name")


# store B ---------------------------------------------------------------------

def gog_page_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable store-B pages with their product counts."""
    return _views(spark, tables_dir).gog_read.select("page", "fetched_at", "file_name", "n_products")


def gog_products_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product element of every readable page."""
    return _views(spark, tables_dir).gog_products.select("page", "fetched_at", "item_pos", "id", "title")


def gog_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide typed row of every store-B product."""
    return _views(spark, tables_dir).gog_flat.select(*gog.FLATTEN_COLUMNS)


def money_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct store-B money amount text with its number."""
    f = _views(spark, tables_dir).gog_flat
    texts = f.select(F.col("final_text").alias("amount_text")).unionByName(
        f.select(F.col("base_text").alias("amount_text"))).where(F.col("amount_text").isNotNull()).distinct()
    return texts.select("amount_text", numbers.money_amount(F.col("amount_text")).alias("amount"))


def discount_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount percentage and amount of every store-B product."""
    return _views(spark, tables_dir).gog_flat.select("page", "item_pos", "id", "discount_pct", "discount_amount")


def parse_gog_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct store-B date text with its yyyy-MM-dd parse."""
    f = _views(spark, tables_dir).gog_flat
    texts = f.select(F.col("release_text").alias("date_text")).unionByName(
        f.select(F.col("store_release_text").alias("date_text"))).where(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", dates.parse_iso_date(F.col("date_text")).alias("parsed_date"))


def os_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three operating systems of each product as columns."""
    return _views(spark, tables_dir).gog_flat.select("page", "item_pos", "id", *gog.OS_COLUMNS)


def tag_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten tags of each product as columns."""
    return _views(spark, tables_dir).gog_flat.select("page", "item_pos", "id", *gog.TAG_COLUMNS)


def gog_active_paid_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced above zero in state 'active'."""
    return gog.active_paid(_views(spark, tables_dir).gog_flat).select(
        "page", "item_pos", "id", "title", "final_price", "state")


def gog_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned store-B product per id across all pages."""
    return _views(spark, tables_dir).gog_games.select(
        "id", "final_price", "title", "developer", "publisher", "release_date")


def gog_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned store-B products as the 26 published columns."""
    return gog.project(_views(spark, tables_dir).gog_games)


def gog_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned store-B products in the shared staging columns."""
    return _views(spark, tables_dir).gog_conformed.drop("file_name")


def gog_page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page numbers to fetch for the store's reported product count."""
    return gog.page_plan(_views(spark, tables_dir).gog_read)


def gog_union_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving products of all pages, repeats kept."""
    return gog.union_pages(_views(spark, tables_dir).gog_flat)


def extract_counts(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Surviving records per store-B page and for the store-A batch."""
    v = _views(spark, tables_dir, as_of=as_of)
    return catalog.extract_counts(gog.flatten(gog.explode_products(v.gog_read, keep_empty=True)), v.steam_games)


# validation ------------------------------------------------------------------

def validate_steam(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Verdict of every flattened store-A record."""
    v = _views(spark, tables_dir, as_of=as_of)
    return validation.validate_steam(v.steam_flat, v.settings.as_of).select(
        "app_id", "fetched_at", "steam_game_id", "is_valid", "failed_field")


def validate_gog(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Verdict of every store-B product element."""
    v = _views(spark, tables_dir, as_of=as_of)
    return validation.validate_gog(v.gog_flat, v.settings.as_of).select(
        "page", "item_pos", "id", "is_valid", "failed_field")


def validate_date(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Each distinct release-date text of both stores and of submissions
    with its parse and verdict."""
    v = _views(spark, tables_dir, as_of=as_of)
    subs = submissions.parsed(landed.submissions(spark, tables_dir))
    texts = (
        v.steam_flat.select(F.col("release_text").alias("date_text"))
        .unionByName(v.gog_flat.select(F.col("release_text").alias("date_text")))
        .unionByName(subs.where(F.col("date_kind") == "string").select(F.col("date_text")))
        .where(F.col("date_text").isNotNull()).distinct()
    )
    return validation.date_verdicts(texts, v.settings.as_of)


def non_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct game name of both stores and of submissions, and
    whether it has a non-white-space character."""
    v = _views(spark, tables_dir)
    subs = submissions.parsed(landed.submissions(spark, tables_dir))
    names = (
        v.steam_unwrapped.select(J.get_as(F.col("data"), "$.name", "string").alias("name_text"))
        .unionByName(v.gog_products.select(F.col("title").alias("name_text")))
        .unionByName(subs.where(F.col("name_kind") == "string").select(F.col("name").alias("name_text")))
        .where(F.col("name_text").isNotNull()).distinct()
    )
    return names.select("name_text", text.non_blank(F.col("name_text")).alias("is_non_blank"))


def json_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON types of the id and price of every submission."""
    return submissions.json_types(landed.submissions(spark, tables_dir))


def records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted payloads as a typed table."""
    return submissions.records_table(landed.submissions(spark, tables_dir))


def union_store_ids(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Both stores' cleaned ids, tagged by store."""
    return _views(spark, tables_dir, as_of=as_of).batch_ids


def duplicate_ids(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Ids repeated across the day's batch or loaded before."""
    v = _views(spark, tables_dir, as_of=as_of)
    seen = landed.prior_games(spark, tables_dir).select(F.col("game_id").alias("id"))
    return validation.duplicate_ids(v.batch_ids, seen)


def validate_batch(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """One verdict for the day's batch."""
    v = _views(spark, tables_dir, as_of=as_of)
    return validation.batch_verdict(v.steam_checked, v.gog_checked)


# comparison ------------------------------------------------------------------

def catalog_comparison(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                       link_prefix: str | None = None) -> DataFrame:
    """Each store-A game with its store-B match on KEY."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    return compare.catalog_comparison(v.steam_keyed, v.gog_keyed)


# The requested key of the single lookup when none is given: a game sold in
# both stores, whose title has an apostrophe.
LOOKUP_KEY = ("Captain Vel's Comet", "Yoixnor Team", "WYNZARVEL Holdings", date(2018, 7, 16))


def comparison_lookup(spark: SparkSession, tables_dir: str, game_title: str | None = LOOKUP_KEY[0],
                      developer: str | None = LOOKUP_KEY[1], publisher: str | None = LOOKUP_KEY[2],
                      game_release_date: date | None = LOOKUP_KEY[3], as_of: date | None = None,
                      link_prefix: str | None = None) -> DataFrame:
    """The comparison row of one exact KEY, or no row."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    values = [game_title, developer, publisher, game_release_date]
    if any(x is None for x in values):
        return compare.catalog_comparison(v.steam_keyed, v.gog_keyed).where(F.lit(False))
    cond = F.lit(True)
    for k, x in zip(compare.KEY, values):
        cond = cond & (F.col(k) == F.lit(x))
    return (v.comparison.where(cond).orderBy("game_id").limit(1)
            .select(*compare.COMPARISON_COLUMNS))


def comparison_lookup_batch(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                            link_prefix: str | None = None) -> DataFrame:
    """Answers every lookup request against the comparison."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    req = landed.lookup_requests(spark, tables_dir).withColumn(
        "_date", dates.parse_iso_date(F.col("game_release_date")))
    comp = v.comparison.select(*compare.COMPARISON_COLUMNS, *[F.col(k).alias(f"_{k}") for k in compare.KEY])
    on = ((req["game_title"] == comp["_game_title"]) & (req["developer"] == comp["_developer"])
          & (req["publisher"] == comp["_publisher"]) & (req["_date"] == comp["_game_release_date"]))
    return req.join(comp, on, "left").select(
        "request_id", F.col("game_id").isNotNull().alias("found"), *compare.COMPARISON_COLUMNS)


def available_on_both(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                      link_prefix: str | None = None) -> DataFrame:
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    return compare.available_on_both(v.steam_keyed, v.gog_keyed)


def steam_exclusive(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                    link_prefix: str | None = None) -> DataFrame:
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    return compare.steam_exclusive(v.steam_keyed, v.gog_keyed)


def gog_exclusive(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                  link_prefix: str | None = None) -> DataFrame:
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    return compare.gog_exclusive(v.steam_keyed, v.gog_keyed)


def unified_catalog(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                    link_prefix: str | None = None, root: str | None = None) -> DataFrame:
    """One row per game of either store with both links, as written into the ``game_data`` table."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix, root=root)
    wh = _warehouse(spark, "unified_catalog", v.settings)
    refresh.replace_game_data(wh, v)
    return wh.read_whole("game_data").select(*compare.UNIFIED_COLUMNS)


def availability_status(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                        link_prefix: str | None = None) -> DataFrame:
    """Dashboard relation: one row per store listing."""
    return _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix).availability


def title_availability(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Whether each requested title is sold by each store (exact name)."""
    v = _views(spark, tables_dir, as_of=as_of)
    names = landed.lookup_requests(spark, tables_dir).select(F.col("game_title").alias("name")).where(
        F.col("name").isNotNull()).distinct()
    return compare.title_availability(
        names, v.steam_games.select(F.col("steam_game_name").alias("title")), v.gog_games.select("title"))


def first_match(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                link_prefix: str | None = None) -> DataFrame:
    """One deterministic comparison row per store-A KEY."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    return compare.first_match(v.steam_conformed, v.gog_conformed)


def cross_store_prices(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                       link_prefix: str | None = None) -> DataFrame:
    """Prices of games sold in both stores and their difference."""
    return compare.cross_store_prices(_views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix).comparison)


def key_near_misses(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                    link_prefix: str | None = None) -> DataFrame:
    """Cross-store pairs that miss the KEY match only by case, outer spaces
    or one day."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    return compare.key_near_misses(v.steam_keyed, v.gog_keyed)


def publisher_availability(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                           link_prefix: str | None = None) -> DataFrame:
    """Per publisher: games only in store A, only in store B, or in both."""
    return compare.publisher_availability(
        _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix).unified)


# catalog ---------------------------------------------------------------------

def catalog_list(spark: SparkSession, tables_dir: str, store: str = "steam", as_of: date | None = None,
                 link_prefix: str | None = None) -> DataFrame:
    """Every cleaned game of one store; an unknown store lists nothing."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    if store not in (steam.STORE, gog.STORE):
        return catalog.catalog_list(v.steam_conformed).where(F.lit(False))
    return catalog.catalog_list(v.conformed(store))


def catalog_page(spark: SparkSession, tables_dir: str, store: str = "gog", p: int = 2, n: int = 48,
                 as_of: date | None = None, root: str | None = None) -> DataFrame:
    """Page ``p`` of one store's catalog in title order.

    The first page asked for stores the listing of the store and as-of date
    under ``root``; others are then read from there."""
    s = DEFAULTS.with_(root=root, as_of=as_of or DEFAULTS.as_of)
    wh, name = _warehouse(spark, "catalog_page", s), f"listings/{store}-{s.as_of}"
    if not listings.is_stored(wh, name):
        listings.store_listing(wh, name, catalog_list(spark, tables_dir, store, as_of))
    return listings.stored_page(wh, name, p, n)


def game_by_id(spark: SparkSession, tables_dir: str, as_of: date | None = None,
               link_prefix: str | None = None) -> DataFrame:
    """Previously loaded games that are still listed, with their current name."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    requests = landed.prior_games(spark, tables_dir).select("store", "game_id")
    return catalog.games_by_id(requests, catalog.tagged_lists(v.steam_conformed, v.gog_conformed))


# A search term of the single title search.
SEARCH_TERM = "Signal"


def title_search(spark: SparkSession, tables_dir: str, q: str | None = SEARCH_TERM,
                 as_of: date | None = None, link_prefix: str | None = None) -> DataFrame:
    """Games of both stores whose title contains ``q``, ignoring case."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    return catalog.title_search(catalog.tagged_lists(v.steam_conformed, v.gog_conformed), q)


def availability_counts(spark: SparkSession, tables_dir: str, statuses: list[str] | None = None,
                        as_of: date | None = None, link_prefix: str | None = None) -> DataFrame:
    """Dashboard counts by platform and status."""
    return catalog.availability_counts(
        _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix).availability, statuses)


def game_statistics(spark: SparkSession, tables_dir: str, stat_id: str | None = None,
                    load_time: datetime | None = None, as_of: date | None = None,
                    link_prefix: str | None = None, root: str | None = None) -> DataFrame:
    """Per-load totals of both stores and of shared games, appended to the ``game_statistics`` table."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix, stat_id=stat_id, load_time=load_time, root=root)
    wh, s = _warehouse(spark, "game_statistics", v.settings), v.settings
    wh.write_run("game_statistics", catalog.game_statistics(v.availability, s.stat_id, s.load_time), s.stat_id)
    return wh.read_run("game_statistics", s.stat_id).drop("run_id")


# search ----------------------------------------------------------------------

def search_log(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, **kw) -> DataFrame:
    """Logs each distinct search with its result count and returns the log.

    Searches that an earlier run logged are left out; a rerun replaces its
    own rows.
    """
    v = _views(spark, tables_dir, settings, **kw)
    wh = _warehouse(spark, "search_log", v.settings)
    logged = wh.read("user_search_logs", exclude_run=v.settings.load_id).select("search_id")
    new = landed.searches(spark, tables_dir).join(logged, "search_id", "left_anti")
    wh.write_run("user_search_logs", search.search_log(new, v.catalog_titles), v.settings.load_id)
    return wh.read("user_search_logs").drop("run_id")


def zero_result_searches(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Search terms that found nothing."""
    v = _views(spark, tables_dir, as_of=as_of)
    return search.zero_result_searches(search.search_log(landed.searches(spark, tables_dir), v.catalog_titles))


def top_search_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most searched terms, exactly counted."""
    return search.top_search_terms(landed.searches(spark, tables_dir), k)


def approx_top_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent search terms from one bounded-memory pass."""
    return search.approx_top_search_terms(landed.searches(spark, tables_dir))


def approx_daily_searchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct searching users per day."""
    return search.approx_daily_searchers(landed.searches(spark, tables_dir))


# loads -----------------------------------------------------------------------

def _warehouse(spark: SparkSession, name: str, settings: RunSettings) -> Warehouse:
    """The tables under ``settings.root``, which later runs find again, or new ones."""
    return Warehouse(spark, settings.root or new_run_dir(spark, name))


def _store_load(spark: SparkSession, tables_dir: str, store: str, settings: RunSettings | None,
                **kw) -> DataFrame:
    v = _views(spark, tables_dir, settings, **kw)
    wh = _warehouse(spark, f"{store}_daily_load", v.settings)
    with v.materialized(new_run_dir(spark, "flattened"), store):
        return loads.daily_load(wh, v, landed.prior_games(spark, tables_dir), store)


def steam_daily_load(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                     **kw) -> DataFrame:
    """The whole daily store-A load; returns the final table after it."""
    return _store_load(spark, tables_dir, steam.STORE, settings, **kw)


def gog_daily_load(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                   **kw) -> DataFrame:
    """The whole daily store-B load; returns the final table after it."""
    return _store_load(spark, tables_dir, gog.STORE, settings, **kw)


def etl_run(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, **kw) -> DataFrame:
    """Both daily loads, the duplicate-id report and the batch verdict;
    returns one audit row per store."""
    v = _views(spark, tables_dir, settings, **kw)
    wh = _warehouse(spark, "etl_run", v.settings)
    with v.materialized(new_run_dir(spark, "flattened")):
        result = loads.etl_run(wh, v, landed.prior_games(spark, tables_dir))
    rows = [(r.store, r.load_id, r.load_status, r.records_loaded, r.records_failed, result.batch_valid)
            for r in result.loads]
    return spark.createDataFrame(
        rows, "store string, load_id string, load_status string, records_loaded bigint, "
              "records_failed bigint, batch_valid boolean")


def load_audit(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, **kw) -> DataFrame:
    """The audit rows written by a day's two loads."""
    v = _views(spark, tables_dir, settings, **kw)
    wh = _warehouse(spark, "load_audit", v.settings)
    with v.materialized(new_run_dir(spark, "flattened")):
        loads.etl_run(wh, v, landed.prior_games(spark, tables_dir))
    return wh.read("data_load_metadata").drop("run_id")


def etl_error_log(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                  **kw) -> DataFrame:
    """The error rows written by a day's two loads."""
    v = _views(spark, tables_dir, settings, **kw)
    wh = _warehouse(spark, "etl_error_log", v.settings)
    with v.materialized(new_run_dir(spark, "flattened")):
        loads.etl_run(wh, v, landed.prior_games(spark, tables_dir))
    return wh.read("etl_errors").select(
        "error_id", "error_level", "affected_record_id", "error_message", "error_timestamp")


def lineage_stamp(spark: SparkSession, tables_dir: str, store: str = "steam",
                  settings: RunSettings | None = None, **kw) -> DataFrame:
    """Record id, load time and landed file of each conformed row."""
    v = _views(spark, tables_dir, settings, **kw)
    s = v.settings
    return loads.lineage_stamp(v.conformed(store), store, s.load_id, s.load_time).select(
        "game_id", "stage_record_id", "stage_record_loaded_datetime", "stage_record_filename")


def staging_append(spark: SparkSession, tables_dir: str, store: str = "steam",
                   settings: RunSettings | None = None, **kw) -> DataFrame:
    """Appends the conformed rows to a new staging table twice under one
    load id and reads the table back: a replay adds nothing."""
    v = _views(spark, tables_dir, settings, **kw)
    s = v.settings
    wh = _warehouse(spark, "staging_append", v.settings)
    for _ in range(2):
        loads.staging_append(wh, store, v.conformed(store), s.load_id, s.load_time)
    return wh.read(loads.staging_table(store)).drop("run_id")


def load_insert_if_absent(spark: SparkSession, tables_dir: str, store: str = "steam",
                          settings: RunSettings | None = None, **kw) -> DataFrame:
    """Inserts the store's conformed rows into its final table (seeded with
    the previously loaded rows) unless KEY or id is there; returns the
    inserted rows."""
    v = _views(spark, tables_dir, settings, **kw)
    s = v.settings
    v.materialized(new_run_dir(spark, "flattened"), store)
    wh = _warehouse(spark, "load_insert_if_absent", v.settings)
    loads.seed_final(wh, landed.prior_games(spark, tables_dir), store)
    staged = loads.staging_append(wh, store, v.conformed(store), s.load_id, s.load_time)
    matches = loads.stored_matches(staged, wh.read(loads.final_table(store), exclude_run=s.load_id)).checkpoint()
    loads.write_final(wh, store, loads.insert_rows(staged, matches), s.load_id)
    warnings = loads.id_conflicts(staged, matches).select(
        F.lit("WARNING").alias("error_level"), F.col("game_id").alias("affected_record_id"),
        F.lit("id_conflict").alias("error_message"))
    wh.write_run("etl_errors", warnings.select(
        F.sha2(F.concat_ws("|", F.lit(s.load_id), F.lit(store), "affected_record_id"), 256).alias("error_id"),
        "*", F.lit(s.load_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("error_timestamp"),
        F.lit(store).alias("store")),
        f"{s.load_id}:{store}")
    return wh.read_run(loads.final_table(store), s.load_id).select(
        "game_id", "game_title", "developer", "publisher", "game_release_date", "final_price")


def known_id_conflicts(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                       link_prefix: str | None = None) -> DataFrame:
    """Current games whose id is stored under a different KEY."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    prior = landed.prior_games(spark, tables_dir)
    parts = []
    for store in (steam.STORE, gog.STORE):
        c = loads.id_conflicts(v.conformed(store), prior.where(F.col("store") == store))
        parts.append(c.select(F.lit(store).alias("store"), "game_id", "current_title", "stored_title"))
    return parts[0].unionByName(parts[1])


def load_reconciliation(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                        link_prefix: str | None = None) -> DataFrame:
    """Per store, where every input record of a load went."""
    from catalog_engine.plans.reconcile import reconciliation

    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    v.materialized(new_run_dir(spark, "load_reconciliation"))
    return reconciliation(v, landed.prior_games(spark, tables_dir))


def availability_refresh(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                         **kw) -> DataFrame:
    """Rebuilds the unified catalog and the dashboard relation and appends
    the statistics row; returns that row."""
    v = _views(spark, tables_dir, settings, **kw)
    wh = _warehouse(spark, "availability_refresh", v.settings)
    with v.materialized(new_run_dir(spark, "flattened")):
        refresh.refresh_availability(wh, v)
    return wh.read("game_statistics").drop("run_id")


def ingest_submitted(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                     **kw) -> DataFrame:
    """Judges every submission, stages and loads the accepted ones and logs
    the rejected ones; returns the verdicts."""
    from catalog_engine.plans.ingest import ingest_submissions

    v = _views(spark, tables_dir, settings, **kw)
    wh = _warehouse(spark, "ingest_submitted", v.settings)
    prior = landed.prior_games(spark, tables_dir)
    for store in (steam.STORE, gog.STORE):
        loads.seed_final(wh, prior, store)
    ingest_submissions(wh, landed.submissions(spark, tables_dir), v.settings, v.settings.load_id)
    return wh.read("submission_verdicts").drop("run_id")


def submission_check(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, **kw) -> DataFrame:
    """Checks accepted submissions against the stores' own records and loads
    all but the contradicted ones, which are put into quarantine; returns the
    verdict on each with the fields that differ."""
    from catalog_engine.plans.ingest import ingest_submissions, listed_records

    v = _views(spark, tables_dir, settings, **kw)
    wh = _warehouse(spark, "submission_check", v.settings)
    for store in loads.STORES:
        loads.seed_final(wh, landed.prior_games(spark, tables_dir), store)
    ingest_submissions(wh, landed.submissions(spark, tables_dir), v.settings, v.settings.load_id, listed_records(v))
    return wh.read("submission_checks").select(*submissions.CHECK_COLUMNS)


def create_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Creates the warehouse tables, puts the games loaded earlier into new
    final tables, and lists each table's columns and rows as a reader finds
    them; existing tables stay as they are."""
    wh = _warehouse(spark, "create_tables", DEFAULTS.with_(root=root))
    prior = landed.prior_games(spark, tables_dir)
    for store in loads.STORES:
        if not wh.exists(loads.final_table(store)):
            loads.seed_final(wh, prior, store)
    wh.create()
    found = []
    for name in DECLARED_TABLES:
        table = spark.read.parquet(wh.newest(name) or wh.path(name))
        columns = [c for c in table.columns if c not in STORAGE_COLUMNS]
        found.append(table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.array(*map(F.lit, columns)).alias("column_names"), "n_rows"))
    return reduce(DataFrame.unionByName, found)


def fetch_and_load(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, **kw) -> DataFrame:
    """Requests every known app id and every planned or known catalog page,
    answers from the landed tables, and loads the answers; returns the games
    that the run inserted."""
    v = _views(spark, tables_dir, settings, **kw)
    pages = gog.page_plan(v.gog_read).union(v.pages.select("page")).distinct()
    return fetching.fetch_and_load(
        _warehouse(spark, "fetch_and_load", v.settings), v.responses.select("app_id").distinct(), pages,
        fetch.recorded_answers(v.responses, "app_id"), fetch.recorded_answers(v.pages, "page"),
        landed.prior_games(spark, tables_dir), v.settings)


def _after_all_days(spark: SparkSession, tables_dir: str, link_prefix: str | None, root: str | None,
                    until: date | None = None) -> Warehouse:
    s = DEFAULTS.with_(root=root)
    wh = _warehouse(spark, "successive_loads", s)
    days.load_days(wh, landed.steam_responses(spark, tables_dir), landed.gog_pages(spark, tables_dir),
                   landed.prior_games(spark, tables_dir), link_prefix or s.link_prefix, until)
    return wh


def successive_loads(spark: SparkSession, tables_dir: str, link_prefix: str | None = None, root: str | None = None,
                     until: date | None = None) -> DataFrame:
    """Both stores' loads of every day, each against what earlier days
    stored; returns the final tables with the day that inserted each row.
    With ``root`` a later call goes on after the last finished day."""
    wh = _after_all_days(spark, tables_dir, link_prefix, root, until)
    parts = [days.stored_games(wh, store).select(
        F.lit(store).alias("store"), "game_id", "game_title", "developer", "publisher", "game_release_date", "final_price", days.DAY)
        for store in loads.STORES]
    return parts[0].unionByName(parts[1])


def newly_drm_free(spark: SparkSession, tables_dir: str, link_prefix: str | None = None, root: str | None = None) -> DataFrame:
    """For each game in both final tables, the day from which both had it."""
    wh = _after_all_days(spark, tables_dir, link_prefix, root)
    return days.shared_since(*(days.stored_games(wh, store) for store in loads.STORES))


def outdated_answers(spark: SparkSession, tables_dir: str, link_prefix: str | None = None, root: str | None = None) -> DataFrame:
    """Lookup requests whose answer has changed since they were made."""
    wh = _after_all_days(spark, tables_dir, link_prefix, root)
    requests = landed.lookup_requests(spark, tables_dir).withColumn("game_release_date", dates.parse_iso_date(F.col("game_release_date")))
    return days.outdated_answers(requests, *(days.stored_games(wh, store) for store in loads.STORES))


def stored_games_update(spark: SparkSession, tables_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    """Brings the games of both final tables up to date with their stores;
    returns every stored row and whether it changed."""
    v = _views(spark, tables_dir, as_of=as_of, root=root)
    wh, parts = _warehouse(spark, "stored_games_update", v.settings), []
    for store in loads.STORES:
        loads.seed_final(wh, landed.prior_games(spark, tables_dir), store)
        parts.append(updates.update_stored(wh, v, store).select(
            F.lit(store).alias("store"), "game_id", *updates.VALUES, "source_fetched_at", "updated"))
    return parts[0].unionByName(parts[1])


def store_a_fetch_plan(spark: SparkSession, tables_dir: str, as_of: date | None = None, max_age_days: int = 1) -> DataFrame:
    """The store-A ids that are new, failed or out of date, to be requested next."""
    return updates.fetch_plan(landed.steam_responses(spark, tables_dir), landed.prior_games(spark, tables_dir),
                              landed.submissions(spark, tables_dir), as_of or DEFAULTS.as_of, max_age_days)


def linked_listings(spark: SparkSession, tables_dir: str, as_of: date | None = None, link_prefix: str | None = None) -> DataFrame:
    """Which listings of both stores are the same game despite differing
    titles, publishers or dates, and whether it has a DRM-free version."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    sides = [v.conformed(store).select(F.lit(store).alias("store"), "game_id", *compare.KEY) for store in loads.STORES]
    return linking.linked_listings(sides[0].unionByName(sides[1]))


# streams ---------------------------------------------------------------------

def _stream_root(spark: SparkSession, name: str, root: str | None) -> str:
    """Folder of a stream's tables and checkpoint; a stream started again with the same ``root`` goes on."""
    return f"{root.rstrip('/')}/{name}" if root else new_run_dir(spark, name)


def steam_incremental_refresh(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                              landing: str | None = None, **kw) -> DataFrame:
    """Streams the landed store-A responses (``landing``, by default the
    table itself) through the daily load's rules batch by batch; returns
    the rows inserted during the run."""
    from catalog_engine.streaming.refresh import run_incremental_load

    s = _views(spark, tables_dir, settings, **kw).settings
    return run_incremental_load(spark, landed.table_stream(spark, tables_dir, "steam_responses", landing),
                                landed.prior_games(spark, tables_dir), _stream_root(spark, "steam_refresh", s.root),
                                steam.STORE, s)


def gog_incremental_refresh(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                            landing: str | None = None, **kw) -> DataFrame:
    """Streams the landed store-B pages through the daily load's rules
    batch by batch; returns the rows inserted during the run."""
    from catalog_engine.streaming.refresh import run_incremental_load

    s = _views(spark, tables_dir, settings, **kw).settings
    return run_incremental_load(spark, landed.table_stream(spark, tables_dir, "gog_pages", landing),
                                landed.prior_games(spark, tables_dir), _stream_root(spark, "gog_refresh", s.root),
                                gog.STORE, s)


def search_log_stream(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                      landing: str | None = None, **kw) -> DataFrame:
    """Streams searches into the search log against a title index built
    once; returns the logged rows."""
    from catalog_engine.streaming import searches as ss

    v = _views(spark, tables_dir, settings, **kw)
    root = _stream_root(spark, "search_log_stream", v.settings.root)
    wh = Warehouse(spark, f"{root}/tables")
    index = tuple(df.checkpoint(eager=True) for df in search.title_index(v.catalog_titles))
    q = ss.start_search_log(landed.table_stream(spark, tables_dir, "searches", landing),
                            index, wh, v.settings.load_id, f"{root}/checkpoint")
    q.awaitTermination()
    return ss.logged_searches(wh, v.settings.load_id).select(*search.LOG_COLUMNS)


def searches_by_day(spark: SparkSession, tables_dir: str, landing: str | None = None, root: str | None = None) -> DataFrame:
    """Streams searches into the daily volume table; returns it."""
    from catalog_engine.streaming import searches as ss

    root = _stream_root(spark, "searches_by_day", root)
    out = f"{root}/searches_by_day"
    q = ss.start_daily_volume(landed.table_stream(spark, tables_dir, "searches", landing),
                              out, f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(out)


def submission_stream(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                      landing: str | None = None, **kw) -> DataFrame:
    """Streams submissions through the ingest rules batch by batch; returns
    the verdicts."""
    from catalog_engine.streaming import submissions as subs

    s = _views(spark, tables_dir, settings, **kw).settings
    root = _stream_root(spark, "submission_stream", s.root)
    wh = Warehouse(spark, f"{root}/tables")
    prior = landed.prior_games(spark, tables_dir)
    for store in (steam.STORE, gog.STORE):
        loads.seed_final(wh, prior, store)
    q = subs.start_submission_stream(
        landed.table_stream(spark, tables_dir, "submissions", landing),
        wh, s, f"{root}/checkpoint")
    q.awaitTermination()
    return subs.streamed_verdicts(wh, s)


# reports added beyond the daily jobs ----------------------------------------

def feed_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member and JSON type that each store has sent, with the number of
    documents and the first and last day, so that a changed feed is noticed."""
    v = _views(spark, tables_dir)
    bodies = v.steam_unwrapped.where("has_data").select(F.lit(steam.STORE).alias("store"), "app_id", "body", "fetched_at")
    pages = J.with_parsed(v.pages.where(F.col("status") == 200), "body", "doc").where(J.is_object(F.col("doc")))
    return shape.members(bodies.unionByName(pages.select(
        F.lit(gog.STORE).alias("store"), F.lit(None).cast("string").alias("app_id"), "body", "fetched_at")))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct price seen per game and store across all fetches."""
    v = _views(spark, tables_dir)
    return catalog.price_history(v.steam_flat, v.gog_flat)


def duplicate_listings(spark: SparkSession, tables_dir: str, as_of: date | None = None,
                       link_prefix: str | None = None) -> DataFrame:
    """KEYs that one store lists under several ids, per store."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    parts = [catalog.duplicate_listings(v.conformed(st)).select(F.lit(st).alias("store"), "*")
             for st in (steam.STORE, gog.STORE)]
    return parts[0].unionByName(parts[1])


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day, store-A responses that landed on a later day."""
    return catalog.late_landings(landed.steam_responses(spark, tables_dir))


def store_b_late_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day, store-B catalog pages that landed on a later day."""
    return catalog.late_pages(landed.gog_landings(spark, tables_dir))


def delisted_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each previously loaded game is still on sale in its store.

    Final tables only grow, so this report finds the games to take down.
    Failed fetches and missing pages prove nothing about a game."""
    v = _views(spark, tables_dir)
    on_steam = steam.with_envelope(steam.successful_responses(landed.steam_responses(spark, tables_dir))).where(
        J.is_object(F.col("entry"))).select(
        F.lit(steam.STORE).alias("store"), F.col("app_id").alias("game_id"), "fetched_at",
        F.col("unwrapped").alias("on_sale"))
    state = J.get_as(F.col("product"), "$.productState", "string")
    on_gog = v.gog_products.select(
        F.lit(gog.STORE).alias("store"), F.col("id").alias("game_id"), "fetched_at",
        F.coalesce(state == "active", F.lit(False)).alias("on_sale"))
    stored = landed.prior_games(spark, tables_dir).where(F.col("store").isin(steam.STORE, gog.STORE))
    return catalog.sale_states(stored, on_steam.unionByName(on_gog))


def popular_games(spark: SparkSession, tables_dir: str, k: int = 20, as_of: date | None = None,
                  link_prefix: str | None = None) -> DataFrame:
    """The games that most lookup requests ask for, with the stores that sell them."""
    v = _views(spark, tables_dir, as_of=as_of, link_prefix=link_prefix)
    requests = landed.lookup_requests(spark, tables_dir).withColumn(
        "game_release_date", dates.parse_iso_date(F.col("game_release_date")))
    return catalog.popular_games(v.unified, requests, k)
