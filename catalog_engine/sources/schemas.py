"""Declared schemas: landed inputs are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

STEAM_RESPONSES = T.StructType([
    T.StructField("app_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
])

GOG_PAGES = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("search_datetime", T.TimestampNTZType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("game_title", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("game_release_date", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

# Columns shared by the staging, final and previously loaded game tables.
_ARR = T.ArrayType(T.StringType())

GAME_COLUMNS = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("game_title", T.StringType()),
    T.StructField("game_release_date", T.DateType()),
    T.StructField("store_release_date", T.DateType()),
    T.StructField("final_price", T.DoubleType()),
    T.StructField("original_price", T.DoubleType()),
    T.StructField("price_discount_percentage", T.DoubleType()),
    T.StructField("price_discount_amount", T.DoubleType()),
    T.StructField("price_currency", T.StringType()),
    T.StructField("product_state", T.StringType()),
    T.StructField("store_link", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("operating_systems", _ARR),
    T.StructField("tags", _ARR),
])

LINEAGE_COLUMNS = T.StructType([
    T.StructField("stage_record_id", T.StringType()),
    T.StructField("stage_record_loaded_datetime", T.TimestampNTZType()),
    T.StructField("stage_record_filename", T.StringType()),
])

# The 18 staging columns: record id, the shared game columns, load time, file.
STAGING = T.StructType(
    [LINEAGE_COLUMNS["stage_record_id"]] + list(GAME_COLUMNS.fields)
    + [LINEAGE_COLUMNS["stage_record_loaded_datetime"], LINEAGE_COLUMNS["stage_record_filename"]]
)

_LOADED = STAGING.fields[-2:]


def _linked(*links: str, without: tuple[str, ...] = ()) -> T.StructType:
    """Id, title and store links, then the other game columns, load time and file."""
    return T.StructType([
        *GAME_COLUMNS.fields[:2], *[T.StructField(link, T.StringType()) for link in links],
        *[f for f in GAME_COLUMNS.fields[2:] if f.name not in ("store_link", *without)], *_LOADED])


# The unified catalog, and the final table of each store.
GAME_DATA = _linked("steam_link", "gog_link")
STEAM_GAMES = _linked("steam_link", without=("store_release_date",))
GOG_GAMES = _linked("gog_link", without=("store_release_date",))

GOG_LANDINGS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

PRIOR_GAMES = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("game_title", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("game_release_date", T.DateType()),
    T.StructField("final_price", T.DoubleType()),
    T.StructField("store_link", T.StringType()),
    T.StructField("operating_systems", _ARR),
    T.StructField("tags", _ARR),
    T.StructField("stage_record_loaded_datetime", T.TimestampNTZType()),
    T.StructField("stage_record_filename", T.StringType()),
])

ETL_ERRORS = T.StructType([
    T.StructField("error_id", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("error_timestamp", T.TimestampNTZType()),
    T.StructField("error_level", T.StringType()),
    T.StructField("affected_record_id", T.StringType()),
])

LOAD_METADATA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("load_start_time", T.TimestampNTZType()),
    T.StructField("load_end_time", T.TimestampNTZType()),
    T.StructField("load_status", T.StringType()),
    T.StructField("records_loaded", T.LongType()),
    T.StructField("records_failed", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

GAME_STATISTICS = T.StructType([
    T.StructField("stat_id", T.StringType()),
    T.StructField("total_steam_games", T.LongType()),
    T.StructField("total_gog_games", T.LongType()),
    T.StructField("games_with_drm_free_gog_version", T.LongType()),
    T.StructField("load_datetime", T.TimestampNTZType()),
])

USER_SEARCH_LOGS = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("search_datetime", T.TimestampNTZType()),
    T.StructField("search_results_count", T.LongType()),
])
