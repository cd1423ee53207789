"""Store A: landed app-details responses to cleaned games.

A response body is ``{"<app_id>": {"success": true, "data": {...}}}``.  The
chain is read -> unwrap -> flatten -> filter -> dedup -> project -> conform;
each step is a narrow transformation except the dedup, which shuffles once
on the game id (a partial top-1 per map task keeps a hot id cheap).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.functions import json as J
from catalog_engine.functions.dates import parse_steam_date
from catalog_engine.functions.numbers import parse_price_text
from catalog_engine.settings import date_lit

STORE = "steam"

PROJECT_COLUMNS = [
    "steam_game_id", "steam_game_name", "price", "developer", "publisher", "genre1_id",
    "genre1_name", "release_date", "required_age", "on_windows_pc_platform",
    "on_apple_mac_platform", "on_linux_platform",
]

FLATTEN_COLUMNS = [
    "app_id", "fetched_at", "steam_game_id", "steam_game_name", "price", "is_free",
    "release_date", "developer", "publisher", "genre1_id", "genre1_name", "required_age",
    "on_windows_pc_platform", "on_apple_mac_platform", "on_linux_platform",
]

_FLAGS = [("windows", "on_windows_pc_platform"), ("mac", "on_apple_mac_platform"),
          ("linux", "on_linux_platform")]


def successful_responses(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status 200, repeats kept."""
    return responses.where(F.col("status") == 200)


def failed_responses(responses: DataFrame) -> DataFrame:
    return responses.where(~F.coalesce(F.col("status") == 200, F.lit(False)))


def with_envelope(ok: DataFrame) -> DataFrame:
    """Adds ``entry`` (the member named like the requested app id, as
    VARIANT) and ``unwrapped`` (that entry is an object whose success is JSON
    true)."""
    parsed = J.with_parsed(ok, "body", "_doc")
    return (
        J.materialize(parsed, J.member(F.col("_doc"), F.col("app_id")), "entry")
        .drop("_doc")
        .withColumn("unwrapped", J.is_object(F.col("entry")) & J.is_true(J.get(F.col("entry"), "$.success")))
    )


def with_data(envelopes: DataFrame) -> DataFrame:
    """Replaces ``entry`` with ``data`` (the details object of an unwrapped
    entry, as VARIANT) and ``has_data``; keeps ``unwrapped``."""
    data = J.materialize(envelopes, F.when(F.col("unwrapped"), J.get(F.col("entry"), "$.data")), "data")
    return data.withColumn("has_data", J.is_object(F.col("data"))).drop("entry")


def _flag(data: Column, name: str) -> tuple[Column, Column]:
    v = J.get(data, f"$.platforms.{name}")
    value = F.when(J.is_true(v), 1).otherwise(0)
    well_typed = v.isNull() | (F.schema_of_variant(v) == "BOOLEAN")
    return value, well_typed


def _first_or_na(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.get(arr, 0)).otherwise(F.lit("N/A"))


def flatten(unwrapped: DataFrame) -> DataFrame:
    """One typed row per unwrapped response, with the feed's defaults.

    Besides the published columns it keeps the raw texts and JSON facts the
    validator needs: ``price_text``, ``release_text`` and one
    ``*_flag_ok`` per platform (the flag is a JSON boolean or absent).

    All fields are computed once, as one struct behind a generator, so that
    filters on them are not pushed below and evaluated a second time.
    """
    d = F.col("data")
    appid = J.get(d, "$.steam_appid")
    age = J.get(d, "$.required_age")
    has_genre = J.get(d, "$.genres[0]").isNotNull()
    price_text = J.get_as(d, "$.price_overview.final_formatted", "string")
    release_text = J.get_as(d, "$.release_date.date", "string")
    cols = {
        "steam_game_id": J.integer_or_digits(appid),
        "steam_game_name": F.coalesce(J.get_as(d, "$.name", "string"), F.lit("")),
        "price_text": price_text,
        "price": F.when(price_text.isNull(), F.lit(0.0)).otherwise(parse_price_text(price_text)),
        "is_free": F.coalesce(J.get_as(d, "$.is_free", "boolean"), F.lit(False)),
        "release_text": release_text,
        "release_date": parse_steam_date(release_text),
        "developer": _first_or_na(J.get_as(d, "$.developers", "array<string>")),
        "publisher": _first_or_na(J.get_as(d, "$.publishers", "array<string>")),
        "genre1_id": F.when(has_genre, J.get_as(d, "$.genres[0].id", "string")).otherwise(F.lit("N/A")),
        "genre1_name": F.when(has_genre, J.get_as(d, "$.genres[0].description", "string")).otherwise(F.lit("N/A")),
        "required_age": J.integer_or_digits(age).try_cast("int"),
    }
    for name, col in _FLAGS:
        value, ok = _flag(d, name)
        cols[col] = value
        cols[f"{name}_flag_ok"] = ok
    fields = J.materialize(unwrapped, F.struct(*[c.alias(n) for n, c in cols.items()]), "_f")
    return fields.select("*", "_f.*").drop("_f", "data", "body")


def paid(flat: DataFrame) -> DataFrame:
    """Keeps priced games: price > 0 and not free.  A NULL price drops."""
    return flat.where((F.col("price") > 0) & ~F.col("is_free"))


def released(flat: DataFrame, as_of: date) -> DataFrame:
    """Keeps games whose release date parsed and is not after ``as_of``."""
    return flat.where(F.col("release_date").isNotNull() & (F.col("release_date") <= date_lit(as_of)))


def cleaned(flat: DataFrame, as_of: date) -> DataFrame:
    """Rows that pass both filters and carry a game id."""
    return released(paid(flat), as_of).where(F.col("steam_game_id").isNotNull())


def dedup(flat: DataFrame, as_of: date | Column, per: tuple[str, ...] = ()) -> DataFrame:
    """One game per id (and value of the ``per`` columns): lowest price, then
    latest fetch, then smallest file."""
    w = Window.partitionBy("steam_game_id", *per).orderBy(
        F.col("price").asc(), F.col("fetched_at").desc(), F.col("file_name").asc())
    return (
        cleaned(flat, as_of)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def project(games: DataFrame) -> DataFrame:
    """The twelve published columns in their fixed order."""
    return games.select(*PROJECT_COLUMNS)


def conform(games: DataFrame, link_prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated games in the shared staging columns (plus the landed
    ``file_name`` for lineage and the ``keep`` columns)."""
    game_id = F.col("steam_game_id").cast("string")
    systems = F.array_compact(F.array(*[
        F.when(F.col(col) == 1, F.lit(name)) for name, col in _FLAGS]))
    tags = F.when(F.col("genre1_name") == "N/A", F.array().cast("array<string>")).otherwise(
        F.array(F.col("genre1_name")))
    return games.select(
        game_id.alias("game_id"),
        F.col("steam_game_name").alias("game_title"),
        F.col("release_date").alias("game_release_date"),
        F.lit(None).cast("date").alias("store_release_date"),
        F.col("price").alias("final_price"),
        F.lit(None).cast("double").alias("original_price"),
        F.lit(None).cast("double").alias("price_discount_percentage"),
        F.lit(None).cast("double").alias("price_discount_amount"),
        F.lit("USD").alias("price_currency"),
        F.lit(None).cast("string").alias("product_state"),
        F.concat(F.lit(link_prefix), game_id).alias("store_link"),
        "developer",
        "publisher",
        systems.alias("operating_systems"),
        tags.alias("tags"),
        "file_name",
        *keep,
    )
