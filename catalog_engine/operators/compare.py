"""Cross-store comparison on the game key.

KEY = (game_title, developer, publisher, game_release_date).  Each side is
first reduced to one row per KEY (the lowest game id in string order), so
every join below is one-to-one on KEY: no key can fan out, however many
listings share it.  The reduction already hash-partitions each side by KEY,
and the joins reuse that partitioning instead of shuffling again.

Matching is plain equality of all four parts: no case folding or trimming,
and a NULL part never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["game_title", "developer", "publisher", "game_release_date"]

STEAM_STATUS = "Exclusive on Steam"
GOG_STATUS = "Exclusive on GOG"
BOTH_STATUS = "Available on both platforms"
STATUSES = [STEAM_STATUS, GOG_STATUS, BOTH_STATUS]

COMPARISON_COLUMNS = ["game_id", "steam_game_title", "steam_link", "gog_game_title", "gog_link"]

_BLOCK = ["game_title", "game_release_date", "store_release_date", "final_price", "original_price",
          "price_currency", "product_state", "developer", "publisher", "operating_systems", "tags"]

# Further columns of that block which the stored table has.
_STORED = ["price_discount_percentage", "price_discount_amount", "file_name"]


def key_dedup(conformed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per KEY (NULL parts grouped together) and value of the ``per``
    columns: the lowest game_id."""
    w = Window.partitionBy(*KEY, *per).orderBy(F.col("game_id").asc())
    return conformed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _on(a: str, b: str) -> Column:
    cond = F.lit(True)
    for k in KEY:
        cond = cond & (F.col(f"{a}.{k}") == F.col(f"{b}.{k}"))
    return cond


def comparison(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    """Each store-A KEY row with its store-B match (left join); keeps the
    KEY columns, both ids and both prices for callers."""
    s, g = steam_keyed.alias("s"), gog_keyed.alias("g")
    return s.join(g, _on("s", "g"), "left").select(
        F.col("s.game_id").alias("game_id"),
        F.col("s.game_title").alias("steam_game_title"),
        F.col("s.store_link").alias("steam_link"),
        F.col("g.game_title").alias("gog_game_title"),
        F.col("g.store_link").alias("gog_link"),
        *[F.col(f"s.{k}").alias(k) for k in KEY],
        F.col("g.game_id").alias("gog_game_id"),
        F.col("s.final_price").alias("steam_price"),
        F.col("g.final_price").alias("gog_price"),
        F.col("g.price_currency").alias("gog_currency"),
    )


def catalog_comparison(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    return comparison(steam_keyed, gog_keyed).select(*COMPARISON_COLUMNS)


def first_match(steam_conformed: DataFrame, gog_conformed: DataFrame) -> DataFrame:
    """First row per store-A KEY of the un-deduplicated key join, ordered by
    store-A id then store-B id (NULLs last).

    All rows of one KEY match the same store-B rows, so that first row pairs
    the KEY's lowest store-A id with its lowest store-B id: reducing both
    sides per KEY before the join gives it without producing the fan-out.
    """
    return catalog_comparison(key_dedup(steam_conformed), key_dedup(gog_conformed))


def available_on_both(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    s, g = steam_keyed.alias("s"), gog_keyed.alias("g")
    return s.join(g, _on("s", "g"), "left_semi").select("game_id", *KEY)


def steam_exclusive(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    s, g = steam_keyed.alias("s"), gog_keyed.alias("g")
    return s.join(g, _on("s", "g"), "left_anti").select("game_id", *KEY)


def gog_exclusive(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    s, g = steam_keyed.alias("s"), gog_keyed.alias("g")
    return g.join(s, _on("g", "s"), "left_anti").select("game_id", *KEY)


def matched(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    """Full outer KEY join: one row per KEY row of either side, with a
    ``s`` and a ``g`` struct (NULL for a missing side)."""
    s = steam_keyed.select(*KEY, F.struct(*steam_keyed.columns).alias("s"))
    g = gog_keyed.select(*KEY, F.struct(*gog_keyed.columns).alias("g"))
    return s.alias("l").join(g.alias("r"), _on("l", "r"), "full").select("s", "g")


def unified_catalog(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    """One row per game of either store: the id of store A when it sells the
    game, both links, and the other columns as a block from store B's row
    when there is one."""
    m = matched(steam_keyed, gog_keyed)
    on_gog = F.col("g").isNotNull()
    on_steam = F.col("s").isNotNull()
    held = [c for c in _STORED if c in steam_keyed.columns and c in gog_keyed.columns]
    block = [F.when(on_gog, F.col(f"g.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in [*_BLOCK, *held]]
    return m.select(
        F.when(on_steam, F.concat(F.lit("steam:"), F.col("s.game_id")))
        .otherwise(F.concat(F.lit("gog:"), F.col("g.game_id"))).alias("game_id"),
        block[0],
        F.col("s.store_link").alias("steam_link"),
        F.col("g.store_link").alias("gog_link"),
        *block[1:],
        on_steam.alias("on_steam"),
        on_gog.alias("on_gog"),
    )


UNIFIED_COLUMNS = ["game_id", "game_title", "steam_link", "gog_link", "game_release_date",
                   "store_release_date", "final_price", "original_price", "price_currency",
                   "product_state", "developer", "publisher", "operating_systems", "tags"]


def availability_status(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    """Dashboard relation: one row per KEY row of each side."""
    m = matched(steam_keyed, gog_keyed)
    both = F.col("s").isNotNull() & F.col("g").isNotNull()

    def side(name: str, platform: str, exclusive: str, drm_free: Column) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(
            F.lit(platform).alias("platform"),
            F.col(f"{name}.game_id").alias("game_id"),
            F.col(f"{name}.game_title").alias("title"),
            F.col(f"{name}.final_price").alias("price"),
            drm_free.alias("is_drm_free"),
            F.col(f"{name}.game_release_date").alias("release_date"),
            F.when(both, F.lit(BOTH_STATUS)).otherwise(F.lit(exclusive)).alias("game_status"),
        ))

    rows = F.array_compact(F.array(
        side("s", "Steam", STEAM_STATUS, F.when(both, F.lit("Yes")).otherwise(F.lit("No"))),
        side("g", "GOG", GOG_STATUS, F.lit("Yes")),
    ))
    return m.select(F.inline(rows))


def title_availability(names: DataFrame, steam_titles: DataFrame, gog_titles: DataFrame) -> DataFrame:
    """``names`` (column ``name``) with exact-match flags for each store;
    the title inputs have one column ``title``."""
    s = steam_titles.distinct().select(F.col("title").alias("name"), F.lit(True).alias("on_steam"))
    g = gog_titles.distinct().select(F.col("title").alias("name"), F.lit(True).alias("on_gog"))
    return (
        names.join(s, "name", "left").join(g, "name", "left")
        .select("name", F.coalesce("on_steam", F.lit(False)).alias("on_steam"),
                F.coalesce("on_gog", F.lit(False)).alias("on_gog"))
    )


def cross_store_prices(comparison_rows: DataFrame) -> DataFrame:
    """Prices of matched games in both stores and their difference (only
    when store B prices in USD)."""
    diff = F.when(F.col("gog_currency") == "USD", F.col("gog_price") - F.col("steam_price"))
    return (
        comparison_rows.where(F.col("gog_game_id").isNotNull())
        .select("game_id", "steam_price", "gog_price", "gog_currency", diff.alias("diff"))
        .withColumn("cheaper", F.when(F.col("diff") < 0, "gog").when(F.col("diff") > 0, "steam")
                    .when(F.col("diff") == 0, "same"))
    )


def key_near_misses(steam_keyed: DataFrame, gog_keyed: DataFrame) -> DataFrame:
    """Pairs that miss the KEY match only by title case, outer white space
    or a one-day date difference.

    The join is an equi-join on (developer, publisher, normalised title,
    date): each store-B row is offered under its date and the two
    neighbouring days, so only real near-miss pairs are produced.
    """
    from catalog_engine.functions.text import strip_ws

    def norm(df: DataFrame) -> DataFrame:
        return df.where(F.col("developer").isNotNull() & F.col("publisher").isNotNull()
                        & F.col("game_release_date").isNotNull()) \
            .withColumn("ntitle", F.lower(strip_ws(F.col("game_title"))))

    s = norm(steam_keyed).select(F.col("game_id").alias("steam_game_id"), "developer", "publisher",
                                 "ntitle", F.col("game_title").alias("s_title"),
                                 F.col("game_release_date").alias("s_date"))
    g = norm(gog_keyed).select(
        F.col("game_id").alias("gog_game_id"), "developer", "publisher", "ntitle",
        F.col("game_title").alias("g_title"), F.col("game_release_date").alias("g_date"),
        F.explode(F.array(*[F.date_add(F.col("game_release_date"), d) for d in (-1, 0, 1)])).alias("s_date"))
    same_title = F.col("s_title") == F.col("g_title")
    same_date = F.col("s_date") == F.col("g_date")
    return (
        s.join(g, ["developer", "publisher", "ntitle", "s_date"], "inner")
        .where(~(same_title & same_date))
        .select("steam_game_id", "gog_game_id",
                F.when(same_date, "title").when(same_title, "date").otherwise("both").alias("reason"))
    )


def publisher_availability(unified: DataFrame) -> DataFrame:
    """Per publisher, games sold only in store A, only in store B, or both."""
    only_s = F.col("on_steam") & ~F.col("on_gog")
    only_g = F.col("on_gog") & ~F.col("on_steam")
    both = F.col("on_steam") & F.col("on_gog")
    return unified.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count_if(only_s).alias("n_steam_only"),
        F.count_if(only_g).alias("n_gog_only"),
        F.count_if(both).alias("n_both"),
    )
