"""Listings of both stores that are the same game although their KEYs differ.

Stores write a title in another case, add spaces, change the publisher or date
the release a day off, and a store may list a game twice.  Two listings are
linked when their titles agree but for case and outer white space, their dates
lie at most a day apart, and they have the developer or the publisher in
common.  Links chain, so a game is a connected component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.functions.text import strip_ws
from catalog_engine.operators import gog
from catalog_engine.operators.components import components


def links(listings: DataFrame, credit: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all listings with the same title and ``credit`` on neighbouring days.

    The listings of one day point to the smallest of them, and that one to the
    smallest of the day before: as many links as listings, never all pairs.
    """
    days = listings.where(F.col("title").isNotNull() & F.col(credit).isNotNull() & F.col("day").isNotNull())
    first = days.groupBy("title", credit, "day").agg(F.min("node").alias("first"))
    to_first = days.join(first, ["title", credit, "day"]).where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    by_day = Window.partitionBy("title", credit).orderBy("day")
    before = first.select("first", F.lag("first").over(by_day).alias("before"), F.datediff("day", F.lag("day").over(by_day)).alias("days"))
    return to_first.unionByName(before.where("days = 1").select(F.col("first").alias("a"), F.col("before").alias("b")))


def linked_listings(listings: DataFrame) -> DataFrame:
    """Each listing with its game, how many listings that has, and whether store B has one of them.

    ``listings`` has ``store``, ``game_id`` and the KEY columns.  A missing
    title, date or credit links nothing; a listing without links is a game.
    """
    nodes = listings.select("store", "game_id", F.concat_ws(":", "store", "game_id").alias("node"), F.lower(strip_ws(F.col("game_title"))).alias("title"),
                            "developer", "publisher", F.col("game_release_date").alias("day")).checkpoint()
    games = components(links(nodes, "developer").unionByName(links(nodes, "publisher"))).withColumnRenamed("component", "game")
    named = nodes.join(games, "node", "left").withColumn("real_game_id", F.coalesce("game", "node"))
    sizes = named.groupBy("real_game_id").agg(F.count(F.lit(1)).alias("n_listings"), F.bool_or(F.col("store") == gog.STORE).alias("on_gog"))
    return named.join(sizes, "real_game_id").select(
        "store", "game_id", "real_game_id", "n_listings", F.when(F.col("on_gog"), "Yes").otherwise("No").alias("is_drm_free"))
