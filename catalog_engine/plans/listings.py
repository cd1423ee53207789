"""Catalog listings stored in title order, so that a page reads only its own part.

A listing is cut into ranges of titles, and a small table says how many games
stand before each range.  A page then reads the one or two ranges that it lies
in; nothing else is read, sorted or counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.plans.warehouse import Warehouse

ORDER = ["game_title", "game_id"]


def store_listing(wh: Warehouse, name: str, listing: DataFrame) -> None:
    """Writes a listing under ``name`` in code point order of title, then id."""
    ordered = listing.select(*ORDER).repartitionByRange(*ORDER).withColumn("range_no", F.spark_partition_id())
    ordered.write.mode("overwrite").partitionBy("range_no").parquet(wh.path(f"{name}/games"))
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    counts = wh.spark.read.schema("game_title string, game_id string, range_no int").parquet(wh.path(f"{name}/games")).groupBy("range_no").count()
    counts.select("range_no", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"), F.col("count").alias("n")).write.mode(
        "overwrite").parquet(wh.path(f"{name}/ranges"))


def is_stored(wh: Warehouse, name: str) -> bool:
    return wh.exists(f"{name}/ranges/_SUCCESS")


def stored_page(wh: Warehouse, name: str, page: int, page_size: int) -> DataFrame:
    """Games ``(page-1)*page_size + 1 .. page*page_size`` of a stored listing with their place in it."""
    start, end = (page - 1) * page_size, page * page_size
    ranges = wh.spark.read.parquet(wh.path(f"{name}/ranges")).where((F.col("first") < end) & (F.col("first") + F.col("n") > start)).collect()
    games = wh.spark.read.schema("game_title string, game_id string, range_no int").parquet(wh.path(f"{name}/games")).where(
        F.col("range_no").isin([r["range_no"] for r in ranges]))
    first = min((r["first"] for r in ranges), default=0)
    place = F.lit(first) + F.row_number().over(Window.orderBy(*ORDER))
    return games.select(place.cast("bigint").alias("item_pos"), "game_id", "game_title").where(F.col("item_pos").between(start + 1, end))
