"""Search streams: the search log written per micro-batch and daily search
volume by event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_engine.operators import search
from catalog_engine.plans.warehouse import RUN, Warehouse

LATENESS = "3 days"
#: The ids of logged searches, stored by ranges of so many ids.
LOGGED_IDS, IDS_PER_RANGE = "logged_search_ids", 1_000_000


def id_range() -> Column:
    """Search ids rise over time, so a batch lies in few ranges."""
    return F.floor(F.col("search_id") / IDS_PER_RANGE)


def unlogged(wh: Warehouse, batch: DataFrame, own: str) -> DataFrame:
    """The searches that no other batch has logged; ``own`` is this batch, which may run again."""
    if not wh.exists(LOGGED_IDS):
        return batch
    ranges = [r[0] for r in batch.select(id_range()).distinct().collect()]
    logged = wh.spark.read.schema("search_id bigint, id_range bigint, batch string").parquet(wh.path(LOGGED_IDS)).where(
        F.col("id_range").isin(ranges) & (F.col("batch") != own))
    return batch.join(logged.select("search_id"), "search_id", "left_anti")


def start_search_log(stream: DataFrame, index: tuple[DataFrame, DataFrame, DataFrame], wh: Warehouse,
                     run_id: str, checkpoint: str, available_now: bool = True):
    """Streams searches into ``user_search_logs``.

    What was logged is kept as a table of search ids, not as streaming state,
    so nothing has to be held in memory or expire: a repeat isn't logged again
    however late it comes.  A batch reads only the ranges of ids that it has
    searches in.  ``index`` is the catalog's title index, built once for the
    run.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        own = f"{run_id}:batch-{batch_id:08d}"
        new = unlogged(wh, batch, own).checkpoint()
        wh.write_run("user_search_logs", search.search_log(new, index=index), own)
        ids = new.select("search_id", id_range().alias("id_range"), F.lit(own).alias("batch")).distinct()
        ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range", "batch").parquet(wh.path(LOGGED_IDS))

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint) \
        .queryName("search_log_stream")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def logged_searches(wh: Warehouse, run_id: str) -> DataFrame:
    return wh.read("user_search_logs").where(F.col(RUN).startswith(f"{run_id}:batch-")).drop(RUN)


def daily_volume(stream: DataFrame) -> DataFrame:
    """Distinct searches and distinct users per UTC day of event time.

    Searches later than ``LATENESS`` behind the largest event time seen may
    be dropped.  Repeats are removed by two watermarked deduplications --
    one per search, one per (day, user) -- whose state expires with the
    watermark, and their union is counted per day.
    """
    # Watermarks need TIMESTAMP; the calendar day comes from the zone-less
    # column itself, so it does not depend on the session time zone.
    timed = stream.withColumn("event_time", F.col("search_datetime").cast("timestamp")) \
        .withWatermark("event_time", LATENESS).withColumn("event_day", F.to_date("search_datetime"))
    per_search = timed.dropDuplicatesWithinWatermark(["search_id"]).select(
        "event_day", "event_time", F.lit(1).alias("is_search"), F.lit(0).alias("is_user"))
    per_user = timed.where(F.col("user_id").isNotNull()).dropDuplicatesWithinWatermark(
        ["event_day", "user_id"]).select(
        "event_day", "event_time", F.lit(0).alias("is_search"), F.lit(1).alias("is_user"))
    return per_search.unionByName(per_user).groupBy("event_day").agg(
        F.sum("is_search").cast("bigint").alias("n_searches"),
        F.sum("is_user").cast("bigint").alias("n_users"))


def start_daily_volume(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keeps ``out`` (a small Parquet table, one row per day) equal to the
    running daily counts; each batch rewrites it from the aggregation state."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = daily_volume(stream).writeStream.outputMode("complete").foreachBatch(run) \
        .option("checkpointLocation", checkpoint).queryName("searches_by_day")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
