"""Brings stored games up to date with their stores, and plans what to ask the stores next.

The daily loads never change a stored row, so renamed games and new prices
reach the final tables only through ``update_stored``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.functions import json as J
from catalog_engine.operators import gog, steam, submissions, validation
from catalog_engine.operators.compare import KEY
from catalog_engine.plans import loads
from catalog_engine.plans.stores import StoreViews
from catalog_engine.plans.warehouse import RUN, Warehouse
from catalog_engine.settings import date_lit

VALUES = [*KEY, "final_price"]


def good_records(views: StoreViews, store: str) -> DataFrame:
    """Every priced, released and valid record of a store: ``game_id``, the values and ``fetched_at``."""
    if store == steam.STORE:
        rows = validation.validate_steam(steam.cleaned(views.steam_flat, views.as_of), views.as_of).where("is_valid")
        names = {"game_id": F.col("steam_game_id").cast("string"), "game_title": F.col("steam_game_name"), "final_price": F.col("price")}
    else:
        rows = validation.validate_gog(gog.active_paid(views.gog_flat), views.as_of).where("is_valid")
        names = {"game_id": F.col("id"), "game_title": F.col("title"), "final_price": F.col("final_price")}
    return rows.select(*[c.alias(n) for n, c in names.items()], "developer", "publisher", F.col("release_date").alias("game_release_date"), "fetched_at")


def latest_records(records: DataFrame) -> DataFrame:
    """The latest good record of each game; at the same time the cheapest, then the smallest texts and date."""
    order = Window.partitionBy("game_id").orderBy(F.desc("fetched_at"), *[F.asc_nulls_last(c) for c in (
        "final_price", "game_title", "developer", "publisher", "game_release_date")])
    return records.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")


def updated_games(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """``stored`` with the values of each game's latest record, ``source_fetched_at`` and ``updated``.

    A value that the record lacks (null or 'N/A') stays; no row is added or removed.
    """
    source = latest.select(F.col("game_id").alias("_id"), F.struct(*VALUES).alias("_new"), F.col("fetched_at").alias("source_fetched_at"))

    def value(name: str) -> Column:
        new = F.col(f"_new.{name}")
        known = new.isNotNull() & ((new != "N/A") if name in ("game_title", "developer", "publisher") else F.lit(True))
        return F.when(known, new).otherwise(F.col(name))
    changed = F.lit(False)
    for name in VALUES:
        changed = changed | ~value(name).eqNullSafe(F.col(name))
    joined = stored.join(source, F.col("game_id") == F.col("_id"), "left").withColumn("updated", changed)
    return joined.withColumns({name: value(name) for name in VALUES}).drop("_id", "_new")


def update_stored(wh: Warehouse, views: StoreViews, store: str) -> DataFrame:
    """Updates a store's final table and returns its rows with ``source_fetched_at`` and ``updated``.

    Only runs with a changed row are written again.  Updating twice changes
    nothing more, so after a stop it can simply be run again.
    """
    rows = updated_games(wh.read(loads.final_table(store)), latest_records(good_records(views, store))).checkpoint()
    changed = rows.where("updated").select(RUN).distinct()
    wh.write_runs(loads.final_table(store), rows.join(changed, RUN, "left_semi"))
    return rows


def fetch_plan(responses: DataFrame, prior: DataFrame, submitted: DataFrame, as_of: date, max_age_days: int = 1) -> DataFrame:
    """The store-A ids to request next and why: ``new``, ``failed`` or ``stale``.

    An answer is a response that has an object under the requested id,
    whatever it says.  Failures are the distinct times of requests since the
    last answer.  Responses and submissions after ``as_of`` are not looked at.
    """
    seen = responses.where(F.to_date("fetched_at") <= date_lit(as_of))
    asked = steam.with_envelope(seen.withColumn("body", F.when(F.col("status") == 200, F.col("body"))))
    times = asked.groupBy("app_id", "fetched_at").agg(F.bool_or(F.coalesce(J.is_object(F.col("entry")), F.lit(False))).alias("answered")).checkpoint()
    last = times.groupBy("app_id").agg(F.max(F.when(F.col("answered"), F.col("fetched_at"))).alias("last_answer_at"))
    later = F.coalesce(F.col("fetched_at") > F.col("last_answer_at"), F.lit(True))
    states = times.join(last, "app_id").groupBy("app_id", "last_answer_at").agg(F.count_if(later).alias("n_failures"))

    accepted = submissions.verdicts(submitted.where(F.to_date("submitted_at") <= date_lit(as_of)), as_of).where("accepted")
    known = (prior.where(F.col("store") == steam.STORE).select(F.col("game_id").alias("app_id"))
             .union(accepted.where(F.col("store_norm") == steam.STORE).select("game_id"))
             .union(states.select("app_id")).distinct())
    stale = F.to_date("last_answer_at") <= F.date_sub(date_lit(as_of), max_age_days)
    reason = F.when(F.col("n_failures").isNull(), "new").when(F.col("n_failures") > 0, "failed").when(stale, "stale")
    return (known.join(states, "app_id", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("app_id", "reason", "last_answer_at", F.coalesce("n_failures", F.lit(0)).alias("n_failures")))
