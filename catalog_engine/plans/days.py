"""Both stores' daily loads for all days that a warehouse hasn't seen yet.

Each landed row belongs to one day, and each day's load follows the rules of
``plans.loads`` with that day as its as-of date, against what earlier days
stored.  Cleaning, validation and dedup don't depend on other days, so all
days go through them side by side.  Only the insert does: a game enters the
final table on the first day on which neither its id nor its KEY is stored.
``first_come`` settles that for all days in a few rounds of joins, where a loop
over the days would run dozens of jobs for each.

A catch-up ends with its audit rows.  A later one goes on after the last day
that has them and replaces what a broken one left behind.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.operators import compare, gog, steam
from catalog_engine.operators.compare import KEY
from catalog_engine.plans import loads
from catalog_engine.plans.stores import DAY, StoreViews
from catalog_engine.plans.warehouse import RUN, Warehouse
from catalog_engine.settings import DEFAULTS, date_lit, new_run_dir, ts_lit

_PREFIX = "day-"


def day_of_run(run: Column) -> Column:
    """The load day of a run id or load id; null for runs that are no daily ones, such as the prior rows."""
    return F.when(run.startswith(_PREFIX), F.substring(run, len(_PREFIX) + 1, 10).cast("date"))


def run_of_day(day: Column) -> Column:
    return F.concat(F.lit(_PREFIX), F.date_format(day, "yyyy-MM-dd"))


def last_day(wh: Warehouse) -> date | None:
    """The last day whose loads were finished."""
    finished = wh.read("data_load_metadata").where("load_status = 'success'")
    return finished.agg(F.max(day_of_run(F.col("load_id")))).first()[0]


def first_come(games: DataFrame) -> DataFrame:
    """The rows that are inserted when days follow each other.

    ``games`` has one row per id and day and one per KEY and day.  A row is
    inserted unless an inserted row of an earlier day has its id or its KEY
    (NULL equal to NULL).  In each round the rows that are the earliest both
    for their id and for their KEY are inserted, and all others with these ids
    and KEYs drop out; the earliest day always gets on, so the rounds end.
    """
    by_id, by_key = Window.partitionBy("game_id"), Window.partitionBy(*KEY)
    same = Window.partitionBy("game_id", *KEY).orderBy(DAY)
    left = games.withColumn("_n", F.row_number().over(same)).where("_n = 1").drop("_n")
    inserted = None
    while True:
        first = (F.col(DAY) == F.col("_id_day")) & (F.col(DAY) == F.col("_key_day"))
        judged = (left.withColumn("_id_day", F.min(DAY).over(by_id)).withColumn("_key_day", F.min(DAY).over(by_key))
                  .withColumn("_in", first)
                  .withColumn("_key_in", F.max("_in").over(by_key)).withColumn("_id_in", F.max("_in").over(by_id)).checkpoint())
        new = judged.where("_in").select(games.columns)
        inserted = new if inserted is None else inserted.unionByName(new)
        left = judged.where(~F.col("_key_in") & ~F.col("_id_in")).select(games.columns)
        if left.isEmpty():
            return inserted


def first_days(games: DataFrame) -> DataFrame:
    """``day`` on which each KEY entered a final table; null if a prior row has it."""
    return games.groupBy(*KEY).agg(F.when(F.count(F.lit(1)) == F.count(DAY), F.min(DAY)).alias("day"))


def shared_since(steam_games: DataFrame, gog_games: DataFrame) -> DataFrame:
    """Games that both final tables hold, with the day from which each and both had them.

    KEYs are compared by plain equality; a null day is earlier than any other.
    """
    s, g = first_days(steam_games).withColumnRenamed("day", "steam_day"), first_days(gog_games).withColumnRenamed("day", "gog_day")
    return s.join(g, KEY).select(*KEY, "steam_day", "gog_day", F.greatest("steam_day", "gog_day").alias("both_since"))


def stored_games(wh: Warehouse, store: str) -> DataFrame:
    """The store's final table with the day that inserted each row."""
    return wh.read(loads.final_table(store)).withColumn(DAY, day_of_run(F.col(RUN)))


def outdated_answers(requests: DataFrame, steam_games: DataFrame, gog_games: DataFrame) -> DataFrame:
    """Lookup requests that would be answered differently today, and since which day.

    ``requests`` has the KEY columns, the date parsed.  An answer rests on the
    rows that earlier days had stored.  Games only ever come in, so an answer
    changes when store A or store B first has the KEY.
    """
    s = first_days(steam_games).withColumnRenamed("day", "steam_day")
    g = first_days(gog_games).select(*KEY, F.col("day").alias("gog_day"), F.lit(True).alias("on_gog"))
    asked = F.to_date("requested_at")
    found = requests.join(s.join(g, KEY, "left"), KEY)

    def known(day: str) -> Column:
        return F.col(day).isNull() | (F.col(day) < asked)

    def answer(on_steam: Column, on_gog: Column) -> Column:
        return F.when(~on_steam, "Game not found").when(on_gog, compare.BOTH_STATUS).otherwise(compare.STEAM_STATUS)
    on_gog = F.coalesce("on_gog", F.lit(False))
    return found.select("request_id", answer(known("steam_day"), on_gog & known("gog_day")).alias("answer_then"),
                        answer(F.lit(True), on_gog).alias("answer_now"),
                        F.greatest("steam_day", "gog_day").alias("changed_on")).where("answer_then <> answer_now")


def day_statistics(wh: Warehouse, days: DataFrame) -> DataFrame:
    """One statistics row per day: the games in each final table after it, and those in both."""
    s, g = (stored_games(wh, store) for store in loads.STORES)
    kinds = [first_days(s).select("day"), first_days(g).select("day"), shared_since(s, g).select(F.col("both_since").alias("day"))]
    names = ["total_steam_games", "total_gog_games", "games_with_drm_free_gog_version"]
    counts = days.select(F.col(DAY).alias("day"), F.lit(True).alias("asked"), *[F.lit(0).alias(n) for n in names])
    for name, kind in zip(names, kinds):
        counts = counts.unionByName(kind.groupBy("day").agg(F.count(F.lit(1)).alias(name)), allowMissingColumns=True)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    per_day = counts.groupBy("day").agg(F.bool_or("asked").alias("asked"), *[F.sum(n).alias(n) for n in names])
    return (per_day.select("day", "asked", *[F.sum(n).over(until).alias(n) for n in names]).where("asked")
            .select(run_of_day(F.col("day")).alias("stat_id"), *names, load_time(F.col("day")).alias("load_datetime"),
                    run_of_day(F.col("day")).alias(RUN)))


def load_time(day: Column) -> Column:
    """A day is loaded when it is over."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def load_days(wh: Warehouse, responses: DataFrame, pages: DataFrame, prior: DataFrame,
              link_prefix: str = DEFAULTS.link_prefix, until: date | None = None) -> None:
    """Loads every day after the last finished one, up to ``until``.

    A store-A response belongs to the day it landed on, a store-B page to the
    day it was fetched on.  A new warehouse starts from the ``prior`` games.
    """
    responses = responses.withColumn(DAY, F.to_date("landed_at"))
    pages = pages.withColumn(DAY, F.to_date("fetched_at"))
    for store in loads.STORES:
        loads.seed_final(wh, prior, store)
    done, wanted = last_day(wh), F.lit(True)
    if done:
        wanted = wanted & (F.col(DAY) > date_lit(done))
    if until:
        wanted = wanted & (F.col(DAY) <= date_lit(until))
    days = responses.where(wanted).select(DAY).union(pages.where(wanted).select(DAY)).distinct().checkpoint()
    bounds = days.agg(F.min(DAY), F.max(DAY)).first()
    if bounds[0] is None:
        return

    views = StoreViews(wh.spark, None, DEFAULTS.with_(link_prefix=link_prefix), responses.where(wanted), pages.where(wanted), by_day=True)
    with views.materialized(new_run_dir(wh.spark, "flattened")):
        _load(wh, views, days, *bounds)


def _load(wh: Warehouse, views: StoreViews, days: DataFrame, first: date, last: date) -> None:
    """Loads the ``days`` from ``first`` to ``last`` from their flattened records."""
    run, time = run_of_day(F.col(DAY)), load_time(F.col(DAY))
    audits = []
    for store in loads.STORES:
        accepted = loads.lineage_stamp(loads.accepted_conformed(views, store), store, run, time)
        wh.write_runs(loads.staging_table(store), accepted.withColumn(RUN, run))
        day = F.col(DAY)
        new = day.between(date_lit(first), date_lit(last))
        staged = wh.read(loads.staging_table(store)).withColumn(DAY, day_of_run(F.col(RUN))).where(new)
        stored = stored_games(wh, store).where(day.isNull() | (day < date_lit(first)))
        matches = loads.stored_matches(staged, stored).checkpoint()
        inserted = first_come(loads.absent_rows(compare.key_dedup(staged, (DAY,)), matches))
        loads.write_final(wh, store, inserted, None)

        met = matches.unionByName(inserted.select(matches.columns))
        errors = loads.error_rows(views, store, run, time, staged, met)
        wh.write_runs("etl_errors", errors.withColumn(RUN, F.concat(run, F.lit(f":{store}"))))
        failed = wh.read("etl_errors").where(F.col("error_message").startswith("invalid:") & F.col(RUN).endswith(f":{store}"))
        failed = failed.withColumn(DAY, day_of_run(F.col(RUN))).where(new).groupBy(DAY).agg(F.count(F.lit(1)).alias("records_failed"))
        loaded = inserted.groupBy(DAY).agg(F.count(F.lit(1)).alias("records_loaded"))
        audits.append(days.join(loaded, DAY, "left").join(failed, DAY, "left").select(
            F.concat(run, F.lit(f":{store}")).alias("load_id"), time.alias("load_start_time"),
            F.lit("success").alias("load_status"), F.coalesce("records_loaded", F.lit(0)).alias("records_loaded"),
            F.coalesce("records_failed", F.lit(0)).alias("records_failed")))
    wh.write_runs("game_statistics", day_statistics(wh, days))
    ended = ts_lit(datetime.now(timezone.utc).replace(tzinfo=None))
    audit = audits[0].unionByName(audits[1]).withColumn("load_end_time", F.greatest(ended, "load_start_time"))
    wh.write_run("data_load_metadata", audit, f"{_PREFIX}{first}-{last}")
