"""Daily store loads: staging, insert-if-absent, error rows and audit rows.

A load of one store:

1. cleans and validates the landed extract (``StoreViews``);
2. appends the accepted rows, stamped with lineage, to the store's staging
   table (partition ``run_id = load_id``);
3. keeps one staged row per KEY (lowest game id) and inserts it into the
   final table unless that table already holds its KEY (NULL equal to NULL)
   or its game id -- stored rows, and so stored prices, never change;
4. writes one error row per skipped or rejected record and one audit row.

Every write replaces only the partition of its own run, so a rerun with the
same load id writes the same rows again instead of adding them.  Counts in
the audit row are observed on the writes themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from catalog_engine.operators import compare, gog, steam
from catalog_engine.operators.compare import KEY
from catalog_engine.plans.stores import DAY, StoreViews
from catalog_engine.plans.warehouse import Warehouse
from catalog_engine.settings import RunSettings, ts_lit
from catalog_engine.sources import schemas

STORES = (steam.STORE, gog.STORE)
PRIOR_RUN = "prior"

FINAL_OUTPUT = ["game_id", "game_title", "developer", "publisher", "game_release_date",
                "final_price", "stage_record_loaded_datetime"]


def staging_table(store: str) -> str:
    return f"{store}_games_staging"


def final_table(store: str) -> str:
    return f"{store}_games"


# lineage and staging --------------------------------------------------------

def record_id(load_id: str | Column, store: str, record: str = "game_id") -> Column:
    """Stable record id of (load id, store, and the column that tells the records of a load apart)."""
    return F.sha2(F.to_json(F.struct(F.lit(load_id).alias("l"), F.lit(store).alias("s"),
                                     F.col(record).alias("g"))), 256)


def lineage_stamp(conformed: DataFrame, store: str, load_id: str | Column, load_time: datetime | Column,
                  record: str = "game_id") -> DataFrame:
    """Adds record id, load time and the landed file of each conformed row."""
    return conformed.withColumns({
        "stage_record_id": record_id(load_id, store, record),
        "stage_record_loaded_datetime": ts_lit(load_time),
        "stage_record_filename": F.col("file_name"),
    })


def staging_append(wh: Warehouse, store: str, conformed: DataFrame, load_id: str,
                   load_time: datetime, record: str = "game_id") -> DataFrame:
    """Appends a conformed batch to the store's staging table; the same load
    id replaces its earlier rows instead of adding them again.  Returns the
    rows as stored."""
    wh.write_run(staging_table(store), lineage_stamp(conformed, store, load_id, load_time, record), load_id)
    return wh.read_run(staging_table(store), load_id)


# insert-if-absent ----------------------------------------------------------

def _key_match(a: str, b: str, null_safe: bool) -> Column:
    cond = F.lit(True)
    for k in KEY:
        l, r = F.col(f"{a}.{k}"), F.col(f"{b}.{k}")
        cond = cond & (l.eqNullSafe(r) if null_safe else (l == r))
    return cond


def stored_matches(batch: DataFrame, final: DataFrame) -> DataFrame:
    """Id and KEY (and load day) of the stored rows that share a game id or a
    KEY (NULL equal to NULL) with the batch.

    A final table only grows while a day's batch stays small, so the batch is
    sent to the table: Spark broadcasts it where it is small enough and then
    reads the table in place.
    """
    f = final.select("game_id", *KEY, *[c for c in final.columns if c == DAY])
    by_key = f.alias("f").join(batch.select(*KEY).alias("c"), _key_match("f", "c", True), "left_semi")
    return f.join(batch.select("game_id"), "game_id", "left_semi").unionByName(by_key)


def absent_rows(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Candidates whose KEY (NULL equal to NULL) and game id are both new to
    the store's final table, of which ``matches`` holds the rows that matter."""
    keys, ids = matches.select(*KEY), matches.select("game_id")
    by_key = candidates.alias("c").join(keys.alias("f"), _key_match("c", "f", True), "left_anti")
    return by_key.join(ids, "game_id", "left_anti")


def insert_rows(staged: DataFrame, matches: DataFrame) -> DataFrame:
    """Staged rows to insert: one per KEY (lowest game id), absent from the final table."""
    return absent_rows(compare.key_dedup(staged), matches)


def write_final(wh: Warehouse, store: str, rows: DataFrame, run_id: str | None) -> None:
    """Writes games into the store's final table, under ``run_id`` or the run of each row."""
    linked = rows.withColumnRenamed("store_link", f"{store}_link")
    if run_id is None:
        wh.write_runs(final_table(store), linked)
    else:
        wh.write_run(final_table(store), linked, run_id)


def id_conflicts(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Current rows whose game id is stored but whose KEY differs from every
    stored KEY of that id.  Returns game_id, current_title, stored_title
    (the smallest stored title).  Where both sides have load days, rows are
    compared with what earlier days stored."""
    per = [c for c in current.columns if c == DAY and c in stored.columns]
    c = current.select("game_id", *KEY, *per).alias("c")
    s = stored.select("game_id", *KEY, *per).alias("s")
    on = F.col("c.game_id") == F.col("s.game_id")
    for day in per:
        on = on & (F.col(f"s.{day}").isNull() | (F.col(f"s.{day}") < F.col(f"c.{day}")))
    return c.join(s, on).groupBy(F.col("c.game_id").alias("game_id"), *[F.col(f"c.{d}").alias(d) for d in per]).agg(
        F.bool_or(_key_match("c", "s", True)).alias("_same"),
        F.first(F.col("c.game_title")).alias("current_title"),
        F.min(F.col("s.game_title")).alias("stored_title"),
    ).where(~F.col("_same")).drop("_same")


# error rows ----------------------------------------------------------------

def _errors(rows: DataFrame, level: str, record: Column, message: Column, fingerprint: Column) -> DataFrame:
    return rows.select(F.lit(level).alias("error_level"), record.cast("string").alias("affected_record_id"),
                       message.alias("error_message"), fingerprint.alias("_fp"), *[c for c in rows.columns if c == DAY])


def _response_fp() -> Column:
    return F.to_json(F.struct("file_name", "fetched_at", "landed_at"))


def _page_fp() -> Column:
    return F.to_json(F.struct("file_name", "fetched_at", "page"))


def error_rows(views: StoreViews, store: str, load_id: str | Column, load_time: datetime | Column,
               staged: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """One row per skipped or rejected record of a store's load.

    ``error_id`` hashes the load id, the message, the record and the landed
    row it came from, plus an ordinal among identical landed rows, so it is
    unique and the same on every rerun.
    """
    parts: list[DataFrame] = []
    if store == steam.STORE:
        parts.append(_errors(steam.failed_responses(views.responses), "ERROR", F.col("app_id"),
                             F.lit("http_status"), _response_fp()))
        parts.append(_errors(views.steam_dropped, "WARNING", F.col("app_id"),
                             F.lit("no_data"), _response_fp()))
        parts.append(_errors(views.steam_flat.where(F.col("price").isNull()), "ERROR", F.col("app_id"),
                             F.lit("bad_price"), _response_fp()))
        parts.append(_errors(views.steam_checked.where(~F.col("is_valid")), "ERROR",
                             F.col("steam_game_id"), F.concat(F.lit("invalid:"), F.col("failed_field")),
                             F.col("steam_game_id").cast("string")))
    else:
        parts.append(_errors(views.pages.where(~F.coalesce(F.col("status") == 200, F.lit(False))),
                             "ERROR", F.col("page"), F.lit("http_status"), _page_fp()))
        parts.append(_errors(gog.unread_pages(views.pages), "ERROR", F.col("page"), F.lit("no_data"), _page_fp()))
        parts.append(_errors(views.gog_checked.where(~F.col("is_valid")), "ERROR", F.col("id"),
                             F.concat(F.lit("invalid:"), F.col("failed_field")), F.col("id")))
    if staged is not None and stored is not None:
        conflicts = id_conflicts(staged, stored)
        parts.append(_errors(conflicts, "WARNING", F.col("game_id"), F.lit("id_conflict"), F.col("game_id")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    ordinal = F.row_number().over(
        Window.partitionBy("error_message", "affected_record_id", "_fp", *views.per).orderBy("_fp"))
    return rows.withColumn("_ord", ordinal).select(
        F.sha2(F.to_json(F.struct(F.lit(load_id).alias("l"), F.lit(store).alias("s"), "error_message",
                                  "affected_record_id", "_fp", "_ord")), 256).alias("error_id"),
        "error_level", "affected_record_id", "error_message",
        ts_lit(load_time).alias("error_timestamp"),
        F.lit(store).alias("store"), *views.per,
    )


# the load ------------------------------------------------------------------

@dataclass(frozen=True)
class LoadResult:
    store: str
    load_id: str
    load_status: str
    records_loaded: int
    records_failed: int
    load_start_time: datetime
    load_end_time: datetime
    error_message: str | None = None

    @property
    def audit_id(self) -> str:
        return f"{self.load_id}:{self.store}"


def accepted_conformed(views: StoreViews, store: str) -> DataFrame:
    """Conformed rows of the cleaned extract that pass validation."""
    good = views.checked(store).where("is_valid")
    if store == steam.STORE:
        return steam.conform(good, views.settings.link_prefix, views.per)
    return gog.conform(good, views.per)


def seed_final(wh: Warehouse, prior: DataFrame, store: str) -> None:
    """Writes the previously loaded rows of ``store`` as the first run of the
    final table, unless they are there."""
    if not wh.has_run(final_table(store), PRIOR_RUN):
        write_final(wh, store, prior.where(F.col("store") == store), PRIOR_RUN)


def run_store_load(wh: Warehouse, views: StoreViews, store: str,
                   load_start: datetime | None = None) -> LoadResult:
    """Runs one store's daily load into ``wh`` and returns its audit row.

    A load that raises leaves a 'failure' audit row with the error message
    before the error propagates; its run partitions are replaced by the
    next attempt with the same load id.
    """
    s = views.settings
    start = load_start or s.load_time
    try:
        staged = staging_append(wh, store, accepted_conformed(views, store), s.load_id, s.load_time)
        matches = stored_matches(staged, wh.read(final_table(store), exclude_run=s.load_id)).checkpoint()

        inserted = Observation(f"inserted_{store}")
        write_final(wh, store, insert_rows(staged, matches).observe(inserted, F.count(F.lit(1)).alias("n")), s.load_id)

        failed = Observation(f"errors_{store}")
        errs = error_rows(views, store, s.load_id, s.load_time, staged, matches).observe(
            failed, F.count_if(F.col("error_message").startswith("invalid:")).alias("n"))
        wh.write_run("etl_errors", errs, f"{s.load_id}:{store}")
    except Exception as e:
        write_audit(wh, [LoadResult(store, s.load_id, "failure", 0, 0, start, max(_utc_now(), start),
                                    f"{type(e).__name__}: {e}")])
        raise

    end = max(_utc_now(), start)
    result = LoadResult(store, s.load_id, "success", int(inserted.get["n"]), int(failed.get["n"]), start, end)
    write_audit(wh, [result])
    return result


def write_audit(wh: Warehouse, results: list[LoadResult]) -> None:
    for r in results:
        row = wh.spark.createDataFrame(
            [(r.audit_id, r.load_start_time, r.load_end_time, r.load_status, r.records_loaded,
              r.records_failed, r.error_message)], schemas.LOAD_METADATA)
        wh.write_run("data_load_metadata", row, r.audit_id)


def final_after_load(wh: Warehouse, store: str) -> DataFrame:
    return wh.read(final_table(store)).select(*FINAL_OUTPUT)


def daily_load(wh: Warehouse, views: StoreViews, prior: DataFrame, store: str) -> DataFrame:
    """Seeds the final table from ``prior`` when new, runs the load and
    returns the final table after it."""
    seed_final(wh, prior, store)
    run_store_load(wh, views, store)
    return final_after_load(wh, store)


def _utc_now() -> datetime:
    """Wall-clock time of a write's end, UTC without zone (audit only)."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def failure_results(settings: RunSettings, message: str, start: datetime) -> list[LoadResult]:
    end = max(_utc_now(), start)
    return [LoadResult(st, settings.load_id, "failure", 0, 0, start, end, message) for st in STORES]


@dataclass(frozen=True)
class RunResult:
    loads: list[LoadResult]
    batch_valid: bool


def etl_run(wh: Warehouse, views: StoreViews, prior: DataFrame) -> RunResult:
    """Both store loads of one day, with the cross-store duplicate-id
    report and the batch verdict.  With ``strict`` settings and an invalid
    batch nothing but the audit rows is written."""
    from catalog_engine.operators import validation

    s = views.settings
    start = s.load_start or s.load_time
    seen = prior.select(F.col("game_id").alias("id"))
    verdict = validation.batch_verdict(views.steam_checked, views.gog_checked).first()
    batch_valid = bool(verdict["batch_valid"])
    if s.strict and not batch_valid:
        results = failure_results(s, "batch failed validation", start)
        write_audit(wh, results)
        return RunResult(results, batch_valid)
    wh.write_run("duplicate_ids", validation.duplicate_ids(views.batch_ids, seen), s.load_id)
    results = []
    for store in STORES:
        seed_final(wh, prior, store)
        results.append(run_store_load(wh, views, store, start))
    return RunResult(results, batch_valid)
