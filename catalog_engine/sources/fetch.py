"""Live fetchers of both stores, landing raw responses as Parquet.

Requests run inside tasks (``mapInPandas``); the number of partitions of
the request table bounds how many run at once.  The transport is a plain
function ``(url) -> (status, body)`` so tests and replays can stand in for
the network; the default uses ``urllib``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.settings import GOG_PAGE_SIZE
from catalog_engine.plans.warehouse import run_folder
from catalog_engine.sources import schemas

Transport = Callable[[str], tuple[int, "str | None"]]

# URL templates are deployment settings: the app-details service takes
# ``{app_id}``; the catalog service takes ``{limit}`` and ``{page}`` and must
# return games in alphabetical order (pages of 48).


def http_transport(timeout: float = 30.0) -> Transport:
    def get(url: str) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except OSError:
            return 0, None
    return get


def _fetch(key: str, url_of: Callable[[object], str], transport: Transport, landing_prefix: str):
    def run(batches: Iterator) -> Iterator:
        from datetime import datetime, timezone

        import pandas as pd
        for pdf in batches:
            out = []
            for k in pdf[key]:
                fetched = datetime.now(timezone.utc).replace(tzinfo=None)
                status, body = transport(url_of(k))
                landed = datetime.now(timezone.utc).replace(tzinfo=None)
                name = f"{landing_prefix}/{fetched:%Y-%m-%d}/{key}_{k}.json"
                out.append((k, status, body, fetched, landed, name))
            yield pd.DataFrame(out, columns=[key, "status", "body", "fetched_at", "landed_at", "file_name"])
    return run


def fetch_app_details(app_ids: DataFrame, url: str, transport: Transport | None = None,
                      concurrency: int = 4) -> DataFrame:
    """One app-details response per distinct ``app_id``, in the landed
    store-A schema; at most ``concurrency`` requests run at once."""
    t = transport or http_transport()
    ids = app_ids.select(F.col("app_id").cast("string")).distinct().repartition(concurrency)
    return ids.mapInPandas(_fetch("app_id", lambda a: url.format(app_id=a), t, "landing/steam"),
                           schemas.STEAM_RESPONSES)


def fetch_catalog_pages(pages: DataFrame, url: str, transport: Transport | None = None,
                        concurrency: int = 4, page_size: int = GOG_PAGE_SIZE) -> DataFrame:
    """One catalog page response per planned ``page`` (see
    ``operators.gog.page_plan``), in the landed store-B schema."""
    t = transport or http_transport()
    planned = pages.select(F.col("page").cast("bigint")).distinct().repartition(concurrency)
    fetched = planned.mapInPandas(
        _fetch("page", lambda p: url.format(limit=page_size, page=p), t, "landing/gog"),
        "page bigint, status int, body string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
        "file_name string")
    return fetched.select(*[f.name for f in schemas.GOG_PAGES.fields])


def recorded_answers(table: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Answers requests from landed rows instead of a live service.

    The answer to a ``key`` is its latest row as it was landed, whatever its
    status; among rows fetched at the same time the smallest file name, status
    and body decide.  A key without a row is answered with status 404.
    """
    latest = Window.partitionBy(key).orderBy(F.desc("fetched_at"), F.asc("file_name"), F.asc("status"), F.asc_nulls_last("body"))
    answers = table.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n")

    def answer(requests: DataFrame) -> DataFrame:
        found = requests.select(key).distinct().join(answers, key, "left")
        return found.withColumn("status", F.coalesce("status", F.lit(404))).select(table.columns)
    return answer


def land(responses: DataFrame, folder: str, run_id: str) -> None:
    """Lands fetched responses under ``folder/run_id=<run_id>``.

    Fetching is not repeatable (the service answers anew), so the responses
    are written once per run id; rerunning the landing of a run replaces that
    run's folder instead of adding its rows twice.  Readers take the whole
    folder; exact repeats across runs are removed by the dedups.
    """
    responses.write.mode("overwrite").parquet(f"{folder}/{run_folder(run_id)}")
