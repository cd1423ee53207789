"""Run parameters and the working-folder convention.

Nothing here reads the clock: the as-of date, load id and load time of a run
are explicit parameters, so reruns are reproducible.  The defaults describe
the daily run that closes the landing window ending on 2026-06-01.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Prefix of store-A game links; store B supplies its own links.
STEAM_LINK_PREFIX = "https://shop-a.example.invalid/app/"

# Page size of the store-B catalog service.
GOG_PAGE_SIZE = 48


@dataclass(frozen=True)
class RunSettings:
    """Parameters shared by the jobs of one daily run."""

    as_of: date = date(2026, 6, 1)
    load_id: str = "load-2026-06-01"
    load_time: datetime = datetime(2026, 6, 1, 6, 0, 0)
    link_prefix: str = STEAM_LINK_PREFIX
    stat_id: str = "stats-2026-06-01"
    strict: bool = False
    #: Recorded start of a load; the load time if not given.
    load_start: datetime | None = None
    #: Folder of the tables and stream checkpoints that later runs go on with; a new one for each run if not given.
    root: str | None = None

    def with_(self, **kw) -> "RunSettings":
        return replace(self, **kw)


DEFAULTS = RunSettings()


def date_lit(d: date | Column) -> Column:
    """A date as a column; a column, such as the day of each row, stays as it is."""
    return d if isinstance(d, Column) else F.lit(d.isoformat()).cast("date")


def ts_lit(t: datetime | Column) -> Column:
    """A timestamp without time zone, independent of the session zone; a column stays as it is."""
    return t if isinstance(t, Column) else F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints of this library.

    On a cluster this is ``spark.checkpoint.dir`` (shared storage).  Only a
    local session without that setting gets a fresh temporary folder, which
    is then also registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="catalog-engine-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, under the shared work root."""
    return f"{work_root(spark)}/catalog_engine/{name}-{uuid.uuid4().hex[:12]}"
