"""Table layout of the catalog warehouse.

Every table is a Parquet folder under one root.  Tables that receive rows
per run are partitioned by ``run_id``; a run overwrites its own partition
folder, so replaying a run replaces its own partition and never adds a
row twice.  Readers that must not see the current run (the insert-if-absent
anti join) filter that partition out, which partition pruning makes free.

Tables that each refresh replaces keep every version in a folder of its own.
Readers take the newest finished one, so a refresh that fails leaves the version
before in place.  Old versions are not deleted.

One writer per table is assumed: an anti join plus an append is not a
transaction.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_engine.sources import schemas

RUN = "run_id"
#: The run that holds no rows but makes a new table readable.
CREATED_RUN = "created"
VERSION = "version"


def run_folder(run_id: str) -> str:
    """The partition folder of a run, escaped as Spark reads it."""
    return f"{RUN}={quote(run_id, safe=' ')}"


_CHECK = [
    T.StructField("submission_id", T.LongType()), T.StructField("store", T.StringType()),
    T.StructField("game_id", T.StringType()), T.StructField("verdict", T.StringType()),
    T.StructField("differing", T.ArrayType(T.StringType()))]

_TABLES = {
    "steam_games_staging": schemas.STAGING,
    "gog_games_staging": schemas.STAGING,
    "steam_games": schemas.STEAM_GAMES,
    "gog_games": schemas.GOG_GAMES,
    "etl_errors": T.StructType(list(schemas.ETL_ERRORS.fields) + [T.StructField("store", T.StringType())]),
    "data_load_metadata": schemas.LOAD_METADATA,
    "game_statistics": schemas.GAME_STATISTICS,
    "user_search_logs": schemas.USER_SEARCH_LOGS,
    "duplicate_ids": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("n", T.LongType()),
        T.StructField("seen_before", T.BooleanType())]),
    "submission_verdicts": T.StructType([
        T.StructField("submission_id", T.LongType()), T.StructField("store_norm", T.StringType()),
        T.StructField("game_id", T.StringType()), T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType())]),
    "submission_checks": T.StructType(_CHECK),
    "submission_quarantine": T.StructType([
        *_CHECK, T.StructField("payload", T.StringType()), T.StructField("user_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType())]),
}


#: The tables that other systems read, and the columns in them that only tell how rows are stored.
DECLARED_TABLES = ["steam_games_staging", "gog_games_staging", "steam_games", "gog_games", "game_data",
                   "data_load_metadata", "etl_errors", "game_statistics", "user_search_logs"]
STORAGE_COLUMNS = (RUN, VERSION, "store")


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(RUN, T.StringType())])


def as_declared(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in their order and types; those that ``rows`` lacks are null."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


@dataclass(frozen=True)
class Warehouse:
    """The tables of one deployment, rooted at ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def schema(self, table: str) -> T.StructType:
        return _TABLES[table]

    def create(self) -> "Warehouse":
        """Creates every table that does not exist yet, so that readers
        outside this library find them (the library itself reads a missing
        table as empty)."""
        for name, schema in _TABLES.items():
            if not self.exists(name):
                self.write_run(name, self.spark.createDataFrame([], schema), CREATED_RUN)
        if self.newest("game_data") is None:
            self.replace("game_data", self.spark.createDataFrame([], schemas.GAME_DATA))
        return self

    def exists(self, table: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def read(self, table: str, exclude_run: str | None = None) -> DataFrame:
        """A run-partitioned table; a table never written reads as empty."""
        schema = _with_run(_TABLES[table])
        if self.exists(table):
            df = self.spark.read.schema(schema).parquet(self.path(table))
        else:
            df = self.spark.createDataFrame([], schema)
        if exclude_run is not None:
            df = df.where(F.col(RUN) != F.lit(exclude_run))
        return df

    def read_run(self, table: str, run_id: str) -> DataFrame:
        return self.read(table).where(F.col(RUN) == F.lit(run_id))

    def has_run(self, table: str, run_id: str) -> bool:
        """Whether a finished write of the run, even of no rows, is in the table."""
        return self.exists(f"{table}/{run_folder(run_id)}/_SUCCESS")

    def write_runs(self, table: str, rows: DataFrame) -> None:
        """Replaces the rows of every run that ``rows`` (with ``run_id``) brings rows for.

        Rows are dealt by run, and Spark splits large runs over several tasks.
        """
        out = as_declared(rows, _with_run(_TABLES[table])).hint("rebalance", F.col(RUN))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(self.path(table))

    def write_run(self, table: str, rows: DataFrame, run_id: str) -> None:
        """Replaces the rows of ``run_id`` in ``table`` with ``rows``, also when there are none."""
        out = as_declared(rows, _TABLES[table])
        out.write.mode("overwrite").parquet(f"{self.path(table)}/{run_folder(run_id)}")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Writes a new version of a whole table (no run column)."""
        rows.write.parquet(f"{self.path(name)}/{VERSION}={time.time_ns():020d}")

    def newest(self, name: str) -> str | None:
        """The folder of the newest finished version of a whole table."""
        jvm = self.spark.sparkContext._jvm
        finished = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{VERSION}=*/_SUCCESS")
        found = finished.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(finished)
        return max((f.getPath().getParent().toString() for f in found or []), default=None)

    def read_whole(self, name: str) -> DataFrame:
        """The newest finished version of a whole table."""
        folder = self.newest(name)
        if folder is None:
            raise FileNotFoundError(f"{self.path(name)} has no finished version")
        return self.spark.read.parquet(folder)
