"""Readers of the landed tables of a tables folder.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet`` read with
its declared schema, so a drifting writer cannot silently change types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_engine.sources import schemas

_SCHEMAS = {
    "steam_responses": schemas.STEAM_RESPONSES,
    "gog_pages": schemas.GOG_PAGES,
    "gog_landings": schemas.GOG_LANDINGS,
    "submissions": schemas.SUBMISSIONS,
    "searches": schemas.SEARCHES,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "prior_games": schemas.PRIOR_GAMES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def steam_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "steam_responses")


def gog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "gog_pages")


def gog_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "gog_landings")


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "submissions")


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "searches")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "lookup_requests")


def prior_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "prior_games")


def stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a stream of files arriving in ``folder``, read with
    the table's declared schema."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, landing: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """The stream of a landing folder, or else of the table itself.

    The table may be one file or a folder of files; a stream takes a single
    file only by a pattern.
    """
    return stream(spark, landing or f"{tables_dir.rstrip('/')}/{name}[.]parquet", name, max_files)
