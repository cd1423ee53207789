"""Cross-store game catalog reconciliation on Spark.

The package reads landed store responses (store A: one app-details JSON
document per app id; store B: catalog pages of up to 48 products), cleans and
validates them, loads them into idempotent Parquet tables with error and audit
trails, and compares the two catalogs to show which games are sold in both
stores and which are exclusive to one.

Layout:

* ``functions``  -- Column -> Column expressions (prices, dates, JSON types).
* ``sources``    -- declared schemas, readers of landed tables, live fetchers.
* ``operators``  -- DataFrame -> DataFrame steps (flatten, filter, dedup,
  validate, compare, catalog and search reports).
* ``plans``      -- batch jobs that write tables (daily loads, refreshes).
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one ``(spark, tables_dir)`` entry point per report or job.
"""

__version__ = "0.1.0"
