"""Command line: run one job or report and write its result as Parquet.

    spark-submit --py-files catalog_engine.zip catalog_engine/__main__.py \\
        catalog_comparison /data/landed /data/out/catalog_comparison

``python -m catalog_engine --list`` prints the job names.  Parameters that
the jobs take as keywords can be given as ``--param name=value`` (dates as
yyyy-MM-dd).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime


def _job_names() -> list[str]:
    from catalog_engine import jobs

    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def _value(text: str):
    """``true``, ``false``, whole numbers, dates and times as such; anything else as text."""
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for read in (int, date.fromisoformat, datetime.fromisoformat):
        try:
            return read(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="catalog_engine", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword of the job")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(_job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out):
        parser.error("job, tables_dir and out are required")
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}")

    from pyspark.sql import SparkSession

    from catalog_engine import jobs

    kwargs = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"catalog_engine {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in kwargs.items()})
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
