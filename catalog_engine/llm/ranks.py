"""Ranks within groups of any size, computed without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, key: str, order: list[str], name: str, shares: int | None = None,
              progress: Column | None = None) -> DataFrame:
    """Adds ``name``: the row's place (from 0) among the rows of its ``key``.

    Each group is dealt over ``shares`` parts by a hash of the ``order``
    columns; rows are numbered within a part, and the sizes of the parts
    before it are added.  So a key that holds a third of all rows is numbered
    by many tasks.  The order within a key is that of (part, ``order``): fixed
    for given rows, but not sorted by ``order`` alone.  With ``progress``, a
    number from 0 to 1 that rises with ``order``, the parts are ranges of it and
    the order is that of ``order``.  ``df`` is read twice and must give the same
    rows each time.
    """
    spark = df.sparkSession
    shares = shares or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(*order), F.lit(shares)) if progress is None else F.floor(progress * shares)
    dealt = df.withColumn("_part", part)
    sizes = dealt.groupBy(key, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col(key).alias("_key"), F.col("_part").alias("_share"),
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_part").orderBy(*order)
    return (dealt.withColumn("_row", F.row_number().over(within))
            .join(sizes, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_share")))
            .withColumn(name, (F.col("_before") + F.col("_row") - 1).cast("long"))
            .drop("_part", "_row", "_key", "_share", "_before"))
