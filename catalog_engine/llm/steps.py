"""Cuts long jobs into steps that leave nothing behind on the executors' disks."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df`` from a checkpoint, with the shuffle files of earlier steps released.

    Spark deletes shuffle files once the driver has collected the plans that
    refer to them.  A driver with a large heap may not do so for half an hour,
    while the files of steps that nobody reads again fill the disks; so it is
    asked to after each step.
    """
    jvm, out = df.sparkSession.sparkContext._jvm, df.checkpoint()
    del df  # it refers to the plan that has run
    gc.collect()
    jvm.System.gc()
    return out
