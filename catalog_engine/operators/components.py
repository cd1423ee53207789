"""Connected components of links between rows, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for links ``a``, ``b``.

    Each round gives every node the smallest label among itself and its
    neighbours and then that label's own label, so that chains shorten fast.
    Labels only fall; the rounds end when none changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("_at"), F.col("component").alias("_to"))
        after = (lower.join(jump, F.col("component") == F.col("_at"), "left")
                 .select("node", "old", F.least("component", "_to").alias("component")).checkpoint())
        if after.where("old <> component").isEmpty():
            return labels
        labels = after.select("node", "component")
