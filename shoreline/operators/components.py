"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has the columns a and b, in either order. Returns node, label. Each round takes the
    smallest label among a node's neighbours and then that label's own label, which doubles the
    distance that labels travel. ``keep`` stores a table and reads it back, so a lost executor costs
    one round at most, and adaptive execution can split the links of a node that has very many.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        near = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "label")
        least = keep(near.union(labels).groupBy("node").agg(F.min("label").alias("label")))
        onward = least.select(F.col("node").alias("label"), F.col("label").alias("next"))
        # A label is itself a node with links, so every row finds its partner.
        jumped = keep(least.join(onward, "label").select("node", F.col("next").alias("label")))
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where("label != old")
        if changed.isEmpty():
            return jumped
        labels = jumped
