"""Connected components of a link table, on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in links ``(a, b)``.

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so a chain shortens by more than half per pass. Every
    pass is written to the shared folder; the loop ends when no label changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialise(both, "components")
    labels = materialise(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "components")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        after = materialise(step.join(jump, "component", "left").select("node", "before", F.least("component", F.coalesce("root", "component")).alias("component")), "components")
        labels = after.select("node", "component")
        if after.filter(F.col("before") != F.col("component")).isEmpty():
            return labels
