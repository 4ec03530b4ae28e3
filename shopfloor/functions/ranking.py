"""Exact per-group selection of the ``k`` first rows, with ``k`` varying by group.

A plain ``row_number`` over a group sorts the whole group in one task, which
breaks down when one group holds a large share of the rows. Here the rows are
first counted per ``(group, bucket)`` where the bucket is a coarse,
order-preserving key (map-side combined, so the shuffle carries only counts).
A running count over the few buckets of each group finds the bucket where the
cut falls; only the rows of that single bucket are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_k_per_group(df: DataFrame, group: list[str], bucket: Column, order: list[Column], k: DataFrame,
                      flag: str = "selected") -> DataFrame:
    """Add boolean ``flag``: whether the row is among the first ``k`` of its group by ``order``.

    ``bucket`` must be non-decreasing along ``order``. ``k`` holds the group
    columns and an integer column ``k``; groups missing from it select nothing.
    """
    d = df.withColumn("_bucket", bucket)
    counts = d.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_cnt").over(running)).join(k.select(*group, "k"), group, "inner")
    counts = counts.withColumn("_before", F.col("_cum") - F.col("_cnt")).select(*group, "_bucket", "_before", "_cum", "k")
    d = d.join(counts, group + ["_bucket"], "left")
    whole_in = F.col("_cum") <= F.col("k")
    boundary = (F.col("_before") < F.col("k")) & (F.col("_cum") > F.col("k"))
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order)
    ranked = d.filter(boundary).withColumn("_r", F.row_number().over(inner))
    ranked = ranked.withColumn(flag, F.col("_r") <= F.col("k") - F.col("_before")).drop("_r")
    rest = d.filter(~F.coalesce(boundary, F.lit(False))).withColumn(flag, F.coalesce(whole_in, F.lit(False)))
    return rest.unionByName(ranked).drop("_bucket", "_before", "_cum", "k")


def number_rows(df: DataFrame, group: list[str], order: list[str], bucket: Column, name: str = "_rn") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order``, without a whole-group window.

    ``bucket`` must be non-decreasing along ``order`` (a day of the timestamp
    being ordered, say). Rows are numbered within ``(group, bucket)`` and
    shifted by the number of rows in the group's earlier buckets, taken from a
    small per-bucket count table.
    """
    d = df.withColumn("_nb", bucket)
    counts = d.groupBy(*group, "_nb").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    inner = Window.partitionBy(*group, "_nb").orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(inner)).join(offsets, group + ["_nb"], "inner")
    return d.withColumn(name, F.col("_local") + F.col("_off")).drop("_nb", "_local", "_off")
