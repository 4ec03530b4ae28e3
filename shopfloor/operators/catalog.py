"""Listings and traceability: machines, devices, codes and actions, the paged
defect listing, and material-batch traces.

Top-k pages use a ranking filter that Spark applies as a per-group limit
before the shuffle; page totals come from a separate aggregate instead of an
unbounded window, so a large tenant is never buffered whole in one task.
Dimension lookups join after the limit, on the few kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.text import norm_batch
from shopfloor.sources.tables import in_range, live, live_defects, once_per_id


def _lookup(df: DataFrame, key: str, **cols: str) -> DataFrame:
    return df.select(F.col("id").alias(key), *[F.col(src).alias(dst) for dst, src in cols.items()])


def live_machines(machines: DataFrame) -> DataFrame:
    """Live machines of every factory, ranked by code then id."""
    m = live(machines).filter(F.col("factory_id").isNotNull())
    w = Window.partitionBy("factory_id").orderBy("code", "id")
    return m.select(
        "factory_id", F.row_number().over(w).cast("int").alias("rank"), F.col("id").alias("machine_id"), "code",
        "name", "location", "is_active",
    )


def device_catalog(devices: DataFrame, machines: DataFrame) -> DataFrame:
    """Live devices with their machine's code and name when attached."""
    d = live(devices).filter(F.col("factory_id").isNotNull())
    m = _lookup(machines, "machine_id", machine_code="code", machine_name="name")
    return d.join(m, "machine_id", "left").select(
        F.col("id").alias("device_id"), "factory_id", "name", "device_type", "serial_number", "location",
        "is_active", "machine_id", "machine_code", "machine_name",
    )


def defect_code_catalog(codes: DataFrame) -> DataFrame:
    """Live defect codes per factory, ranked by code then id."""
    c = live(codes).filter(F.col("factory_id").isNotNull())
    w = Window.partitionBy("factory_id").orderBy("code", "id")
    return c.select(
        "factory_id", F.row_number().over(w).cast("int").alias("rank"), F.col("id").alias("code_id"), "code",
        "description", "category_id",
    )


def action_catalog(actions: DataFrame) -> DataFrame:
    """Live corrective actions per factory, best rated first (unrated last)."""
    a = live(actions).filter(F.col("factory_id").isNotNull())
    w = Window.partitionBy("factory_id").orderBy(F.desc_nulls_last("effectiveness_rating"), "id")
    return a.select(
        "factory_id", F.row_number().over(w).cast("int").alias("rank"), F.col("id").alias("action_id"),
        "description", "root_cause_id", "effectiveness_rating",
    )


def defect_details(defects: DataFrame, machines: DataFrame, codes: DataFrame, actions: DataFrame, start=None,
                   end=None, machine_id=None, status=None, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of live defects per factory, newest first, with dimension details and the total."""
    d = live_defects(defects, start, end)
    if machine_id is not None:
        d = d.filter(F.col("machine_id") == F.lit(machine_id))
    if status is not None:
        d = d.filter(F.col("status") == F.lit(status))
    totals = d.groupBy("factory_id").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("factory_id").orderBy(F.desc("defect_date"), F.desc_nulls_last("created_at"), F.desc("id"))
    page = d.withColumn("row_number", F.row_number().over(w).cast("int")).filter(
        (F.col("row_number") > offset) & (F.col("row_number") <= offset + limit)
    )
    page = page.join(totals, "factory_id", "inner")
    page = page.join(_lookup(machines, "machine_id", machine_code="code"), "machine_id", "left")
    page = page.join(_lookup(codes, "defect_code_id", defect_code="code"), "defect_code_id", "left")
    page = page.join(_lookup(actions, "corrective_action_id", corrective_action="description"),
                     "corrective_action_id", "left")
    return page.select(
        "factory_id", "row_number", F.col("total").cast("long"), "id", "defect_date", "shift", "machine_id",
        "machine_code", "defect_code", "root_cause_id", "corrective_action", "operator_id", "quantity_defective",
        "quantity_produced", "severity", "status",
    )


def batch_trace(runs: DataFrame, defects: DataFrame, machines: DataFrame, codes: DataFrame,
                actions: DataFrame) -> DataFrame:
    """Every defect linked to a run of a material batch, deleted defects included."""
    r = runs.filter(F.col("material_batch").isNotNull()).select(
        F.col("id").alias("production_record_id"), F.col("factory_id").alias("run_factory"),
        norm_batch().alias("material_batch"),
    )
    d = once_per_id(defects.filter(F.col("production_record_id").isNotNull()))
    j = d.join(r, "production_record_id", "inner")
    j = j.join(_lookup(machines, "machine_id", machine_code="code"), "machine_id", "left")
    j = j.join(_lookup(codes, "defect_code_id", defect_code="code"), "defect_code_id", "left")
    j = j.join(_lookup(actions, "corrective_action_id", corrective_action="description"),
               "corrective_action_id", "left")
    return j.select(
        F.col("run_factory").alias("factory_id"), "material_batch", "production_record_id",
        F.col("id").alias("defect_id"), "machine_id", "machine_code", "operator_id", "quantity_defective",
        "defect_code", "corrective_action", F.col("created_at").alias("linked_at"),
        F.col("deleted_at").isNotNull().alias("defect_deleted"),
    )


def batch_link_counts(runs: DataFrame, defects: DataFrame, k: int = 100) -> DataFrame:
    """Newest ``k`` batches per factory with run and defect-link counts (zero included)."""
    r = live(runs).filter(F.col("factory_id").isNotNull() & F.col("material_batch").isNotNull()).select(
        F.col("id").alias("production_record_id"), "factory_id", norm_batch().alias("material_batch"),
        "production_date",
    )
    links = once_per_id(defects.filter(F.col("production_record_id").isNotNull())).groupBy(
        "production_record_id"
    ).agg(F.count(F.lit(1)).alias("_links"))
    j = r.join(links, "production_record_id", "left")
    agg = j.groupBy("factory_id", "material_batch").agg(
        F.count(F.lit(1)).alias("run_count"), F.max("production_date").alias("last_date"),
        F.coalesce(F.sum("_links"), F.lit(0)).cast("long").alias("link_count"),
    )
    w = Window.partitionBy("factory_id").orderBy(F.desc("last_date"), "material_batch")
    agg = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return agg.select("factory_id", "rank", "material_batch", "run_count", "last_date", "link_count")
