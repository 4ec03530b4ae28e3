"""Record loading and maintenance: validation with reasons, defaults, edit
requests merged into the defect table and their audit trail.

Validation is row-local plus lookups into small dimensions (broadcast by the
optimizer when their size allows). Edits are merged with aggregates ordered
by ``(submitted_at, edit_id)`` rather than replayed one by one: the final
value of a field is the value of the last applied edit that names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = ["low", "medium", "high", "critical"]
STATUSES = ["open", "in_progress", "resolved", "closed"]
SHIFTS = ["morning", "afternoon", "night"]
EVENT_TYPES = ["planned", "unplanned", "emergency", "inspection"]
DEVICE_TYPES = ["temperature", "vibration", "pressure", "humidity", "speed", "vision", "acoustic", "torque", "custom"]
QUALITY_FLAGS = ["good", "suspect", "bad", "missing"]
EDITABLE = ["status", "severity", "notes", "root_cause_id", "corrective_action_id"]
# Column order of a defect snapshot written after edits.
SNAPSHOT_COLUMNS = ["id", "factory_id", "production_record_id", "machine_id", "defect_code_id", "root_cause_id",
                    "corrective_action_id", "operator_id", "shift", "defect_date", "quantity_defective",
                    "quantity_produced", "severity", "status", "notes", "created_at", "updated_at", "deleted_at"]
ID_FIELDS = {"root_cause_id", "corrective_action_id"}


def reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the reason names whose check holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def _known(df: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Mark rows whose ``key`` names a ``dim`` row of the same factory."""
    d = dim.select(F.col("id").alias(key), F.col("factory_id").alias("_dim_factory"), F.lit(True).alias(flag))
    out = df.join(d, (df[key] == d[key]) & (df["factory_id"] == d["_dim_factory"]), "left")
    return out.drop(d[key]).drop("_dim_factory")


def validate_defects(defects: DataFrame, machines: DataFrame, codes: DataFrame) -> DataFrame:
    """Defect reports with defaults applied, ``accepted`` and ``reasons``; one row per id."""
    d = defects.dropDuplicates(["id"])
    d = d.withColumn("severity", F.coalesce("severity", F.lit("medium"))).withColumn(
        "status", F.coalesce("status", F.lit("open"))
    )
    d = _known(d, machines, "machine_id", "_machine_ok")
    d = _known(d, codes, "defect_code_id", "_code_ok")
    why = reasons(
        (F.col("factory_id").isNull(), "no_factory"),
        ((F.col("quantity_defective") < 0) | (F.col("quantity_produced") < 0), "negative_quantity"),
        (~F.col("severity").isin(SEVERITIES), "bad_severity"),
        (~F.col("status").isin(STATUSES), "bad_status"),
        (F.col("machine_id").isNotNull() & F.col("_machine_ok").isNull(), "unknown_machine"),
        (F.col("defect_code_id").isNotNull() & F.col("_code_ok").isNull(), "unknown_code"),
    )
    return d.withColumn("reasons", why).withColumn("accepted", F.size("reasons") == 0).drop("_machine_ok", "_code_ok")


def validate_runs(runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Production runs with ``accepted`` and ``reasons``; one row per id."""
    r = runs.dropDuplicates(["id"])
    r = _known(r, machines, "machine_id", "_machine_ok")
    quantities = ["planned_quantity", "actual_quantity", "planned_time_minutes", "actual_time_minutes",
                  "downtime_minutes"]
    negative = F.lit(False)
    for c in quantities:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    why = reasons(
        (F.col("factory_id").isNull(), "no_factory"),
        (F.col("shift").isNotNull() & ~F.col("shift").isin(SHIFTS), "bad_shift"),
        (F.col("machine_id").isNotNull() & F.col("_machine_ok").isNull(), "unknown_machine"),
        (negative, "negative_value"),
    )
    return r.withColumn("reasons", why).withColumn("accepted", F.size("reasons") == 0).drop("_machine_ok")


def validate_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Stored readings, one per id with its number of copies, ``accepted`` and ``reasons``."""
    cols = [c for c in readings.columns if c != "id"]
    r = readings.groupBy("id").agg(*[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).cast("int").alias("copies"))
    r = _known(r, devices, "device_id", "_device_ok")
    why = reasons(
        (F.col("factory_id").isNull(), "no_factory"),
        (F.col("device_id").isNull() | F.col("_device_ok").isNull(), "unknown_device"),
        (F.col("quality_flag").isNotNull() & ~F.col("quality_flag").isin(QUALITY_FLAGS), "bad_flag"),
    )
    return r.withColumn("reasons", why).withColumn("accepted", F.size("reasons") == 0).drop("_device_ok")


# --------------------------------------------------------------------------- edits


def _key(ts: str = "submitted_at", eid: str = "edit_id") -> Column:
    return F.struct(F.col(ts), F.col(eid))


def with_changes(edits: DataFrame) -> DataFrame:
    """Edits with the presence and value of every editable field, and whether each is a valid update by itself."""
    e = edits
    v = F.try_parse_json(F.col("changes"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    e = e.withColumn("_obj", is_object)
    for f in EDITABLE:
        node = F.try_variant_get(v, f"$.{f}", "variant")
        e = e.withColumn(f"has_{f}", F.col("_obj") & node.isNotNull())
        kind = "bigint" if f in ID_FIELDS else "string"
        e = e.withColumn(f"val_{f}", F.when(F.col(f"has_{f}"), F.try_variant_get(v, f"$.{f}", kind)))
    bad_status = F.col("has_status") & (F.col("val_status").isNull() | ~F.col("val_status").isin(STATUSES))
    bad_severity = F.col("has_severity") & F.col("val_severity").isNotNull() & ~F.col("val_severity").isin(SEVERITIES)
    return e.withColumn("_valid_update", (F.col("action") == "update") & F.col("_obj") & ~bad_status & ~bad_severity)


def parse_edits(edits: DataFrame, defects: DataFrame) -> DataFrame:
    """Edits of existing defects of the same factory, with field presence, values and validity.

    Adds ``_live_before``: whether the defect was still live when the edit came
    (not deleted originally and no earlier delete), and ``applied``.
    """
    base = defects.dropDuplicates(["id"]).select(
        F.col("id").alias("defect_id"), F.col("factory_id").alias("_defect_factory"),
        F.col("deleted_at").alias("_orig_deleted"),
    )
    e = edits.join(base, (edits["defect_id"] == base["defect_id"]) & (edits["factory_id"] == base["_defect_factory"]),
                   "inner").drop(base["defect_id"]).drop("_defect_factory")
    e = with_changes(e)
    deletes = e.filter((F.col("action") == "delete") & F.col("_orig_deleted").isNull()).groupBy("defect_id").agg(
        F.min(_key()).alias("_first_delete")
    )
    e = e.join(deletes, "defect_id", "left")
    live_then = F.col("_orig_deleted").isNull() & (F.col("_first_delete").isNull() | (_key() < F.col("_first_delete")))
    e = e.withColumn("_live_before", live_then)
    return e.withColumn("applied", F.col("_valid_update") & F.col("_live_before"))


def apply_defect_edits(defects: DataFrame, edits: DataFrame) -> DataFrame:
    """The defect table after all edit and delete requests, one row per defect id."""
    d = defects.dropDuplicates(["id"])
    e = parse_edits(edits, defects)
    upd = e.filter(F.col("applied"))
    named = F.lit(False)
    for f in EDITABLE:
        named = named | F.col(f"has_{f}")
    aggs = [
        F.max_by(F.struct(F.col(f"val_{f}").alias("v")), F.when(F.col(f"has_{f}"), _key())).alias(f"_new_{f}")
        for f in EDITABLE
    ]
    aggs += [F.count_if(F.col(f"has_{f}")).alias(f"_n_{f}") for f in EDITABLE]
    aggs.append(F.max(F.when(named, F.col("submitted_at"))).alias("_updated"))
    changes = upd.groupBy("defect_id").agg(*aggs)
    firsts = e.select("defect_id", "_first_delete").dropDuplicates(["defect_id"])
    changes = changes.join(firsts, "defect_id", "full")
    out = d.join(changes, d["id"] == changes["defect_id"], "left")
    cols = []
    for c in SNAPSHOT_COLUMNS:
        if c in EDITABLE:
            cols.append(F.when(F.coalesce(F.col(f"_n_{c}"), F.lit(0)) > 0, F.col(f"_new_{c}.v").cast(d.schema[c].dataType))
                        .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce("_updated", "updated_at").alias(c))
        elif c == "deleted_at":
            cols.append(F.when(F.col("deleted_at").isNull(), F.col("_first_delete.submitted_at"))
                        .otherwise(F.col("deleted_at")).alias(c))
        else:
            cols.append(d[c])
    return out.select(*cols)


def defect_edit_history(defects: DataFrame, edits: DataFrame) -> DataFrame:
    """Audit rows for applied updates: submitted field names, all old values, the new values."""
    d = defects.dropDuplicates(["id"]).select(
        F.col("id").alias("defect_id"), *[F.col(f).cast("string").alias(f"_orig_{f}") for f in EDITABLE]
    )
    e = parse_edits(edits, defects).filter(F.col("applied"))
    named = F.lit(False)
    for f in EDITABLE:
        named = named | F.col(f"has_{f}")
    e = e.filter(named).join(d, "defect_id", "left")
    before = Window.partitionBy("defect_id").orderBy("submitted_at", "edit_id").rowsBetween(Window.unboundedPreceding, -1)
    olds = []
    for f in EDITABLE:
        prev = F.last(F.when(F.col(f"has_{f}"), F.struct(F.col(f"val_{f}").cast("string").alias("v"))),
                      ignorenulls=True).over(before)
        e = e.withColumn(f"_prev_{f}", prev)
        olds.append(F.when(F.col(f"_prev_{f}").isNotNull(), F.col(f"_prev_{f}.v")).otherwise(F.col(f"_orig_{f}")))
    names = F.array_compact(F.array(*[F.when(F.col(f"has_{f}"), F.lit(f)) for f in EDITABLE]))
    old_map = F.map_from_arrays(F.array(*[F.lit(f) for f in EDITABLE]), F.array(*olds))
    entries = F.filter(
        F.array(*[F.when(F.col(f"has_{f}"), F.struct(F.lit(f).alias("k"), F.col(f"val_{f}").cast("string").alias("v")))
                  for f in EDITABLE]),
        lambda x: x.isNotNull(),
    )
    return e.select(
        "edit_id", "defect_id", "factory_id", "user_id", F.col("submitted_at").alias("changed_at"),
        names.alias("field_names"), old_map.alias("old_values"), F.map_from_entries(entries).alias("new_values"),
    )


# --------------------------------------------------------------------------- bulk loads and tombstones

# Values a new row takes when the field is not supplied, per table.
LOAD_DEFAULTS = {
    "defect_records": {"severity": "medium", "status": "open"},
    "maintenance_events": {"event_type": "planned"},
    "production_batches": {"status": "in_production"},
    "iot_devices": {"device_type": "custom", "is_active": True},
    "digital_assets": {"status": "active"},
    "defect_categories": {"severity_level": "medium"},
}


def with_defaults(rows: DataFrame, defaults: dict, today_columns: tuple[str, ...] = (), today=None) -> DataFrame:
    """Fill null fields with their defaults; ``today_columns`` default to ``today`` (a date)."""
    out = rows
    for col, value in defaults.items():
        if col in out.columns:
            out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(out.schema[col].dataType)))
    for col in today_columns:
        if col in out.columns and today is not None:
            out = out.withColumn(col, F.coalesce(F.col(col), F.lit(today).cast("date")))
    return out


def validate_maintenance(events: DataFrame, machines: DataFrame, users: DataFrame) -> DataFrame:
    """Maintenance events with defaults applied, ``accepted`` and ``reasons``; one row per id.

    Open events and missing costs are fine. A technician may belong to another factory.
    """
    e = with_defaults(events.dropDuplicates(["id"]), LOAD_DEFAULTS["maintenance_events"])
    e = _known(e, machines, "machine_id", "_machine_ok")
    people = users.select(F.col("id").alias("_person")).distinct()
    e = e.join(people, e["technician_id"] == people["_person"], "left")
    why = reasons(
        (F.col("factory_id").isNull(), "no_factory"),
        (F.col("machine_id").isNull(), "no_machine"),
        (F.col("machine_id").isNotNull() & F.col("_machine_ok").isNull(), "unknown_machine"),
        (~F.col("event_type").isin(EVENT_TYPES), "bad_type"),
        (F.col("technician_id").isNotNull() & F.col("_person").isNull(), "unknown_technician"),
    )
    return e.withColumn("reasons", why).withColumn("accepted", F.size("reasons") == 0).drop("_machine_ok", "_person")


def validate_devices(devices: DataFrame, machines: DataFrame) -> DataFrame:
    """Device registrations with defaults applied, ``accepted`` and ``reasons``; one row per id."""
    d = with_defaults(devices.dropDuplicates(["id"]), LOAD_DEFAULTS["iot_devices"])
    d = _known(d, machines, "machine_id", "_machine_ok")
    why = reasons(
        (F.col("factory_id").isNull(), "no_factory"),
        (~F.col("device_type").isin(DEVICE_TYPES), "bad_type"),
        (F.col("machine_id").isNotNull() & F.col("_machine_ok").isNull(), "unknown_machine"),
    )
    return d.withColumn("reasons", why).withColumn("accepted", F.size("reasons") == 0).drop("_machine_ok")


def append_with_defaults(table: DataFrame, rows: DataFrame, defaults: dict, today_columns: tuple[str, ...] = (),
                         today=None) -> DataFrame:
    """New rows with defaults, aligned to the table's columns (missing ones null), after the table's rows."""
    new = with_defaults(rows, defaults, today_columns, today)
    return table.unionByName(new, allowMissingColumns=True).select(*table.columns)


def soft_delete(table: DataFrame, tombstones: DataFrame, keep_earlier: bool = False) -> DataFrame:
    """Set ``deleted_at`` from ``(factory_id, id, deleted_at)`` tombstones.

    A row matches by tenant and id. With ``keep_earlier`` a row deleted before
    keeps its first stamp; otherwise the latest tombstone wins.
    """
    t = tombstones.groupBy("factory_id", "id").agg(F.max("deleted_at").alias("_stamp"))
    j = table.join(t, ["factory_id", "id"], "left")
    stamp = F.coalesce(F.col("deleted_at"), F.col("_stamp")) if keep_earlier else F.coalesce(
        F.col("_stamp"), F.col("deleted_at"))
    return j.withColumn("deleted_at", stamp).select(*table.columns)


# --------------------------------------------------------------------------- snapshots

def row_digest(columns: list[str]) -> Column:
    """Hash of a row. The hash of values skips nulls, so where they stand is hashed as well."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Rows that differ between two snapshots: ``key``, ``change``, ``changed_columns`` and the new row as ``row``.

    Snapshots have the same columns and each key once. Digests find the rows that differ, and only these are compared
    by column.
    """
    columns = [c for c in new.columns if c != key]
    a = old.select(key, row_digest(columns).alias("_old"))
    b = new.select(key, row_digest(columns).alias("_new"))
    differ = a.join(b, key, "full").filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(key)
    before = old.join(differ, key, "left_semi").select(key, F.struct(*columns).alias("_before"))
    after = new.join(differ, key, "left_semi").select(key, F.struct(*columns).alias("row"))
    both = before.join(after, key, "full")
    change = F.when(F.col("_before").isNull(), "added").when(F.col("row").isNull(), "removed").otherwise("changed")
    names = F.array_compact(F.array(*(F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in columns)))
    none = F.array().cast("array<string>")
    return both.select(key, change.alias("change"), F.when(change == "changed", names).otherwise(none).alias("changed_columns"), "row")


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The snapshot after ``changes``."""
    new = changes.filter("change != 'removed'").select(key, "row.*").select(*old.columns)
    return old.join(changes.select(key), key, "left_anti").select(*old.columns).unionByName(new)


BATCH_STATUSES = ["planned", "in_production", "completed", "quarantine", "rejected", "released"]
ASSET_STATUSES = ["active", "inactive", "updating", "error"]


def validate_registry_items(items: DataFrame, machines: DataFrame, load_date) -> DataFrame:
    """Material batches and digital assets with defaults applied, ``accepted`` and ``reasons``.

    Of accepted batches with one number in a factory, that with the smallest id counts; the others are duplicates.
    """
    i = items.filter(F.col("kind").isin("batch", "asset"))
    batch = F.col("kind") == "batch"
    fill = {"status": F.when(batch, "in_production").otherwise("active"), "production_date": F.when(batch, F.lit(load_date).cast("date")),
            "model_type": F.when(~batch, "simulation"), "parameters": F.when(~batch, "{}")}
    for name, value in fill.items():
        i = i.withColumn(name, F.coalesce(F.col(name), value))
    i = _known(i, machines, "machine_id", "_machine_ok")
    why = reasons(
        (F.col("factory_id").isNull(), "no_factory"),
        (~F.when(batch, F.col("status").isin(BATCH_STATUSES)).otherwise(F.col("status").isin(ASSET_STATUSES)), "bad_status"),
        (~batch & F.col("machine_id").isNotNull() & F.col("_machine_ok").isNull(), "unknown_machine"),
    )
    i = i.withColumn("reasons", why)
    first = i.filter(batch & (F.size("reasons") == 0)).groupBy("factory_id", "name").agg(F.min("id").alias("_first")).withColumn("kind", F.lit("batch"))
    i = i.join(first, ["kind", "factory_id", "name"], "left")
    i = i.withColumn("reasons", F.when(F.col("_first") < F.col("id"), F.array_append("reasons", F.lit("duplicate_number"))).otherwise(F.col("reasons")))
    return i.withColumn("accepted", F.size("reasons") == 0).select(*items.columns, "accepted", "reasons")
