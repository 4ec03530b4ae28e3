"""Catalog, loading, ingest, edit and form jobs over a folder of factory tables.

Jobs with a "write" step store their tables under a fresh folder of the
shared directory (or ``out``) and return what was written. Validation jobs
write one table partitioned by ``accepted``: ``accepted=true`` is the clean
table and ``accepted=false`` the quarantine with reasons, from a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import catalog, forms, records
from shopfloor.plans.sqlparts import LIVE_DEFECTS
from shopfloor.session import run_dir
from shopfloor.sources import ingest
from shopfloor.sources.tables import Tables, live
from shopfloor.sources.writers import append_new, write_table


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or f"{run_dir(spark, job)}/{job}"


def live_machines_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.live_machines(Tables(spark, root).machines)


def device_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.device_catalog(t.iot_devices, t.machines)


def defect_code_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.defect_code_catalog(Tables(spark, root).defect_codes)


def action_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.action_catalog(Tables(spark, root).corrective_actions)


def defect_details_job(spark: SparkSession, root: str, start=None, end=None, machine_id=None, status=None,
                       limit: int = 50, offset: int = 0) -> DataFrame:
    t = Tables(spark, root)
    return catalog.defect_details(t.defect_records, t.machines, t.defect_codes, t.corrective_actions, start, end,
                                  machine_id, status, limit, offset)


def batch_trace_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.batch_trace(t.production_records, t.defect_records, t.machines, t.defect_codes,
                               t.corrective_actions)


def batch_link_counts_job(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    t = Tables(spark, root)
    return catalog.batch_link_counts(t.production_records, t.defect_records, k)


def load_defect_records_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate defect reports, fill defaults and write the defect table and its quarantine."""
    t = Tables(spark, root)
    checked = records.validate_defects(t.defect_records, t.machines, t.defect_codes)
    stored = write_table(checked, _out(spark, out, "defect_records"), partition_by=["accepted"])
    return stored.select("id", "factory_id", "severity", "status", "accepted", "reasons")


def _store_checked(checked: DataFrame, base: str, table: str) -> DataFrame:
    """Add accepted rows to ``table`` and the others to its quarantine, each id once; returns all checked rows."""
    checked = write_table(checked, f"{run_dir(checked.sparkSession, table)}/checked")
    append_new(checked.filter("accepted").drop("accepted", "reasons"), f"{base}/{table}", "id")
    append_new(checked.filter("NOT accepted").drop("accepted"), f"{base}/quarantine", "id")
    return checked


def load_maintenance_events_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate maintenance events, fill defaults and add them to the maintenance table or its quarantine."""
    t = Tables(spark, root)
    checked = records.validate_maintenance(t.maintenance_events, t.machines, t.users)
    stored = _store_checked(checked, _out(spark, out, "maintenance"), "maintenance_events")
    return stored.select("id", "factory_id", "event_type", "accepted", "reasons")


def load_devices_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate device registrations, fill defaults and add them to the device table or its quarantine."""
    t = Tables(spark, root)
    stored = _store_checked(records.validate_devices(t.iot_devices, t.machines), _out(spark, out, "devices"), "iot_devices")
    return stored.select("id", "factory_id", "device_type", "is_active", "accepted", "reasons")


def load_registry_items_job(spark: SparkSession, root: str, out: str | None = None, load_date="2024-04-01") -> DataFrame:
    """Validate material batches and digital assets, fill defaults and add them to their tables or the quarantine."""
    t = Tables(spark, root)
    base = _out(spark, out, "registry")
    checked = write_table(records.validate_registry_items(t.registry_items, t.machines, load_date), f"{run_dir(spark, 'registry')}/checked")
    for kind, table in (("batch", "production_batches"), ("asset", "digital_assets")):
        append_new(checked.filter(F.col("accepted") & (F.col("kind") == kind)).drop("accepted", "reasons"), f"{base}/{table}", "id")
    append_new(checked.filter("NOT accepted").drop("accepted"), f"{base}/quarantine", "id")
    return checked.select("id", "kind", "factory_id", "status", "production_date", "model_type", "parameters", "accepted", "reasons")


def defect_snapshot_changes_job(spark: SparkSession, root: str, out: str | None = None, before="2024-03-01") -> DataFrame:
    """Write what turns the defects created before ``before`` into the live ones after all edits, and check it.

    ``{out}/changes`` holds the new values as well. A snapshot that the changes don't lead to is an error.
    """
    t = Tables(spark, root)
    known = F.col("created_at").isNull() | (F.col("created_at") < F.lit(before).cast("timestamp_ntz"))
    old = t.defect_records.filter(known).dropDuplicates(["id"]).select(*records.SNAPSHOT_COLUMNS)
    new = write_table(live(records.apply_defect_edits(t.defect_records, t.defect_edits)), f"{run_dir(spark, 'snapshots')}/new")
    changes = write_table(records.snapshot_changes(old, new), f"{_out(spark, out, 'snapshots')}/changes")
    if not records.snapshot_changes(records.apply_changes(old, changes), new).isEmpty():
        raise RuntimeError("the changes do not lead to the new snapshot")
    return changes.select(F.col("id").alias("defect_id"), "change", "changed_columns")


def validate_production_records_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate production runs and write the accepted runs and the quarantine."""
    t = Tables(spark, root)
    checked = records.validate_runs(t.production_records, t.machines)
    stored = write_table(checked, _out(spark, out, "production_records"), partition_by=["accepted"])
    return stored.select("id", "factory_id", "accepted", "reasons")


def validate_sensor_readings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate stored readings (one per id) and write them by acceptance and date."""
    t = Tables(spark, root)
    checked = records.validate_readings(t.sensor_data, t.iot_devices).withColumn(
        "recorded_date", F.to_date("recorded_at")
    )
    stored = write_table(checked, _out(spark, out, "sensor_data"), partition_by=["accepted", "recorded_date"])
    return stored.select("id", "factory_id", "device_id", "copies", "accepted", "reasons")


def ingest_sensor_messages_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse ingest messages; write readings, the quarantine and per-message counts; return the readings."""
    t = Tables(spark, root)
    base = _out(spark, out, "ingest")
    parsed = write_table(
        ingest.parse_messages(t.sensor_messages, t.iot_devices).drop("_v").withColumn(
            "_readings", F.transform("_readings", lambda e: F.to_json(e))
        ),
        f"{base}/parsed",
    ).withColumn("_readings", F.transform("_readings", lambda e: F.parse_json(e)))
    write_table(ingest.rejected_messages(parsed), f"{base}/quarantine")
    readings = append_new(ingest.readings_of(parsed), f"{base}/readings", "message_id")
    write_table(ingest.ingest_counts(readings), f"{base}/counts")
    return readings


def apply_defect_edits_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge edits into the defect table and write the new snapshot (the input is never overwritten)."""
    t = Tables(spark, root)
    return write_table(records.apply_defect_edits(t.defect_records, t.defect_edits),
                       _out(spark, out, "defect_snapshot"))


def defect_edit_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the audit rows of applied edits to the change log; returns them."""
    t = Tables(spark, root)
    return append_new(records.defect_edit_history(t.defect_records, t.defect_edits),
                      _out(spark, out, "defect_record_history"), "edit_id")


def flatten_form_fields_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the field table of all forms; returns it."""
    return write_table(forms.flatten_form_fields(Tables(spark, root).forms), _out(spark, out, "form_fields"))


def form_answers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed answers of all form responses; returns them."""
    t = Tables(spark, root)
    return write_table(forms.form_answers(t.form_responses, t.forms), _out(spark, out, "form_answers"))


def form_definitions_job(spark: SparkSession, root: str) -> DataFrame:
    return forms.form_definitions(Tables(spark, root).forms)


def form_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forms.form_usage(t.forms, t.form_responses)


def form_response_page_job(spark: SparkSession, root: str, limit: int = 100, offset: int = 0) -> DataFrame:
    return forms.form_response_page(Tables(spark, root).form_responses, limit, offset)


def validate_form_responses_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check live responses and write them by validity (invalid ones are the quarantine)."""
    t = Tables(spark, root)
    checked = forms.validate_responses(t.form_responses, t.forms)
    return write_table(checked, _out(spark, out, "form_responses"), partition_by=["valid"])


def calculate_form_fields_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forms.calculate_fields(t.form_responses, t.forms)


# ---------------------------------------------------------------------------
# Result SQL
# ---------------------------------------------------------------------------

LIVE_MACHINES_SQL = """
SELECT factory_id, (row_number() OVER (PARTITION BY factory_id ORDER BY code, id))::INTEGER AS rank,
       id AS machine_id, code, name, location, is_active
FROM machines WHERE deleted_at IS NULL AND factory_id IS NOT NULL
"""

DEVICE_CATALOG_SQL = """
SELECT d.id AS device_id, d.factory_id, d.name, d.device_type, d.serial_number, d.location, d.is_active, d.machine_id,
       m.code AS machine_code, m.name AS machine_name
FROM iot_devices d LEFT JOIN machines m ON m.id = d.machine_id
WHERE d.deleted_at IS NULL AND d.factory_id IS NOT NULL
"""

DEFECT_CODE_CATALOG_SQL = """
SELECT factory_id, (row_number() OVER (PARTITION BY factory_id ORDER BY code, id))::INTEGER AS rank, id AS code_id,
       code, description, category_id
FROM defect_codes WHERE deleted_at IS NULL AND factory_id IS NOT NULL
"""

ACTION_CATALOG_SQL = """
SELECT factory_id,
       (row_number() OVER (PARTITION BY factory_id ORDER BY effectiveness_rating DESC NULLS LAST, id))::INTEGER AS rank,
       id AS action_id, description, root_cause_id, effectiveness_rating
FROM corrective_actions WHERE deleted_at IS NULL AND factory_id IS NOT NULL
"""

DEFECT_DETAILS_SQL = f"""
WITH d AS (SELECT *, (row_number() OVER (PARTITION BY factory_id ORDER BY defect_date DESC, created_at DESC NULLS LAST,
                                             id DESC))::INTEGER AS row_number,
                  (count(*) OVER (PARTITION BY factory_id))::BIGINT AS total
           FROM {LIVE_DEFECTS})
SELECT d.factory_id, d.row_number, d.total, d.id, d.defect_date, d.shift, d.machine_id, m.code AS machine_code,
       c.code AS defect_code, d.root_cause_id, a.description AS corrective_action, d.operator_id,
       d.quantity_defective, d.quantity_produced, d.severity, d.status
FROM d LEFT JOIN machines m ON m.id = d.machine_id LEFT JOIN defect_codes c ON c.id = d.defect_code_id
LEFT JOIN corrective_actions a ON a.id = d.corrective_action_id
WHERE d.row_number <= 50
"""

BATCH_TRACE_SQL = """
SELECT r.factory_id, upper(trim(r.material_batch)) AS material_batch, d.production_record_id, d.id AS defect_id,
       d.machine_id, m.code AS machine_code, d.operator_id, d.quantity_defective, c.code AS defect_code,
       a.description AS corrective_action, d.created_at AS linked_at, d.deleted_at IS NOT NULL AS defect_deleted
FROM (SELECT DISTINCT * FROM defect_records) d JOIN production_records r ON r.id = d.production_record_id
LEFT JOIN machines m ON m.id = d.machine_id LEFT JOIN defect_codes c ON c.id = d.defect_code_id
LEFT JOIN corrective_actions a ON a.id = d.corrective_action_id
WHERE r.material_batch IS NOT NULL
"""

BATCH_LINK_COUNTS_SQL = """
WITH r AS (SELECT id, factory_id, upper(trim(material_batch)) AS material_batch, production_date
           FROM production_records WHERE deleted_at IS NULL AND factory_id IS NOT NULL AND material_batch IS NOT NULL),
l AS (SELECT production_record_id, count(DISTINCT id) AS links FROM defect_records
      WHERE production_record_id IS NOT NULL GROUP BY 1),
b AS (SELECT factory_id, material_batch, count(*)::BIGINT AS run_count, max(production_date) AS last_date,
             coalesce(sum(links), 0)::BIGINT AS link_count
      FROM r LEFT JOIN l ON l.production_record_id = r.id GROUP BY ALL),
k AS (SELECT *, (row_number() OVER (PARTITION BY factory_id ORDER BY last_date DESC, material_batch))::INTEGER AS rank
      FROM b)
SELECT factory_id, rank, material_batch, run_count, last_date, link_count FROM k WHERE rank <= 100
"""

LOAD_DEFECT_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM defect_records),
e AS (SELECT d.*, coalesce(d.severity, 'medium') AS sev, coalesce(d.status, 'open') AS st,
             EXISTS (SELECT 1 FROM machines m WHERE m.id = d.machine_id AND m.factory_id = d.factory_id) AS mk,
             EXISTS (SELECT 1 FROM defect_codes c WHERE c.id = d.defect_code_id AND c.factory_id = d.factory_id) AS ck
      FROM d),
r AS (SELECT id, factory_id, sev AS severity, st AS status,
             list_filter([CASE WHEN factory_id IS NULL THEN 'no_factory' END,
                          CASE WHEN quantity_defective < 0 OR quantity_produced < 0 THEN 'negative_quantity' END,
                          CASE WHEN sev NOT IN ('low', 'medium', 'high', 'critical') THEN 'bad_severity' END,
                          CASE WHEN st NOT IN ('open', 'in_progress', 'resolved', 'closed') THEN 'bad_status' END,
                          CASE WHEN machine_id IS NOT NULL AND NOT mk THEN 'unknown_machine' END,
                          CASE WHEN defect_code_id IS NOT NULL AND NOT ck THEN 'unknown_code' END], lambda x: x IS NOT NULL)
               AS reasons
      FROM e)
SELECT id, factory_id, severity, status, len(reasons) = 0 AS accepted, reasons FROM r
"""

LOAD_MAINTENANCE_EVENTS_SQL = """
WITH e AS (SELECT v.*, coalesce(event_type, 'planned') AS kind,
             EXISTS (SELECT 1 FROM machines m WHERE m.id = v.machine_id AND m.factory_id = v.factory_id) AS mk,
             EXISTS (SELECT 1 FROM users u WHERE u.id = v.technician_id) AS uk
      FROM maintenance_events v),
r AS (SELECT id, factory_id, kind AS event_type,
             list_filter([CASE WHEN factory_id IS NULL THEN 'no_factory' END,
                          CASE WHEN machine_id IS NULL THEN 'no_machine' END,
                          CASE WHEN machine_id IS NOT NULL AND NOT mk THEN 'unknown_machine' END,
                          CASE WHEN kind NOT IN ('planned', 'unplanned', 'emergency', 'inspection') THEN 'bad_type' END,
                          CASE WHEN technician_id IS NOT NULL AND NOT uk THEN 'unknown_technician' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM e)
SELECT *, len(reasons) = 0 AS accepted FROM r
"""

LOAD_DEVICES_SQL = """
WITH e AS (SELECT v.* REPLACE (coalesce(device_type, 'custom') AS device_type, coalesce(is_active, true) AS is_active),
             EXISTS (SELECT 1 FROM machines m WHERE m.id = v.machine_id AND m.factory_id = v.factory_id) AS mk
      FROM iot_devices v),
r AS (SELECT id, factory_id, device_type, is_active,
             list_filter([CASE WHEN factory_id IS NULL THEN 'no_factory' END,
                          CASE WHEN device_type NOT IN ('temperature', 'vibration', 'pressure', 'humidity', 'speed',
                                                        'vision', 'acoustic', 'torque', 'custom') THEN 'bad_type' END,
                          CASE WHEN machine_id IS NOT NULL AND NOT mk THEN 'unknown_machine' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM e)
SELECT *, len(reasons) = 0 AS accepted FROM r
"""

VALIDATE_PRODUCTION_RECORDS_SQL = """
WITH e AS (SELECT p.*, EXISTS (SELECT 1 FROM machines m WHERE m.id = p.machine_id AND m.factory_id = p.factory_id)
                    AS mk FROM production_records p),
r AS (SELECT id, factory_id,
             list_filter([CASE WHEN factory_id IS NULL THEN 'no_factory' END,
                          CASE WHEN shift IS NOT NULL AND shift NOT IN ('morning', 'afternoon', 'night')
                               THEN 'bad_shift' END,
                          CASE WHEN machine_id IS NOT NULL AND NOT mk THEN 'unknown_machine' END,
                          CASE WHEN coalesce(planned_quantity < 0, false) OR coalesce(actual_quantity < 0, false)
                                 OR coalesce(planned_time_minutes < 0, false) OR coalesce(actual_time_minutes < 0, false)
                                 OR coalesce(downtime_minutes < 0, false) THEN 'negative_value' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM e)
SELECT id, factory_id, len(reasons) = 0 AS accepted, reasons FROM r
"""

VALIDATE_SENSOR_READINGS_SQL = """
WITH c AS (SELECT id, count(*)::INTEGER AS copies FROM sensor_data GROUP BY id),
d AS (SELECT DISTINCT * FROM sensor_data),
e AS (SELECT d.*, c.copies,
             EXISTS (SELECT 1 FROM iot_devices v WHERE v.id = d.device_id AND v.factory_id = d.factory_id) AS dk
      FROM d JOIN c USING (id)),
r AS (SELECT id, factory_id, device_id, copies,
             list_filter([CASE WHEN factory_id IS NULL THEN 'no_factory' END,
                          CASE WHEN device_id IS NULL OR NOT dk THEN 'unknown_device' END,
                          CASE WHEN quality_flag IS NOT NULL AND quality_flag NOT IN ('good', 'suspect', 'bad', 'missing')
                               THEN 'bad_flag' END], lambda x: x IS NOT NULL) AS reasons
      FROM e)
SELECT id, factory_id, device_id, copies, len(reasons) = 0 AS accepted, reasons FROM r
"""

FORM_USAGE_SQL = """
WITH c AS (SELECT form_id, factory_id, count(*) AS n FROM form_responses WHERE deleted_at IS NULL GROUP BY ALL)
SELECT f.id AS form_id, f.factory_id, f.name, coalesce(f.module, 'inspection') AS module, f.created_at,
       (CASE WHEN json_valid(f.fields) AND json_type(f.fields::JSON) = 'ARRAY' THEN json_array_length(f.fields::JSON)
             ELSE 0 END)::INTEGER AS field_count,
       coalesce(c.n, 0)::BIGINT AS response_count
FROM forms f LEFT JOIN c ON c.form_id = f.id AND c.factory_id = f.factory_id
WHERE f.deleted_at IS NULL
"""

FORM_RESPONSE_PAGE_SQL = """
WITH r AS (SELECT *, (row_number() OVER (PARTITION BY factory_id, form_id ORDER BY submitted_at DESC NULLS LAST,
                                             id DESC NULLS LAST))::INTEGER AS row_number,
                  (count(*) OVER (PARTITION BY factory_id, form_id))::BIGINT AS total
           FROM form_responses WHERE deleted_at IS NULL)
SELECT factory_id, form_id, id AS response_id, user_id, submitted_at, row_number, total FROM r WHERE row_number <= 100
"""

FLATTEN_FORM_FIELDS_SQL = """
WITH f AS (SELECT * FROM forms WHERE json_valid(fields) AND json_type(fields::JSON) = 'ARRAY'),
e AS (SELECT f.id AS form_id, f.factory_id, f.module, f.version, u.pos - 1 AS position, u.e
      FROM f, LATERAL (SELECT unnest(range(json_array_length(f.fields::JSON)::BIGINT)) + 1 AS pos) p,
           LATERAL (SELECT p.pos AS pos, json_extract(f.fields::JSON, '$[' || (p.pos - 1) || ']') AS e) u)
SELECT form_id, factory_id, position::INTEGER AS position, e->>'label' AS label,
       coalesce(e->>'field_key', replace(lower(e->>'label'), ' ', '_')) AS field_key,
       coalesce(e->>'field_type', 'text') AS field_type,
       coalesce((e->>'is_required')::BOOLEAN, false) AS is_required,
       coalesce((e->>'order_index')::INTEGER, position)::INTEGER AS order_index,
       (e->'validation_rules'->>'min')::DOUBLE AS min_value, (e->'validation_rules'->>'max')::DOUBLE AS max_value,
       coalesce(CAST(e->'options' AS VARCHAR[]), []::VARCHAR[]) AS options,
       e->>'calculation_formula' AS calculation_formula, coalesce(module, 'inspection') AS module,
       coalesce(version, 1)::INTEGER AS version
FROM e
"""

_NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER')"

INGEST_SENSOR_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM sensor_messages),
j AS (SELECT *, json_valid(body) AND json_type(body::JSON) = 'OBJECT' AS obj FROM m),
k AS (SELECT *, CASE WHEN obj THEN json_type(body::JSON, '$.device_id') END AS dt,
             CASE WHEN obj THEN json_type(body::JSON, '$.readings') END AS rt FROM j),
a AS (SELECT *, (body::JSON->>'device_id')::BIGINT AS device_id FROM k
      WHERE obj AND dt IN ('BIGINT', 'UBIGINT') AND rt = 'ARRAY' AND json_array_length(body::JSON, '$.readings') > 0),
e AS (SELECT a.message_id, a.factory_id, a.device_id, a.received_at, p.i AS position,
             json_extract(a.body::JSON, '$.readings[' || p.i || ']') AS el
      FROM a, LATERAL (SELECT unnest(range(json_array_length(a.body::JSON, '$.readings')::BIGINT)) AS i) p),
v AS (SELECT *, json_type(el, '$.metric_name') AS nt, json_type(el, '$.metric_value') AS vt,
             el->>'metric_value' AS vtext, json_type(el, '$.unit') AS ut FROM e),
w AS (SELECT *, CASE WHEN vt IN {_NUMERIC_JSON} THEN vtext::DOUBLE
                     WHEN vt = 'VARCHAR' AND regexp_full_match(vtext, '{ingest.DECIMAL_TEXT[1:-1]}')
                     THEN vtext::DOUBLE END AS val FROM v),
ok AS (SELECT message_id FROM w GROUP BY message_id
       HAVING bool_and(nt IS NOT NULL AND nt <> 'NULL' AND val IS NOT NULL))
SELECT w.message_id, w.position::INTEGER AS position, w.factory_id, w.device_id, w.el->>'metric_name' AS metric_name,
       w.val AS metric_value, CASE WHEN ut IS NULL THEN '' WHEN ut = 'NULL' THEN NULL ELSE w.el->>'unit' END AS unit,
       'good' AS quality_flag, w.received_at AS recorded_at
FROM w JOIN ok USING (message_id)
WHERE EXISTS (SELECT 1 FROM iot_devices d WHERE d.id = w.device_id AND d.factory_id = w.factory_id)
"""

LOAD_REGISTRY_ITEMS_SQL = """
WITH i AS (SELECT id, kind, factory_id, name, machine_id, coalesce(status, CASE kind WHEN 'batch' THEN 'in_production' ELSE 'active' END) AS status,
                  CASE kind WHEN 'batch' THEN coalesce(production_date, DATE '2024-04-01') ELSE production_date END AS production_date,
                  CASE kind WHEN 'asset' THEN coalesce(model_type, 'simulation') ELSE model_type END AS model_type,
                  CASE kind WHEN 'asset' THEN coalesce(parameters, '{}') ELSE parameters END AS parameters
           FROM registry_items WHERE kind IN ('batch', 'asset')),
r AS (SELECT i.*, list_filter([
          CASE WHEN i.factory_id IS NULL THEN 'no_factory' END,
          CASE WHEN (kind = 'batch' AND status NOT IN ('planned', 'in_production', 'completed', 'quarantine', 'rejected', 'released'))
                 OR (kind = 'asset' AND status NOT IN ('active', 'inactive', 'updating', 'error')) THEN 'bad_status' END,
          CASE WHEN kind = 'asset' AND machine_id IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM machines m WHERE m.id = i.machine_id AND m.factory_id = i.factory_id) THEN 'unknown_machine' END], lambda x: x IS NOT NULL) AS found
      FROM i),
s AS (SELECT r.*, CASE WHEN kind = 'batch' AND EXISTS (SELECT 1 FROM r o WHERE o.kind = 'batch' AND o.factory_id = r.factory_id AND o.name = r.name
                                                         AND o.id < r.id AND len(o.found) = 0) THEN list_append(found, 'duplicate_number') ELSE found END AS reasons FROM r)
SELECT id, kind, factory_id, status, production_date, model_type, parameters, len(reasons) = 0 AS accepted, reasons FROM s
"""

FORM_ANSWERS_SQL = f"""
WITH fields AS ({FLATTEN_FORM_FIELDS_SQL}),
r AS (SELECT *, CASE WHEN json_valid(data) AND json_type(data::JSON) = 'OBJECT' THEN data::JSON END AS obj
      FROM form_responses WHERE deleted_at IS NULL),
v AS (SELECT r.id AS response_id, f.position, f.form_id, f.factory_id, f.field_key, f.field_type,
             map_extract(CAST(obj AS MAP(VARCHAR, JSON)), f.field_key)[1] AS v
      FROM r JOIN fields f ON f.form_id = r.form_id AND f.factory_id = r.factory_id)
SELECT response_id, position, form_id, factory_id, field_key, coalesce(json_type(v) <> 'NULL' AND v->>'$' <> '', false) AS answered,
       CASE WHEN json_type(v) = 'VARCHAR' THEN v->>'$' END AS text_value,
       CASE WHEN json_type(v) IN {_NUMERIC_JSON} OR json_type(v) = 'VARCHAR' AND field_type = 'number'
                 AND regexp_full_match(v->>'$', '-?[0-9]+([.][0-9]+)?') THEN (v->>'$')::DOUBLE END AS number_value,
       CASE WHEN json_type(v) = 'BOOLEAN' THEN (v->>'$')::BOOLEAN END AS boolean_value
FROM v
"""
