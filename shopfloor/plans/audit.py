"""Audit jobs over all tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import audit
from shopfloor.session import materialise, run_dir
from shopfloor.sources.tables import read_table
from shopfloor.sources.writers import write_table


def tenant_audit_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every missing or foreign reference to a findings table; returns the counts per table, column and factory."""
    table = lambda name: read_table(spark, root, name)
    uses = materialise(audit.reference_uses(table), "audit")
    write_table(audit.reference_findings(table, uses), out or f"{run_dir(spark, 'audit')}/findings")
    return audit.tenant_audit(uses)


TENANT_AUDIT_SQL = """
WITH defects AS (SELECT DISTINCT * FROM defect_records), readings AS (SELECT DISTINCT * FROM sensor_data),
refs AS (
    SELECT 'iot_devices' AS table_name, 'machine_id' AS column_name, factory_id, machine_id AS ref, 'machines' AS target FROM iot_devices
    UNION ALL SELECT 'production_records', 'machine_id', factory_id, machine_id, 'machines' FROM production_records
    UNION ALL SELECT 'production_records', 'operator_id', factory_id, operator_id, 'users' FROM production_records
    UNION ALL SELECT 'defect_records', 'production_record_id', factory_id, production_record_id, 'production_records' FROM defects
    UNION ALL SELECT 'defect_records', 'machine_id', factory_id, machine_id, 'machines' FROM defects
    UNION ALL SELECT 'defect_records', 'defect_code_id', factory_id, defect_code_id, 'defect_codes' FROM defects
    UNION ALL SELECT 'defect_records', 'corrective_action_id', factory_id, corrective_action_id, 'corrective_actions' FROM defects
    UNION ALL SELECT 'defect_records', 'operator_id', factory_id, operator_id, 'users' FROM defects
    UNION ALL SELECT 'defect_edits', 'defect_id', factory_id, defect_id, 'defect_records' FROM defect_edits
    UNION ALL SELECT 'defect_edits', 'user_id', factory_id, user_id, 'users' FROM defect_edits
    UNION ALL SELECT 'sensor_data', 'device_id', factory_id, device_id, 'iot_devices' FROM readings
    UNION ALL SELECT 'maintenance_events', 'machine_id', factory_id, machine_id, 'machines' FROM maintenance_events
    UNION ALL SELECT 'maintenance_events', 'technician_id', factory_id, technician_id, 'users' FROM maintenance_events
    UNION ALL SELECT 'form_responses', 'form_id', factory_id, form_id, 'forms' FROM form_responses
    UNION ALL SELECT 'form_responses', 'user_id', factory_id, user_id, 'users' FROM form_responses
    UNION ALL SELECT 'users', 'role_id', factory_id, role_id, 'roles' FROM users
    UNION ALL SELECT 'registry_items', 'machine_id', factory_id, machine_id, 'machines' FROM registry_items
    UNION ALL SELECT 'questions', 'user_id', factory_id, user_id, 'users' FROM questions),
named AS (
    SELECT 'machines' AS target, id, factory_id AS owner FROM machines
    UNION ALL SELECT 'defect_codes', id, factory_id FROM defect_codes
    UNION ALL SELECT 'corrective_actions', id, factory_id FROM corrective_actions
    UNION ALL SELECT 'production_records', id, factory_id FROM production_records
    UNION ALL SELECT 'iot_devices', id, factory_id FROM iot_devices
    UNION ALL SELECT 'forms', id, factory_id FROM forms
    UNION ALL SELECT 'defect_records', id, factory_id FROM defects
    UNION ALL SELECT 'roles', id, factory_id FROM roles
    UNION ALL SELECT 'users', id, factory_id FROM users)
SELECT table_name, column_name, factory_id, count(*) AS row_count, count(*) FILTER (ref IS NULL) AS unset_count,
       count(*) FILTER (ref IS NOT NULL AND n.id IS NULL) AS missing_count,
       count(*) FILTER (n.id IS NOT NULL AND owner IS DISTINCT FROM factory_id) AS foreign_count
FROM refs LEFT JOIN named n ON n.target = refs.target AND n.id = refs.ref
GROUP BY ALL
"""
