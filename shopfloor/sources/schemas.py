"""Explicit schemas of the factory-quality tables.

Every read goes through these, so a file with a drifted schema fails at the
scan instead of producing silently different types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, S, B, D, TS = LongType(), IntegerType(), StringType(), BooleanType(), DateType(), TimestampNTZType()

MACHINES = _schema(
    ("id", L), ("factory_id", L), ("code", S), ("name", S), ("location", S), ("is_active", B), ("deleted_at", TS)
)

DEFECT_CODES = _schema(
    ("id", L), ("factory_id", L), ("code", S), ("description", S), ("category_id", L), ("deleted_at", TS)
)

CORRECTIVE_ACTIONS = _schema(
    ("id", L), ("factory_id", L), ("description", S), ("root_cause_id", L), ("effectiveness_rating", I),
    ("deleted_at", TS),
)

IOT_DEVICES = _schema(
    ("id", L), ("factory_id", L), ("name", S), ("machine_id", L), ("device_type", S), ("serial_number", S),
    ("location", S), ("is_active", B), ("deleted_at", TS),
)

FORMS = _schema(
    ("id", L), ("factory_id", L), ("name", S), ("module", S), ("is_active", B), ("version", I), ("fields", S),
    ("created_at", TS), ("deleted_at", TS),
)

PRODUCTION_RECORDS = _schema(
    ("id", L), ("factory_id", L), ("machine_id", L), ("operator_id", L), ("shift", S), ("production_date", D),
    ("planned_quantity", I), ("actual_quantity", I), ("planned_time_minutes", I), ("actual_time_minutes", I),
    ("downtime_minutes", I), ("material_batch", S), ("temperature", DecimalType(6, 2)),
    ("humidity", DecimalType(5, 2)), ("created_at", TS), ("deleted_at", TS),
)

DEFECT_RECORDS = _schema(
    ("id", L), ("factory_id", L), ("production_record_id", L), ("machine_id", L), ("defect_code_id", L),
    ("root_cause_id", L), ("corrective_action_id", L), ("operator_id", L), ("shift", S), ("defect_date", D),
    ("quantity_defective", I), ("quantity_produced", I), ("severity", S), ("status", S), ("notes", S),
    ("deleted_at", TS), ("created_at", TS), ("updated_at", TS),
)

DEFECT_EDITS = _schema(
    ("edit_id", L), ("factory_id", L), ("defect_id", L), ("user_id", L), ("action", S), ("changes", S),
    ("submitted_at", TS),
)

SENSOR_DATA = _schema(
    ("id", L), ("factory_id", L), ("device_id", L), ("metric_name", S), ("metric_value", DecimalType(18, 6)),
    ("unit", S), ("quality_flag", S), ("recorded_at", TS),
)

SENSOR_MESSAGES = _schema(("message_id", L), ("factory_id", L), ("received_at", TS), ("body", S))

MAINTENANCE_EVENTS = _schema(
    ("id", L), ("factory_id", L), ("machine_id", L), ("event_type", S), ("started_at", TS), ("ended_at", TS),
    ("duration_hours", DecimalType(8, 2)), ("technician_id", L), ("description", S),
    ("cost", DecimalType(12, 2)),
)

FORM_RESPONSES = _schema(
    ("id", L), ("factory_id", L), ("form_id", L), ("user_id", L), ("submitted_at", TS), ("data", S),
    ("deleted_at", TS),
)

CONVERSATIONS = _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S))

ROLES = _schema(
    ("id", L), ("factory_id", L), ("name", S), ("description", S), ("is_system_role", B),
    ("permissions", ArrayType(_schema(("name", S), ("module", S), ("action", S)))),
)

USERS = _schema(("id", L), ("factory_id", L), ("name", S), ("role_id", L), ("is_active", B), ("created_at", TS))

REGISTRY_ITEMS = _schema(
    ("id", L), ("kind", S), ("factory_id", L), ("name", S), ("status", S), ("deleted_at", TS), ("machine_id", L),
    ("model_type", S), ("parameters", S), ("last_sync_at", TS), ("description", S), ("is_active", B), ("created_at", TS),
    ("material_supplier", S), ("material_type", S), ("production_date", D), ("quantity", I),
)

QUESTIONS = _schema(("id", L), ("factory_id", L), ("user_id", L), ("question", S), ("asked_at", TS))

SCHEMAS: dict[str, StructType] = {
    "machines": MACHINES,
    "defect_codes": DEFECT_CODES,
    "corrective_actions": CORRECTIVE_ACTIONS,
    "iot_devices": IOT_DEVICES,
    "forms": FORMS,
    "production_records": PRODUCTION_RECORDS,
    "defect_records": DEFECT_RECORDS,
    "defect_edits": DEFECT_EDITS,
    "sensor_data": SENSOR_DATA,
    "sensor_messages": SENSOR_MESSAGES,
    "maintenance_events": MAINTENANCE_EVENTS,
    "form_responses": FORM_RESPONSES,
    "conversations": CONVERSATIONS,
    "roles": ROLES,
    "users": USERS,
    "registry_items": REGISTRY_ITEMS,
    "questions": QUESTIONS,
}
