"""Registry listings, machine quality and repeated runs on small made-up rows."""

import datetime as dt
import os

from shopfloor.operators import forms, quality, registry
from shopfloor.plans import records, streams
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import live_defects


def table(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_assets_standards_and_batches(spark):
    gone = dt.datetime(2024, 1, 1)
    items = table(spark, "registry_items", [
        {"id": 1, "kind": "asset", "factory_id": 1, "name": "b", "machine_id": 7}, {"id": 2, "kind": "asset", "factory_id": 1, "name": "A"},
        {"id": 3, "kind": "asset", "factory_id": 1, "name": "c", "deleted_at": gone}, {"id": 4, "kind": "standard", "name": "s"},
        {"id": 5, "kind": "standard", "factory_id": 2, "name": "own"}, {"id": 6, "kind": "batch", "factory_id": 1, "name": "x", "status": "released"},
        {"id": 7, "kind": "batch", "factory_id": 1, "name": "y", "status": "quarantine"}, {"id": 8, "kind": "batch", "factory_id": 1, "name": "z"}])
    machines = table(spark, "machines", [{"id": 7, "factory_id": 1, "code": "M-1", "name": "press"}, {"id": 8, "factory_id": 2, "code": "M-1", "name": "saw"}])
    assert [(r.asset_id, r.machine_code) for r in registry.asset_catalog(items, machines).collect()] == [(2, None), (1, "M-1")]
    assert [(r.factory_id, r.standard_id) for r in registry.visible_standards(items, machines).collect()] == [(1, 4), (2, 5), (2, 4)]
    assert [tuple(r) for r in registry.batch_status_counts(items).collect()] == [(1, 3, 0, 1, 1)]


def test_permissions_and_members(spark):
    p = lambda name: {"name": name, "module": name.split(".")[0], "action": name.split(".")[1]}
    roles = table(spark, "roles", [{"id": 1, "factory_id": 1, "name": "admin", "permissions": [p("a.view"), p("a.view"), p("b.edit")]}, {"id": 2, "factory_id": 1, "name": "guest"}])
    users = table(spark, "users", [{"id": 1, "factory_id": 1, "name": "x", "role_id": 1}, {"id": 2, "factory_id": 1, "name": "y", "role_id": 9}, {"id": 3, "factory_id": 2, "name": "z"}])
    got = {r.user_id: (r.permissions, r.missing) for r in registry.user_permissions(users, roles, ("b.edit", "c.view")).collect()}
    assert got == {1: (["a.view", "b.edit"], ["c.view"]), 2: ([], ["b.edit", "c.view"]), 3: ([], ["b.edit", "c.view"])}
    counts = {(r.kind, r.factory_id, r.name): r.members for r in registry.membership_counts(users, roles).collect()}
    assert counts == {("factory", 1, None): 2, ("factory", 2, None): 1, ("role", 1, "admin"): 1, ("role", 1, "guest"): 0, ("module", None, "a"): 1, ("module", None, "b"): 1}


def test_quality_of_each_machine(spark):
    day = dt.date(2024, 1, 5)
    machines = table(spark, "machines", [{"id": 1, "factory_id": 1, "code": "A", "name": "a"}, {"id": 2, "factory_id": 1, "code": "B", "name": "b"}])
    runs = table(spark, "production_records", [{"id": 10, "factory_id": 1, "machine_id": 1, "production_date": day, "planned_quantity": 200, "actual_quantity": 100,
                                                "actual_time_minutes": 100, "downtime_minutes": 20}])
    # The defect names machine 2 but belongs to a run of machine 1.
    defects = table(spark, "defect_records", [{"id": 5, "factory_id": 1, "machine_id": 2, "production_record_id": 10, "defect_date": day, "quantity_defective": 10, "quantity_produced": 1000}] * 2)
    got = {r.machine_code: tuple(r)[3:] for r in quality.machine_quality(machines, defects, runs).collect()}
    assert got == {"A": (0, 0, 0.0, 0.0, 0.8, 0.5, 0.9, 0.36, 36.0), "B": (10, 1000, 10000.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)}
    later = quality.machine_quality(machines, defects, runs, start="2024-02-01")
    assert all(sum(tuple(r)[3:]) == 0 for r in later.collect())


def test_repeated_runs_add_nothing(spark, root, tmp_path):
    for name, job in (("messages", records.ingest_sensor_messages_job), ("edits", records.defect_edit_history_job)):
        out = str(tmp_path / name)
        first = job(spark, root, out=out).count()
        assert job(spark, root, out=out).count() == first > 0


def test_messages_in_any_order_are_stored_once(spark, odd_root, tmp_path):
    source = tmp_path / "in"
    messages = spark.read.parquet(f"{odd_root}/sensor_messages.parquet")
    want = records.ingest_sensor_messages_job(spark, odd_root).count()
    parts = messages.toPandas()
    folder = source / "sensor_messages.parquet"
    os.makedirs(folder)
    step = -(-len(parts) // 4)
    devices = spark.read.schema(SCHEMAS["iot_devices"]).parquet(f"{odd_root}/iot_devices.parquet")
    devices.write.parquet(str(source / "iot_devices.parquet"))
    for n, at in enumerate(reversed(range(0, len(parts), step))):  # the newest part arrives first, the last after a restart
        part = spark.createDataFrame(parts[at : at + step], messages.schema).coalesce(1)
        part.write.mode("append").parquet(str(folder))
        if n >= 2:
            got = streams.stream_ingest_readings_job(spark, str(source), out=str(tmp_path / "out"), files_per_trigger=1).count()
    assert got == want


def test_formulas_with_blanks_and_large_results():
    assert forms.evaluate_formula(" a + b", {"a": 1, "b": 2}) == 3
    assert forms._round4(1e25) == 1e25 and forms._round4(1.00005) == 1.0001
