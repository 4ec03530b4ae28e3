"""Bulk loads with defaults and tombstones, on rows made up for the test."""

import datetime as dt

from shopfloor.operators import records
from shopfloor.sources.schemas import FORMS, MAINTENANCE_EVENTS

T = dt.datetime(2024, 3, 1)


def test_append_fills_defaults_and_aligns_columns(spark):
    table = spark.createDataFrame([(1, 1, 10, "unplanned", T, None, None, None, None, None)], MAINTENANCE_EVENTS)
    rows = spark.createDataFrame([(2, 1, 10, None, T)], "id long, factory_id long, machine_id long, event_type string, "
                                                          "started_at timestamp_ntz")
    out = {r.id: r for r in records.append_with_defaults(table, rows, records.LOAD_DEFAULTS["maintenance_events"])
           .collect()}
    assert out[1].event_type == "unplanned" and out[2].event_type == "planned" and out[2].cost is None


def test_soft_delete_by_tenant_and_id(spark):
    forms = spark.createDataFrame([
        (1, 1, "A", None, True, 1, "[]", T, None), (2, 1, "B", None, True, 1, "[]", T, T),
        (3, 2, "C", None, True, 1, "[]", T, None),
    ], FORMS)
    later = dt.datetime(2024, 3, 5)
    tomb = spark.createDataFrame([(1, 2, later), (1, 3, later), (1, 1, later)],
                                 "factory_id long, id long, deleted_at timestamp_ntz")
    kept = {r.id: r.deleted_at for r in records.soft_delete(forms, tomb, keep_earlier=True).collect()}
    assert kept == {1: later, 2: T, 3: None}
    latest = {r.id: r.deleted_at for r in records.soft_delete(forms, tomb).collect()}
    assert latest == {1: later, 2: later, 3: None}
