"""Tracing and load jobs against their result SQL, and on small rows made up for the test."""

import datetime as dt

import pytest

from shopfloor.operators import tracing
from shopfloor.operators.ml import evaluation
from shopfloor.plans import ml, records
from shopfloor.plans import tracing as p
from shopfloor.sources.schemas import SCHEMAS
from tests.compare import assert_same

CASES = [
    (p.action_recurrence_job, p.ACTION_RECURRENCE_SQL),
    (p.batch_recall_job, p.BATCH_RECALL_SQL),
    (p.sensor_defect_correlation_job, p.SENSOR_DEFECT_CORRELATION_SQL),
    (p.defect_sensor_links_job, p.DEFECT_SENSOR_LINKS_SQL),
    (records.load_maintenance_events_job, records.LOAD_MAINTENANCE_EVENTS_SQL),
    (records.load_devices_job, records.LOAD_DEVICES_SQL),
    (ml.class_report_job, ml.CLASS_REPORT_SQL),
]


def table(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "sf" else odd_root
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_a_defect_that_returns_counts_once_per_case(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    base = {"factory_id": 1, "machine_id": 1, "defect_code_id": 1, "quantity_defective": 1}
    rows = [base | {"id": 1, "defect_date": day(0), "status": "closed", "corrective_action_id": 5},
            base | {"id": 2, "defect_date": day(0), "status": "resolved", "corrective_action_id": 5},
            base | {"id": 3, "defect_date": day(4), "status": "open"}, base | {"id": 4, "defect_date": day(9), "status": "open"},
            base | {"id": 5, "defect_date": day(9), "status": "closed", "corrective_action_id": 5}]
    got = tracing.action_recurrence(table(spark, "defect_records", rows), table(spark, "corrective_actions", [])).collect()
    assert [tuple(r) for r in got] == [(1, 5, None, None, 3, 2, 2 / 3, 4.0)]


def test_newest_reading_may_lie_on_the_day_before(spark):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    defects = table(spark, "defect_records", [
        {"id": i, "factory_id": 1, "machine_id": 1, "defect_date": dt.date(2024, 1, 2), "created_at": t} for i, t in ((1, at(2, 6)), (2, at(2, 12)), (3, at(3, 13)), (4, at(1, 7)))])
    readings = spark.createDataFrame([(10, 1, 1, "heat", 1.0, at(1, 8)), (11, 1, 1, "heat", 3.0, at(2, 12)), (12, 1, 1, "heat", 5.0, at(2, 12))],
                                     "id long, factory_id long, machine_id long, metric_name string, metric_value double, recorded_at timestamp_ntz")
    got = {r.defect_id: (r.sensor_data_id, r.deviation) for r in tracing.defect_sensor_links(defects, readings).collect()}
    assert got == {1: (10, -1.0), 2: (12, 1.0)}


def test_constant_series_have_no_correlation(spark):
    day = lambda n: dt.date(2024, 1, 1 + n)
    made = {1: (2, 2, 2, 2), 2: (1, 2, 3, 5)}
    defects = table(spark, "defect_records", [
        {"id": 10 * m + n, "factory_id": 1, "machine_id": m, "defect_date": day(n), "quantity_defective": q, "quantity_produced": 100}
        for m, counts in made.items() for n, q in enumerate(counts)])
    readings = spark.createDataFrame(
        [(1, m, metric, value, dt.datetime(2024, 1, 1 + n, 8)) for m in made for n in range(4) for metric, value in (("heat", 20.0 + n), ("speed", 7.0))],
        "factory_id long, machine_id long, metric_name string, metric_value double, recorded_at timestamp_ntz")
    got = {(r.machine_id, r.metric_name): (r.days, r.correlation) for r in tracing.sensor_defect_correlation(defects, readings).collect()}
    assert got.pop((2, "heat")) == (4, pytest.approx(6.5 / (5 * 8.75) ** 0.5))
    assert got == {(1, "heat"): (4, None), (1, "speed"): (4, None), (2, "speed"): (4, None)}


def test_loading_twice_stores_no_row_twice(spark, odd_root, tmp_path):
    for job, name in ((records.load_maintenance_events_job, "maintenance_events"), (records.load_devices_job, "iot_devices")):
        out = f"{tmp_path}/{name}"
        first = job(spark, odd_root, out=out).count()
        assert job(spark, odd_root, out=out).count() == first
        assert spark.read.parquet(f"{out}/{name}").count() + spark.read.parquet(f"{out}/quarantine").count() == first


def test_class_report_of_a_small_confusion_table(spark):
    scored = spark.createDataFrame([(1, 1, 0.9), (1, 1, 0.1), (1, 0, 0.2), (1, 0, 0.3), (2, 0, 0.1)], "factory_id long, label int, probability double")
    got = {(r.factory_id, r["class"]): tuple(r)[2:] for r in evaluation.class_report(scored).collect()}
    assert got[1, "1"] == (1.0, 0.5, 0.6667, 2) and got[1, "0"] == (0.6667, 1.0, 0.8, 2)
    assert got[1, "macro avg"] == got[1, "weighted avg"] == (0.8333, 0.75, 0.7333, 4)
    assert (2, "1") not in got and got[2, "0"] == (1.0, 1.0, 1.0, 1)
