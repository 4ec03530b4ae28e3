"""Failure predictions: labels against a plain loop, no look ahead, and a pattern made up for the test that can be learned."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import sensors
from shopfloor.operators.ml import failures
from shopfloor.plans import ml
from shopfloor.sources.tables import Tables


def test_labels_and_model_table(spark, odd_root, tmp_path):
    got = ml.predict_machine_failures_job(spark, odd_root, out=str(tmp_path)).toPandas()
    t = Tables(spark, odd_root)
    broken = {(e.factory_id, e.machine_id, e.started_at.date()) for e in t.maintenance_events.filter("event_type = 'unplanned'").collect()}
    want = {(m.factory_id, m.id, d): any((m.factory_id, m.id, d + dt.timedelta(k)) in broken for k in range(1, 8))
            for m in t.machines.filter("deleted_at IS NULL AND factory_id IS NOT NULL").collect()
            for d in (dt.date(2024, 3, 1) + dt.timedelta(i) for i in range(24))}
    assert {(r.factory_id, r.machine_id, r.day): r.failed for r in got.itertuples()} == want and len(got) == len(want)
    assert any(want.values()) and got.probability.between(0, 1).all()
    model = spark.read.parquet(f"{tmp_path}/models").first()
    assert (model.version, model.trained_to) == (1, dt.date(2024, 2, 22)) and 0 <= model.roc_auc <= 1


def test_later_rows_change_no_feature(spark, odd_root):
    t, cut = Tables(spark, odd_root), dt.date(2024, 2, 10)
    readings = sensors.good_readings(t.sensor_data, t.iot_devices, days=None)
    early = t.maintenance_events.filter(F.to_date("started_at") <= F.lit(cut))
    ended = F.to_date("ended_at") <= F.lit(cut)
    early = early.withColumn("duration_hours", F.when(ended, F.col("duration_hours"))).withColumn("ended_at", F.when(ended, F.col("ended_at")))
    known = failures.failure_features(t.machines, readings.filter(F.to_date("recorded_at") <= F.lit(cut)), early, cut, cut)
    full = failures.failure_features(t.machines, readings, t.maintenance_events, cut, cut)
    rows = lambda df: sorted(map(tuple, df.drop("failed").collect()))
    assert rows(known) == rows(full)


def test_learns_what_precedes_a_failure_and_survives_one_class(spark):
    columns = ", ".join(f"{c} double" for c in failures.FEATURES)
    made = lambda flags: spark.createDataFrame([(1, i, dt.date(2024, 1, 1), f, *([0.0] * 4), 3.0 * f + i % 3, 0.0, 0.0) for i, f in enumerate(flags)],
                                               f"factory_id long, machine_id long, day date, failed boolean, {columns}")
    rows = made([i % 4 == 0 for i in range(80)])
    scored = failures.failure_probability(rows, *failures.fit_failures(rows)).groupBy("failed").agg(F.avg("probability")).collect()
    chance = {r[0]: r[1] for r in scored}
    assert chance[True] > chance[False] + 0.3
    for flags, share in (([False] * 8, 0.1), ([True] * 8, 0.9)):
        same = failures.failure_probability(made(flags), *failures.fit_failures(made(flags)))
        assert [r.probability for r in same.collect()] == [pytest.approx(share)] * len(flags)
    assert failures.fit_failures(rows.limit(0))[0] == 0
