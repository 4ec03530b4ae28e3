"""Small hand-computed cases, each threshold tested around its boundary.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import quality, sensors, spc
from shopfloor.sources.schemas import (
    DEFECT_RECORDS,
    IOT_DEVICES,
    MACHINES,
    MAINTENANCE_EVENTS,
    PRODUCTION_RECORDS,
    SENSOR_DATA,
)

D = dt.date(2024, 3, 30)
T0 = dt.datetime(2024, 3, 30, 8, 0)


def runs_set_a(spark):
    rows = [
        (1, 1, 10, 100, "morning", D, 1000, 900, 480, 480, 60, "MB-1", Decimal("20.00"), Decimal("40.00"), T0, None),
        (2, 1, 10, 100, "night", D, 1000, 950, 480, 480, 0, "MB-1", Decimal("20.00"), Decimal("40.00"), T0, None),
    ]
    return spark.createDataFrame(rows, PRODUCTION_RECORDS)


def defect(i, run, qd, qp, factory=1, machine=10, day=D, shift="morning", code=None, deleted=None):
    return (i, factory, run, machine, code, None, None, 100, shift, day, qd, qp, "low", "open", None, deleted, T0, T0)


def defects_set_a(spark):
    rows = [defect(1, 1, 10, 900), defect(2, 1, 8, 900), defect(3, 2, 19, 950), defect(3, 2, 19, 950)]
    return spark.createDataFrame(rows, DEFECT_RECORDS)


def machines(spark):
    rows = [(10, 1, "M-010", "Press", None, True, None), (20, 2, "M-010", "Press", None, True, None)]
    return spark.createDataFrame(rows, MACHINES)


def one(df, **where):
    for k, v in where.items():
        df = df.filter(F.col(k) == v)
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_set_a_ppm_rate_yield_oee(spark):
    d, r, m = defects_set_a(spark), runs_set_a(spark), machines(spark)
    p = one(quality.ppm(d, m), factory_id=1)
    assert (p.total_defective, p.total_produced, p.ppm) == (37, 2750, 13454.55)
    assert one(quality.defect_rate(d, m), factory_id=1).defect_rate == 1.3455
    y = one(quality.first_pass_yield(r, d, m), factory_id=1)
    assert (y.good_units, y.total_produced, y.first_pass_yield) == (1813, 1850, 98.0)
    o = one(quality.oee(r, d, m), factory_id=1)
    assert (o.availability, o.performance, o.quality, o.oee) == (0.9375, 0.925, 0.98, 0.8498)
    assert one(quality.ppm(d, m), factory_id=2).ppm == 0.0


def test_daily_machine_defects_not_multiplied_by_runs(spark):
    out = one(quality.daily_machine_performance(runs_set_a(spark), defects_set_a(spark), machines(spark)))
    assert (out.produced, out.defective) == (1850, 37)


def test_pareto_shares(spark):
    from shopfloor.sources.schemas import DEFECT_CODES

    codes = spark.createDataFrame([(1, 1, "A", None, None, None), (2, 1, "B", None, None, None),
                                   (3, 1, "C", None, None, None)], DEFECT_CODES)
    rows = [defect(1, None, 50, 100, code=1), defect(2, None, 30, 100, code=2), defect(3, None, 20, 100, code=3),
            defect(4, None, 5, 100, code=None)]
    out = quality.defect_pareto(spark.createDataFrame(rows, DEFECT_RECORDS), codes, n=2).orderBy("rank").collect()
    assert [(r.code, r.share, r.cumulative_share) for r in out] == [("A", 62.5, 62.5), ("B", 37.5, 100.0)]


def _good_series(spark, values, metric="temperature", start=dt.datetime(2024, 3, 25)):
    devices = spark.createDataFrame([(1, 1, "probe", 10, "temperature", None, None, True, None)], IOT_DEVICES)
    rows = [(i + 1, 1, 1, metric, Decimal(str(v)), "C", "good", start + dt.timedelta(minutes=i))
            for i, v in enumerate(values)]
    return sensors.good_readings(spark.createDataFrame(rows, SENSOR_DATA), devices, "2024-04-01 00:00:00", 30)


def test_capability_worked_example(spark):
    good = _good_series(spark, [49, 50, 51, 50, 49, 51, 50, 50, 48, 52])
    c = one(spc.process_capability(good))
    assert (c.n, c.status, c.mean, c.sigma, c.cp, c.cpk, c.capable) == (10, "ok", 50.0, 1.1547, 1.4434, 1.4434, True)
    assert c.grade == "capable"
    assert one(spc.process_capability(_good_series(spark, [50] * 12))).status == "zero_variance"
    assert one(spc.process_capability(_good_series(spark, [50, 51] * 4))).status == "insufficient_data"


def test_control_chart_worked_example(spark):
    good = _good_series(spark, list(range(1, 17)))
    sub = spc.spc_subgroups(good, 5).orderBy("subgroup_index").collect()
    assert [s.mean for s in sub] == [3.0, 8.0, 13.0]
    assert [s.x_out for s in sub] == [True, False, True]
    chart = one(spc.xbar_r_chart(good, 5))
    assert (chart.center, chart.ucl, chart.lcl, chart.r_lcl, chart.r_ucl) == (8.0, 10.308, 5.692, 0.0, 8.456)
    assert (chart.out_of_control, chart.stable) == (2, False)
    with pytest.raises(ValueError):
        spc.spc_subgroups(good, 11)
    assert spc.spc_subgroups(_good_series(spark, list(range(1, 15))), 5).count() == 0


def test_run_rules_worked_example(spark):
    good = _good_series(spark, list(range(1, 19)))
    r2 = spc.nelson_rule_2(good).orderBy("position").collect()
    assert [(r.position, r.direction) for r in r2] == [(0, "below"), (9, "above")]
    r3 = spc.nelson_rule_3(good).collect()
    assert sorted(r.position for r in r3) == list(range(13))
    summary = one(spc.process_shift_summary(good))
    assert (summary.violation_count, summary.shift_detected) == (15, True)
    assert [(v.rule, v.position) for v in summary.first_violations] == [(2, 0), (2, 9), (3, 0), (3, 1), (3, 2)]
    flat = _good_series(spark, [5, 5, 5, 6, 7, 8, 9, 10, 11, 11])
    assert sorted(r.position for r in spc.nelson_rule_3(flat).collect()) == [2, 3]


def test_stability_score(spark):
    subs = spark.createDataFrame([(1, i < 2) for i in range(50)], "factory_id long, x_out boolean")
    assert one(spc.stability_score(subs, machines(spark)), factory_id=1).score == 60.0
    assert one(spc.stability_score(subs, machines(spark)), factory_id=2).score == 100.0


def _events(spark):
    rows = [
        (1, 1, 10, "unplanned", dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 4), Decimal("4.00"), None, None,
         None),
        (2, 1, 10, "planned", dt.datetime(2024, 1, 6, 0), dt.datetime(2024, 1, 6, 2), Decimal("2.00"), None, None, None),
        (3, 1, 10, "unplanned", dt.datetime(2024, 1, 10, 18), dt.datetime(2024, 1, 11, 0), Decimal("6.00"), None, None,
         None),
    ]
    return spark.createDataFrame(rows, MAINTENANCE_EVENTS)


def _daily(spark, rates, start=dt.date(2024, 3, 20)):
    rows = [defect(i + 1, None, int(r * 10000), 10000, day=start + dt.timedelta(days=i)) for i, r in enumerate(rates)]
    return spark.createDataFrame(rows, DEFECT_RECORDS)


def test_sensor_status_thresholds(spark):
    df = spark.createDataFrame(
        [(1, "temperature", 30.0, "bad"), (2, "temperature", 30.5, "bad"), (3, "temperature", 40.5, "good"),
         (4, "speed", 999.0, "suspect"), (5, "vibration", 1.0, None)],
        "id long, device_type string, metric_value double, quality_flag string")
    got = {r.id: r.s for r in df.select("id", sensors.reading_status(F.col("metric_value"), F.col("quality_flag"),
                                                                      F.col("device_type")).alias("s")).collect()}
    assert got == {1: "red", 2: "amber", 3: "red", 4: "amber", 5: "red"}


def test_record_band_boundaries(spark):
    rows = [defect(1, None, 3, 1000), defect(2, None, 3001, 1000000), defect(3, None, 1, 1000000),
            defect(4, None, 1001, 1000000), defect(5, None, 5, 0)]
    got = {r.id: (r.record_ppm, r.band) for r in quality.record_ppm_band(spark.createDataFrame(rows, DEFECT_RECORDS))
           .collect()}
    assert got == {1: (3000, "amber"), 2: (3001, "red"), 3: (1, "green"), 4: (1001, "amber"), 5: (0, "green")}
