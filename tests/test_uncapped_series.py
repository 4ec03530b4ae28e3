"""Uncapped series (numbered by day and cut into overlapping frames) equal the single-window results."""

import pytest

from shopfloor.operators import sensors, spc
from shopfloor.plans import sensors as plans
from shopfloor.sources.tables import Tables
from tests.compare import rows_of

HUGE = 10**9


@pytest.fixture()
def small_frames(monkeypatch):
    monkeypatch.setattr(spc, "FRAME_BUCKET", 10)


@pytest.mark.parametrize("op", ["nelson_rule_2", "nelson_rule_3", "spc_subgroups", "xbar_r_chart", "process_capability",
                                "process_shift_summary"])
def test_uncapped_equals_single_window(spark, root, small_frames, op):
    good = plans.good_readings_job(spark, root, days=30)
    fn = getattr(spc, op)
    got = fn(good, cap=None).toPandas()
    want = fn(good, cap=HUGE).toPandas()
    cols = list(want.columns)
    assert len(want) > 0
    assert rows_of(got, cols) == rows_of(want, cols)


def test_uncapped_sensor_series(spark, root):
    readings = Tables(spark, root).sensor_data
    got = sensors.sensor_series(readings, hours=24 * 10, cap=None).toPandas()
    want = sensors.sensor_series(readings, hours=24 * 10, cap=HUGE).toPandas()
    cols = list(want.columns)
    assert len(want) > 0 and rows_of(got, cols) == rows_of(want, cols)
