"""Streams equal their batch twins, also when the input arrives in parts and the job restarts."""

import os

import pyarrow.parquet as pq
import pytest

from shopfloor.operators import quality, records, sensors
from shopfloor.plans import streams
from shopfloor.sources import ingest
from shopfloor.sources.tables import Tables, live
from shopfloor.streaming import jobs
from tests.compare import rows_of


def _split_copy(src_root, name, dest_root, parts, order_by):
    """Write the table as ``parts`` files in arrival order; returns the file paths (not yet in place)."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet")).sort_by(order_by)
    step = (table.num_rows + parts - 1) // parts
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    staged = []
    for i in range(parts):
        path = os.path.join(dest_root, f"part-{i:03d}.parquet.staged")
        pq.write_table(table.slice(i * step, step), path)
        staged.append((path, os.path.join(folder, f"part-{i:03d}.parquet")))
    return staged


def _arrive(staged):
    for src, dst in staged:
        os.replace(src, dst)


@pytest.fixture()
def stream_root(tmp_path, root):
    return str(tmp_path)


def test_ingest_stream_equals_batch_across_restart(spark, root, stream_root):
    staged = _split_copy(root, "sensor_messages", stream_root, 3, [("received_at", "ascending")])
    devices = Tables(spark, root).iot_devices
    out, ck = os.path.join(stream_root, "out"), os.path.join(stream_root, "ck")
    _arrive(staged[:2])
    jobs.stream_ingest_readings(spark, stream_root, devices, out, ck, files_per_trigger=1)
    first = jobs.stored_readings(spark, out).count()
    _arrive(staged[2:])
    jobs.stream_ingest_readings(spark, stream_root, devices, out, ck, files_per_trigger=1)
    jobs.stream_ingest_readings(spark, stream_root, devices, out, ck, files_per_trigger=1)
    got = jobs.stored_readings(spark, out).toPandas()
    t = Tables(spark, root)
    want = ingest.readings_of(ingest.parse_messages(t.sensor_messages, t.iot_devices)).toPandas()
    assert 0 < first < len(want)
    cols = list(want.columns)
    assert rows_of(got, cols) == rows_of(want, cols)


def test_status_stream_equals_batch_across_restart(spark, root, stream_root):
    staged = _split_copy(root, "sensor_data", stream_root, 3, [("id", "ascending")])
    t = Tables(spark, root)
    out, ck = os.path.join(stream_root, "out"), os.path.join(stream_root, "ck")
    _arrive(staged[:1])
    jobs.stream_sensor_status(spark, stream_root, t.iot_devices, t.machines, out, ck, files_per_trigger=1)
    _arrive(staged[1:])
    jobs.stream_sensor_status(spark, stream_root, t.iot_devices, t.machines, out, ck, files_per_trigger=1)
    got = spark.read.parquet(os.path.join(out, "status")).toPandas()
    want = sensors.sensor_status(sensors.latest_reading(t.sensor_data, t.iot_devices, t.machines)).toPandas()
    cols = list(want.columns)
    assert len(want) > 0
    assert rows_of(got, cols) == rows_of(want, cols)


def test_open_alerts_equal_those_of_a_longer_scan(spark, root):
    import datetime as dt

    from pyspark.sql import functions as F

    from shopfloor.plans import streams

    got = {r.factory_id: r.open_alerts for r in streams.open_alert_count_job(spark, root).collect()}
    alerts = streams.daily_anomaly_scan_job(spark, root, days=10)
    recent = alerts.filter(F.col("created_at") >= F.lit(dt.datetime(2024, 3, 31)).cast("timestamp_ntz"))
    want = {r.factory_id: r["count"] for r in recent.groupBy("factory_id").count().collect()}
    assert {k: v for k, v in got.items() if v} == want
    assert alerts.groupBy("defect_id").count().filter("count > 1").count() == 0


def test_risk_events_equal_batch_scoring(spark):
    from tests.conftest import data_dir

    from shopfloor.plans import ml, streams

    small = os.path.join(data_dir(), "sf0.001")
    events = streams.stream_risk_events_job(spark, small).toPandas()
    scored = ml.score_defect_risk_job(spark, small).toPandas()
    want = scored[scored.risk_level.isin(["high", "critical"])].rename(columns={"id": "defect_id"})
    cols = ["factory_id", "defect_id", "probability", "risk_level"]
    assert rows_of(events, cols) == rows_of(want, cols)
    assert events.defect_id.is_unique


def test_latest_reading_per_metric_is_the_newest_of_each_metric(spark, root):
    t = Tables(spark, root)
    got = sensors.latest_reading(t.sensor_data, t.iot_devices, t.machines, hours=48, per_metric=True).toPandas()
    readings = t.sensor_data.toPandas()
    assert len(got) > 0 and not got.duplicated(["device_id", "metric_name"]).any()
    for r in got.itertuples():
        same = readings[(readings.device_id == r.device_id) & (readings.metric_name == r.metric_name)
                        & (readings.factory_id == r.factory_id)]
        assert r.recorded_at == same.recorded_at.max()


def test_hourly_history_equals_batch_for_any_order_and_cut(spark, root, stream_root):
    from shopfloor.plans import streams
    from shopfloor.plans.sensors import HOURLY_HISTORY_SQL
    from tests.compare import assert_same

    assert assert_same(sensors.hourly_history(Tables(spark, root).sensor_data), root, HOURLY_HISTORY_SQL) > 0
    # Readings arrive in order of their value, so every hour is touched by many batches, and one file comes twice.
    staged = _split_copy(root, "sensor_data", stream_root, 4, [("metric_value", "ascending")])
    twice = os.path.join(stream_root, "again.parquet.staged")
    pq.write_table(pq.read_table(staged[1][0]), twice)
    out = os.path.join(stream_root, "out")
    _arrive(staged[:3])
    streams.stream_sensor_rollup_job(spark, stream_root, out, files_per_trigger=1)
    _arrive([*staged[3:], (twice, os.path.join(stream_root, "sensor_data.parquet", "again.parquet"))])
    got = streams.stream_sensor_rollup_job(spark, stream_root, out, files_per_trigger=2)
    assert_same(got, root, HOURLY_HISTORY_SQL)


def test_a_late_reading_rewrites_its_day_only_and_a_repeated_batch_adds_nothing(spark, stream_root):
    import datetime as dt
    from decimal import Decimal as D

    from shopfloor.plans import streams

    schema = "id long, factory_id long, device_id long, metric_name string, metric_value decimal(18,6), unit string, quality_flag string, recorded_at timestamp_ntz"
    at = lambda day, minute: dt.datetime(2024, 1, day, 5, minute)
    first = [(1, 1, 1, "t", D(2), "", "good", at(1, 0)), (2, 1, 1, "t", D(4), "", None, at(2, 0)), (3, None, 1, "t", D(4), "", "good", at(2, 0))]
    late = [(4, 1, 1, "t", D(9), "", "Good", at(1, 1)), (1, 1, 1, "t", D(2), "", "good", at(1, 0))]
    folder, out = f"{stream_root}/sensor_data.parquet", f"{stream_root}/out"
    read = lambda: {(r.hour.day, r.readings, r.good, r.mean_value, int(r.last_value)) for r in streams.stream_sensor_rollup_job(spark, stream_root, out).collect()}
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(folder)
    assert read() == {(1, 1, 1, 2.0, 2), (2, 1, 0, 4.0, 4)}
    before = {f: os.path.getmtime(f"{out}/hourly/day=2024-01-02/{f}") for f in os.listdir(f"{out}/hourly/day=2024-01-02")}
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(folder)
    want = {(1, 2, 1, 5.5, 9), (2, 1, 0, 4.0, 4)}
    assert read() == want
    assert before == {f: os.path.getmtime(f"{out}/hourly/day=2024-01-02/{f}") for f in before}
    # As after a crash between writing and committing: the last batch runs again.
    for name in ("1", ".1.crc"):
        os.replace(f"{out}/_checkpoint/commits/{name}", f"{stream_root}/{name}")
    assert read() == want


def test_a_later_scan_of_the_same_day_keeps_stored_alerts(spark, root, stream_root):
    import datetime as dt

    from pyspark.sql import functions as F

    t, alerts, day = Tables(spark, root), f"{stream_root}/alerts", dt.date(2024, 3, 30)

    def scan(part):
        flag = lambda windows: windows.select("id", "factory_id", F.lit(-0.5).alias("score"), (F.col("id") % 2 == part).alias("is_anomaly"))
        rows = jobs.scan_days(spark, t.defect_records, t.production_records, t.machines, [day], alerts, flag).collect()
        return {r.defect_id: r for r in rows if len(rows) == len({x.defect_id for x in rows})}

    first = scan(0)
    assert first and all(k % 2 == 0 for k in first)
    second = scan(1)  # as if the model had changed its mind after a late row
    assert first.items() <= second.items() and any(k % 2 for k in second)
    assert scan(0) == second


def test_alerts_count_from_the_first_day_of_the_window(spark, root, monkeypatch):
    """One made-up alert at each end of the window."""
    import datetime as dt

    from shopfloor.plans import composite

    at = [dt.datetime(2024, 3, 1), dt.datetime(2024, 2, 29, 23, 59), dt.datetime(2024, 4, 1)]
    alerts = spark.createDataFrame([(k, 1, t) for k, t in enumerate(at)], "defect_id long, factory_id long, created_at timestamp_ntz")
    asked = {}
    monkeypatch.setattr(composite.streams, "daily_anomaly_scan_job", lambda *a, **k: asked.update(k) or alerts)
    monkeypatch.setattr(composite.ml, "ensure_models", lambda *a: spark.createDataFrame([], "factory_id long, accuracy double, is_current boolean"))
    counts = {r.factory_id: r.alert_count for r in composite.composite_kpis_job(spark, root).collect()}
    assert counts[1] == 2 and sum(counts.values()) == 2 and asked["days"] == 33


@pytest.mark.parametrize("edits_first", [True, False])
def test_quality_board_equals_the_edited_table_in_any_order(spark, odd_root, stream_root, edits_first):
    reports = _split_copy(odd_root, "defect_records", stream_root, 3, [("notes", "ascending")])
    _arrive(reports[:1])
    os.makedirs(os.path.join(stream_root, "edits"))
    edits = _split_copy(odd_root, "defect_edits", os.path.join(stream_root, "edits"), 2, [("submitted_at", "descending")])
    folder = os.path.join(stream_root, "defect_edits.parquet")
    os.makedirs(folder)
    edits = [(src, os.path.join(folder, os.path.basename(dst))) for src, dst in edits]
    out = os.path.join(stream_root, "out")
    for part in ([edits, reports[1:]] if edits_first else [reports[1:], edits[:1], edits[1:]]):
        _arrive(part)
        got = streams.stream_quality_board_job(spark, stream_root, out, files_per_trigger=1)
    t = Tables(spark, odd_root)
    want = quality.quality_board(live(records.apply_defect_edits(t.defect_records, t.defect_edits))).toPandas()
    cols = list(want.columns)
    assert len(want) > 0 and got.columns == cols
    assert rows_of(got.toPandas(), cols) == rows_of(want, cols)
