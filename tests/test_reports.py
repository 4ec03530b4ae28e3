"""Outages, downtime, percentiles, patterns, totals, registry loads and snapshot differences."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from shopfloor.operators import records as rec
from shopfloor.plans import insights, quality, records, sensors, streams
from shopfloor.sources.tables import Tables
from tests.compare import assert_same

CASES = [
    (records.load_registry_items_job, records.LOAD_REGISTRY_ITEMS_SQL),
    (sensors.downtime_reconciliation_job, sensors.DOWNTIME_RECONCILIATION_SQL),
    (streams.sensor_outages_job, sensors.SENSOR_OUTAGES_SQL),
    (quality.quality_totals_job, quality.QUALITY_TOTALS_SQL),
    (insights.root_cause_patterns_job, insights.ROOT_CAUSE_PATTERNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "sf" else odd_root
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_outages_in_any_order_and_after_a_restart(spark, root, tmp_path):
    table, folder = pq.read_table(f"{root}/sensor_data.parquet").sort_by([("metric_value", "ascending")]), tmp_path / "sensor_data.parquet"
    folder.mkdir()
    os.symlink(f"{root}/iot_devices.parquet", tmp_path / "iot_devices.parquet")
    step = table.num_rows // 3 + 1
    for part in (0, 1, 2, 1):  # the second part arrives twice
        pq.write_table(table.slice(part * step, step), folder / f"{len(os.listdir(folder))}.parquet")
        found = streams.sensor_outages_job(spark, str(tmp_path), str(tmp_path / "out"), files_per_trigger=1)
    assert_same(found, root, sensors.SENSOR_OUTAGES_SQL)


def test_percentiles_stay_within_their_error(spark, root, tmp_path):
    t, out = Tables(spark, root), str(tmp_path / "out")
    from shopfloor.operators.sensors import good_readings

    good = good_readings(t.sensor_data, t.iot_devices, days=None).toPandas()
    for start, end in (("2024-03-02", "2024-03-31"), ("2024-01-05", "2024-01-05")):
        rows = sensors.percentile_capability_job(spark, root, out, start, end).collect()
        inside = good[(good.recorded_at >= start) & (good.recorded_at < dt.datetime.fromisoformat(end) + dt.timedelta(days=1))]
        series = {k: g.metric_value.astype(float).to_numpy() for k, g in inside.groupby(["factory_id", "machine_id", "metric_name"])}
        assert len(rows) == len(series) > 0
        for r in rows:
            values = series[r.factory_id, r.machine_id, r.metric_name]
            n, slack = len(values), 0.001 * len(values) + 1
            assert r.readings == n and r.p_low <= r.median <= r.p_high
            for share, value in ((0.00135, r.p_low), (0.5, r.median), (0.99865, r.p_high)):
                assert (values < value).sum() <= share * n + slack and (values > value).sum() <= (1 - share) * n + slack
            assert r.pp is None if r.p_high == r.p_low else r.pp == pytest.approx(10 / (r.p_high - r.p_low))
    days = {d: os.path.getmtime(f"{out}/distributions/{d}") for d in os.listdir(f"{out}/distributions") if d.startswith("day=")}
    sensors.percentile_capability_job(spark, root, out, changed=("2024-02-01", "2024-02-02"))
    changed = {d for d, at in days.items() if os.path.getmtime(f"{out}/distributions/{d}") != at}
    assert changed == {"day=2024-02-01", "day=2024-02-02"}


def test_snapshot_differences_lead_from_one_to_the_other(spark, root, odd_root):
    kind = "id long, a string, b string"
    old = spark.createDataFrame([(1, None, "x"), (2, "x", None), (3, "p", "q"), (4, "same", None)], kind)
    new = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (4, "same", None), (5, None, None)], kind)
    found = {r.id: (r.change, r.changed_columns) for r in rec.snapshot_changes(old, new).collect()}
    assert found == {1: ("changed", ["a", "b"]), 2: ("changed", ["b"]), 3: ("removed", []), 5: ("added", [])}
    back = {r.id: r.change for r in rec.snapshot_changes(new, old).collect()}
    assert back == {1: "changed", 2: "changed", 3: "added", 5: "removed"}
    assert rec.snapshot_changes(old, old).count() == 0
    assert sorted(rec.apply_changes(old, rec.snapshot_changes(old, new)).collect(), key=str) == sorted(new.collect(), key=str)
    for folder in (root, odd_root):
        assert {r.change for r in records.defect_snapshot_changes_job(spark, folder).collect()} == {"added", "removed", "changed"}


def test_registry_items_are_stored_once(spark, odd_root, tmp_path):
    first = records.load_registry_items_job(spark, odd_root, str(tmp_path)).count()
    records.load_registry_items_job(spark, odd_root, str(tmp_path))
    stored = [spark.read.parquet(f"{tmp_path}/{t}").select("id").collect() for t in ("production_batches", "digital_assets", "quarantine")]
    assert sum(map(len, stored)) == first == len({r.id for rows in stored for r in rows})
