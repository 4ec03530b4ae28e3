"""The daily KPI history: sliding windows, quarantine and replacement of single days."""

import datetime as dt
import os

import pytest

from shopfloor.operators import records
from shopfloor.operators.quality import kpi_history
from shopfloor.plans import quality as p
from shopfloor.sources.tables import Tables, live
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_every_day_equals_a_range_join(spark, root, odd_root, tmp_path, which):
    folder = root if which == "sf" else odd_root
    t = Tables(spark, folder)
    checked = records.validate_defects(records.apply_defect_edits(t.defect_records, t.defect_edits), t.machines, t.defect_codes)
    live(checked.filter("accepted")).select("id", "factory_id", "machine_id", "defect_date", "quantity_defective", "quantity_produced").toPandas().to_parquet(tmp_path / "kept_defects.parquet")
    os.symlink(f"{folder}/machines.parquet", tmp_path / "machines.parquet")
    assert assert_same(p.quality_kpi_history_job(spark, folder), str(tmp_path), p.KPI_HISTORY_SQL) > 91


def test_a_rerun_of_one_day_leaves_the_others_and_adds_nothing(spark, root, tmp_path):
    out = str(tmp_path / "out")
    first = sorted(map(tuple, p.quality_kpi_history_job(spark, root, out, "2024-02-01", "2024-02-03").collect()))
    files = {day: os.listdir(f"{out}/kpis/kpi_date=2024-02-0{day}") for day in (1, 2, 3)}
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    again = sorted(map(tuple, p.quality_kpi_history_job(spark, root, out, "2024-02-02", "2024-02-02").collect()))
    assert again == first and spark.read.parquet(f"{out}/quarantine").count() == rejected
    changed = {day for day in files if os.listdir(f"{out}/kpis/kpi_date=2024-02-0{day}") != files[day]}
    assert changed == {2}


def test_a_later_defect_changes_no_earlier_day(spark):
    schema = "id long, factory_id long, machine_id long, defect_date date, quantity_defective int, quantity_produced int"
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(1, 1, 5, day(0), 2, 100), (2, 1, None, day(8), 1, None), (3, 1, 6, day(9), 1, 10)]
    machines = spark.createDataFrame([(5, 1, None), (6, 1, dt.datetime(2024, 1, 1)), (7, 2, dt.datetime(2024, 1, 1))], "id long, factory_id long, deleted_at timestamp_ntz")
    history = lambda defects: {(r.factory_id, r.kpi_date): r for r in kpi_history(spark.createDataFrame(defects, schema), machines, day(0), day(40)).collect()}
    before, after = history(rows), history([*rows, (4, 1, 5, day(20), 50, 60)])
    assert len(before) == 82 and {k for k in before if before[k] != after[k]} == {(1, day(n)) for n in range(20, 41)}
    assert before[1, day(7)].risk_index == pytest.approx(0.12) and before[1, day(8)].risk_index == 0
    assert [before[1, day(n)].total_defective for n in (0, 8, 30, 31, 39, 40)] == [2, 3, 4, 2, 1, 0]
    assert {before[2, day(n)].risk_index for n in range(41)} == {0.15}
