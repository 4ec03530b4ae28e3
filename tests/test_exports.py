"""Written tables read back equal to what was written."""

import os

import pytest

from shopfloor.operators import quality
from shopfloor.plans import quality as plans
from shopfloor.plans import records
from shopfloor.sources.tables import Tables
from tests.compare import rows_of


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_report_round_trip(spark, root, tmp_path, fmt):
    out = os.path.join(str(tmp_path), "report")
    got = plans.export_report_job(spark, root, fmt=fmt, out=out).toPandas()
    t = Tables(spark, root)
    want = quality.monthly_long_form(t.defect_records, t.production_records, t.machines, t.defect_codes).toPandas()
    cols = ["factory_id", "period", "section", "metric", "value"]
    assert len(want) > 0 and rows_of(got, cols) == rows_of(want, cols)
    assert any(name.startswith("factory_id=") for name in os.listdir(out))
    assert {s for s in want.section} >= {"summary", "top_defects", "shift", "daily"}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_loaded_defects_split_into_table_and_quarantine(spark, root, odd_root, tmp_path, which):
    out = os.path.join(str(tmp_path), "defects")
    folder = root if which == "sf" else odd_root
    checked = records.load_defect_records_job(spark, folder, out=out).toPandas()
    accepted = spark.read.parquet(os.path.join(out, "accepted=true")).toPandas()
    quarantine = os.path.join(out, "accepted=false")
    rejected = spark.read.parquet(quarantine).toPandas() if os.path.exists(quarantine) else accepted.iloc[:0]
    assert len(rejected) == (~checked.accepted).sum()
    assert len(accepted) + len(rejected) == len(checked) == checked.id.nunique()
    assert accepted.severity.notna().all() and accepted.status.notna().all()
    assert all(len(r) > 0 for r in rejected.reasons)


def test_daily_export_round_trip(spark, root, tmp_path):
    out = os.path.join(str(tmp_path), "daily")
    got = plans.export_report_job(spark, root, fmt="json", out=out, report_type="daily").toPandas()
    t = Tables(spark, root)
    want = quality.daily_long_form(t.production_records, t.defect_records, t.defect_codes).toPandas()
    cols = ["factory_id", "period", "section", "metric", "value"]
    assert len(want) > 0 and rows_of(got, cols) == rows_of(want, cols)
    assert set(want.section) == {"summary", "top_defects"}
