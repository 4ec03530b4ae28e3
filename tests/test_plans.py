"""Plan shape: filters and projections reach the Parquet scan; Python runs only where intended."""

from shopfloor.plans import quality, records, sensors


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_projection_reach_the_scan(spark, root):
    plan = _plan(quality.ppm_job(spark, root, start="2024-03-01", end="2024-03-31"))
    scan = [line for line in plan.splitlines() if "defect_records" in line and "FileScan" in line]
    assert scan, plan
    assert "deleted_at" in scan[0] and "IsNull(deleted_at)" in scan[0]
    assert "notes" not in scan[0].split("ReadSchema")[1]


def test_sensor_window_pushed_into_scan(spark, root):
    plan = _plan(sensors.good_readings_job(spark, root))
    scan = [line for line in plan.splitlines() if "sensor_data" in line and "FileScan" in line][0]
    assert "EqualTo(quality_flag,good)" in scan and "GreaterThanOrEqual(recorded_at" in scan


def test_top_k_uses_a_group_limit_before_the_shuffle(spark, root):
    plan = _plan(sensors.process_capability_job(spark, root))
    assert "WindowGroupLimit" in plan


def test_no_python_in_relational_jobs(spark, root):
    for job in [quality.metrics_bundle_job, quality.monthly_report_job, sensors.xbar_r_chart_job,
                records.defect_details_job, records.batch_trace_job]:
        plan = _plan(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
