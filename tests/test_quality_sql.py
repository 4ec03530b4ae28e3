import pytest

from shopfloor.plans import quality as p
from tests.compare import assert_same

CASES = [
    (p.ppm_job, p.PPM_SQL),
    (p.defect_rate_job, p.DEFECT_RATE_SQL),
    (p.first_pass_yield_job, p.FIRST_PASS_YIELD_SQL),
    (p.oee_job, p.OEE_SQL),
    (p.quality_trend_job, p.QUALITY_TREND_SQL),
    (p.defect_pareto_job, p.DEFECT_PARETO_SQL),
    (p.machine_shift_heatmap_job, p.MACHINE_SHIFT_HEATMAP_SQL),
    (p.heatmap_matrix_job, p.HEATMAP_MATRIX_SQL),
    (p.shift_comparison_job, p.SHIFT_COMPARISON_SQL),
    (p.supplier_quality_job, p.SUPPLIER_QUALITY_SQL),
    (p.operator_performance_job, p.OPERATOR_PERFORMANCE_SQL),
    (p.daily_machine_performance_job, p.DAILY_MACHINE_PERFORMANCE_SQL),
    (p.record_ppm_band_job, p.RECORD_PPM_BAND_SQL),
    (p.machine_daily_oee_job, p.MACHINE_DAILY_OEE_SQL),
    (p.dashboard_kpis_job, p.DASHBOARD_KPIS_SQL),
    (p.monthly_report_job, p.MONTHLY_REPORT_SQL),
    (p.shift_oee_job, p.SHIFT_OEE_SQL),
    (p.defect_backlog_job, p.DEFECT_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "sf" else odd_root
    assert assert_same(job(spark, folder), folder, sql) > 0
