import pytest

from shopfloor.plans import sensors as p
from tests.compare import assert_same

CASES = [
    (p.good_readings_job, p.GOOD_READINGS_SQL),
    (p.process_capability_job, p.PROCESS_CAPABILITY_SQL),
    (p.spc_subgroups_job, p.SPC_SUBGROUPS_SQL),
    (p.xbar_r_chart_job, p.XBAR_R_CHART_SQL),
    (p.nelson_rule_2_job, p.NELSON_RULE_2_SQL),
    (p.nelson_rule_3_job, p.NELSON_RULE_3_SQL),
    (p.stability_score_job, p.STABILITY_SCORE_SQL),
    (p.sensor_series_job, p.SENSOR_SERIES_SQL),
    (p.latest_reading_job, p.LATEST_READING_SQL),
    (p.sensor_status_job, p.SENSOR_STATUS_SQL),
    (p.mtbf_mttr_job, p.MTBF_MTTR_SQL),
    (p.failure_forecast_job, p.FAILURE_FORECAST_SQL),
    (p.maintenance_schedule_job, p.MAINTENANCE_SCHEDULE_SQL),
    (p.urgent_maintenance_count_job, p.URGENT_MAINTENANCE_COUNT_SQL),
    (p.machine_risk_scores_job, p.MACHINE_RISK_SCORES_SQL),
    (p.active_risk_scores_job, p.ACTIVE_RISK_SCORES_SQL),
    (p.top_risk_machines_job, p.TOP_RISK_MACHINES_SQL),
    (p.maintenance_log_job, p.MAINTENANCE_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "sf" else odd_root
    assert_same(job(spark, folder), folder, sql)
