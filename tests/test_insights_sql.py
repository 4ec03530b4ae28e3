import pytest

from shopfloor.plans import insights as p
from tests.compare import assert_same

CASES = [
    (p.tag_intents_job, p.TAG_INTENTS_SQL),
    (p.ppm_status_job, p.PPM_STATUS_SQL),
    (p.oee_quick_estimate_job, p.OEE_QUICK_ESTIMATE_SQL),
    (p.trend_change_job, p.TREND_CHANGE_SQL),
    (p.quality_forecast_job, p.QUALITY_FORECAST_SQL),
    (p.root_cause_ranking_job, p.ROOT_CAUSE_RANKING_SQL),
    (p.recommend_actions_job, p.RECOMMEND_ACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "sf" else odd_root
    assert_same(job(spark, folder), folder, sql)
