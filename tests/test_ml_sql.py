import pytest

from shopfloor.plans import ml as p
from tests.compare import assert_same

CASES = [
    (p.training_set_job, p.TRAINING_SET_SQL),
    (p.defect_features_job, p.DEFECT_FEATURES_SQL),
    (p.encode_categories_job, p.ENCODE_CATEGORIES_SQL),
    (p.classifier_metrics_job, p.CLASSIFIER_METRICS_SQL),
    (p.anomaly_alerts_job, p.ANOMALY_ALERTS_SQL),
    (p.cluster_profile_job, p.CLUSTER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "sf" else odd_root
    df = job(spark, folder)
    if job is p.anomaly_alerts_job:
        df = df.drop("description")
    assert_same(df, folder, sql)
