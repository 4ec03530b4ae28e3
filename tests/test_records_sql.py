import pytest

from shopfloor.plans import records as p
from tests.compare import assert_same

CASES = [
    (p.live_machines_job, p.LIVE_MACHINES_SQL),
    (p.device_catalog_job, p.DEVICE_CATALOG_SQL),
    (p.defect_code_catalog_job, p.DEFECT_CODE_CATALOG_SQL),
    (p.action_catalog_job, p.ACTION_CATALOG_SQL),
    (p.defect_details_job, p.DEFECT_DETAILS_SQL),
    (p.batch_trace_job, p.BATCH_TRACE_SQL),
    (p.batch_link_counts_job, p.BATCH_LINK_COUNTS_SQL),
    (p.load_defect_records_job, p.LOAD_DEFECT_RECORDS_SQL),
    (p.validate_production_records_job, p.VALIDATE_PRODUCTION_RECORDS_SQL),
    (p.validate_sensor_readings_job, p.VALIDATE_SENSOR_READINGS_SQL),
    (p.form_usage_job, p.FORM_USAGE_SQL),
    (p.form_response_page_job, p.FORM_RESPONSE_PAGE_SQL),
    (p.flatten_form_fields_job, p.FLATTEN_FORM_FIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "sf" else odd_root
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_ingest_matches_result_sql(spark, root, odd_root, which):
    folder = root if which == "sf" else odd_root
    assert assert_same(p.ingest_sensor_messages_job(spark, folder), folder, p.INGEST_SENSOR_MESSAGES_SQL) > 0
