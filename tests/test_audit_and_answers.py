"""Reference audit, form answers and defect control charts against their result SQL, and on small rows made up for the test."""

import datetime as dt

import pytest

from shopfloor.operators import audit, forms, spc
from shopfloor.plans import audit as audit_jobs
from shopfloor.plans import quality, records
from shopfloor.sources.schemas import SCHEMAS
from tests.compare import assert_same

CASES = [
    (audit_jobs.tenant_audit_job, audit_jobs.TENANT_AUDIT_SQL),
    (records.form_answers_job, records.FORM_ANSWERS_SQL),
    (quality.defect_control_chart_job, quality.DEFECT_CONTROL_CHART_SQL),
]


def table(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, root, odd_root, job, sql, which):
    folder = root if which == "sf" else odd_root
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_findings_name_the_rows_behind_the_counts(spark, odd_root, tmp_path):
    counts = audit_jobs.tenant_audit_job(spark, odd_root, out=str(tmp_path)).toPandas()
    found = spark.read.parquet(str(tmp_path)).toPandas()
    for problem in ("missing", "foreign"):
        want = counts[counts[f"{problem}_count"] > 0].groupby(["table_name", "column_name"])[f"{problem}_count"].sum().to_dict()
        assert found[found.problem == problem].groupby(["table_name", "column_name"]).size().to_dict() == want


def test_a_null_factory_is_foreign_to_every_factory_but_null(spark):
    rows = {"machines": [{"id": 1, "factory_id": 7}, {"id": 2}],
            "iot_devices": [{"id": i, "factory_id": f, "machine_id": m} for i, f, m in
                            ((1, 7, 1), (2, 8, 1), (3, None, 1), (4, None, 2), (5, 7, 9), (6, 7, None), (7, 7, 2))]}
    made = lambda name: table(spark, name, rows.get(name, []))
    uses = audit.reference_uses(made).persist()
    got = {r.factory_id: tuple(r)[3:] for r in audit.tenant_audit(uses).collect()}
    assert got == {7: (4, 1, 1, 1), 8: (1, 0, 0, 1), None: (2, 0, 0, 1)}
    assert {(r.row_id, r.problem) for r in audit.reference_findings(made, uses).collect()} == {
        (2, "foreign"), (3, "foreign"), (5, "missing"), (7, "foreign")}


def test_answers_keep_their_type(spark):
    fields = '[{"label": "A", "field_type": "number"}, {"label": "B"}]'
    form = table(spark, "forms", [{"id": 1, "factory_id": 1, "fields": fields, "deleted_at": dt.datetime(2024, 1, 1)}])
    data = ['{"a": "-1.5", "b": "2"}', '{"a": 3, "b": 4.5}', '{"a": "5\\n", "b": true}', '{"a": ".5", "b": ""}', '{"a": null, "c": 1}', "[1]", None, "{"]
    responses = table(spark, "form_responses", [{"id": i, "factory_id": 1, "form_id": 1, "data": d} for i, d in enumerate(data)])
    got = {(r.response_id, r.field_key): tuple(r)[5:] for r in forms.form_answers(responses, form).collect()}
    none = (False, None, None, None)
    assert got == {
        (0, "a"): (True, "-1.5", -1.5, None), (0, "b"): (True, "2", None, None),
        (1, "a"): (True, None, 3.0, None), (1, "b"): (True, None, 4.5, None),
        (2, "a"): (True, "5\n", None, None), (2, "b"): (True, None, None, True),
        (3, "a"): (True, ".5", None, None), (3, "b"): (False, "", None, None),
        **{(i, k): none for i in (4, 5, 6, 7) for k in "ab"}}


def test_limits_narrow_with_production_and_need_a_possible_share(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, 1, 1, 100, 2), (2, 1, 2, 10_000, 200), (3, 1, 3, 100, 30), (4, 1, 4, 0, 5), (5, 2, 1, 10, 20), (6, 3, 1, 10, 0)]
    samples = spc.defect_samples(table(spark, "defect_records", [
        {"id": i, "factory_id": 1, "machine_id": m, "defect_date": day(d), "quantity_produced": p, "quantity_defective": q} for i, m, d, p, q in rows]))
    got = {(r.machine_id, r.defect_date.day): r for r in spc.defect_control_chart(samples, spc.defect_charts(samples)).collect()}
    assert {k: r.out_of_control for k, r in got.items()} == {(1, 1): False, (1, 2): False, (1, 3): True, (2, 1): None, (3, 1): False}
    assert got[1, 1].ucl == got[1, 3].ucl > got[1, 2].ucl and got[1, 1].lcl == 0 and got[2, 1].ucl is None
