"""The compliance index follows from its reported inputs."""

from shopfloor.plans import composite


def test_compliance_formula_and_every_factory(spark, root):
    rows = composite.composite_kpis_job(spark, root).collect()
    machines = {r.factory_id for r in spark.read.parquet(f"{root}/machines.parquet").select("factory_id").collect()
                if r.factory_id is not None}
    assert {r.factory_id for r in rows} == machines
    for r in rows:
        expected = min(100.0, 0.4 * r.stability + 0.4 * r.first_pass_yield + 20 * (1 - r.risk_index))
        assert abs(r.compliance - expected) <= 0.02, r
        assert 0 <= r.risk_index <= 0.99 and r.alert_count >= 0
