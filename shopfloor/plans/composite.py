"""The per-factory compliance index, combining quality, process stability,
machine risk, anomaly alerts and the current defect model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.numeric import half_up
from shopfloor.operators import quality as q
from shopfloor.operators import reliability as rel
from shopfloor.operators import sensors as sen
from shopfloor.operators import spc
from shopfloor.plans import ml, streams
from shopfloor.sources.tables import Tables

DEFAULT_RISK_INDEX = 0.15


def composite_kpis_job(spark: SparkSession, root: str, as_of="2024-03-31", days: int = 30) -> DataFrame:
    """``compliance = min(100, 0.4 * stability + 0.4 * yield + 20 * (1 - risk))`` per factory of ``machines``."""
    t = Tables(spark, root)
    end = dt.date.fromisoformat(str(as_of)[:10])
    sensor_as_of = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)
    records = q.machine_daily_oee(t.production_records, t.defect_records)
    dash = q.dashboard_kpis(t.defect_records, records, t.machines, days, as_of)
    totals = q.defect_totals(t.defect_records, t.machines, start=q.days_before(as_of, days))
    fpy_raw = totals.select(
        "factory_id",
        F.when(F.col("total_produced") > 0,
               F.greatest(F.lit(0.0), 100.0 - F.col("total_defective") * 100.0 / F.col("total_produced")))
        .otherwise(F.lit(100.0)).alias("_fpy"),
    )
    sub = spc.spc_subgroups(sen.good_readings(t.sensor_data, t.iot_devices, sensor_as_of, days), 5, 1000)
    stab = spc.stability_score(sub, t.machines).select(
        "factory_id", "score",
        F.when(F.col("total_subgroups") > 0,
               F.greatest(F.lit(0.0), 100.0 * (1 - 10.0 * F.col("out_of_control") / F.col("total_subgroups"))))
        .otherwise(F.lit(100.0)).alias("_stab"),
    )
    risk = rel.machine_risk_scores(t.defect_records, t.machines, as_of).groupBy("factory_id").agg(
        F.avg("probability").alias("_risk")
    )
    # An alert is created on the day after its run date. A defect may have been alerted one run date
    # before the first that counts, so that one is scanned as well.
    alerts = streams.daily_anomaly_scan_job(spark, root, as_of=as_of, days=days + 3)
    since = F.lit(dt.datetime(end.year, end.month, end.day) - dt.timedelta(days=days)).cast("timestamp_ntz")
    alert_count = alerts.filter(F.col("created_at") >= since).groupBy("factory_id").agg(
        F.count(F.lit(1)).alias("alert_count")
    )
    registry = ml.ensure_models(spark, root).filter("is_current").select("factory_id",
                                                                          F.col("accuracy").alias("model_accuracy"))
    out = dash.select("factory_id", "ppm", "first_pass_yield", "oee_pct", "copq")
    for part in (fpy_raw, stab, risk, alert_count, registry):
        out = out.join(part, "factory_id", "left")
    factories = t.machines.select("factory_id").filter(F.col("factory_id").isNotNull()).distinct()
    out = out.join(factories, "factory_id", "left_semi")
    risk_index = F.coalesce("_risk", F.lit(DEFAULT_RISK_INDEX))
    stability = F.coalesce("_stab", F.lit(100.0))
    compliance = F.least(F.lit(100.0), 0.4 * stability + 0.4 * F.col("_fpy") + 20.0 * (1 - risk_index))
    return out.select(
        "factory_id", "ppm", "first_pass_yield", "oee_pct", "copq", F.coalesce("score", F.lit(100.0)).alias("stability"),
        half_up(risk_index, 4).alias("risk_index"), half_up(compliance, 2).alias("compliance"),
        F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"), "model_accuracy",
    )
