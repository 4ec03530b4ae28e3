"""Streaming jobs over a folder of factory tables, run with ``availableNow``.

Each job keeps its checkpoint and sinks in a fresh folder of the shared
directory (or the given ``out``, which lets a later run continue from the
same checkpoint) and returns the sink's final content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.ml import classifier, features
from shopfloor.plans import ml
from shopfloor.session import path_exists, run_dir
from shopfloor.sources.tables import Tables
from shopfloor.streaming import jobs

AS_OF_TS = "2024-04-01 00:00:00"


def _folder(spark: SparkSession, out: str | None, job: str) -> str:
    return out or run_dir(spark, job)


def stream_ingest_readings_job(spark: SparkSession, root: str, out: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = _folder(spark, out, "stream_ingest")
    jobs.stream_ingest_readings(spark, root, t.iot_devices, base, f"{base}/_checkpoint", files_per_trigger)
    return jobs.stored_readings(spark, base)


def stream_sensor_status_job(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF_TS,
                             hours: float = 1, files_per_trigger: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = _folder(spark, out, "stream_status")
    jobs.stream_sensor_status(spark, root, t.iot_devices, t.machines, base, f"{base}/_checkpoint", as_of, hours,
                              files_per_trigger)
    return spark.read.parquet(f"{base}/status")


def stream_sensor_rollup_job(spark: SparkSession, root: str, out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Bring the hourly history of all sensors up to date with what has arrived and return it."""
    base = _folder(spark, out, "sensor_rollup")
    jobs.stream_sensor_rollup(spark, root, base, f"{base}/_checkpoint", files_per_trigger)
    return spark.read.parquet(f"{base}/hourly").drop("day")


def sensor_outages_job(spark: SparkSession, root: str, out: str | None = None, hours: int = 24, as_of=AS_OF_TS,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Bring the list of sensor outages up to date with what has arrived and return it."""
    base = _folder(spark, out, "sensor_outages")
    jobs.stream_sensor_outages(spark, root, Tables(spark, root).iot_devices, base, f"{base}/_checkpoint", hours, as_of, files_per_trigger)
    return spark.read.parquet(f"{base}/outages")


def stream_quality_board_job(spark: SparkSession, root: str, out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Bring the quality board of all machines up to date with the reports and edits that have arrived and return it."""
    base = _folder(spark, out, "quality_board")
    jobs.stream_quality_board(spark, root, base, f"{base}/_checkpoint", files_per_trigger)
    return jobs.stored_board(spark, base)


def risk_scorer(spark: SparkSession, root: str):
    """A function scoring a batch of defect rows with each factory's current model."""
    t = Tables(spark, root)
    registry = ml.ensure_models(spark, root)
    current = registry.filter("is_current")
    dictionary = ml._current_dictionary(spark, registry)

    def score_batch(batch: DataFrame) -> DataFrame:
        feats = features.defect_features(features.training_set(batch, t.machines, t.production_records,
                                                               t.defect_codes))
        feats = feats.join(current.select("factory_id"), "factory_id", "left_semi")
        scored = classifier.score(spark, feats, dictionary, current)
        p = F.round(F.col("probability"), 4)
        return scored.select("id", "factory_id", p.alias("probability"), classifier.risk_level(p).alias("risk_level"))

    return score_batch


def stream_risk_events_job(spark: SparkSession, root: str, out: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    base = _folder(spark, out, "stream_risk")
    jobs.stream_risk_events(spark, root, risk_scorer(spark, root), base, f"{base}/_checkpoint", files_per_trigger)
    events = f"{base}/events"
    schema = "factory_id bigint, defect_id bigint, probability double, risk_level string"
    try:
        out = spark.read.parquet(events)
        return out.select(F.col("factory_id").cast("long").alias("factory_id"), "defect_id", "probability",
                          "risk_level")
    except Exception as exc:  # no event was emitted
        if "PATH_NOT_FOUND" in str(exc) or "Unable to infer schema" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def daily_anomaly_scan_job(spark: SparkSession, root: str, out: str | None = None, as_of="2024-03-31",
                           days: int | None = None) -> DataFrame:
    """Land newly arrived defects and scan every run date up to ``as_of`` whose window they fall into.

    A defect lies in the windows of its own date and the next. With ``days``,
    only the last so many run dates are scanned.
    """
    t = Tables(spark, root)
    base = _folder(spark, out, "anomaly_scan")
    landed = f"{base}/landing"
    before = [r["batch_id"] for r in spark.read.parquet(landed).select("batch_id").distinct().collect()] if path_exists(spark, landed) else []
    jobs.land_defects(spark, root, base, f"{base}/_checkpoint")
    rows = spark.read.parquet(landed)
    landing = rows.drop("batch_id")
    end = dt.date.fromisoformat(str(as_of)[:10])
    if days is None:
        arrived = [r["defect_date"] for r in rows.filter(~F.col("batch_id").isin(before)).select("defect_date").distinct().collect()]
        run_dates = sorted({d + dt.timedelta(days=i) for d in arrived for i in (0, 1) if d + dt.timedelta(days=i) <= end})
        if not run_dates:
            run_dates = [end]
    else:
        run_dates = [end - dt.timedelta(days=i) for i in range(days)]
    alerts = jobs.scan_days(spark, landing, t.production_records, t.machines, run_dates, f"{base}/alerts")
    return alerts.select("defect_id", "factory_id", "machine_id", "score", "severity", "created_at", "acknowledged")


def open_alert_count_job(spark: SparkSession, root: str, at=AS_OF_TS) -> DataFrame:
    """Unacknowledged alerts of the 24 hours before ``at`` per factory, from the daily scan.

    Alerts created in that window (the bound included) come from the two run
    dates before ``at``; a defect in their windows can only have been alerted
    earlier on the run date before those, so scanning three run dates gives
    the same count as scanning the whole history.
    """
    t = Tables(spark, root)
    at_ts = dt.datetime.fromisoformat(str(at))
    alerts = daily_anomaly_scan_job(spark, root, as_of=(at_ts - dt.timedelta(days=1)).date().isoformat(), days=3)
    since = F.lit(at_ts - dt.timedelta(hours=24)).cast("timestamp_ntz")
    c = alerts.filter(~F.col("acknowledged") & (F.col("created_at") >= since)).groupBy("factory_id").agg(
        F.count(F.lit(1)).alias("open_alerts")
    )
    f = t.machines.select("factory_id").filter(F.col("factory_id").isNotNull()).distinct()
    return f.join(c, "factory_id", "left").select("factory_id",
                                                  F.coalesce("open_alerts", F.lit(0)).cast("long").alias("open_alerts"))
