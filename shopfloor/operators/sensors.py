"""Sensor readings: pooled good readings, latest reading and status per device,
and chart series.

Readings are the largest fact and one device may send a large share of
them. Per-device results are therefore aggregates (``max_by`` merges
partially on the map side) and per-series row caps use a ranking filter that
Spark applies as a group limit before the shuffle, so no task receives a whole
hot series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.ranking import number_rows
from shopfloor.sources.tables import once_per_id

# Device-type alarm levels (warn, critical) for the latest-reading status.
STATUS_THRESHOLDS = {
    "temperature": (30.0, 40.0),
    "vibration": (1.0, 2.0),
    "pressure": (6.0, 8.0),
    "humidity": (70.0, 85.0),
}

READING_COLUMNS = ["id", "factory_id", "machine_id", "device_id", "metric_name", "metric_value", "recorded_at"]


def since(as_of, days: float = 0, hours: float = 0) -> F.Column:
    """``as_of - days - hours`` as a timestamp without zone."""
    secs = int(days * 86400 + hours * 3600)
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(secs))


def good_readings(readings: DataFrame, devices: DataFrame, as_of="2024-04-01 00:00:00", days: int | None = 30) -> DataFrame:
    """Good-flag readings of devices attached to a machine, within the window (``days=None``: of all dates).

    The device must have the reading's tenant; deleted and inactive devices
    still count. A machine's series for a metric pools all its devices.
    """
    r = readings.filter(F.col("quality_flag") == "good")
    if days is not None:
        r = r.filter(F.col("recorded_at") >= since(as_of, days=days))
    r = once_per_id(r)
    dev = devices.filter(F.col("machine_id").isNotNull()).select(
        F.col("id").alias("device_id"), F.col("factory_id").alias("_dev_factory"), "machine_id"
    )
    j = r.join(dev, (r["device_id"] == dev["device_id"]) & (r["factory_id"] == dev["_dev_factory"]), "inner")
    return j.select(
        r["id"], r["factory_id"], dev["machine_id"], r["device_id"], r["metric_name"], r["metric_value"],
        r["recorded_at"],
    )


def latest_reading(readings: DataFrame, devices: DataFrame, machines: DataFrame, as_of="2024-04-01 00:00:00",
                   hours: float = 1, per_metric: bool = False) -> DataFrame:
    """Newest reading in the window for each live, active device attached to a machine.

    One row per device; with ``per_metric`` one per device and metric.
    """
    r = readings.filter(F.col("recorded_at") >= since(as_of, hours=hours))
    keys = ["device_id", "factory_id"] + (["metric_name"] if per_metric else [])
    newest = r.groupBy(*keys).agg(
        F.max_by(
            F.struct("metric_name", "metric_value", "unit", "quality_flag", "recorded_at"),
            F.struct("recorded_at", "id"),
        ).alias("r")
    )
    dev = devices.filter(
        F.col("deleted_at").isNull() & (F.col("is_active") == F.lit(True)) & F.col("machine_id").isNotNull()
    ).select(
        F.col("id").alias("device_id"), "factory_id", F.col("name").alias("device_name"), "device_type",
        "machine_id",
    )
    m = machines.select(F.col("id").alias("machine_id"), F.col("code").alias("machine_code"))
    if per_metric:
        newest = newest.drop("metric_name")
    out = dev.join(newest, ["device_id", "factory_id"], "inner").join(m, "machine_id", "left")
    return out.select(
        "device_id", "factory_id", "device_name", "device_type", "machine_id", "machine_code",
        "r.metric_name", "r.metric_value", "r.unit", "r.quality_flag", "r.recorded_at",
    )


def reading_status(value: F.Column, flag: F.Column, device_type: F.Column,
                   thresholds: dict[str, tuple[float, float]] = STATUS_THRESHOLDS) -> F.Column:
    """Status from the flag, overridden by the device type's warn / critical levels."""
    base = F.when(flag == "good", "green").when(flag == "suspect", "amber").otherwise("red")
    warn = F.lit(None).cast("double")
    crit = F.lit(None).cast("double")
    for kind, (w, c) in thresholds.items():
        warn = F.when(device_type == kind, F.lit(w)).otherwise(warn)
        crit = F.when(device_type == kind, F.lit(c)).otherwise(crit)
    v = value.cast("double")
    return F.when(crit.isNotNull() & (v > crit), "red").when(warn.isNotNull() & (v > warn), "amber").otherwise(base)


def sensor_status(latest: DataFrame) -> DataFrame:
    """Green / amber / red status of each device's latest reading."""
    return latest.select(
        "device_id", "factory_id", "machine_id", "device_type", "metric_name", "metric_value", "quality_flag",
        "recorded_at",
        reading_status(F.col("metric_value"), F.col("quality_flag"), F.col("device_type")).alias("status"),
    )


def sensor_series(readings: DataFrame, as_of="2024-04-01 00:00:00", hours: float = 24,
                  cap: int | None = 1000) -> DataFrame:
    """Oldest ``cap`` readings per device and metric in the window, any flag, numbered from 0."""
    r = once_per_id(readings.filter(F.col("recorded_at") >= since(as_of, hours=hours)))
    keys = ["factory_id", "device_id", "metric_name"]
    if cap is not None:
        w = Window.partitionBy(*keys).orderBy("recorded_at", "id")
        r = r.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap)
    else:
        hour = F.floor(F.unix_timestamp(F.col("recorded_at").cast("timestamp")) / 3600)
        r = number_rows(r, keys, [F.col("recorded_at"), F.col("id")], hour)
    return r.select(
        "factory_id", "device_id", "metric_name", (F.col("_rn") - 1).cast("int").alias("position"), "id",
        "recorded_at", "metric_value", "quality_flag",
    )


HOUR_KEY = ["factory_id", "device_id", "metric_name", "hour"]


def hourly_parts(readings: DataFrame) -> DataFrame:
    """Sums per device, metric and hour that can be added to those of other readings, however they are divided.

    The sum is a decimal, so the mean does not depend on the order of adding.
    ``readings`` hold each id once.
    """
    r = readings.filter(F.col("factory_id").isNotNull() & F.col("device_id").isNotNull())
    return r.groupBy("factory_id", "device_id", "metric_name", F.date_trunc("hour", "recorded_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("quality_flag").eqNullSafe("good")).alias("good"),
        F.sum(F.col("metric_value").cast("decimal(38,6)")).alias("total"), F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"), F.max(F.struct("recorded_at", "id", "metric_value")).alias("last"),
    )


def merge_hours(parts: DataFrame) -> DataFrame:
    """The hourly history from parts of any number of batches."""
    sums = parts.groupBy(*HOUR_KEY).agg(
        F.sum("readings").alias("readings"), F.sum("good").alias("good"), F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.max("last")["metric_value"].alias("last_value"),
    )
    mean = F.col("total").cast("double") / F.col("readings")
    return sums.select(*HOUR_KEY, "readings", "good", mean.alias("mean_value"), "min_value", "max_value", "last_value")


def hourly_history(readings: DataFrame) -> DataFrame:
    """Readings, good ones, mean, bounds and last value per device, metric and hour; every id counts once."""
    return merge_hours(hourly_parts(once_per_id(readings)))


DEVICE = ["factory_id", "device_id"]


def presence(readings: DataFrame, hours: int) -> DataFrame:
    """Spans in which devices sent readings: the first and last reading of each slot of ``hours``."""
    r = readings.filter(F.col("factory_id").isNotNull() & F.col("device_id").isNotNull())
    slot = F.floor(F.unix_timestamp(F.col("recorded_at").cast("timestamp")) / (hours * 3600)).alias("slot")
    return r.groupBy(*DEVICE, slot).agg(F.min("recorded_at").alias("seen_from"), F.max("recorded_at").alias("seen_to")).drop("slot")


def merge_presence(spans: DataFrame, hours: int) -> DataFrame:
    """Join spans of a device that lie at most ``hours`` apart.

    Merging again, or merging a span twice, changes nothing, so spans can be kept up to date in any order.
    """
    order = Window.partitionBy(*DEVICE).orderBy("seen_from", "seen_to")
    before = F.max("seen_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("seen_from") > before + F.make_dt_interval(hours=F.lit(hours)), F.lit(True))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*DEVICE, "number").agg(F.min("seen_from").alias("seen_from"), F.max("seen_to").alias("seen_to")).drop("number")


def outages(spans: DataFrame, devices: DataFrame, hours: int, as_of) -> DataFrame:
    """The silences between merged spans, and those that last at ``as_of`` (``silent_to`` null)."""
    end = F.lit(as_of).cast("timestamp_ntz")
    s = spans.select(*DEVICE, F.col("seen_to").alias("silent_from"), F.lead("seen_from").over(Window.partitionBy(*DEVICE).orderBy("seen_from")).alias("silent_to"))
    s = s.filter(F.col("silent_to").isNotNull() | (end > F.col("silent_from") + F.make_dt_interval(hours=F.lit(hours))))
    micros = lambda c: F.unix_micros(c.cast("timestamp"))
    length = (micros(F.coalesce("silent_to", end)) - micros(F.col("silent_from"))) / 3_600_000_000
    d = devices.select(F.col("id").alias("device_id"), "factory_id", "machine_id")
    return s.join(d, DEVICE, "left").select(*DEVICE, "machine_id", "silent_from", "silent_to", length.alias("hours"))
