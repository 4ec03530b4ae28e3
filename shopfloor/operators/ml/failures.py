"""Which machines fail within a week: daily features from readings and maintenance, and a logistic model of them."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.reliability import FAILURE_TYPES
from shopfloor.sources.tables import live

FEATURES = ["failures", "stops", "repair_hours", "quiet_days", "drift", "drift_week", "readings"]
MACHINE = ["factory_id", "machine_id"]
# Days of the past that a day's features look at, and days ahead in which a failure counts.
MEMORY = 60
AHEAD = 7


def sensor_drift(readings: DataFrame) -> DataFrame:
    """How far a day's mean of any metric lies from the machine's 30 days before, in standard deviations; and readings a day."""
    daily = readings.groupBy(*MACHINE, "metric_name", F.to_date("recorded_at").alias("day")).agg(
        F.avg("metric_value").cast("double").alias("mean"), F.count(F.lit(1)).alias("readings"))
    before = Window.partitionBy(*MACHINE, "metric_name").orderBy(F.unix_date("day")).rangeBetween(-30, -1)
    usual, spread = F.avg("mean").over(before), F.stddev("mean").over(before)
    drift = F.when(spread > 1e-9, F.least(F.abs(F.col("mean") - usual) / spread, F.lit(10.0)))
    return daily.withColumn("drift", drift).groupBy(*MACHINE, "day").agg(F.max("drift").alias("drift"), F.sum("readings").alias("readings"))


def failure_features(machines: DataFrame, readings: DataFrame, events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per live machine and day from ``first`` to ``last``: features known by that day, and whether a failure follows.

    ``readings`` carry their machine. What an event cost in hours is known on the day that it ends.
    """
    dates = F.sequence(F.lit(first - dt.timedelta(MEMORY)), F.lit(last + dt.timedelta(AHEAD)))
    rows = live(machines).filter(F.col("factory_id").isNotNull()).select("factory_id", F.col("id").alias("machine_id"), F.explode(dates).alias("day"))
    started = events.groupBy(*MACHINE, F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stops"), F.count_if(F.col("event_type").isin(*FAILURE_TYPES)).alias("failures"))
    ended = events.groupBy(*MACHINE, F.to_date("ended_at").alias("day")).agg(F.sum("duration_hours").cast("double").alias("repair_hours"))
    for part in (started, ended, sensor_drift(readings)):
        rows = rows.join(part, [*MACHINE, "day"], "left")
    rows = rows.fillna(0, ["stops", "failures", "repair_hours", "drift", "readings"])
    days = lambda a, b: Window.partitionBy(*MACHINE).orderBy(F.unix_date("day")).rangeBetween(a, b)
    failure_day = F.max(F.when(F.col("failures") > 0, F.col("day"))).over(days(1 - MEMORY, 0))
    found = rows.select(
        *MACHINE, "day", (F.sum("failures").over(days(1, AHEAD)) > 0).alias("failed"),
        F.sum("failures").over(days(-29, 0)).alias("failures"), F.sum("stops").over(days(-29, 0)).alias("stops"),
        F.sum("repair_hours").over(days(-29, 0)).alias("repair_hours"),
        F.coalesce(F.datediff("day", failure_day), F.lit(MEMORY)).alias("quiet_days"), "drift",
        F.max("drift").over(days(-6, 0)).alias("drift_week"), F.log1p(F.sum("readings").over(days(-6, 0))).alias("readings"))
    found = found.filter(F.col("day").between(F.lit(first), F.lit(last)))
    return found.select(*MACHINE, "day", F.coalesce("failed", F.lit(False)).alias("failed"), *(F.col(c).cast("double").alias(c) for c in FEATURES))


def fit_failures(rows: DataFrame) -> tuple[float, list[float]]:
    """Intercept and one weight per feature. Where all rows agree, or none exist, only the smoothed share of failures counts."""
    n, failed = rows.agg(F.count(F.lit(1)), F.count_if("failed")).first()
    if failed in (0, n):
        return math.log((failed + 1) / (n - failed + 1)), [0.0] * len(FEATURES)
    data = rows.select(F.col("failed").cast("double").alias("label"), array_to_vector(F.array(*FEATURES)).alias("features"))
    model = LogisticRegression(regParam=0.01).fit(data)
    return float(model.intercept), [float(w) for w in model.coefficients]


def failure_probability(rows: DataFrame, intercept: float, weights: list[float]) -> DataFrame:
    """Each row's probability of a failure in the days ahead."""
    z = sum((F.col(c) * w for c, w in zip(FEATURES, weights)), F.lit(intercept))
    return rows.select(*MACHINE, "day", "failed", F.round(1 / (1 + F.exp(-z)), 6).alias("probability"))
