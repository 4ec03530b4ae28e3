"""Tracing defects to what surrounded them: earlier repairs, material batches and sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.sources.tables import live, live_defects, once_per_id

SERIES = ["factory_id", "machine_id", "metric_name"]


def action_recurrence(defects: DataFrame, actions: DataFrame, as_of="2024-03-31", days: int = 30) -> DataFrame:
    """How often, and how soon, a defect returns on its machine after each corrective action.

    A case is a resolved or closed defect with an action that has been watched
    for ``days``. It recurs when the same machine reports the same code again
    within them. Defects are reduced to one row per day and action first, so the
    window that looks ahead stays small however many reports there are.
    """
    place = ["factory_id", "machine_id", "defect_code_id"]
    d = live_defects(defects, end=as_of).filter("machine_id IS NOT NULL AND defect_code_id IS NOT NULL")
    solved = F.col("status").isin("resolved", "closed") & (F.col("defect_date") <= F.date_sub(F.lit(as_of).cast("date"), days))
    daily = d.groupBy(*place, "defect_date", F.when(solved, F.col("corrective_action_id")).alias("corrective_action_id")).agg(
        F.count(F.lit(1)).alias("cases"), F.max(F.col("quantity_defective") > 0).alias("again"))
    day = F.unix_date("defect_date")
    ahead = Window.partitionBy(*place).orderBy(day).rangeBetween(1, days)
    wait = F.min(F.when(F.col("again"), day)).over(ahead) - day
    cases = daily.withColumn("wait", wait).filter(F.col("corrective_action_id").isNotNull())
    recurring = F.when(F.col("wait").isNotNull(), F.col("cases"))
    found = cases.groupBy("factory_id", "corrective_action_id").agg(
        F.sum("cases").alias("cases"), F.coalesce(F.sum(recurring), F.lit(0)).alias("recurred"), F.sum(F.col("wait") * F.col("cases")).alias("waited"))
    named = actions.select(F.col("id").alias("corrective_action_id"), "description", "effectiveness_rating")
    return found.join(named, "corrective_action_id", "left").select(
        "factory_id", "corrective_action_id", "description", "effectiveness_rating", "cases", "recurred",
        (F.col("recurred") / F.col("cases")).alias("recurrence_rate"),
        F.when(F.col("recurred") > 0, F.col("waited") / F.col("recurred")).alias("mean_days"))


def recall_list(items: DataFrame, runs: DataFrame, defects: DataFrame) -> DataFrame:
    """One row per quarantined or rejected material batch and run that used it; batches without runs have one row.

    Batch numbers are compared without regard to case and outer spaces.
    """
    number = lambda c: F.upper(F.trim(c))
    suspect = live(items).filter((F.col("kind") == "batch") & F.col("status").isin("quarantine", "rejected") & F.col("factory_id").isNotNull())
    suspect = suspect.select(F.col("id").alias("batch_id"), "factory_id", number("name").alias("batch_number"), "material_supplier", "status")
    used = live(runs).select(F.col("id").alias("run_id"), "factory_id", number("material_batch").alias("batch_number"), "production_date",
                             "machine_id", F.coalesce("actual_quantity", F.lit(0)).cast("long").alias("units"))
    exposed = used.join(suspect.select("factory_id", "batch_number").distinct(), ["factory_id", "batch_number"], "left_semi")
    hit = live(defects).withColumnRenamed("production_record_id", "run_id").join(exposed.select("run_id"), "run_id", "left_semi")
    per_run = once_per_id(hit).groupBy("run_id").agg(F.count(F.lit(1)).alias("defect_count"), F.sum("quantity_defective").alias("total_defective"))
    return suspect.join(exposed.join(per_run, "run_id", "left"), ["factory_id", "batch_number"], "left")


def batch_recall(recalled: DataFrame) -> DataFrame:
    """Runs, units, machines and defects exposed to each batch of a ``recall_list``."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return recalled.groupBy("batch_id", "factory_id", "batch_number", "material_supplier", "status").agg(
        F.count("run_id").alias("run_count"), total("units"), F.min("production_date").alias("first_date"), F.max("production_date").alias("last_date"),
        F.sort_array(F.collect_set("machine_id")).alias("machine_ids"), total("defect_count"), total("total_defective"))


def sensor_defect_correlation(defects: DataFrame, readings: DataFrame) -> DataFrame:
    """Correlation of a metric's daily mean and the daily defect rate, per machine and metric.

    ``readings`` are good readings with their machine. Null with fewer than
    three common days, or when the mean or the rate never changes.
    """
    produced, defective = F.sum("quantity_produced"), F.coalesce(F.sum("quantity_defective"), F.lit(0))
    rates = live_defects(defects).filter("machine_id IS NOT NULL").groupBy("factory_id", "machine_id", F.col("defect_date").alias("day")).agg(
        F.when(produced > 0, defective / produced).alias("rate")).filter("rate IS NOT NULL")
    # Means of whole millionths: equal means are then equal doubles, and a constant metric is seen as one.
    level = (F.sum("metric_value") * 1000000).cast("double") / F.count("metric_value")
    levels = readings.groupBy(*SERIES, F.to_date("recorded_at").alias("day")).agg(level.alias("level"))
    both = levels.join(rates, ["factory_id", "machine_id", "day"], "left").withColumn("common", F.when(F.col("rate").isNotNull(), F.col("level")))
    varies = (F.count("common") >= 3) & (F.min("common") < F.max("common")) & (F.min("rate") < F.max("rate"))
    # corr itself fails on a constant series, also where its result is not asked for.
    correlation = F.try_divide(F.covar_pop("common", "rate"), F.stddev_pop("common") * F.stddev_pop("rate"))
    return both.groupBy(*SERIES).agg(F.count("common").alias("days"), F.when(varies, correlation).alias("correlation"))


def defect_sensor_links(defects: DataFrame, readings: DataFrame, hours: int = 24) -> DataFrame:
    """The newest reading of each metric on a defect's machine in the ``hours`` before it, and how unusual it was.

    ``readings`` are good readings with their machine. Time is cut into spans
    at least as long as ``hours``: the reading is either earlier in the defect's
    own span or the last one of the span before. No task therefore sorts more
    than one span of a series.
    """
    width = -(-hours // 24)
    span = lambda c: F.floor(F.unix_date(F.to_date(c)) / width)
    value = F.col("metric_value").cast("double")
    usual = readings.groupBy(*SERIES).agg(F.avg(value).alias("mean"), F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias("spread"))
    last = F.struct("recorded_at", "id", "metric_value")
    seen = readings.select(*SERIES, span("recorded_at").alias("span"), F.col("recorded_at").alias("at"), F.lit(None).cast("long").alias("defect_id"), last.alias("reading"))
    before = seen.groupBy(*SERIES, (F.col("span") + 1).alias("span")).agg(F.max("reading").alias("earlier"))

    reported = live_defects(defects).filter("machine_id IS NOT NULL AND created_at IS NOT NULL").select(
        "factory_id", "machine_id", F.col("id").alias("defect_id"), F.col("created_at").alias("at"), span("created_at").alias("span"))
    # Only the metrics that have a reading in one of the two spans can give a row.
    present = before.select(*SERIES, "span").union(before.select(*SERIES, F.col("span") - 1)).distinct()
    asked = reported.join(present, ["factory_id", "machine_id", "span"]).withColumn("reading", F.lit(None).cast(seen.schema["reading"].dataType))
    upto = Window.partitionBy(*SERIES, "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = seen.unionByName(asked).withColumn("reading", F.max("reading").over(upto)).filter("defect_id IS NOT NULL")
    found = found.join(before, [*SERIES, "span"], "left").withColumn("reading", F.coalesce("reading", "earlier"))
    found = found.filter(F.col("reading.recorded_at") > F.col("at") - F.make_dt_interval(hours=F.lit(hours)))
    return found.join(usual, SERIES).select(
        "defect_id", "metric_name", "factory_id", "machine_id", F.col("reading.id").alias("sensor_data_id"), "reading.metric_value", "reading.recorded_at",
        ((F.col("reading.metric_value").cast("double") - F.col("mean")) / F.col("spread")).alias("deviation"))
