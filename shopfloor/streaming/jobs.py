"""Structured Streaming jobs: continuous ingest, live device status, risk
events and the daily anomaly scan.

Each job reads its table folder as a file stream with an explicit schema,
keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` into one folder per batch id with overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding to it.
Running with ``availableNow`` processes what has arrived and stops; running
again from the same checkpoint continues where the last run ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import quality, records, sensors
from shopfloor.operators.ml import anomaly
from shopfloor.sources import ingest
from shopfloor.session import is_directory, materialise, path_exists
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.writers import append_new, replace_partitions


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table folder read as a stream of new files, with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return reader.load(path)
    # A table stored as one file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(query_builder, checkpoint: str, available_now: bool = True):
    spark = SparkSession.getActiveSession()
    if spark is not None and not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        # Keyed state (one row per device or defect id) is kept on disk, not in executor memory.
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _batch_writer(out: str, partition_by: list[str] | None = None):
    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{out}/batch_id={batch_id}")
    return write


# --------------------------------------------------------------------------- ingest


def stream_ingest_readings(spark: SparkSession, root: str, devices: DataFrame, out: str, checkpoint: str,
                           files_per_trigger: int | None = None, available_now: bool = True):
    """Turn arriving sensor messages into stored readings; each message id yields its rows once.

    The ids of handled messages, rejected ones included, are stored by arrival
    date. Copies of a message carry the same arrival time, so a batch looks up
    its own dates only, however late it comes. Rejected messages go to
    ``{out}/quarantine``.
    """
    messages = table_stream(spark, root, "sensor_messages", files_per_trigger)
    handled = f"{out}/handled"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["message_id"]).withColumn("arrived_on", F.to_date("received_at")).persist()
        if path_exists(batch.sparkSession, handled):
            dates = [r["arrived_on"] for r in fresh.select("arrived_on").distinct().collect()]
            # A replayed batch does not look at its own ids.
            known = batch.sparkSession.read.schema("message_id long, batch_id long, arrived_on date").parquet(handled)
            known = known.filter((F.col("batch_id") != batch_id) & F.col("arrived_on").isin(dates))
            fresh = fresh.join(known.select("message_id"), "message_id", "left_anti")
        parsed = ingest.parse_messages(fresh.select(*batch.columns), devices).persist()
        ingest.readings_of(parsed).write.mode("overwrite").parquet(f"{out}/readings/batch_id={batch_id}")
        ingest.rejected_messages(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        ids = parsed.select("message_id", F.to_date("received_at").alias("arrived_on"))
        ids.write.mode("overwrite").partitionBy("arrived_on").parquet(f"{handled}/batch_id={batch_id}")
        parsed.unpersist()

    return _run(messages.writeStream.foreachBatch(handle), checkpoint, available_now)


def stored_readings(spark: SparkSession, out: str) -> DataFrame:
    cols = ["message_id", "position", "factory_id", "device_id", "metric_name", "metric_value", "unit",
            "quality_flag", "recorded_at"]
    return spark.read.parquet(f"{out}/readings").select(*cols)


# --------------------------------------------------------------------------- device status


def stream_sensor_status(spark: SparkSession, root: str, devices: DataFrame, machines: DataFrame, out: str,
                         checkpoint: str, as_of="2024-04-01 00:00:00", hours: float = 1,
                         files_per_trigger: int | None = None, available_now: bool = True):
    """Keep each device's newest reading and publish the status table after every micro-batch.

    State is one row per device: the reading with the greatest
    ``(recorded_at, id)`` seen so far, so late older readings and repeats change
    nothing.
    """
    readings = table_stream(spark, root, "sensor_data", files_per_trigger)
    newest = readings.groupBy("device_id", "factory_id").agg(
        F.max_by(F.struct("id", "metric_name", "metric_value", "unit", "quality_flag", "recorded_at"),
                 F.struct("recorded_at", "id")).alias("r")
    )

    def publish(state: DataFrame, batch_id: int) -> None:
        flat = state.select("device_id", "factory_id", "r.*")
        latest = sensors.latest_reading(flat, devices, machines, as_of, hours)
        sensors.sensor_status(latest).write.mode("overwrite").parquet(f"{out}/status")

    return _run(newest.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


# --------------------------------------------------------------------------- hourly history


def stream_sensor_rollup(spark: SparkSession, root: str, out: str, checkpoint: str, files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Keep the hourly history of all sensors in ``{out}/hourly``, partitioned by day.

    Every batch stores the ids that it saw first and their hourly sums in
    folders of its own, by day. Copies of a reading carry the same time, so ids
    are looked up among those of the same days only. The batch then merges the
    sums of the days that it touched and replaces these days in the history; a
    late reading rewrites no other day. A batch that runs again replaces its own
    ids and sums, so nothing counts twice.
    """
    readings = table_stream(spark, root, "sensor_data", files_per_trigger)
    ids, sums, hourly = f"{out}/ids", f"{out}/sums", f"{out}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        usable = batch.filter(F.col("factory_id").isNotNull() & F.col("device_id").isNotNull())
        fresh = sensors.once_per_id(usable).withColumn("day", F.to_date("recorded_at"))
        days = [r["day"] for r in usable.select(F.to_date("recorded_at").alias("day")).distinct().collect()]
        if path_exists(session, ids):
            known = session.read.schema("id long, batch_id long, day date").parquet(ids)
            known = known.filter((F.col("batch_id") != batch_id) & F.col("day").isin(days)).select("id", "day")
            fresh = fresh.join(known, ["id", "day"], "left_anti")
        fresh = fresh.persist()
        fresh.select("id", "day").write.mode("overwrite").partitionBy("day").parquet(f"{ids}/batch_id={batch_id}")
        parts = sensors.hourly_parts(fresh).withColumn("day", F.to_date("hour"))
        parts.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{sums}/batch_id={batch_id}")
        if days:
            touched = session.read.schema(parts.schema).parquet(sums).filter(F.col("day").isin(days))
            replace_partitions(sensors.merge_hours(touched).withColumn("day", F.to_date("hour")), hourly, "day")
        fresh.unpersist()

    return _run(readings.writeStream.foreachBatch(handle), checkpoint, available_now)


# --------------------------------------------------------------------------- outages


def stream_sensor_outages(spark: SparkSession, root: str, devices: DataFrame, out: str, checkpoint: str, hours: int = 24,
                          as_of="2024-04-01 00:00:00", files_per_trigger: int | None = None, available_now: bool = True):
    """Keep ``{out}/outages`` current: every silence of every device longer than ``hours``, also while it lasts.

    What is kept are the spans in which devices sent readings, so a late reading splits or shortens a silence.
    Batches write the spans to two folders by turns and read the other one; a batch that runs again finds the
    spans of the batch before it unchanged.
    """
    readings = table_stream(spark, root, "sensor_data", files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spans, earlier, now = sensors.presence(batch, hours), f"{out}/spans/{(batch_id + 1) % 2}", f"{out}/spans/{batch_id % 2}"
        if path_exists(batch.sparkSession, earlier):
            spans = spans.unionByName(batch.sparkSession.read.parquet(earlier))
        sensors.merge_presence(spans, hours).write.mode("overwrite").parquet(now)
        found = sensors.outages(batch.sparkSession.read.parquet(now), devices, hours, as_of)
        found.write.mode("overwrite").parquet(f"{out}/outages")

    return _run(readings.writeStream.foreachBatch(handle), checkpoint, available_now)


# --------------------------------------------------------------------------- quality board

BOARD_FIELDS = ["machine_id", "defect_date", "status", "severity", "quantity_defective", "quantity_produced"]


def defect_states(reports: DataFrame, edits: DataFrame) -> DataFrame:
    """The present state of every defect, from streams of reports and of edit requests in any order.

    A defect on the board was never deleted, so all its valid updates count and the newest value of a field is its
    value. One row per defect is therefore all that has to be kept, however often it is edited.
    """
    fields = F.struct(*BOARD_FIELDS, F.col("deleted_at").isNotNull().alias("deleted"))
    events = reports.filter(F.col("factory_id").isNotNull()).select(F.col("id").alias("defect_id"), "factory_id", fields.alias("report"))
    e, order = records.with_changes(edits), F.struct("submitted_at", "edit_id")
    sent = lambda f: F.when(F.col("_valid_update") & F.col(f"has_{f}"), F.struct(order.alias("at"), F.col(f"val_{f}").alias("value"))).alias(f)
    e = e.select("defect_id", "factory_id", sent("status"), sent("severity"), (F.col("action") == "delete").alias("delete"))
    state = events.unionByName(e, allowMissingColumns=True).groupBy("defect_id", "factory_id").agg(
        F.first("report", ignorenulls=True).alias("report"), F.max("status").alias("status"), F.max("severity").alias("severity"),
        F.max("delete").alias("delete"))
    now = lambda f: F.when(F.col(f).isNotNull(), F.col(f"{f}.value")).otherwise(F.col(f"report.{f}")).alias(f)
    kept = [now(f) if f in ("status", "severity") else F.col(f"report.{f}") for f in BOARD_FIELDS]
    live = ~F.col("report.deleted") & ~F.coalesce("delete", F.lit(False))
    return state.filter(F.col("report").isNotNull()).select("defect_id", "factory_id", *kept, live.alias("live"))


def stream_quality_board(spark: SparkSession, root: str, out: str, checkpoint: str, files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Keep the quality board of all machines in ``{out}/board``, partitioned by day.

    Every batch stores the new state of the defects that it touched in a folder of its own, by day, and counts the
    board of these days again from the newest state of their defects. No other day is read or written. Edits never
    move a defect to another day. A batch that runs again replaces its own states.
    """
    changed = defect_states(table_stream(spark, root, "defect_records", files_per_trigger),
                            table_stream(spark, root, "defect_edits", files_per_trigger))
    states, board = f"{out}/states", f"{out}/board"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn("day", F.col("defect_date")).persist()
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        rows.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{states}/batch_id={batch_id}")
        if days:
            stored = session.read.schema(rows.schema.add("batch_id", "long")).parquet(states).filter(F.col("day").isin(days))
            newest = stored.groupBy("defect_id", "factory_id", "day").agg(F.max_by(F.struct(*BOARD_FIELDS, "live"), "batch_id").alias("s"))
            found = quality.quality_board(newest.select("factory_id", "s.*").filter("live")).withColumn("day", F.col("defect_date"))
            # A day whose last defect was deleted keeps an empty row, so that its partition is replaced as well.
            emptied = rows.select("day").distinct()
            replace_partitions(found.unionByName(emptied, allowMissingColumns=True), board, "day")
        rows.unpersist()

    return _run(changed.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)


def stored_board(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/board").filter(F.col("defects").isNotNull()).drop("day")


# --------------------------------------------------------------------------- risk events


def stream_risk_events(spark: SparkSession, root: str, score_batch, out: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Emit one event per new live defect scored high or critical, partitioned by factory.

    ``score_batch`` maps a DataFrame of defect rows to scored rows with
    ``id, factory_id, probability, risk_level``. Defect ids already seen are
    dropped by streaming state keyed by id.
    """
    defects = table_stream(spark, root, "defect_records", files_per_trigger)
    fresh = defects.filter(F.col("deleted_at").isNull() & F.col("factory_id").isNotNull()).dropDuplicates(["id"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        scored = score_batch(batch)
        events = scored.filter(F.col("risk_level").isin("high", "critical")).select(
            "factory_id", F.col("id").alias("defect_id"), "probability", "risk_level"
        )
        events.write.mode("overwrite").partitionBy("factory_id").parquet(f"{out}/events/batch_id={batch_id}")

    return _run(fresh.writeStream.foreachBatch(emit), checkpoint, available_now)


# --------------------------------------------------------------------------- daily anomaly scan


def land_defects(spark: SparkSession, root: str, out: str, checkpoint: str, files_per_trigger: int | None = None):
    """Copy newly arrived defect rows into the landing table the daily scan reads."""
    defects = table_stream(spark, root, "defect_records", files_per_trigger)
    return _run(defects.writeStream.foreachBatch(_batch_writer(f"{out}/landing")), checkpoint, True)


SCAN_KEY_STRIDE = 100_000


def scan_days(spark: SparkSession, landing: DataFrame, runs: DataFrame, machines: DataFrame, run_dates,
              alerts_path: str, detector=anomaly.detect_anomalies) -> DataFrame:
    """Detect over the day before each run date and store alerts for defects never alerted before.

    All run dates are scored in one pass: each (factory, run date) window is
    its own group, keyed ``factory_id * SCAN_KEY_STRIDE + day number``. A defect
    flagged on several run dates is alerted on the first. Stored alerts stay as
    they are: a scan only adds alerts for defects that have none, so rerunning a
    day, or scanning it again after late rows, neither repeats nor loses any.
    """
    days = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in run_dates})
    epoch = dt.date(1970, 1, 1)
    # One read of the landing table: a defect dated t lies in the windows of run dates t and t + 1.
    base = anomaly.anomaly_input(landing, runs, days[-1], days=(days[-1] - days[0]).days + 1)
    windows = base.withColumn("run_date", F.explode(F.array(F.col("defect_date"), F.date_add("defect_date", 1))))
    windows = windows.filter(F.col("run_date").isin(days))
    windows = windows.withColumn("_tenant", F.col("factory_id")).withColumn(
        "factory_id", F.col("factory_id") * SCAN_KEY_STRIDE + F.datediff("run_date", F.lit(epoch))
    )
    # Written once: the detector reads the windows several times.
    windows = materialise(windows, "scan_windows")
    flagged = detector(windows).filter("is_anomaly")
    keyed = windows.select("id", "factory_id", "_tenant", "machine_id", "run_date")
    f = flagged.join(keyed, ["id", "factory_id"], "inner")
    m = machines.select(F.col("id").alias("machine_id"), F.col("factory_id").alias("_mf"))
    f = f.join(m, (f["machine_id"] == m["machine_id"]) & (f["_tenant"] == m["_mf"]), "inner").drop(
        m["machine_id"]).drop("_mf")
    first = f.groupBy("id").agg(F.min_by(F.struct("run_date", "_tenant", "machine_id", "score"), "run_date").alias("a"))
    new = first.select(
        F.col("id").alias("defect_id"), F.col("a._tenant").alias("factory_id"), "a.machine_id",
        F.round("a.score", 4).alias("score"), anomaly.severity(F.col("a.score")).alias("severity"),
        F.to_timestamp(F.date_add("a.run_date", 1)).cast("timestamp_ntz").alias("created_at"),
        F.lit(False).alias("acknowledged"), F.col("a.run_date").alias("run_date"),
    )
    return append_new(new, alerts_path, "defect_id")
