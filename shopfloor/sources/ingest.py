"""Sensor ingest: raw ``{device_id, readings[]}`` messages to stored readings.

The body is parsed once into a VARIANT, which keeps JSON types: an integer
device id is told apart from the same digits sent as text, and an absent key
from an explicit null. Whole-message checks run in the row with higher-order
functions over the readings array, so only accepted messages are exploded and
no shuffle is needed beyond the repeat removal on ``message_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text accepted as a decimal number in a numeric JSON field.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
JSON_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE", "INT", "SMALLINT", "TINYINT", "FLOAT")


def json_type(v: Column) -> Column:
    """Type name of a variant node (``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(
        F.exists(F.array(*[F.lit(x) for x in JSON_NUMBER_TYPES]), lambda x: t.startswith(x)), F.lit(False)
    )


def numeric_value(v: Column) -> Column:
    """A JSON number, or text holding a decimal number, as double; else null."""
    text = F.try_variant_get(v, "$", "string")
    as_text = F.when(json_type(v) == "STRING", F.when(text.rlike(DECIMAL_TEXT), text.cast("double")))
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double")).otherwise(as_text)


def parse_messages(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per distinct message with ``reason`` (null when accepted) and the parsed readings."""
    m = messages.dropDuplicates(["message_id"])
    v = F.try_parse_json(F.col("body"))
    m = m.withColumn("_v", v)
    dev_node = F.try_variant_get(F.col("_v"), "$.device_id", "variant")
    readings = F.try_variant_get(F.col("_v"), "$.readings", "variant")
    m = m.withColumn("_dev_type", json_type(dev_node)).withColumn(
        "device_id", F.when(F.col("_dev_type") == "BIGINT", F.try_variant_get(dev_node, "$", "bigint"))
    ).withColumn("_readings", F.try_variant_get(readings, "$", "array<variant>"))
    dev = devices.select(F.col("id").alias("device_id"), F.col("factory_id").alias("_dev_factory"),
                         F.lit(True).alias("_known"))
    m = m.join(dev, (m["device_id"] == dev["device_id"]) & (m["factory_id"] == dev["_dev_factory"]), "left").drop(
        dev["device_id"]
    ).drop("_dev_factory")

    def element_ok(e: Column) -> Column:
        name = F.try_variant_get(e, "$.metric_name", "variant")
        value = F.try_variant_get(e, "$.metric_value", "variant")
        return (name.isNotNull() & ~F.is_variant_null(name) & value.isNotNull() & numeric_value(value).isNotNull())

    reason = (
        F.when(F.col("_v").isNull(), "invalid_json")
        .when(~F.coalesce(json_type(F.col("_v")).startswith("OBJECT"), F.lit(False)), "not_an_object")
        .when(dev_node.isNull(), "missing_device")
        .when(F.col("device_id").isNull(), "device_not_integer")
        .when(F.col("_readings").isNull(), "readings_not_array")
        .when(F.size("_readings") == 0, "empty_readings")
        .when(F.col("_known").isNull(), "unknown_device")
        .when(~F.forall("_readings", element_ok), "bad_reading")
    )
    return m.withColumn("reason", reason).drop("_known")


def readings_of(parsed: DataFrame) -> DataFrame:
    """Stored readings of the accepted messages: one row per array element."""
    ok = parsed.filter(F.col("reason").isNull())
    e = ok.select("message_id", "factory_id", "device_id", "received_at", F.posexplode("_readings").alias("position", "e"))
    unit = F.try_variant_get(F.col("e"), "$.unit", "variant")
    return e.select(
        "message_id", F.col("position").cast("int"), "factory_id", "device_id",
        F.try_variant_get(F.col("e"), "$.metric_name", "string").alias("metric_name"),
        numeric_value(F.try_variant_get(F.col("e"), "$.metric_value", "variant")).alias("metric_value"),
        F.when(unit.isNull(), F.lit("")).otherwise(F.try_variant_get(unit, "$", "string")).alias("unit"),
        F.lit("good").alias("quality_flag"), F.col("received_at").alias("recorded_at"),
    )


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the raw message and why it was refused."""
    return parsed.filter(F.col("reason").isNotNull()).select("message_id", "factory_id", "received_at", "body", "reason")


def ingest_counts(readings: DataFrame) -> DataFrame:
    """Stored readings per message."""
    return readings.groupBy("message_id").agg(F.count(F.lit(1)).alias("stored"))
