"""Audit of references between tables: rows that name nothing, or another factory's data."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import once_per_id

# The table that each reference column names, wherever the column occurs.
REFERENCES = {
    "machine_id": "machines",
    "defect_code_id": "defect_codes",
    "corrective_action_id": "corrective_actions",
    "production_record_id": "production_records",
    "device_id": "iot_devices",
    "form_id": "forms",
    "defect_id": "defect_records",
    "role_id": "roles",
    "operator_id": "users",
    "technician_id": "users",
    "user_id": "users",
}
AUDITED = ["iot_devices", "production_records", "defect_records", "defect_edits", "sensor_data", "maintenance_events",
           "form_responses", "users", "registry_items", "questions"]
# Tables whose rows may be stored more than once.
REPEATED = ("defect_records", "sensor_data")
USE = ["table_name", "column_name", "factory_id", "ref_id"]


def references(table: Callable[[str], DataFrame], once: bool = True) -> DataFrame:
    """Every reference column of every row, set or not, with the table that it names.

    With ``once``, copies of a row count as one.
    """
    parts = []
    for name in AUDITED:
        key, *columns = SCHEMAS[name].names
        rows = once_per_id(table(name), key) if once and name in REPEATED else table(name)
        each = F.explode(F.array(*(
            F.struct(F.lit(c).alias("column_name"), F.lit(REFERENCES[c]).alias("target"), F.col(c).alias("ref_id"))
            for c in columns if c in REFERENCES))).alias("r")
        parts.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "factory_id", each).select(
            "table_name", "row_id", "factory_id", "r.*"))
    return reduce(DataFrame.unionByName, parts)


def reference_uses(table: Callable[[str], DataFrame]) -> DataFrame:
    """How many rows name the same id from the same column and factory, and whether it is missing or foreign.

    Rows are counted before they meet the named tables, so an id that most rows name is one row in the join.
    """
    uses = references(table).groupBy(*USE, "target").agg(F.count(F.lit(1)).alias("rows"))
    named = reduce(DataFrame.unionByName, (
        table(name).select(F.lit(name).alias("target"), F.col("id").alias("ref_id"), F.col("factory_id").alias("owner"), F.lit(True).alias("found"))
        for name in sorted(set(REFERENCES.values()))))
    problem = F.when(F.col("ref_id").isNull(), "unset").when(F.col("found").isNull(), "missing").when(
        ~F.col("factory_id").eqNullSafe(F.col("owner")), "foreign")
    return uses.join(named.dropDuplicates(["target", "ref_id"]), ["target", "ref_id"], "left").select(*USE, "rows", problem.alias("problem"))


def reference_findings(table: Callable[[str], DataFrame], uses: DataFrame) -> DataFrame:
    """The rows behind every missing or foreign reference."""
    bad = uses.filter(F.col("problem").isin("missing", "foreign")).select(*(F.col(c).alias(f"_{c}") for c in USE), "problem")
    rows = references(table, once=False).filter(F.col("ref_id").isNotNull())
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in USE))
    found = rows.join(bad, same).select("table_name", "column_name", "row_id", "factory_id", "ref_id", "problem")
    return found.dropDuplicates(["table_name", "column_name", "row_id"])


def tenant_audit(uses: DataFrame) -> DataFrame:
    """Unset, missing and foreign references per table, column and factory."""
    count = lambda problem: F.coalesce(F.sum(F.when(F.col("problem") == problem, F.col("rows"))), F.lit(0)).alias(f"{problem}_count")
    return uses.groupBy("table_name", "column_name", "factory_id").agg(
        F.sum("rows").alias("row_count"), count("unset"), count("missing"), count("foreign"))
