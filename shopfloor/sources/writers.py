"""Table sinks.

Jobs write their outputs with ``write_table`` and continue from what was
written: the read-back cuts the lineage, so a lost executor re-reads files
instead of recomputing the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import path_exists

FORMATS = ("parquet", "csv", "json")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` in ``fmt`` and return the written table.

    ``mode`` is Spark's save mode; every job writes to a folder of its own run,
    so overwriting never touches an input.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)
    return read_written(df.sparkSession, path, df, fmt, partition_by)


def read_written(spark, path: str, like: DataFrame, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> DataFrame:
    """Read back a table written by ``write_table``, in the column order of ``like``."""
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(like.schema)
        if fmt == "csv":
            reader = reader.option("header", "true")
    out = reader.load(path)
    if fmt == "parquet" and partition_by:
        for field in like.schema.fields:
            if field.name in partition_by:
                out = out.withColumn(field.name, out[field.name].cast(field.dataType))
    return out.select(*like.columns)


def append_new(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet, so that a repeated run adds nothing."""
    if path_exists(df.sparkSession, path):
        stored = df.sparkSession.read.parquet(path).select(key).distinct()
        df = df.join(stored, key, "left_anti").select(*df.columns)
    return write_table(df, path, mode="append")


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` to the table at ``path``; only the partitions of ``by`` that ``df`` holds are replaced."""
    df.repartition(F.col(by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
