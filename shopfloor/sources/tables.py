"""Typed reads of the factory tables and the standard row scopes.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of files).
Scopes shared by many reports live here: live rows (``deleted_at`` null) and
one row per id for the fact tables whose ingest can repeat a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazy accessors for the tables under one root folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted."""
    return df.filter(F.col("deleted_at").isNull())


def once_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per id, for tables whose repeated ids are exact copies.

    A hash aggregate on the key: copies meeting in one map task collapse
    before the shuffle, and only the columns the caller keeps are moved.
    """
    return df.dropDuplicates([key])


def live_defects(defects: DataFrame, start=None, end=None) -> DataFrame:
    """Live defect reports with a tenant in an optional date range, one row per id.

    Rows of one id are copies, so the range can be cut before they are removed;
    it then reaches the scan.
    """
    d = live(defects).filter(F.col("factory_id").isNotNull())
    if start is not None or end is not None:
        d = d.filter(in_range("defect_date", start, end))
    return once_per_id(d)


def in_range(column: str, start=None, end=None) -> Column:
    """Inclusive optional range on a date column."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return cond


def tenant_ids(*frames: DataFrame) -> DataFrame:
    """Distinct non-null ``factory_id`` over several frames."""
    out = None
    for frame in frames:
        ids = frame.select("factory_id").filter(F.col("factory_id").isNotNull())
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()
