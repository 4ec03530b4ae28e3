"""Jobs over the master-data registry, users and the question log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import quality, registry
from shopfloor.plans import insights as answers
from shopfloor.session import run_dir
from shopfloor.sources.tables import Tables
from shopfloor.sources.writers import write_table

# What every user of the quality reports needs.
REQUIRED_PERMISSIONS = ("defects.view", "runs.view")


def asset_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.asset_catalog(t.registry_items, t.machines)


def visible_standards_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.visible_standards(t.registry_items, t.machines)


def batch_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return registry.batch_status_counts(Tables(spark, root).registry_items)


def user_permissions_job(spark: SparkSession, root: str, required: tuple[str, ...] = REQUIRED_PERMISSIONS) -> DataFrame:
    t = Tables(spark, root)
    return registry.user_permissions(t.users, t.roles, required)


def membership_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return registry.membership_counts(t.users, t.roles)


def answer_questions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return answers.answer_questions(spark, root, registry.question_log(t.questions, t.users), out=out)


def machine_quality_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return quality.machine_quality(t.machines, t.defect_records, t.production_records, start, end)


def delete_forms_job(spark: SparkSession, root: str, requests: DataFrame, at="2024-04-01 00:00:00", out: str | None = None) -> DataFrame:
    """Apply deletion requests and write the new form table; returns what became of each form."""
    stored = write_table(registry.delete_forms(Tables(spark, root).forms, requests, at), out or f"{run_dir(spark, 'forms')}/forms")
    return stored.selectExpr("id form_id", "factory_id", "deleted_at", "newly_deleted")
