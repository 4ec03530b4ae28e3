"""Listings of the master-data registry and of users, roles and permissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import live


def asset_catalog(items: DataFrame, machines: DataFrame) -> DataFrame:
    """Live digital assets with a factory, each with its machine if it has one, by name."""
    a = live(items).filter((F.col("kind") == "asset") & F.col("factory_id").isNotNull())
    m = machines.select(F.col("id").alias("machine_id"), F.col("code").alias("machine_code"), F.col("name").alias("machine_name"))
    a = a.select(F.col("id").alias("asset_id"), "factory_id", "name", "machine_id", "model_type", "status", "last_sync_at").join(m, "machine_id", "left")
    return a.select("factory_id", "asset_id", "name", "machine_id", "machine_code", "machine_name", "model_type", "status", "last_sync_at").orderBy(
        "factory_id", F.lower("name"), "asset_id")


def visible_standards(items: DataFrame, machines: DataFrame) -> DataFrame:
    """Live quality standards that each factory sees: its own and the global ones, by name."""
    s = live(items).filter(F.col("kind") == "standard").select(F.col("id").alias("standard_id"), F.col("factory_id").alias("owner"), "name", "description", "is_active")
    f = machines.select("factory_id").filter(F.col("factory_id").isNotNull()).distinct()
    # A global standard is listed once per factory: the array of factories is as short as the factory list.
    every = f.agg(F.collect_set("factory_id").alias("factories")).first()["factories"]
    factories = F.when(F.col("owner").isNull(), F.array(*[F.lit(x).cast("long") for x in sorted(every)]) if every else F.array().cast("array<long>")).otherwise(F.array("owner"))
    s = s.withColumn("factory_id", F.explode(factories))
    return s.select("factory_id", "standard_id", "name", "description", "is_active", F.col("owner").isNull().alias("is_global")).orderBy(
        "factory_id", F.lower("name"), "standard_id")


def batch_status_counts(items: DataFrame) -> DataFrame:
    """Live material batches per factory: in total, in production, in quarantine and released."""
    b = live(items).filter((F.col("kind") == "batch") & F.col("factory_id").isNotNull())
    return b.groupBy("factory_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "in_production").alias("in_production"),
        F.count_if(F.col("status") == "quarantine").alias("in_quarantine"), F.count_if(F.col("status") == "released").alias("released"))


def user_permissions(users: DataFrame, roles: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Each user's role, factory and permission names, and which of ``required`` are missing.

    A user without a role, or whose role does not exist, has no permissions.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.transform("permissions", lambda p: p["name"]), lambda n: n.isNotNull())))
    r = roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"), names.alias("permissions"))
    none = F.array().cast("array<string>")
    wanted = F.array(*[F.lit(p) for p in sorted(set(required))]) if required else none
    j = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), "factory_id", "role_id", "is_active").join(r, "role_id", "left")
    j = j.withColumn("permissions", F.coalesce("permissions", none))
    return j.select("user_id", "user_name", "factory_id", "role_id", "role_name", "is_active", "permissions", F.array_except(wanted, F.col("permissions")).alias("missing"))


def membership_counts(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Users per factory and per role, and distinct permissions per module, as ``kind, factory_id, name, members``."""
    per_factory = users.groupBy("factory_id").agg(F.count(F.lit(1)).alias("members")).select(F.lit("factory").alias("kind"), "factory_id", F.lit(None).cast("string").alias("name"), "members")
    held = users.filter(F.col("role_id").isNotNull()).groupBy("role_id").agg(F.count(F.lit(1)).alias("members"))
    per_role = roles.join(held, roles["id"] == held["role_id"], "left").select(F.lit("role").alias("kind"), "factory_id", "name", F.coalesce("members", F.lit(0)).alias("members"))
    granted = roles.select(F.explode("permissions").alias("p")).select("p.module", "p.name").distinct()
    per_module = granted.groupBy("module").agg(F.count(F.lit(1)).alias("members")).select(F.lit("module").alias("kind"), F.lit(None).cast("long").alias("factory_id"), F.col("module").alias("name"), "members")
    return per_factory.union(per_role).union(per_module)


def question_log(questions: DataFrame, users: DataFrame) -> DataFrame:
    """The question log with the asking user's name, null where the user is unknown."""
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    q = questions.withColumnRenamed("id", "question_id").join(u, "user_id", "left")
    return q.select("question_id", "factory_id", "user_id", "user_name", "question", "asked_at")


def delete_forms(forms: DataFrame, requests: DataFrame, at="2024-04-01 00:00:00") -> DataFrame:
    """The form table after requests ``(form_id, factory_id)`` to delete forms, with ``newly_deleted``.

    A request takes effect if it comes from the form's own factory and the form
    is live; earlier stamps stay, so a repeated request changes nothing.
    """
    asked = requests.select(F.col("form_id").alias("id"), "factory_id", F.lit(True).alias("_asked")).distinct()
    new = F.coalesce(F.col("_asked"), F.lit(False)) & F.col("deleted_at").isNull()
    j = forms.join(asked, ["id", "factory_id"], "left").withColumn("newly_deleted", new)
    stamp = F.when(F.col("newly_deleted"), F.lit(at).cast("timestamp_ntz")).otherwise(F.col("deleted_at"))
    return j.withColumn("deleted_at", stamp).select(*forms.columns, "newly_deleted")
