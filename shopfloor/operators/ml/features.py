"""Training data for the per-factory defect classifier.

``training_set`` joins each live defect to its machine, run and code;
``defect_features`` derives the numeric features and fills nulls;
``encode_categories`` builds per-factory category dictionaries; and
``stratified_split`` picks an exact 20% test share per factory and label by a
seeded hash of the id, so the split depends only on the seed and the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.ranking import first_k_per_group
from shopfloor.functions.text import norm_batch, norm_shift
from shopfloor.sources.tables import live_defects

CATEGORICAL = ["machine_code", "shift", "operator", "material_batch", "defect_code"]
NUMERIC = ["temperature", "humidity", "quantity_produced", "quantity_defective", "defect_rate"]
DERIVED = ["defect_rate_log", "heat_index"]
# Features that determine the label; excluded from model input by default.
LEAKING = ["quantity_defective", "defect_rate", "defect_rate_log"]
UNKNOWN = "unknown"
MIN_ROWS = 50


def training_set(defects: DataFrame, machines: DataFrame, runs: DataFrame, codes: DataFrame) -> DataFrame:
    """One labelled row per live defect with machine, run conditions and defect code."""
    d = live_defects(defects)
    m = machines.select(F.col("id").alias("machine_id"), F.col("code").alias("machine_code"))
    r = runs.select(
        F.col("id").alias("production_record_id"), F.col("material_batch").alias("_batch"),
        F.col("temperature").cast("double").alias("temperature"), F.col("humidity").cast("double").alias("humidity"),
        F.col("actual_quantity").alias("_run_actual"),
    )
    c = codes.select(F.col("id").alias("defect_code_id"), F.col("code").alias("defect_code"))
    j = d.join(m, "machine_id", "left").join(r, "production_record_id", "left").join(c, "defect_code_id", "left")
    return j.select(
        "id", "factory_id", "defect_date", "quantity_defective", "quantity_produced", norm_shift().alias("shift"),
        "machine_code", F.col("operator_id").cast("string").alias("operator"),
        norm_batch("_batch").alias("material_batch"), "temperature", "humidity", "defect_code",
        (F.col("quantity_defective") > 0).cast("int").alias("has_defect"),
        F.when(F.col("_run_actual") > 0, F.col("quantity_defective") / F.col("_run_actual")).otherwise(F.lit(0.0))
        .cast("double").alias("run_defect_rate"),
    )


def defect_features(training: DataFrame) -> DataFrame:
    """Numeric features, nulls filled (numbers 0, categories ``unknown``), and the label."""
    qp, qd = F.col("quantity_produced"), F.col("quantity_defective")
    rate = F.when(qp > 0, qd / qp).otherwise(F.lit(0.0)).cast("double")
    t = F.coalesce(F.col("temperature"), F.lit(0.0))
    h = F.coalesce(F.col("humidity"), F.lit(0.0))
    return training.select(
        "id", "factory_id", F.col("has_defect").alias("label"), t.alias("temperature"), h.alias("humidity"),
        F.coalesce(qp, F.lit(0)).cast("double").alias("quantity_produced"),
        F.coalesce(qd, F.lit(0)).cast("double").alias("quantity_defective"),
        rate.alias("defect_rate"), F.log1p(rate).alias("defect_rate_log"), (0.6 * t + 0.4 * h).alias("heat_index"),
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL],
        F.array(*[F.lit(x) for x in LEAKING]).alias("leaking"),
    )


def encode_categories(features: DataFrame) -> DataFrame:
    """Per factory and categorical column: values in code-point order numbered from 0, plus ``unknown``."""
    long = features.select(
        "factory_id", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                          for c in CATEGORICAL])).alias("kv")
    ).select("factory_id", "kv.column_name", "kv.value").distinct()
    w = Window.partitionBy("factory_id", "column_name").orderBy("value")
    coded = long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    groups = coded.groupBy("factory_id", "column_name").agg(
        F.count(F.lit(1)).cast("int").alias("_n"), F.max((F.col("value") == UNKNOWN).cast("int")).alias("_has")
    )
    extra = groups.filter(F.col("_has") == 0).select(
        "factory_id", "column_name", F.lit(UNKNOWN).alias("value"), F.col("_n").alias("code")
    )
    return coded.unionByName(extra)


def encode(features: DataFrame, dictionary: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """Replace each categorical value by its code; values not in the dictionary take the code of ``unknown``.

    The dictionaries travel as one row per factory (a map from column to a map
    from value to code), joined once. Spark broadcasts them if they are small.
    """
    per_column = dictionary.groupBy("factory_id", "column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "code"))).alias("_codes")
    )
    per_factory = per_column.groupBy("factory_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "_codes"))).alias("_dict")
    )
    out = features.join(per_factory, "factory_id", "left")
    for c in columns:
        codes = F.element_at(F.col("_dict"), F.lit(c))
        out = out.withColumn(
            f"{c}_code",
            F.coalesce(F.element_at(codes, F.col(c)), F.element_at(codes, F.lit(UNKNOWN))).cast("double"),
        )
    return out.drop("_dict")


def stratified_split(features: DataFrame, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(0.2 * n)`` test rows per qualifying factory and label, chosen by ``xxhash64(seed, id)``."""
    f = features.select("id", "factory_id", "label")
    sizes = f.groupBy("factory_id").agg(
        F.count(F.lit(1)).alias("_n"), F.countDistinct("label").alias("_labels")
    ).filter((F.col("_n") >= MIN_ROWS) & (F.col("_labels") == 2)).select("factory_id")
    f = f.join(sizes, "factory_id", "left_semi")
    # ceil(n / 5) in integers: a 20% share without floating-point error.
    k = f.groupBy("factory_id", "label").agg(F.floor((F.count(F.lit(1)) + 4) / 5).cast("long").alias("k"))
    h = F.xxhash64(F.lit(seed), F.col("id"))
    f = f.withColumn("_h", h)
    picked = first_k_per_group(f, ["factory_id", "label"], F.shiftright(F.col("_h"), 52), [F.col("_h"), F.col("id")], k,
                               "_test")
    return picked.select("id", "factory_id", "label", F.when(F.col("_test"), "test").otherwise("train").alias("split"))
