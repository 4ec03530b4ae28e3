"""Machine-learning jobs: training data, per-factory classifiers, scoring,
anomaly detection and clustering, over a folder of factory tables.

Trained models live under ``{shared}/models/{key}``, where ``key`` names the
input folder: a registry table (one appended row per trained model; the
newest per factory is current), and per run the forests and isotonic maps of
all factories and the category dictionaries that they were fitted with.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators import sensors
from shopfloor.operators.ml import anomaly, classifier, clusters, evaluation, failures, features
from shopfloor.plans.sqlparts import LIVE_DEFECTS, rhu
from shopfloor.session import materialise, path_exists, run_dir, shared_dir
from shopfloor.sources.tables import Tables
from shopfloor.sources.writers import replace_partitions, write_table

LOG = logging.getLogger(__name__)


def training_set_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return features.training_set(t.defect_records, t.machines, t.production_records, t.defect_codes)


def defect_features_job(spark: SparkSession, root: str) -> DataFrame:
    return features.defect_features(training_set_job(spark, root))


def encode_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return features.encode_categories(defect_features_job(spark, root))


def stratified_split_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return features.stratified_split(defect_features_job(spark, root), seed)


def classifier_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation of a fixed score, ``min(1, heat_index / 60)``, per factory."""
    return evaluation.classifier_metrics(evaluation.stand_in_scores(defect_features_job(spark, root)))


def class_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The same evaluation per class, with averages."""
    return evaluation.class_report(evaluation.stand_in_scores(defect_features_job(spark, root)))


def predict_machine_failures_job(spark: SparkSession, root: str, out: str | None = None, start="2024-03-01", end="2024-03-24",
                                 history: int = 60) -> DataFrame:
    """Score every live machine on each day from ``start`` to ``end`` for a failure in the week after it.

    The model learns from the ``history`` days before ``start`` whose following week had passed by then. Under ``out``
    are kept: ``models`` (one row per version, with its training period and its ROC AUC on the scored days) and
    ``scores``, of which a rerun replaces only its days.
    """
    t, base = Tables(spark, root), out or run_dir(spark, "machine_failures")
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    begin, until = first - dt.timedelta(history), first - dt.timedelta(failures.AHEAD + 1)
    readings = sensors.good_readings(t.sensor_data, t.iot_devices, days=None)
    rows = materialise(failures.failure_features(t.machines, readings, t.maintenance_events, begin, last), "machine_failures")
    intercept, weights = failures.fit_failures(rows.filter(F.col("day") <= F.lit(until)))
    scores = failures.failure_probability(rows.filter(F.col("day") >= F.lit(first)), intercept, weights)
    replace_partitions(scores, f"{base}/scores", "day")
    judged = evaluation.roc_auc(scores.select(F.lit(0).alias("factory_id"), F.col("failed").cast("int").alias("label"), "probability")).first()
    auc = judged["roc_auc"] if judged else None
    version = spark.read.parquet(f"{base}/models").count() + 1 if path_exists(spark, f"{base}/models") else 1
    LOG.info("failure model %s: ROC AUC %s", version, auc)
    model = [(version, begin, until, failures.FEATURES, weights, intercept, auc)]
    write_table(spark.createDataFrame(model, "version int, trained_from date, trained_to date, features array<string>, "
                                             "weights array<double>, intercept double, roc_auc double"), f"{base}/models", mode="append")
    stored = spark.read.parquet(f"{base}/scores").filter(F.col("day").between(F.lit(first), F.lit(last)))
    return stored.select("factory_id", "machine_id", "day", "failed", "probability")


def model_dir(spark: SparkSession, root: str) -> str:
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/models/{key}"


def _registry(spark: SparkSession, root: str) -> DataFrame:
    reg = spark.read.parquet(f"{model_dir(spark, root)}/registry")
    trained = reg.filter(F.col("status") == "trained")
    w = Window.partitionBy("factory_id").orderBy(F.desc("trained_at"), F.desc("version"))
    current = trained.withColumn("is_current", F.row_number().over(w) == 1)
    return current


def train_defect_models_job(spark: SparkSession, root: str, trained_at: dt.datetime | None = None) -> DataFrame:
    """Train, calibrate, evaluate and register one classifier per factory; one status row per factory."""
    t = Tables(spark, root)
    base = model_dir(spark, root)
    stamp = trained_at or dt.datetime.now().replace(microsecond=0)
    version = stamp.strftime("v%Y%m%d%H%M%S")
    feats = write_table(features.defect_features(features.training_set(
        t.defect_records, t.machines, t.production_records, t.defect_codes)),
        f"{base}/{version}/features")
    dictionary = write_table(features.encode_categories(feats), f"{base}/{version}/dictionary")
    split = features.stratified_split(feats)
    results = classifier.train_models(spark, feats, dictionary, split, t.machines, base, trained_at=stamp)
    results = results.withColumn("dictionary_path", F.lit(f"{base}/{version}/dictionary"))
    write_table(results, f"{base}/registry", mode="append")
    for row in results.filter("status = 'failed'").select("factory_id", "error").collect():
        LOG.warning("model training failed for factory %s: %s", row["factory_id"], row["error"])
    return results.select("factory_id", "status", "n_train", "n_test", "n_positive", "n_negative", "accuracy",
                          "precision", "recall", "f1", "roc_auc", "version", "trained_at")


def ensure_models(spark: SparkSession, root: str) -> DataFrame:
    """The model registry for ``root``, training the models first if none were registered yet."""
    if not path_exists(spark, f"{model_dir(spark, root)}/registry"):
        train_defect_models_job(spark, root)
    return _registry(spark, root)


def model_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Model metadata per factory: versions newest first, with the current one marked."""
    reg = ensure_models(spark, root)
    w = Window.partitionBy("factory_id").orderBy(F.desc("trained_at"), F.desc("version"))
    return reg.select(
        "factory_id", F.row_number().over(w).cast("int").alias("rank"), "version", "trained_at", "accuracy",
        "roc_auc", "n_train", "feature_columns", "model_path", "is_current",
    )


def feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Ranked importances of each factory's current model and its top factor."""
    imp = classifier.feature_importance(ensure_models(spark, root))
    w = Window.partitionBy("factory_id").orderBy(F.desc("importance"), "feature")
    imp = imp.withColumn("rank", F.row_number().over(w).cast("int"))
    return imp.withColumn("is_top", F.col("rank") == 1)


def _current_dictionary(spark: SparkSession, registry: DataFrame) -> DataFrame:
    paths = [r["dictionary_path"] for r in registry.filter("is_current").select("dictionary_path").distinct().collect()]
    out = None
    for path in paths:
        d = spark.read.parquet(path)
        out = d if out is None else out.unionByName(d)
    return out


def score_defect_risk_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score all live defects with their factory's current model and log each prediction."""
    reg = ensure_models(spark, root)
    dictionary = _current_dictionary(spark, reg)
    current = reg.filter("is_current")
    feats = materialise(defect_features_job(spark, root).join(current.select("factory_id"), "factory_id",
                                                              "left_semi"), "score_features")
    dictionary = dictionary.join(current.select("factory_id"), "factory_id", "left_semi")
    scored = classifier.score(spark, feats, dictionary, current)
    p = F.round(F.col("probability"), 4)
    logged = scored.select(
        "id", "factory_id", p.alias("probability"), (p > 0.5).alias("predicted"),
        classifier.risk_level(p).alias("risk_level"), "version", "input", p.alias("confidence"),
    )
    stored = write_table(logged, out or f"{run_dir(spark, 'ai_predictions')}/predictions")
    return stored.select("id", "factory_id", "probability", "predicted", "risk_level")


def anomaly_alerts_job(spark: SparkSession, root: str, as_of="2024-03-31", days: int = 30) -> DataFrame:
    """Alert rules applied to a fixed score, ``-min(1, 10 * defect_rate)``."""
    t = Tables(spark, root)
    window = anomaly.anomaly_input(t.defect_records, t.production_records, as_of, days)
    flagged = anomaly.flag_lowest(anomaly.stand_in_scores(window))
    return anomaly.format_alerts(flagged, t.machines)


def detect_anomalies_job(spark: SparkSession, root: str, as_of="2024-03-31", days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return anomaly.detect_anomalies(anomaly.anomaly_input(t.defect_records, t.production_records, as_of, days))


def cluster_profile_job(spark: SparkSession, root: str, as_of="2024-03-31", days: int = 30) -> DataFrame:
    """Cluster profile of fixed clusters by time of entry (``floor(hour / 8)``)."""
    t = Tables(spark, root)
    return anomaly.peak_hour_profile(anomaly.anomaly_input(t.defect_records, t.production_records, as_of, days))


def cluster_defects_job(spark: SparkSession, root: str, as_of="2024-03-31", days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return clusters.cluster_defects(anomaly.anomaly_input(t.defect_records, t.production_records, as_of, days))


# ---------------------------------------------------------------------------
# Result SQL
# ---------------------------------------------------------------------------

TRAINING_SET_SQL = f"""
SELECT d.id, d.factory_id, d.defect_date, d.quantity_defective, d.quantity_produced, lower(trim(d.shift)) AS shift,
       m.code AS machine_code, d.operator_id::VARCHAR AS operator, upper(trim(r.material_batch)) AS material_batch,
       r.temperature::DOUBLE AS temperature, r.humidity::DOUBLE AS humidity, c.code AS defect_code,
       (d.quantity_defective > 0)::INTEGER AS has_defect,
       CASE WHEN r.actual_quantity > 0 THEN d.quantity_defective / r.actual_quantity ELSE 0 END AS run_defect_rate
FROM {LIVE_DEFECTS} d LEFT JOIN machines m ON m.id = d.machine_id
LEFT JOIN production_records r ON r.id = d.production_record_id LEFT JOIN defect_codes c ON c.id = d.defect_code_id
"""

DEFECT_FEATURES_SQL = f"""
WITH t AS ({TRAINING_SET_SQL})
SELECT id, factory_id, has_defect AS label, coalesce(temperature, 0) AS temperature, coalesce(humidity, 0) AS humidity,
       coalesce(quantity_produced, 0)::DOUBLE AS quantity_produced,
       coalesce(quantity_defective, 0)::DOUBLE AS quantity_defective,
       CASE WHEN quantity_produced > 0 THEN quantity_defective / quantity_produced ELSE 0 END AS defect_rate,
       ln(1 + CASE WHEN quantity_produced > 0 THEN quantity_defective / quantity_produced ELSE 0 END)
         AS defect_rate_log,
       0.6 * coalesce(temperature, 0) + 0.4 * coalesce(humidity, 0) AS heat_index,
       coalesce(machine_code, 'unknown') AS machine_code, coalesce(shift, 'unknown') AS shift,
       coalesce(operator, 'unknown') AS operator, coalesce(material_batch, 'unknown') AS material_batch,
       coalesce(defect_code, 'unknown') AS defect_code,
       ['quantity_defective', 'defect_rate', 'defect_rate_log'] AS leaking
FROM t
"""

ENCODE_CATEGORIES_SQL = f"""
WITH f AS ({DEFECT_FEATURES_SQL}),
l AS (SELECT DISTINCT factory_id, 'machine_code' AS column_name, machine_code AS value FROM f
      UNION SELECT DISTINCT factory_id, 'shift', shift FROM f
      UNION SELECT DISTINCT factory_id, 'operator', operator FROM f
      UNION SELECT DISTINCT factory_id, 'material_batch', material_batch FROM f
      UNION SELECT DISTINCT factory_id, 'defect_code', defect_code FROM f),
c AS (SELECT *, (row_number() OVER (PARTITION BY factory_id, column_name ORDER BY value COLLATE "C") - 1)::INTEGER
             AS code FROM l),
x AS (SELECT factory_id, column_name, 'unknown' AS value, count(*)::INTEGER AS code FROM c
      GROUP BY factory_id, column_name HAVING count(*) FILTER (WHERE value = 'unknown') = 0)
SELECT * FROM c UNION ALL SELECT * FROM x
"""

CLASSIFIER_METRICS_SQL = f"""
WITH f AS ({DEFECT_FEATURES_SQL}),
s AS (SELECT factory_id, label, least(1.0, heat_index / 60.0) AS p FROM f),
c AS (SELECT factory_id, count(*) FILTER (WHERE label = 1) AS n_positive, count(*) FILTER (WHERE label = 0) AS n_negative,
             count(*) FILTER (WHERE label = 1 AND p > 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND p > 0.5) AS fp,
             count(*) FILTER (WHERE label = 0 AND p <= 0.5) AS tn, count(*) FILTER (WHERE label = 1 AND p <= 0.5) AS fn
      FROM s GROUP BY factory_id),
g AS (SELECT factory_id, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY ALL),
a AS (SELECT factory_id, sum(pos * (coalesce(nb, 0) + 0.5 * neg)) AS wins, sum(pos) AS P, sum(neg) AS N
      FROM (SELECT *, sum(neg) OVER (PARTITION BY factory_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      AS nb FROM g) GROUP BY factory_id),
m AS (SELECT c.*, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pr,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS re FROM c)
SELECT m.factory_id, n_positive::BIGINT AS n_positive, n_negative::BIGINT AS n_negative, tp::BIGINT AS tp,
       fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       {rhu('tp + tn', 'n_positive + n_negative', 4)} AS accuracy, {rhu('tp', 'tp + fp', 4)} AS precision,
       {rhu('tp', 'tp + fn', 4)} AS recall,
       round(CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END, 4) AS f1,
       CASE WHEN a.P > 0 AND a.N > 0 THEN round(a.wins / (a.P * a.N), 4) END AS roc_auc
FROM m JOIN a USING (factory_id)
"""

CLASS_REPORT_SQL = f"""
WITH f AS ({DEFECT_FEATURES_SQL}),
s AS (SELECT factory_id, label, (least(1.0, heat_index / 60.0) > 0.5)::INTEGER AS guess FROM f),
c AS (SELECT factory_id, k, count(*) FILTER (WHERE label = k AND guess = k) AS hits, count(*) FILTER (WHERE guess = k) AS named,
             count(*) FILTER (WHERE label = k) AS support
      FROM s, (VALUES (0), (1)) v(k) GROUP BY factory_id, k),
p AS (SELECT *, CASE WHEN named > 0 THEN hits / named ELSE 0 END AS p, CASE WHEN support > 0 THEN hits / support ELSE 0 END AS r
      FROM c WHERE named + support > 0),
q AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM p)
SELECT factory_id, k::VARCHAR AS class, {rhu('hits', 'named', 4)} AS precision, {rhu('hits', 'support', 4)} AS recall,
       round(f, 4) AS f1, support FROM q
UNION ALL SELECT factory_id, 'macro avg', round(avg(p), 4), round(avg(r), 4), round(avg(f), 4), sum(support)::BIGINT FROM q GROUP BY 1
UNION ALL SELECT factory_id, 'weighted avg', round(sum(p * support) / sum(support), 4), round(sum(r * support) / sum(support), 4),
                 round(sum(f * support) / sum(support), 4), sum(support)::BIGINT FROM q GROUP BY 1
"""

_WINDOW = f"""
(SELECT d.*, CASE WHEN d.quantity_produced > 0 THEN d.quantity_defective / d.quantity_produced ELSE 0 END AS rate
 FROM {LIVE_DEFECTS} d WHERE d.defect_date >= DATE '2024-03-01')"""

ANOMALY_ALERTS_SQL = f"""
WITH w AS (SELECT *, -least(1.0, 10 * rate) AS score, count(*) OVER (PARTITION BY factory_id) AS n FROM {_WINDOW}),
r AS (SELECT *, row_number() OVER (PARTITION BY factory_id ORDER BY score, id) AS rk FROM w WHERE n >= 10),
f AS (SELECT * FROM r WHERE rk <= (2 * n + 24) // 25)
SELECT f.id AS defect_id, f.factory_id, f.machine_id, m.code AS machine_code, round(f.score, 4) AS score,
       CASE WHEN f.score < -0.6 THEN 'critical' WHEN f.score < -0.4 THEN 'high' ELSE 'medium' END AS severity,
       'production_anomaly' AS alert_type
FROM f JOIN machines m ON m.id = f.machine_id AND m.factory_id = f.factory_id
"""

CLUSTER_PROFILE_SQL = f"""
WITH w AS (SELECT *, coalesce(hour(created_at), 0) AS hr FROM {_WINDOW}),
c AS (SELECT *, hr // 8 AS cluster FROM w),
h AS (SELECT factory_id, cluster, hr, count(*) AS n FROM c GROUP BY ALL),
p AS (SELECT factory_id, cluster, hr AS peak_hour FROM h
      QUALIFY row_number() OVER (PARTITION BY factory_id, cluster ORDER BY n DESC, hr) = 1)
SELECT c.factory_id, c.cluster::INTEGER AS cluster, count(*)::BIGINT AS size, round(avg(rate), 4) AS avg_defect_rate,
       p.peak_hour::INTEGER AS peak_hour, 'Cluster ' || (c.cluster + 1) AS label
FROM c JOIN p USING (factory_id, cluster) GROUP BY c.factory_id, c.cluster, p.peak_hour
"""
