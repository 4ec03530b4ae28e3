"""Question-log, status-answer, forecast and root-cause jobs over a folder of factory tables.

``*_SQL`` constants restate results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import insights as ins
from shopfloor.operators import quality as q
from shopfloor.operators import reliability as rel
from shopfloor.plans import sensors, streams
from shopfloor.plans.sqlparts import LIVE_DEFECTS, MACHINE_FACTORIES, rhu
from shopfloor.session import run_dir
from shopfloor.sources.tables import Tables
from shopfloor.sources.writers import append_new


def tag_intents_job(spark: SparkSession, root: str) -> DataFrame:
    return ins.tag_intents(Tables(spark, root).conversations)


def ppm_status_job(spark: SparkSession, root: str, as_of="2024-03-31") -> DataFrame:
    t = Tables(spark, root)
    return ins.ppm_status(t.defect_records, t.machines, as_of)


def oee_quick_estimate_job(spark: SparkSession, root: str, as_of="2024-03-31") -> DataFrame:
    t = Tables(spark, root)
    return ins.oee_quick_estimate(t.production_records, t.machines, as_of)


def trend_change_job(spark: SparkSession, root: str, as_of="2024-03-31") -> DataFrame:
    t = Tables(spark, root)
    return ins.trend_change(t.defect_records, t.machines, as_of)


def quality_forecast_job(spark: SparkSession, root: str, as_of="2024-03-31", days_ahead: int = 7) -> DataFrame:
    return ins.quality_forecast(Tables(spark, root).defect_records, as_of, days_ahead=days_ahead)


def root_cause_ranking_job(spark: SparkSession, root: str, machine_id: int | None = None, shift: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return ins.root_cause_ranking(t.defect_records, t.defect_codes, machine_id=machine_id, shift=shift)


def root_cause_patterns_job(spark: SparkSession, root: str, least: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return ins.root_cause_patterns(t.defect_records, t.production_records, least)


def recommend_actions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ins.recommend_actions(t.corrective_actions, t.defect_records, t.defect_codes)


# ---------------------------------------------------------------------------
# Result SQL
# ---------------------------------------------------------------------------


def _intent_case() -> str:
    parts = []
    for intent, words in ins.INTENT_KEYWORDS:
        cond = " OR ".join(f"contains(lower(text), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{intent}'")
    return "CASE " + " ".join(parts) + " ELSE 'general' END"


TAG_INTENTS_SQL = f"SELECT conv_id, turn, {_intent_case()} AS intent FROM conversations WHERE role = 'user'"

PPM_STATUS_SQL = f"""
WITH d AS (SELECT factory_id, sum(quantity_defective) FILTER (WHERE defect_date >= DATE '2024-03-24') AS td,
                  sum(quantity_produced) FILTER (WHERE defect_date >= DATE '2024-03-24') AS tp
           FROM {LIVE_DEFECTS} GROUP BY factory_id),
f AS (SELECT factory_id FROM {MACHINE_FACTORIES} UNION SELECT factory_id FROM d),
t AS (SELECT f.factory_id, coalesce(td, 0)::BIGINT AS total_defective, coalesce(tp, 0)::BIGINT AS total_produced
      FROM f LEFT JOIN d USING (factory_id)),
p AS (SELECT *, {rhu('total_defective', 'total_produced', 2, 1000000)} AS ppm FROM t)
SELECT *, CASE WHEN ppm < 1000 THEN 'below_target' WHEN ppm < 3000 THEN 'at_target' ELSE 'above_target' END AS status
FROM p
"""

OEE_QUICK_ESTIMATE_SQL = f"""
WITH r AS (SELECT factory_id,
                  avg(CASE WHEN actual_time_minutes > 0 AND downtime_minutes IS NOT NULL
                           THEN (actual_time_minutes - downtime_minutes) / actual_time_minutes END) AS a,
                  avg(CASE WHEN planned_quantity > 0 AND actual_quantity IS NOT NULL
                           THEN actual_quantity / planned_quantity END) AS p
           FROM production_records WHERE deleted_at IS NULL AND production_date >= DATE '2024-03-24'
           GROUP BY factory_id),
j AS (SELECT m.factory_id, coalesce(a, 0.85) * 100 AS a, coalesce(p, 0.90) * 100 AS p
      FROM {MACHINE_FACTORIES} m LEFT JOIN r USING (factory_id))
SELECT factory_id, round(a, 2) AS availability_pct, round(p, 2) AS performance_pct, 98.5 AS quality_pct,
       round(a * p * 98.5 / 10000, 2) AS oee,
       CASE WHEN a * p * 98.5 / 10000 < 60 THEN 'low' WHEN a * p * 98.5 / 10000 < 75 THEN 'typical' ELSE 'good' END
         AS band
FROM j
"""

TREND_CHANGE_SQL = f"""
WITH d AS (SELECT factory_id, defect_date, sum(quantity_defective) / greatest(coalesce(sum(quantity_produced), 0), 1)
                  AS r
           FROM {LIVE_DEFECTS} WHERE defect_date >= DATE '2024-03-17' GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY factory_id ORDER BY defect_date) AS i,
             count(*) OVER (PARTITION BY factory_id) AS n FROM d),
h AS (SELECT factory_id, max(n) AS n, avg(r) FILTER (WHERE i <= n // 2) AS a, avg(r) FILTER (WHERE i > n // 2) AS b
      FROM n GROUP BY factory_id),
j AS (SELECT m.factory_id, coalesce(h.n, 0) AS n, a, b, (b - a) / greatest(a, 0.001) * 100 AS c
      FROM {MACHINE_FACTORIES} m LEFT JOIN h USING (factory_id))
SELECT factory_id, n::INTEGER AS days_observed, CASE WHEN n >= 2 THEN 'ok' ELSE 'insufficient_data' END AS status,
       CASE WHEN n >= 2 THEN round(a, 6) END AS a, CASE WHEN n >= 2 THEN round(b, 6) END AS b,
       CASE WHEN n >= 2 THEN round(c, 2) END AS change_pct,
       CASE WHEN n >= 2 THEN CASE WHEN c > 10 THEN 'worse' WHEN c < -5 THEN 'better' ELSE 'stable' END END
         AS direction
FROM j
"""

QUALITY_FORECAST_SQL = f"""
WITH d AS (SELECT factory_id, defect_date,
                  CASE WHEN coalesce(sum(quantity_produced), 0) > 0
                       THEN sum(quantity_defective) / sum(quantity_produced) ELSE 0 END AS r
           FROM {LIVE_DEFECTS} WHERE defect_date >= DATE '2024-01-31' GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY factory_id ORDER BY defect_date DESC) AS back FROM d),
m AS (SELECT factory_id, count(*) AS n, max(defect_date) AS last, avg(r) FILTER (WHERE back <= 7) AS m
      FROM b GROUP BY factory_id HAVING count(*) >= 7)
SELECT factory_id, (last + k::INTEGER) AS forecast_date, round(m, 4) AS predicted_rate,
       round(m * 1000000)::BIGINT AS predicted_ppm, round(greatest(0, m * 0.9), 4) AS lower, round(m * 1.1, 4) AS upper
FROM m, range(1, 8) t(k)
"""

ROOT_CAUSE_RANKING_SQL = f"""
WITH a AS (SELECT d.factory_id, c.code, d.root_cause_id, count(*)::BIGINT AS occurrences,
                  count(*) FILTER (WHERE d.status = 'resolved') AS res
           FROM {LIVE_DEFECTS} d JOIN defect_codes c ON c.id = d.defect_code_id
           WHERE d.root_cause_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY factory_id, code ORDER BY occurrences DESC, root_cause_id) AS rank
      FROM a),
k AS (SELECT *, sum(occurrences) OVER (PARTITION BY factory_id, code) AS kept FROM r WHERE rank <= 5)
SELECT factory_id, code, rank::INTEGER AS rank, root_cause_id, occurrences,
       {rhu('occurrences', 'kept', 4)} AS probability, {rhu('res', 'occurrences', 4)} AS resolution_rate,
       rank = 1 AS is_top
FROM k
"""

RECOMMEND_ACTIONS_SQL = f"""
WITH a AS (SELECT factory_id, id AS action_id, description, root_cause_id, effectiveness_rating
           FROM corrective_actions WHERE deleted_at IS NULL AND root_cause_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM defect_records WHERE corrective_action_id IS NOT NULL),
o AS (SELECT a.*, NULL::VARCHAR AS code,
             (SELECT count(*) FROM d WHERE d.corrective_action_id = a.action_id) AS usage_count FROM a),
u AS (SELECT d.corrective_action_id AS action_id, c.code, count(*) AS usage_count
      FROM d JOIN defect_codes c ON c.id = d.defect_code_id GROUP BY ALL),
p AS (SELECT a.*, u.code, u.usage_count FROM a JOIN u USING (action_id)
      WHERE EXISTS (SELECT 1 FROM defect_codes c WHERE c.factory_id = a.factory_id AND c.code = u.code)),
b AS (SELECT * FROM o UNION ALL SELECT * FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY factory_id, code
                                   ORDER BY effectiveness_rating DESC NULLS LAST, usage_count DESC, action_id) AS rank
      FROM b)
SELECT factory_id, code, rank::INTEGER AS rank, action_id, description, root_cause_id, effectiveness_rating,
       usage_count::BIGINT AS usage_count, {rhu('coalesce(effectiveness_rating, 3)', '5', 2)} AS confidence
FROM r WHERE rank <= 5
"""


def summaries_job(spark: SparkSession, root: str, as_of="2024-03-31") -> DataFrame:
    """Per-factory answer summaries for every intent, as ``factory_id, intent, summary``."""
    t = Tables(spark, root)
    month = q.days_before(as_of, 30)
    parts = {
        "ppm": ins.row_summary(ins.ppm_status(t.defect_records, t.machines, as_of),
                               ["total_defective", "total_produced", "ppm", "status"]),
        "top_defects": ins.list_summary(q.defect_pareto(t.defect_records, t.defect_codes, 5, start=month),
                                        ["rank"], ["code", "total_defective", "share"]),
        "oee": ins.row_summary(ins.oee_quick_estimate(t.production_records, t.machines, as_of),
                               ["availability_pct", "performance_pct", "quality_pct", "oee", "band"]),
        "anomaly": ins.row_summary(streams.open_alert_count_job(spark, root), ["open_alerts"]),
        "machine_risk": ins.list_summary(
            rel.top_risk_machines(rel.machine_risk_scores(t.defect_records, t.machines, as_of), t.machines),
            ["rank"], ["machine_code", "probability", "risk_level"]),
        "trend": ins.row_summary(ins.trend_change(t.defect_records, t.machines, as_of),
                                 ["days_observed", "status", "change_pct", "direction"]),
        "shift_compare": ins.list_summary(q.shift_comparison(t.defect_records, start=month), ["rank", "shift"],
                                          ["shift", "ppm", "is_worst"]),
        "forecast": ins.list_summary(ins.quality_forecast(t.defect_records, as_of), ["forecast_date"],
                                     ["forecast_date", "predicted_rate", "predicted_ppm"]),
        "maintenance": ins.row_summary(sensors.urgent_maintenance_count_job(spark, root), ["urgent"]),
        "supplier": ins.list_summary(q.supplier_quality(t.defect_records, t.production_records, start=month),
                                     [F.desc("defect_rate"), "material_batch"],
                                     ["material_batch", "defect_rate", "quality_rating"], 5),
    }
    return ins.factory_summaries(parts)


def answer_questions(spark: SparkSession, root: str, questions: DataFrame, as_of="2024-03-31",
                     out: str | None = None) -> DataFrame:
    """Attach to each question its factory's summary for its intent, appending the answers to the question log."""
    answers = ins.answer_questions(questions, summaries_job(spark, root, as_of))
    return append_new(answers, out or f"{run_dir(spark, 'question_answers')}/answers", "question_id")


# Every pattern compared with every combination of circumstances that occurs.
ROOT_CAUSE_PATTERNS_SQL = f"""
WITH d AS (SELECT d.factory_id, d.root_cause_id, d.defect_code_id, d.machine_id, nullif(lower(trim(d.shift)), '') AS shift,
                  nullif(upper(trim(r.material_batch)), '') AS material_batch
           FROM {LIVE_DEFECTS} d LEFT JOIN production_records r ON r.id = d.production_record_id WHERE d.root_cause_id IS NOT NULL),
p AS (SELECT factory_id, CASE WHEN (m & 1) > 0 THEN defect_code_id END AS defect_code_id, CASE WHEN (m & 2) > 0 THEN machine_id END AS machine_id,
             CASE WHEN (m & 4) > 0 THEN shift END AS shift, CASE WHEN (m & 8) > 0 THEN material_batch END AS material_batch, root_cause_id, count(*) AS occurrences
      FROM d, range(1, 16) t(m)
      WHERE ((m & 1) = 0 OR defect_code_id IS NOT NULL) AND ((m & 2) = 0 OR machine_id IS NOT NULL) AND ((m & 4) = 0 OR shift IS NOT NULL)
        AND ((m & 8) = 0 OR material_batch IS NOT NULL) GROUP BY ALL),
q AS (SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY factory_id, defect_code_id, machine_id, shift, material_batch) AS confidence FROM p),
c AS (SELECT factory_id, root_cause_id, count(*) / sum(count(*)) OVER (PARTITION BY factory_id) AS share FROM d GROUP BY factory_id, root_cause_id)
SELECT q.*, confidence / share AS lift FROM q JOIN c USING (factory_id, root_cause_id) WHERE occurrences >= 10
"""
