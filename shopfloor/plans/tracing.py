"""Jobs that trace defects to repairs, material batches and sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import sensors, tracing
from shopfloor.plans.sqlparts import LIVE_DEFECTS, LIVE_DEFECTS_ANY
from shopfloor.session import run_dir
from shopfloor.sources.tables import Tables
from shopfloor.sources.writers import write_table


def action_recurrence_job(spark: SparkSession, root: str, as_of="2024-03-31", days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return tracing.action_recurrence(t.defect_records, t.corrective_actions, as_of, days)


def batch_recall_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the recall list of suspect batches and their runs; returns its summary per batch."""
    t = Tables(spark, root)
    recalled = tracing.recall_list(t.registry_items, t.production_records, t.defect_records)
    return tracing.batch_recall(write_table(recalled, out or f"{run_dir(spark, 'recall')}/recall_list"))


def sensor_defect_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracing.sensor_defect_correlation(t.defect_records, sensors.good_readings(t.sensor_data, t.iot_devices, days=None))


def defect_sensor_links_job(spark: SparkSession, root: str, hours: int = 24, out: str | None = None) -> DataFrame:
    """Write what each defect's sensors last showed before it; returns the links."""
    t = Tables(spark, root)
    readings = write_table(sensors.good_readings(t.sensor_data, t.iot_devices, days=None), f"{run_dir(spark, 'readings')}/good")
    return write_table(tracing.defect_sensor_links(t.defect_records, readings, hours), out or f"{run_dir(spark, 'links')}/defect_sensor_links")


GOOD_READINGS_OF_ALL_DATES = """
(SELECT r.id, r.factory_id, v.machine_id, r.metric_name, r.metric_value, r.recorded_at
 FROM (SELECT DISTINCT ON (id) * FROM sensor_data WHERE quality_flag = 'good') r
 JOIN iot_devices v ON v.id = r.device_id AND v.factory_id = r.factory_id WHERE v.machine_id IS NOT NULL)"""

ACTION_RECURRENCE_SQL = f"""
WITH c AS (SELECT d.*, (SELECT min(n.defect_date) FROM {LIVE_DEFECTS} n
                        WHERE n.factory_id = d.factory_id AND n.machine_id = d.machine_id AND n.defect_code_id = d.defect_code_id
                          AND n.quantity_defective > 0 AND n.defect_date > d.defect_date AND n.defect_date <= d.defect_date + 30) AS next
           FROM {LIVE_DEFECTS} d
           WHERE status IN ('resolved', 'closed') AND corrective_action_id IS NOT NULL AND machine_id IS NOT NULL
             AND defect_code_id IS NOT NULL AND defect_date <= DATE '2024-03-31' - 30)
SELECT c.factory_id, corrective_action_id, a.description, a.effectiveness_rating, count(*) AS cases, count(next) AS recurred,
       count(next) / count(*) AS recurrence_rate, avg(next - defect_date) AS mean_days
FROM c LEFT JOIN corrective_actions a ON a.id = corrective_action_id GROUP BY ALL
"""

BATCH_RECALL_SQL = f"""
WITH b AS (SELECT id AS batch_id, factory_id, upper(trim(name)) AS batch_number, material_supplier, status FROM registry_items
           WHERE kind = 'batch' AND deleted_at IS NULL AND factory_id IS NOT NULL AND status IN ('quarantine', 'rejected')),
r AS (SELECT p.*, (SELECT count(*) FROM {LIVE_DEFECTS_ANY} d WHERE d.production_record_id = p.id) AS n,
             (SELECT sum(quantity_defective) FROM {LIVE_DEFECTS_ANY} d WHERE d.production_record_id = p.id) AS bad
      FROM production_records p WHERE deleted_at IS NULL)
SELECT b.*, count(r.id) AS run_count, coalesce(sum(actual_quantity), 0)::BIGINT AS units, min(production_date) AS first_date,
       max(production_date) AS last_date,
       coalesce(list_sort(list(DISTINCT machine_id) FILTER (WHERE machine_id IS NOT NULL)), []) AS machine_ids,
       coalesce(sum(n), 0)::BIGINT AS defect_count, coalesce(sum(bad), 0)::BIGINT AS total_defective
FROM b LEFT JOIN r ON r.factory_id = b.factory_id AND upper(trim(r.material_batch)) = b.batch_number GROUP BY ALL
"""

SENSOR_DEFECT_CORRELATION_SQL = f"""
WITH q AS (SELECT factory_id, machine_id, defect_date AS day, coalesce(sum(quantity_defective), 0) / sum(quantity_produced) AS rate
           FROM {LIVE_DEFECTS} WHERE machine_id IS NOT NULL GROUP BY ALL HAVING sum(quantity_produced) > 0),
l AS (SELECT factory_id, machine_id, metric_name, recorded_at::DATE AS day,
             sum((metric_value * 1000000)::HUGEINT)::DOUBLE / count(*) AS level FROM {GOOD_READINGS_OF_ALL_DATES} GROUP BY ALL),
j AS (SELECT l.*, rate, CASE WHEN rate IS NOT NULL THEN level END AS common FROM l LEFT JOIN q USING (factory_id, machine_id, day))
SELECT factory_id, machine_id, metric_name, count(common) AS days,
       CASE WHEN count(common) >= 3 AND min(common) < max(common) AND min(rate) < max(rate) THEN corr(common, rate) END AS correlation
FROM j GROUP BY ALL
"""

DEFECT_SENSOR_LINKS_SQL = f"""
WITH g AS (SELECT * FROM {GOOD_READINGS_OF_ALL_DATES}),
u AS (SELECT factory_id, machine_id, metric_name, avg(metric_value::DOUBLE) AS mean,
             CASE WHEN min(metric_value) < max(metric_value) THEN stddev_samp(metric_value::DOUBLE) END AS spread FROM g GROUP BY ALL),
n AS (SELECT d.id AS defect_id, g.* FROM {LIVE_DEFECTS} d JOIN g ON g.factory_id = d.factory_id AND g.machine_id = d.machine_id
        AND g.recorded_at <= d.created_at AND g.recorded_at > d.created_at - INTERVAL 24 HOUR
      QUALIFY row_number() OVER (PARTITION BY d.id, g.metric_name ORDER BY g.recorded_at DESC, g.id DESC) = 1)
SELECT defect_id, metric_name, factory_id, machine_id, id AS sensor_data_id, metric_value, recorded_at,
       (metric_value::DOUBLE - mean) / spread AS deviation
FROM n JOIN u USING (factory_id, machine_id, metric_name)
"""
