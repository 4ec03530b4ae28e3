"""Sensor, SPC and reliability jobs over a folder of factory tables.

``*_SQL`` constants restate results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import reliability as rel
from shopfloor.operators import sensors as sen
from shopfloor.operators import spc
from shopfloor.operators.quality import days_before
from shopfloor.plans.sqlparts import LIVE_DEFECTS, MACHINE_FACTORIES, rhu
from shopfloor.session import path_exists, run_dir
from shopfloor.sources.tables import Tables, in_range
from shopfloor.sources.writers import replace_partitions, write_table

AS_OF_TS = "2024-04-01 00:00:00"


def good_readings_job(spark: SparkSession, root: str, as_of=AS_OF_TS, days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return sen.good_readings(t.sensor_data, t.iot_devices, as_of, days)


def process_capability_job(spark: SparkSession, root: str, as_of=AS_OF_TS, days: int = 30, cap: int | None = 500,
                           limits=None) -> DataFrame:
    return spc.process_capability(good_readings_job(spark, root, as_of, days), limits, cap)


def spc_subgroups_job(spark: SparkSession, root: str, as_of=AS_OF_TS, days: int = 14, n: int = 5,
                      cap: int | None = 1000) -> DataFrame:
    return spc.spc_subgroups(good_readings_job(spark, root, as_of, days), n, cap)


def xbar_r_chart_job(spark: SparkSession, root: str, as_of=AS_OF_TS, days: int = 14, n: int = 5,
                     cap: int | None = 1000) -> DataFrame:
    return spc.xbar_r_chart(good_readings_job(spark, root, as_of, days), n, cap)


def nelson_rule_2_job(spark: SparkSession, root: str, as_of=AS_OF_TS, days: int = 14, cap: int | None = 200):
    return spc.nelson_rule_2(good_readings_job(spark, root, as_of, days), cap)


def nelson_rule_3_job(spark: SparkSession, root: str, as_of=AS_OF_TS, days: int = 14, cap: int | None = 200):
    return spc.nelson_rule_3(good_readings_job(spark, root, as_of, days), cap)


def process_shift_summary_job(spark: SparkSession, root: str, as_of=AS_OF_TS, days: int = 14,
                              cap: int | None = 200) -> DataFrame:
    return spc.process_shift_summary(good_readings_job(spark, root, as_of, days), cap)


def stability_score_job(spark: SparkSession, root: str, as_of=AS_OF_TS, days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    sub = spc.spc_subgroups(sen.good_readings(t.sensor_data, t.iot_devices, as_of, days), 5, 1000)
    return spc.stability_score(sub, t.machines)


def sensor_series_job(spark: SparkSession, root: str, as_of=AS_OF_TS, hours: float = 24,
                      cap: int | None = 1000) -> DataFrame:
    return sen.sensor_series(Tables(spark, root).sensor_data, as_of, hours, cap)


def latest_reading_job(spark: SparkSession, root: str, as_of=AS_OF_TS, hours: float = 1) -> DataFrame:
    t = Tables(spark, root)
    return sen.latest_reading(t.sensor_data, t.iot_devices, t.machines, as_of, hours)


def sensor_status_job(spark: SparkSession, root: str, as_of=AS_OF_TS, hours: float = 1) -> DataFrame:
    return sen.sensor_status(latest_reading_job(spark, root, as_of, hours))


def mtbf_mttr_job(spark: SparkSession, root: str, as_of=AS_OF_TS) -> DataFrame:
    return rel.mtbf_mttr(Tables(spark, root).maintenance_events, as_of)


def _forecast(spark: SparkSession, root: str, as_of) -> DataFrame:
    t = Tables(spark, root)
    mtbf = rel.mtbf_mttr(t.maintenance_events, as_of)
    return rel.failure_forecast(t.machines, t.maintenance_events, mtbf, as_of)


def failure_forecast_job(spark: SparkSession, root: str, as_of=AS_OF_TS, out: str | None = None) -> DataFrame:
    """Forecast every live machine and write the predictions table; returns the forecast columns."""
    stored = write_table(rel.prediction_rows(_forecast(spark, root, as_of), as_of),
                         out or f"{run_dir(spark, 'maintenance_predictions')}/predictions")
    return stored.select("factory_id", "machine_id", "mtbf_hours", "predicted_failure_date", "confidence",
                         "risk_level")


def maintenance_schedule_job(spark: SparkSession, root: str, as_of=AS_OF_TS, k: int = 20) -> DataFrame:
    return rel.maintenance_schedule(_forecast(spark, root, as_of), Tables(spark, root).machines, k)


def urgent_maintenance_count_job(spark: SparkSession, root: str, as_of=AS_OF_TS) -> DataFrame:
    predictions = rel.prediction_rows(_forecast(spark, root, as_of), as_of)
    return rel.urgent_maintenance_count(predictions, Tables(spark, root).machines)


def machine_risk_scores_job(spark: SparkSession, root: str, as_of="2024-03-31", history: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Score every live machine, append to the risk table (older scores made inactive); returns the new scores."""
    t = Tables(spark, root)
    new = rel.machine_risk_scores(t.defect_records, t.machines, as_of)
    past = spark.read.parquet(history) if history else None
    path = out or f"{run_dir(spark, 'risk_scores')}/risk_scores"
    stored = write_table(rel.replace_scores(past, new), path)
    return stored.filter(stored["generated_at"] == rel.midnight(as_of)).select(*new.columns)


def active_risk_scores_job(spark: SparkSession, root: str, as_of="2024-03-31", at=None) -> DataFrame:
    t = Tables(spark, root)
    scores = rel.machine_risk_scores(t.defect_records, t.machines, as_of)
    return rel.active_risk_scores(scores, t.machines, at if at is not None else rel.midnight(as_of))


def top_risk_machines_job(spark: SparkSession, root: str, as_of="2024-03-31", k: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return rel.top_risk_machines(rel.machine_risk_scores(t.defect_records, t.machines, as_of), t.machines, k)


def maintenance_log_job(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    t = Tables(spark, root)
    return rel.maintenance_log(t.maintenance_events, t.machines, k)


def downtime_reconciliation_job(spark: SparkSession, root: str, as_of=AS_OF_TS) -> DataFrame:
    t = Tables(spark, root)
    return rel.downtime_reconciliation(t.maintenance_events, t.production_records, as_of)


def store_distributions(spark: SparkSession, root: str, path: str, first=None, last=None) -> None:
    """Summarise the readings of the days from ``first`` to ``last`` (all by default) and replace these days at ``path``."""
    t = Tables(spark, root)
    readings = t.sensor_data.filter(in_range("recorded_at", first, None if last is None else days_before(last, -1)))
    days = spc.daily_distributions(sen.good_readings(readings, t.iot_devices, days=None))
    replace_partitions(days.filter(in_range("day", first, last)), path, "day")


def percentile_capability_job(spark: SparkSession, root: str, out: str | None = None, start="2024-03-02", end="2024-03-31",
                              changed: tuple | None = None) -> DataFrame:
    """Process capability from ``start`` to ``end``, from the daily summaries in ``{out}/distributions``.

    The first run summarises all days; later ones only the days from ``changed[0]`` to ``changed[1]``, where readings
    have come in.
    """
    path = f"{out or run_dir(spark, 'percentile_capability')}/distributions"
    if changed or not path_exists(spark, path):
        store_distributions(spark, root, path, *(changed or ()))
    return spc.percentile_capability(spark.read.parquet(path), start, end)


# ---------------------------------------------------------------------------
# Result SQL
# ---------------------------------------------------------------------------


def _good(days: int) -> str:
    return f"""
    (SELECT DISTINCT s.id, s.factory_id, d.machine_id, s.device_id, s.metric_name, s.metric_value, s.recorded_at
     FROM sensor_data s JOIN iot_devices d ON d.id = s.device_id AND d.factory_id = s.factory_id
     WHERE s.quality_flag = 'good' AND d.machine_id IS NOT NULL
       AND s.recorded_at >= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL {days} DAY)"""


GOOD_READINGS_SQL = f"SELECT * FROM {_good(30)}"

PROCESS_CAPABILITY_SQL = f"""
WITH s AS (SELECT * FROM {_good(30)} QUALIFY row_number() OVER (PARTITION BY factory_id, machine_id, metric_name
                                                  ORDER BY recorded_at DESC, id DESC) <= 500),
a AS (SELECT factory_id, machine_id, metric_name, count(*)::INTEGER AS n,
             sum((metric_value * 1000000)::HUGEINT) AS S, stddev_samp(metric_value::DOUBLE) AS sg
      FROM s GROUP BY ALL),
b AS (SELECT *, S::DOUBLE / (n * 1000000) AS mu,
             CASE WHEN n < 10 THEN 'insufficient_data' WHEN sg = 0 THEN 'zero_variance' ELSE 'ok' END AS status
      FROM a),
c AS (SELECT *, 10.0 / (6 * sg) AS cp, (55 - mu) / (3 * sg) AS cpu, (mu - 45) / (3 * sg) AS cpl FROM b)
SELECT factory_id, machine_id, metric_name, n, status,
       CASE WHEN status = 'ok' THEN {rhu('S', 'n * 1000000', 4)} END AS mean,
       CASE WHEN status = 'ok' THEN round(sg, 4) END AS sigma,
       CASE WHEN status = 'ok' THEN round(cp, 4) END AS cp,
       CASE WHEN status = 'ok' THEN round(cpu, 4) END AS cpu,
       CASE WHEN status = 'ok' THEN round(cpl, 4) END AS cpl,
       CASE WHEN status = 'ok' THEN round(least(cpu, cpl), 4) END AS cpk,
       CASE WHEN status = 'ok' THEN least(cpu, cpl) >= 1.33 END AS capable,
       CASE WHEN status = 'ok' THEN CASE WHEN least(cpu, cpl) >= 2.0 THEN 'world_class'
            WHEN least(cpu, cpl) >= 1.67 THEN 'excellent' WHEN least(cpu, cpl) >= 1.33 THEN 'capable'
            WHEN least(cpu, cpl) >= 1.0 THEN 'marginal' WHEN least(cpu, cpl) >= 0.67 THEN 'incapable'
            ELSE 'critical' END END AS grade
FROM c
"""


def _subgroups(days: int) -> str:
    return f"""
    s AS (SELECT *, row_number() OVER (PARTITION BY factory_id, machine_id, metric_name
                                       ORDER BY recorded_at, id) AS rn FROM {_good(days)}),
    g AS (SELECT factory_id, machine_id, metric_name, ((rn - 1) // 5)::INTEGER AS subgroup_index, count(*) AS c,
                 sum((metric_value * 1000000)::HUGEINT) AS si,
                 max((metric_value * 1000000)::HUGEINT) - min((metric_value * 1000000)::HUGEINT) AS ri
          FROM s WHERE rn <= 1000 GROUP BY ALL HAVING count(*) = 5),
    k AS (SELECT *, count(*) OVER w AS k, sum(si) OVER w AS S, sum(ri) OVER w AS R FROM g
          WINDOW w AS (PARTITION BY factory_id, machine_id, metric_name)),
    f AS (SELECT *, (1000 * k * si > 1000 * S + 577 * 5 * R) OR (1000 * k * si < 1000 * S - 577 * 5 * R) AS x_out,
                 (1000 * k * ri > 2114 * R) OR (1000 * k * ri < 0 * R) AS r_out
          FROM k WHERE k >= 3)"""


SPC_SUBGROUPS_SQL = f"""
WITH {_subgroups(14)}
SELECT factory_id, machine_id, metric_name, subgroup_index, {rhu('si', '5000000', 4)} AS mean,
       {rhu('ri', '1000000', 4)} AS range, x_out, r_out
FROM f
"""

XBAR_R_CHART_SQL = f"""
WITH {_subgroups(14)}
SELECT factory_id, machine_id, metric_name, 5 AS subgroup_size, k::INTEGER AS subgroup_count,
       {rhu('S', 'k * 5000000', 4)} AS center,
       {rhu('1000 * S + 2885 * R', 'k * 5000000000', 4, positive_only=False)} AS ucl,
       {rhu('1000 * S - 2885 * R', 'k * 5000000000', 4, positive_only=False)} AS lcl,
       {rhu('R', 'k * 1000000', 4)} AS r_center, {rhu('2114 * R', 'k * 1000000000', 4)} AS r_ucl,
       {rhu('0 * R', 'k * 1000000000', 4)} AS r_lcl,
       (count(*) FILTER (WHERE x_out))::INTEGER AS out_of_control,
       (count(*) FILTER (WHERE r_out))::INTEGER AS r_out_count, count(*) FILTER (WHERE x_out) = 0 AS stable
FROM f GROUP BY factory_id, machine_id, metric_name, k, S, R
"""

_RULE_INPUT = f"""
s AS (SELECT *, row_number() OVER (PARTITION BY factory_id, machine_id, metric_name ORDER BY recorded_at, id) AS rn
      FROM {_good(14)}),
c AS (SELECT *, count(*) OVER w AS n, sum((metric_value * 1000000)::HUGEINT) OVER w AS S
      FROM s WHERE rn <= 200 WINDOW w AS (PARTITION BY factory_id, machine_id, metric_name)),
r AS (SELECT * FROM c WHERE n >= 9)"""

NELSON_RULE_2_SQL = f"""
WITH {_RULE_INPUT},
x AS (SELECT *, sum(CASE WHEN (metric_value * 1000000)::HUGEINT * n > S THEN 1 ELSE 0 END) OVER w AS a,
             sum(CASE WHEN (metric_value * 1000000)::HUGEINT * n < S THEN 1 ELSE 0 END) OVER w AS b,
             count(*) OVER w AS cnt
      FROM r WINDOW w AS (PARTITION BY factory_id, machine_id, metric_name ORDER BY rn
                          ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING))
SELECT factory_id, machine_id, metric_name, (rn - 1)::INTEGER AS position, 2 AS rule,
       CASE WHEN a = 9 THEN 'above' ELSE 'below' END AS direction, 'high' AS severity
FROM x WHERE cnt = 9 AND (a = 9 OR b = 9)
"""

NELSON_RULE_3_SQL = f"""
WITH {_RULE_INPUT},
d AS (SELECT *, sign(lead(metric_value) OVER (PARTITION BY factory_id, machine_id, metric_name ORDER BY rn)
                     - metric_value) AS dd FROM r),
x AS (SELECT *, sum(dd) OVER w AS sm, count(dd) OVER w AS cnt
      FROM d WINDOW w AS (PARTITION BY factory_id, machine_id, metric_name ORDER BY rn
                          ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))
SELECT factory_id, machine_id, metric_name, (rn - 1)::INTEGER AS position, 3 AS rule,
       CASE WHEN sm > 0 THEN 'up' ELSE 'down' END AS direction, 'medium' AS severity
FROM x WHERE cnt = 5 AND abs(sm) = 5
"""

STABILITY_SCORE_SQL = f"""
WITH {_subgroups(30)},
t AS (SELECT factory_id, count(*) AS total, count(*) FILTER (WHERE x_out) AS ooc FROM f GROUP BY factory_id),
j AS (SELECT m.factory_id, coalesce(total, 0)::BIGINT AS total_subgroups, coalesce(ooc, 0)::BIGINT AS out_of_control
      FROM {MACHINE_FACTORIES} m LEFT JOIN t USING (factory_id))
SELECT *, greatest(0, {rhu('100 * (total_subgroups - 10 * out_of_control)', 'total_subgroups', 2, 1, '100.0')})
          AS score
FROM j
"""

SENSOR_SERIES_SQL = """
WITH s AS (SELECT DISTINCT * FROM sensor_data WHERE recorded_at >= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 24 HOUR),
r AS (SELECT *, row_number() OVER (PARTITION BY factory_id, device_id, metric_name ORDER BY recorded_at, id) AS rn
      FROM s)
SELECT factory_id, device_id, metric_name, (rn - 1)::INTEGER AS position, id, recorded_at, metric_value, quality_flag
FROM r WHERE rn <= 1000
"""

LATEST_READING_SQL = """
WITH d AS (SELECT * FROM iot_devices WHERE deleted_at IS NULL AND is_active AND machine_id IS NOT NULL),
s AS (SELECT s.* FROM sensor_data s WHERE recorded_at >= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 1 HOUR),
l AS (SELECT d.id AS device_id, d.factory_id, d.name AS device_name, d.device_type, d.machine_id,
             s.metric_name, s.metric_value, s.unit, s.quality_flag, s.recorded_at
      FROM d JOIN s ON s.device_id = d.id AND s.factory_id = d.factory_id
      QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY s.recorded_at DESC, s.id DESC) = 1)
SELECT l.device_id, l.factory_id, l.device_name, l.device_type, l.machine_id, m.code AS machine_code,
       l.metric_name, l.metric_value, l.unit, l.quality_flag, l.recorded_at
FROM l LEFT JOIN machines m ON m.id = l.machine_id
"""

SENSOR_STATUS_SQL = f"""
WITH l AS ({LATEST_READING_SQL}),
t AS (SELECT * FROM (VALUES ('temperature', 30.0, 40.0), ('vibration', 1.0, 2.0), ('pressure', 6.0, 8.0),
                            ('humidity', 70.0, 85.0)) v(device_type, warn, crit))
SELECT l.device_id, l.factory_id, l.machine_id, l.device_type, l.metric_name, l.metric_value, l.quality_flag,
       l.recorded_at,
       CASE WHEN t.crit IS NOT NULL AND l.metric_value::DOUBLE > t.crit THEN 'red'
            WHEN t.warn IS NOT NULL AND l.metric_value::DOUBLE > t.warn THEN 'amber'
            WHEN l.quality_flag = 'good' THEN 'green' WHEN l.quality_flag = 'suspect' THEN 'amber'
            ELSE 'red' END AS status
FROM l LEFT JOIN t USING (device_type)
"""

MTBF_MTTR_SQL = f"""
WITH a AS (SELECT factory_id, machine_id,
                  (epoch(max(coalesce(ended_at, TIMESTAMP '2024-04-01 00:00:00'))) - epoch(min(started_at)))::HUGEINT
                    * 100 AS span,
                  count(*) FILTER (WHERE event_type = 'unplanned') AS failures,
                  coalesce(sum(duration_hours) FILTER (WHERE event_type = 'unplanned'), 0) AS down
           FROM maintenance_events WHERE factory_id IS NOT NULL AND machine_id IS NOT NULL GROUP BY ALL),
b AS (SELECT *, greatest(span - (down * 360000)::HUGEINT, 0) AS op FROM a)
SELECT factory_id, machine_id, failures::BIGINT AS failures, {rhu('span', '360000', 2)} AS span_hours,
       round(down, 2)::DOUBLE AS downtime_hours, {rhu('op', '360000', 2)} AS operating_hours,
       CASE WHEN failures > 0 THEN {rhu('op', 'failures * 360000', 2)} END AS mtbf_hours,
       CASE WHEN failures > 0 THEN {rhu('(down * 360000)::HUGEINT', 'failures * 360000', 2)} END AS mttr_hours,
       {rhu('op', 'span', 2, 100)} AS availability_pct
FROM b
"""

FAILURE_FORECAST_SQL = f"""
WITH m AS (SELECT factory_id, id AS machine_id FROM machines WHERE deleted_at IS NULL),
t AS ({MTBF_MTTR_SQL}),
e AS (SELECT factory_id, machine_id, max(ended_at) AS last_end FROM maintenance_events GROUP BY ALL),
j AS (SELECT m.factory_id, m.machine_id, t.mtbf_hours, e.last_end,
             (epoch(TIMESTAMP '2024-04-01 00:00:00') - epoch(e.last_end)) / 3600.0 AS h
      FROM m LEFT JOIN t USING (factory_id, machine_id) LEFT JOIN e USING (factory_id, machine_id)),
c AS (SELECT *, coalesce(mtbf_hours, 0) <> 0 AND last_end IS NOT NULL AS ok,
             CASE WHEN coalesce(mtbf_hours, 0) <> 0 AND last_end IS NOT NULL
                  THEN greatest(0.1, least(0.95, 1.0 - h / mtbf_hours)) ELSE 0.35 END AS conf
      FROM j)
SELECT factory_id, machine_id, mtbf_hours,
       CASE WHEN ok THEN (to_timestamp(epoch(TIMESTAMP '2024-04-01 00:00:00') + greatest(0, mtbf_hours - h) * 3600)
                          AT TIME ZONE 'UTC')::DATE
            ELSE DATE '2024-05-01' END AS predicted_failure_date,
       round(conf, 4) AS confidence,
       CASE WHEN conf < 0.3 THEN 'critical' WHEN conf < 0.5 THEN 'high' WHEN conf < 0.7 THEN 'medium'
            ELSE 'low' END AS risk_level
FROM c
"""

MAINTENANCE_SCHEDULE_SQL = f"""
WITH f AS ({FAILURE_FORECAST_SQL}),
r AS (SELECT f.*, m.code AS machine_code, m.name AS machine_name,
             row_number() OVER (PARTITION BY f.factory_id ORDER BY
               CASE f.risk_level WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END,
               f.predicted_failure_date, f.machine_id) AS rank
      FROM f LEFT JOIN machines m ON m.id = f.machine_id)
SELECT factory_id, rank::INTEGER AS rank, machine_id, machine_code, machine_name, predicted_failure_date, confidence,
       risk_level
FROM r WHERE rank <= 20
"""

URGENT_MAINTENANCE_COUNT_SQL = f"""
WITH f AS ({FAILURE_FORECAST_SQL})
SELECT m.factory_id, (SELECT count(*) FROM f WHERE f.factory_id = m.factory_id
                        AND f.risk_level IN ('high', 'critical'))::BIGINT AS urgent
FROM {MACHINE_FACTORIES} m
"""

MACHINE_RISK_SCORES_SQL = f"""
WITH m AS (SELECT factory_id, id AS machine_id FROM machines WHERE deleted_at IS NULL),
a AS (SELECT factory_id, machine_id, sum(quantity_defective)::HUGEINT AS d,
             coalesce(sum(quantity_produced), 0)::HUGEINT AS p, count(*)::HUGEINT AS r
      FROM {LIVE_DEFECTS} WHERE machine_id IS NOT NULL AND defect_date >= DATE '2024-03-24' GROUP BY ALL),
j AS (SELECT m.*, coalesce(d, 0) AS d, coalesce(p, 0) AS p, coalesce(r, 0) AS r FROM m LEFT JOIN a
      USING (factory_id, machine_id)),
k AS (SELECT *, CASE WHEN p > 0 THEN 500 * d + 2 * r * p ELSE 2 * r END AS num,
             CASE WHEN p > 0 THEN 100 * p ELSE 100 END AS den FROM j)
SELECT factory_id, machine_id, least(0.99, {rhu('num', 'den', 4)}) AS probability,
       CASE WHEN num * 100 > den * 70 THEN 'critical' WHEN num * 100 > den * 40 THEN 'high'
            WHEN num * 100 > den * 20 THEN 'medium' ELSE 'low' END AS risk_level,
       CASE WHEN num * 100 > den * 30 THEN 'Surface/Dimensional' ELSE 'Normal variation' END AS predicted_defect_type,
       TIMESTAMP '2024-03-31 00:00:00' AS generated_at, TIMESTAMP '2024-04-01 00:00:00' AS expires_at,
       true AS is_active
FROM k
"""

ACTIVE_RISK_SCORES_SQL = f"""
WITH s AS ({MACHINE_RISK_SCORES_SQL})
SELECT s.factory_id, (row_number() OVER (PARTITION BY s.factory_id ORDER BY s.probability DESC, s.machine_id))::INTEGER
       AS rank, s.machine_id, m.code AS machine_code, m.name AS machine_name, s.probability, s.risk_level,
       s.predicted_defect_type, s.generated_at
FROM s LEFT JOIN machines m ON m.id = s.machine_id
WHERE s.is_active AND (s.expires_at IS NULL OR s.expires_at > TIMESTAMP '2024-03-31 00:00:00')
"""

TOP_RISK_MACHINES_SQL = f"""
SELECT factory_id, rank, machine_id, machine_code, probability, risk_level
FROM ({ACTIVE_RISK_SCORES_SQL}) WHERE rank <= 3
"""

MAINTENANCE_LOG_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY factory_id ORDER BY started_at DESC, id DESC) AS rank
           FROM maintenance_events WHERE factory_id IS NOT NULL)
SELECT e.factory_id, e.rank::INTEGER AS rank, e.id AS event_id, e.machine_id, m.code AS machine_code,
       m.name AS machine_name, e.event_type, e.started_at, e.ended_at, e.duration_hours, e.technician_id, e.cost
FROM e LEFT JOIN machines m ON m.id = e.machine_id WHERE e.rank <= 50
"""

HOURLY_HISTORY_SQL = """
SELECT factory_id, device_id, metric_name, date_trunc('hour', recorded_at)::TIMESTAMP AS hour, count(*) AS readings,
       count(*) FILTER (WHERE quality_flag = 'good') AS good, sum(metric_value)::DOUBLE / count(*) AS mean_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value,
       arg_max(metric_value, (recorded_at, id)) AS last_value
FROM (SELECT DISTINCT * FROM sensor_data) WHERE factory_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL
"""

# Maintenance is the sum of all stretches between neighbouring starts, ends and midnights that an event covers.
DOWNTIME_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT factory_id, machine_id, started_at, coalesce(ended_at, TIMESTAMP '2024-04-01 00:00:00') AS ended_at
           FROM maintenance_events WHERE factory_id IS NOT NULL AND machine_id IS NOT NULL),
b AS (SELECT factory_id, machine_id, started_at AS t FROM e UNION SELECT factory_id, machine_id, ended_at FROM e
      UNION SELECT factory_id, machine_id, unnest(generate_series(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) FROM e),
s AS (SELECT *, lead(t) OVER (PARTITION BY factory_id, machine_id ORDER BY t) AS n FROM b),
c AS (SELECT factory_id, machine_id, t::DATE AS day, sum(epoch(n - t)) / 60 AS maintenance_minutes FROM s
      WHERE EXISTS (SELECT 1 FROM e WHERE e.factory_id = s.factory_id AND e.machine_id = s.machine_id AND e.started_at <= t AND e.ended_at >= n) GROUP BY ALL),
r AS (SELECT factory_id, machine_id, production_date AS day, count(*) AS run_count, coalesce(sum(downtime_minutes), 0)::BIGINT AS reported_minutes
      FROM production_records WHERE deleted_at IS NULL AND factory_id IS NOT NULL AND machine_id IS NOT NULL GROUP BY ALL)
SELECT factory_id, machine_id, day, coalesce(maintenance_minutes, 0) AS maintenance_minutes, coalesce(run_count, 0) AS run_count,
       coalesce(reported_minutes, 0) AS reported_minutes, greatest(0, coalesce(reported_minutes, 0) - coalesce(maintenance_minutes, 0)) AS unexplained_minutes
FROM c FULL JOIN r USING (factory_id, machine_id, day)
"""

SENSOR_OUTAGES_SQL = """
WITH r AS (SELECT DISTINCT factory_id, device_id, recorded_at FROM sensor_data WHERE factory_id IS NOT NULL AND device_id IS NOT NULL),
s AS (SELECT factory_id, device_id, recorded_at AS silent_from, lead(recorded_at) OVER (PARTITION BY factory_id, device_id ORDER BY recorded_at) AS silent_to FROM r),
t AS (SELECT *, epoch(coalesce(silent_to, TIMESTAMP '2024-04-01 00:00:00') - silent_from) / 3600 AS hours FROM s)
SELECT t.*, d.machine_id FROM t LEFT JOIN iot_devices d ON d.id = t.device_id AND d.factory_id = t.factory_id WHERE hours > 24
"""
