"""Quality KPI jobs over a folder of factory tables.

Each job reads the tables it needs from ``root`` and returns the lazy result.
The ``*_SQL`` constants restate each result in DuckDB SQL over views named
like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import quality as q
from shopfloor.operators import records, spc
from shopfloor.plans.sqlparts import LIVE_DEFECTS, LIVE_DEFECTS_ANY, MACHINE_FACTORIES, rhu
from shopfloor.session import run_dir
from shopfloor.sources.tables import Tables, in_range, live
from shopfloor.sources.writers import append_new, replace_partitions, write_table


def ppm_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.ppm(t.defect_records, t.machines, start, end)


def defect_rate_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.defect_rate(t.defect_records, t.machines, start, end)


def first_pass_yield_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.first_pass_yield(t.production_records, t.defect_records, t.machines, start, end)


def oee_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.oee(t.production_records, t.defect_records, t.machines, start, end)


def machine_daily_oee_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute the daily OEE records and write them as a table; returns the written table."""
    t = Tables(spark, root)
    records = q.machine_daily_oee(t.production_records, t.defect_records)
    path = out or f"{run_dir(spark, 'oee_records')}/oee_records"
    return write_table(records, path, partition_by=["factory_id"])


def quality_trend_job(spark: SparkSession, root: str, period: str = "daily", days: int = 30,
                      as_of="2024-03-31") -> DataFrame:
    t = Tables(spark, root)
    return q.quality_trend(t.defect_records, period, days, as_of)


def defect_pareto_job(spark: SparkSession, root: str, n: int = 10, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.defect_pareto(t.defect_records, t.defect_codes, n, start, end)


def machine_shift_heatmap_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.machine_shift_heatmap(t.defect_records, t.machines, start, end)


def heatmap_matrix_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return q.heatmap_matrix(machine_shift_heatmap_job(spark, root, start, end))


def shift_comparison_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.shift_comparison(t.defect_records, start, end)


def supplier_quality_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.supplier_quality(t.defect_records, t.production_records, start, end)


def operator_performance_job(spark: SparkSession, root: str, days: int = 30, as_of="2024-03-31",
                             k: int = 20) -> DataFrame:
    t = Tables(spark, root)
    return q.operator_performance(t.defect_records, days, as_of, k)


def dashboard_kpis_job(spark: SparkSession, root: str, days: int = 30, as_of="2024-03-31",
                       unit_cost: float = 50.0) -> DataFrame:
    t = Tables(spark, root)
    records = q.machine_daily_oee(t.production_records, t.defect_records)
    return q.dashboard_kpis(t.defect_records, records, t.machines, days, as_of, unit_cost)


def daily_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.daily_report(t.production_records, t.defect_records, t.defect_codes)


def daily_machine_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.daily_machine_performance(t.production_records, t.defect_records, t.machines)


def monthly_report_job(spark: SparkSession, root: str, months=("2024-01", "2024-02", "2024-03")) -> DataFrame:
    t = Tables(spark, root)
    return q.monthly_report(t.defect_records, t.production_records, t.machines, months)


def record_ppm_band_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.record_ppm_band(t.defect_records)


def metrics_bundle_job(spark: SparkSession, root: str, start="2024-03-02", end="2024-03-31",
                       period: str = "daily") -> DataFrame:
    """All core metrics of each factory for one period, nested in one row per factory."""
    t = Tables(spark, root)
    return q.metrics_bundle(t.defect_records, t.production_records, t.machines, t.defect_codes,
                            start, end, period)


def export_report_job(spark: SparkSession, root: str, months=("2024-01", "2024-02", "2024-03"),
                      fmt: str = "parquet", out: str | None = None, report_type: str = "monthly") -> DataFrame:
    """Write the monthly (or, with ``report_type="daily"``, the daily) report in long form,
    partitioned by factory and period, as CSV, JSON or Parquet; returns the rows written."""
    t = Tables(spark, root)
    if report_type == "daily":
        rows = q.daily_long_form(t.production_records, t.defect_records, t.defect_codes)
    else:
        rows = q.monthly_long_form(t.defect_records, t.production_records, t.machines, t.defect_codes, months)
    path = out or f"{run_dir(spark, 'export_report')}/report"
    return write_table(rows, path, partition_by=["factory_id", "period"], fmt=fmt)


# ---------------------------------------------------------------------------
# Result SQL
# ---------------------------------------------------------------------------

_TOTALS = f"""
WITH d AS (SELECT factory_id, sum(quantity_defective)::BIGINT AS td,
                  coalesce(sum(quantity_produced), 0)::BIGINT AS tp
           FROM {LIVE_DEFECTS} GROUP BY factory_id),
f AS (SELECT factory_id FROM {MACHINE_FACTORIES} UNION SELECT factory_id FROM d)
SELECT f.factory_id, coalesce(d.td, 0)::BIGINT AS total_defective, coalesce(d.tp, 0)::BIGINT AS total_produced
FROM f LEFT JOIN d USING (factory_id)
"""

def quality_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.quality_totals(t.defect_records, t.defect_codes)


def defect_control_chart_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the daily samples and the centre lines of all machines; returns every day with its limits."""
    base = out or run_dir(spark, "defect_charts")
    samples = write_table(spc.defect_samples(Tables(spark, root).defect_records), f"{base}/samples")
    return spc.defect_control_chart(samples, write_table(spc.defect_charts(samples), f"{base}/charts"))


def quality_kpi_history_job(spark: SparkSession, root: str, out: str | None = None, start="2024-01-01", end="2024-03-31") -> DataFrame:
    """Bring the KPI table of all factories up to date for the days from ``start`` to ``end`` and return it.

    Edit requests are applied to the defects first. Those that then break a rule
    go to ``{out}/quarantine`` with their reasons, each once; the others make up
    the snapshots in ``{out}/kpis``. Days that the table has already are replaced,
    and all other days stay.
    """
    t = Tables(spark, root)
    base = out or run_dir(spark, "kpi_history")
    recent = t.defect_records.filter(in_range("defect_date", q.days_before(start, q.HISTORY_DAYS), end))
    checked = records.validate_defects(records.apply_defect_edits(recent, t.defect_edits), t.machines, t.defect_codes)
    checked = write_table(checked, f"{run_dir(spark, 'kpi_history')}/checked", partition_by=["accepted"])
    append_new(checked.filter("NOT accepted").drop("accepted"), f"{base}/quarantine", "id")
    replace_partitions(q.kpi_history(live(checked.filter("accepted")), t.machines, start, end), f"{base}/kpis", "kpi_date")
    columns = ["factory_id", "kpi_date", "total_defective", "total_produced", "ppm", "first_pass_yield", "copq", "risk_index"]
    return spark.read.parquet(f"{base}/kpis").select(*columns)


PPM_SQL = f"""
SELECT factory_id, total_defective, total_produced,
       {rhu('total_defective', 'total_produced', 2, 1000000)} AS ppm
FROM ({_TOTALS})
"""

DEFECT_RATE_SQL = f"""
SELECT factory_id, total_defective, total_produced,
       {rhu('total_defective', 'total_produced', 4, 100)} AS defect_rate
FROM ({_TOTALS})
"""

_RUN_SUMS = f"""
WITH x AS (SELECT production_record_id, sum(quantity_defective) AS xd
           FROM {LIVE_DEFECTS_ANY} WHERE production_record_id IS NOT NULL GROUP BY production_record_id),
r AS (SELECT p.*, coalesce(x.xd, 0) AS run_def FROM production_records p
      LEFT JOIN x ON x.production_record_id = p.id
      WHERE p.deleted_at IS NULL AND p.factory_id IS NOT NULL),
s AS (SELECT factory_id, coalesce(sum(actual_time_minutes), 0) AS T, coalesce(sum(downtime_minutes), 0) AS D,
             coalesce(sum(planned_quantity), 0) AS P, coalesce(sum(actual_quantity), 0) AS A,
             coalesce(sum(run_def), 0) AS X
      FROM r GROUP BY factory_id),
f AS (SELECT factory_id FROM {MACHINE_FACTORIES} UNION SELECT factory_id FROM s)
SELECT f.factory_id, coalesce(T, 0)::BIGINT AS T, coalesce(D, 0)::BIGINT AS D, coalesce(P, 0)::BIGINT AS P,
       coalesce(A, 0)::BIGINT AS A, coalesce(X, 0)::BIGINT AS X
FROM f LEFT JOIN s USING (factory_id)
"""

FIRST_PASS_YIELD_SQL = f"""
SELECT factory_id, A AS total_produced, X AS total_defective, (A - X)::BIGINT AS good_units,
       {rhu('A - X', 'A', 4, 100, positive_only=False)} AS first_pass_yield
FROM ({_RUN_SUMS})
"""

OEE_SQL = f"""
WITH r AS (
  SELECT factory_id,
         {rhu('T - D', 'T', 4, positive_only=False)} AS availability,
         {rhu('A', 'P', 4, positive_only=False)} AS performance,
         {rhu('A - X', 'A', 4, positive_only=False)} AS quality
  FROM ({_RUN_SUMS}))
SELECT factory_id, availability, performance, quality,
       round(availability * performance * quality, 4) AS oee,
       round(availability * 100, 2) AS availability_pct, round(performance * 100, 2) AS performance_pct,
       round(quality * 100, 2) AS quality_pct, round(round(availability * performance * quality, 4) * 100, 2)
       AS oee_pct
FROM r
"""

MACHINE_DAILY_OEE_SQL = f"""
WITH x AS (SELECT production_record_id, sum(quantity_defective) AS xd
           FROM {LIVE_DEFECTS_ANY} WHERE production_record_id IS NOT NULL GROUP BY production_record_id),
r AS (SELECT p.*, coalesce(x.xd, 0) AS run_def FROM production_records p
      LEFT JOIN x ON x.production_record_id = p.id
      WHERE p.deleted_at IS NULL AND p.factory_id IS NOT NULL AND p.machine_id IS NOT NULL),
s AS (SELECT factory_id, machine_id, production_date AS record_date,
             coalesce(sum(actual_time_minutes), 0) AS T, coalesce(sum(downtime_minutes), 0) AS D,
             coalesce(sum(planned_quantity), 0) AS P, coalesce(sum(actual_quantity), 0) AS A,
             coalesce(sum(run_def), 0) AS X
      FROM r GROUP BY ALL),
p AS (SELECT factory_id, machine_id, record_date, NULL::VARCHAR AS shift,
             {rhu('T - D', 'T', 2, 100, '88.0', False)} AS availability_pct,
             {rhu('A', 'P', 2, 100, '93.0', False)} AS performance_pct,
             {rhu('A - X', 'A', 2, 100, '99.8', False)} AS quality_pct
      FROM s)
SELECT *, round(availability_pct::DECIMAL(10,2) * performance_pct::DECIMAL(10,2) * quality_pct::DECIMAL(10,2)
                * 0.0001::DECIMAL(5,4), 2)::DOUBLE AS oee_pct
FROM p
"""

QUALITY_TREND_SQL = f"""
SELECT factory_id, defect_date AS period_start, sum(quantity_defective)::BIGINT AS total_defective,
       coalesce(sum(quantity_produced), 0)::BIGINT AS total_produced,
       {rhu('sum(quantity_defective)', 'coalesce(sum(quantity_produced), 0)', 2, 1000000)} AS ppm,
       {rhu('sum(quantity_defective)', 'coalesce(sum(quantity_produced), 0)', 4, 100)} AS defect_rate
FROM {LIVE_DEFECTS}
WHERE defect_date BETWEEN DATE '2024-03-31' - INTERVAL 30 DAY AND DATE '2024-03-31'
GROUP BY factory_id, defect_date
"""

DEFECT_PARETO_SQL = f"""
WITH a AS (SELECT d.factory_id, d.defect_code_id, sum(d.quantity_defective)::BIGINT AS total_defective,
                  count(*)::BIGINT AS record_count
           FROM {LIVE_DEFECTS} d WHERE d.defect_code_id IN (SELECT id FROM defect_codes)
           GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY factory_id ORDER BY total_defective DESC, defect_code_id)
                AS rank FROM a),
k AS (SELECT *, sum(total_defective) OVER (PARTITION BY factory_id) AS S,
             sum(total_defective) OVER (PARTITION BY factory_id ORDER BY rank
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS R
      FROM r WHERE rank <= 10)
SELECT k.factory_id, k.rank::INTEGER AS rank, k.defect_code_id, c.code, c.description, c.category_id,
       k.total_defective, k.record_count,
       {rhu('k.total_defective', 'k.S', 2, 100)} AS share, {rhu('k.R', 'k.S', 2, 100)} AS cumulative_share
FROM k JOIN defect_codes c ON c.id = k.defect_code_id
"""

MACHINE_SHIFT_HEATMAP_SQL = f"""
SELECT d.factory_id, d.machine_id, m.code AS machine_code, m.name AS machine_name,
       lower(trim(d.shift)) AS shift, sum(d.quantity_defective)::BIGINT AS total_defective,
       coalesce(sum(d.quantity_produced), 0)::BIGINT AS total_produced,
       {rhu('sum(d.quantity_defective)', 'coalesce(sum(d.quantity_produced), 0)', 2, 1000000)} AS ppm
FROM {LIVE_DEFECTS} d JOIN machines m ON m.id = d.machine_id
GROUP BY d.factory_id, d.machine_id, m.code, m.name, lower(trim(d.shift))
"""

HEATMAP_MATRIX_SQL = f"""
WITH h AS ({MACHINE_SHIFT_HEATMAP_SQL}),
w AS (SELECT factory_id, machine_id, machine_code,
             coalesce(max(ppm) FILTER (WHERE shift = 'morning'), 0)::DOUBLE AS morning_ppm,
             coalesce(max(ppm) FILTER (WHERE shift = 'afternoon'), 0)::DOUBLE AS afternoon_ppm,
             coalesce(max(ppm) FILTER (WHERE shift = 'night'), 0)::DOUBLE AS night_ppm
      FROM h WHERE shift IN ('morning', 'afternoon', 'night') GROUP BY ALL),
m AS (SELECT *, greatest(max(greatest(morning_ppm, afternoon_ppm, night_ppm)) OVER (PARTITION BY factory_id), 1)
                AS M FROM w)
SELECT factory_id, machine_id, machine_code, morning_ppm, afternoon_ppm, night_ppm,
       morning_ppm / M AS morning_intensity, afternoon_ppm / M AS afternoon_intensity, night_ppm / M AS night_intensity
FROM m
"""

SHIFT_COMPARISON_SQL = f"""
WITH a AS (SELECT factory_id, lower(trim(shift)) AS shift, sum(quantity_defective)::BIGINT AS total_defective,
                  coalesce(sum(quantity_produced), 0)::BIGINT AS total_produced
           FROM {LIVE_DEFECTS} GROUP BY ALL),
p AS (SELECT *, {rhu('total_defective', 'total_produced', 2, 1000000)} AS ppm FROM a)
SELECT *, (rank() OVER (PARTITION BY factory_id ORDER BY ppm DESC))::INTEGER AS rank,
       rank() OVER (PARTITION BY factory_id ORDER BY ppm DESC) = 1 AS is_worst
FROM p
"""

SUPPLIER_QUALITY_SQL = f"""
WITH a AS (SELECT d.factory_id, upper(trim(r.material_batch)) AS material_batch,
                  count(DISTINCT d.id)::BIGINT AS incident_count, sum(d.quantity_defective)::BIGINT AS total_defective,
                  coalesce(sum(d.quantity_produced), 0)::BIGINT AS total_produced
           FROM {LIVE_DEFECTS} d JOIN production_records r ON r.id = d.production_record_id
           WHERE r.material_batch IS NOT NULL GROUP BY ALL)
SELECT *, {rhu('total_defective', 'total_produced', 4, 100)} AS defect_rate,
       CASE WHEN total_produced > 0 THEN round(100 - {rhu('total_defective', 'total_produced', 4, 100)}, 4)
            ELSE 100 END::DOUBLE AS quality_rating
FROM a
"""

OPERATOR_PERFORMANCE_SQL = f"""
WITH a AS (SELECT factory_id, operator_id, coalesce(sum(quantity_produced), 0)::BIGINT AS total_produced,
                  sum(quantity_defective)::BIGINT AS total_defective, count(DISTINCT defect_date)::BIGINT AS active_days
           FROM {LIVE_DEFECTS} WHERE operator_id IS NOT NULL AND defect_date >= DATE '2024-03-31' - INTERVAL 30 DAY
           GROUP BY ALL),
r AS (SELECT *, {rhu('total_defective', 'total_produced', 4, 100)} AS defect_rate FROM a),
s AS (SELECT *, CASE WHEN total_produced > 0 THEN round(100 - defect_rate, 2) ELSE 100 END::DOUBLE AS quality_score,
             row_number() OVER (PARTITION BY factory_id ORDER BY defect_rate, operator_id)::INTEGER AS rank FROM r)
SELECT factory_id, rank, operator_id, total_produced, total_defective, active_days, defect_rate, quality_score
FROM s WHERE rank <= 20
"""

DAILY_MACHINE_PERFORMANCE_SQL = f"""
WITH r AS (SELECT factory_id, machine_id, production_date AS report_date,
                  coalesce(sum(actual_quantity), 0)::BIGINT AS produced,
                  coalesce(sum(downtime_minutes), 0)::BIGINT AS downtime
           FROM production_records WHERE deleted_at IS NULL AND machine_id IS NOT NULL GROUP BY ALL),
d AS (SELECT machine_id, defect_date AS report_date, sum(quantity_defective) AS defective
      FROM {LIVE_DEFECTS_ANY} WHERE machine_id IS NOT NULL GROUP BY ALL)
SELECT r.factory_id, r.machine_id, r.report_date, m.code AS machine_code, r.produced, r.downtime,
       coalesce(d.defective, 0)::BIGINT AS defective
FROM r LEFT JOIN d ON d.machine_id = r.machine_id AND d.report_date = r.report_date
LEFT JOIN machines m ON m.id = r.machine_id
"""

RECORD_PPM_BAND_SQL = f"""
SELECT id, factory_id, {rhu('quantity_defective', 'quantity_produced', 0, 1000000)}::BIGINT AS record_ppm,
       CASE WHEN {rhu('quantity_defective', 'quantity_produced', 0, 1000000)} > 3000 THEN 'red'
            WHEN {rhu('quantity_defective', 'quantity_produced', 0, 1000000)} > 1000 THEN 'amber'
            ELSE 'green' END AS band
FROM {LIVE_DEFECTS_ANY}
"""

DASHBOARD_KPIS_SQL = f"""
WITH d AS (SELECT factory_id, sum(quantity_defective) FILTER (WHERE defect_date >= DATE '2024-03-01') AS td,
                  sum(quantity_produced) FILTER (WHERE defect_date >= DATE '2024-03-01') AS tp,
                  count(*) FILTER (WHERE defect_date >= DATE '2024-03-01') AS rc
           FROM {LIVE_DEFECTS} GROUP BY factory_id),
f AS (SELECT factory_id FROM {MACHINE_FACTORIES} UNION SELECT factory_id FROM d),
t AS (SELECT f.factory_id, coalesce(td, 0)::BIGINT AS total_defective, coalesce(tp, 0)::BIGINT AS total_produced,
             coalesce(rc, 0)::BIGINT AS record_count FROM f LEFT JOIN d USING (factory_id)),
o AS (SELECT factory_id, avg(availability_pct) AS a, avg(performance_pct) AS p, avg(quality_pct) AS q
      FROM ({MACHINE_DAILY_OEE_SQL}) WHERE record_date >= DATE '2024-03-01' GROUP BY factory_id)
SELECT t.factory_id, {rhu('total_defective', 'total_produced', 2, 1000000)} AS ppm,
       greatest(0, {rhu('total_produced - total_defective', 'total_produced', 2, 100, '100.0')}) AS first_pass_yield,
       round(coalesce(a, 88), 2) AS availability_pct, round(coalesce(p, 93), 2) AS performance_pct,
       round(coalesce(q, 99.8), 2) AS quality_pct,
       round(coalesce(a, 88) * coalesce(p, 93) * coalesce(q, 99.8) / 10000, 2) AS oee_pct,
       total_defective, total_produced, record_count, round(50.0 * total_defective, 2)::DOUBLE AS copq
FROM t LEFT JOIN o USING (factory_id)
"""

MONTHLY_REPORT_SQL = f"""
WITH g AS (SELECT factory_id, m::DATE AS month_start FROM {MACHINE_FACTORIES},
                  (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-03-01')) v(m)),
d AS (SELECT factory_id, date_trunc('month', defect_date)::DATE AS month_start, sum(quantity_defective) AS td,
             coalesce(sum(quantity_produced), 0) AS tp FROM {LIVE_DEFECTS} GROUP BY ALL),
x AS (SELECT production_record_id, sum(quantity_defective) AS xd
      FROM {LIVE_DEFECTS_ANY} WHERE production_record_id IS NOT NULL GROUP BY production_record_id),
r AS (SELECT p.factory_id, date_trunc('month', p.production_date)::DATE AS month_start,
             coalesce(sum(actual_time_minutes), 0) AS T, coalesce(sum(downtime_minutes), 0) AS D,
             coalesce(sum(planned_quantity), 0) AS P, coalesce(sum(actual_quantity), 0) AS A,
             coalesce(sum(coalesce(x.xd, 0)), 0) AS X
      FROM production_records p LEFT JOIN x ON x.production_record_id = p.id
      WHERE p.deleted_at IS NULL AND p.factory_id IS NOT NULL GROUP BY ALL),
s AS (SELECT factory_id, date_trunc('month', defect_date)::DATE AS month_start, lower(trim(shift)) AS shift,
             {rhu('sum(quantity_defective)', 'coalesce(sum(quantity_produced), 0)', 2, 1000000)} AS ppm
      FROM {LIVE_DEFECTS} GROUP BY ALL),
w AS (SELECT factory_id, month_start, shift FROM s
      QUALIFY row_number() OVER (PARTITION BY factory_id, month_start ORDER BY ppm DESC, shift ASC NULLS LAST) = 1),
j AS (SELECT g.factory_id, g.month_start, coalesce(td, 0)::BIGINT AS total_defective,
             coalesce(tp, 0)::BIGINT AS total_produced, coalesce(T, 0) AS T, coalesce(D, 0) AS D,
             coalesce(P, 0) AS P, coalesce(A, 0) AS A, coalesce(X, 0) AS X, w.shift AS worst_shift
      FROM g LEFT JOIN d USING (factory_id, month_start) LEFT JOIN r USING (factory_id, month_start)
      LEFT JOIN w USING (factory_id, month_start))
SELECT factory_id, month_start, total_defective, total_produced,
       {rhu('total_defective', 'total_produced', 2, 1000000)} AS ppm,
       {rhu('total_defective', 'total_produced', 4, 100)} AS defect_rate,
       {rhu('A - X', 'A', 4, 100, positive_only=False)} AS first_pass_yield,
       round(round({rhu('T - D', 'T', 4, positive_only=False)} * {rhu('A', 'P', 4, positive_only=False)}
             * {rhu('A - X', 'A', 4, positive_only=False)}, 4) * 100, 2) AS oee_pct,
       worst_shift
FROM j
"""


def shift_oee_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, root)
    return q.shift_oee(t.production_records, t.defect_records, start, end)


SHIFT_OEE_SQL = f"""
WITH x AS (SELECT production_record_id, sum(quantity_defective) AS xd
           FROM {LIVE_DEFECTS_ANY} WHERE production_record_id IS NOT NULL GROUP BY production_record_id),
r AS (SELECT p.*, coalesce(x.xd, 0) AS run_def FROM production_records p
      LEFT JOIN x ON x.production_record_id = p.id
      WHERE p.deleted_at IS NULL AND p.factory_id IS NOT NULL),
s AS (SELECT factory_id, shift, count(*)::BIGINT AS run_count,
             coalesce(sum(actual_time_minutes), 0) AS T, coalesce(sum(downtime_minutes), 0) AS D,
             coalesce(sum(planned_quantity), 0) AS P, coalesce(sum(actual_quantity), 0) AS A,
             coalesce(sum(run_def), 0) AS X
      FROM r GROUP BY factory_id, shift),
o AS (SELECT factory_id, shift, run_count,
             {rhu('T - D', 'T', 4, positive_only=False)} AS availability,
             {rhu('A', 'P', 4, positive_only=False)} AS performance,
             {rhu('A - X', 'A', 4, positive_only=False)} AS quality
      FROM s)
SELECT *, round(availability * performance * quality, 4) AS oee FROM o
"""


def defect_backlog_job(spark: SparkSession, root: str, as_of="2024-03-31") -> DataFrame:
    return q.defect_backlog(Tables(spark, root).defect_records, as_of)


DEFECT_BACKLOG_SQL = f"""
WITH d AS (SELECT *, DATE '2024-03-31' - defect_date AS age FROM {LIVE_DEFECTS}
           WHERE coalesce(status, 'open') IN ('open', 'in_progress') AND defect_date <= DATE '2024-03-31')
SELECT factory_id, coalesce(severity, 'unknown') AS severity, count(*)::BIGINT AS open_count,
       sum(quantity_defective)::BIGINT AS open_defective, {rhu('sum(age)', 'count(*)', 2)} AS mean_age_days,
       max(age)::INTEGER AS oldest_days, count(*) FILTER (WHERE age BETWEEN 0 AND 7)::BIGINT AS age_0_7,
       count(*) FILTER (WHERE age BETWEEN 8 AND 30)::BIGINT AS age_8_30,
       count(*) FILTER (WHERE age >= 31)::BIGINT AS age_over_30
FROM d GROUP BY ALL
"""

# The KPI rows of all days, each from a range join of its own; kept_defects holds the accepted live defects after all edits.
KPI_HISTORY_SQL = f"""
WITH days AS (SELECT d::DATE AS kpi_date FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) g(d)),
t AS (SELECT f.factory_id, y.kpi_date, coalesce(sum(k.quantity_defective), 0)::BIGINT AS total_defective,
             coalesce(sum(k.quantity_produced), 0)::BIGINT AS total_produced
      FROM {MACHINE_FACTORIES} f CROSS JOIN days y LEFT JOIN kept_defects k
        ON k.factory_id = f.factory_id AND k.defect_date BETWEEN y.kpi_date - 30 AND y.kpi_date GROUP BY ALL),
m AS (SELECT m.factory_id, m.id, y.kpi_date, coalesce(sum(k.quantity_defective), 0)::DOUBLE AS d,
             coalesce(sum(k.quantity_produced), 0)::DOUBLE AS p, count(k.id) AS r
      FROM machines m CROSS JOIN days y LEFT JOIN kept_defects k
        ON k.factory_id = m.factory_id AND k.machine_id = m.id AND k.defect_date BETWEEN y.kpi_date - 7 AND y.kpi_date
      WHERE m.deleted_at IS NULL AND m.factory_id IS NOT NULL GROUP BY ALL),
r AS (SELECT factory_id, kpi_date, avg(least(0.99, CASE WHEN p > 0 THEN 5 * d / p ELSE 0 END + 0.02 * r)) AS risk FROM m GROUP BY ALL)
SELECT t.*, {rhu('total_defective', 'total_produced', 2, 1000000)} AS ppm,
       greatest(0, {rhu('total_produced - total_defective', 'total_produced', 2, 100, '100.0')}) AS first_pass_yield,
       round(50.0 * total_defective, 2)::DOUBLE AS copq, coalesce(risk, 0.15) AS risk_index
FROM t LEFT JOIN r USING (factory_id, kpi_date)
"""


QUALITY_TOTALS_SQL = f"""
WITH d AS (SELECT d.factory_id, d.machine_id, lower(trim(d.shift)) AS shift, c.code AS defect_code, d.quantity_defective, d.quantity_produced
           FROM {LIVE_DEFECTS} d LEFT JOIN defect_codes c ON c.id = d.defect_code_id),
g AS (SELECT list_filter([CASE WHEN grouping(factory_id) = 0 THEN 'factory_id' END, CASE WHEN grouping(machine_id) = 0 THEN 'machine_id' END,
                          CASE WHEN grouping(shift) = 0 THEN 'shift' END, CASE WHEN grouping(defect_code) = 0 THEN 'defect_code' END], lambda x: x IS NOT NULL) AS level,
             factory_id, machine_id, shift, defect_code, count(*) AS defects, coalesce(sum(quantity_defective), 0)::BIGINT AS total_defective,
             coalesce(sum(quantity_produced), 0)::BIGINT AS total_produced
      FROM d GROUP BY CUBE (factory_id, machine_id, shift, defect_code))
SELECT *, {rhu('total_defective', 'total_produced', 2, 1000000)} AS ppm FROM g WHERE defects > 0
"""

DEFECT_CONTROL_CHART_SQL = f"""
WITH s AS (SELECT factory_id, machine_id, defect_date, coalesce(sum(quantity_produced), 0)::BIGINT AS produced,
                  coalesce(sum(quantity_defective), 0)::BIGINT AS defective
           FROM {LIVE_DEFECTS} WHERE machine_id IS NOT NULL GROUP BY ALL HAVING produced > 0),
c AS (SELECT *, defective / produced AS share,
             sum(defective) OVER (PARTITION BY factory_id, machine_id) / sum(produced) OVER (PARTITION BY factory_id, machine_id) AS center FROM s),
l AS (SELECT *, CASE WHEN center BETWEEN 0 AND 1 THEN 3 * sqrt(center * (1 - center) / produced) END AS width FROM c)
SELECT * EXCLUDE width, CASE WHEN width IS NOT NULL THEN greatest(0, center - width) END AS lcl, center + width AS ucl,
       share > center + width OR share < greatest(0, center - width) AND width IS NOT NULL AS out_of_control
FROM l
"""
