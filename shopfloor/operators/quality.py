"""Quality KPIs: PPM, defect rate, first-pass yield, OEE, trends, Pareto,
heatmaps, shift, supplier and operator reports, dashboards and the daily and
monthly reports.

Every function takes DataFrames and returns a lazy DataFrame computed for all
factories at once. Facts are aggregated by their grouping key before any join
(partial aggregation happens map-side), and only the aggregated result meets
the small dimension tables, so the shuffles carry one row per group and task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import half_up, ratio_half_up
from shopfloor.functions.text import norm_shift
from shopfloor.sources.tables import in_range, live, live_defects

SHIFTS = ["morning", "afternoon", "night"]

# Defaults a stored daily OEE record takes when its denominator is zero.
DEFAULT_AVAILABILITY_PCT = 88.0
DEFAULT_PERFORMANCE_PCT = 93.0
DEFAULT_QUALITY_PCT = 99.8


def days_before(as_of, days: int) -> dt.date:
    """``as_of - days`` as a date (``as_of`` a date or ISO text)."""
    base = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    return base - dt.timedelta(days=days)


def _sum0(col: str) -> F.Column:
    return F.coalesce(F.sum(F.col(col).cast("long")), F.lit(0)).cast("long")


def _factories(machines: DataFrame) -> DataFrame:
    return machines.select("factory_id").filter(F.col("factory_id").isNotNull()).distinct()


def defect_totals(defects: DataFrame, machines: DataFrame, start=None, end=None) -> DataFrame:
    """Defective and produced totals per factory over live defects.

    One row per factory in ``machines`` or among the live defects; the date
    range restricts the sums, not the factory list.
    """
    agg = live_defects(defects, start, end).groupBy("factory_id").agg(
        _sum0("quantity_defective").alias("total_defective"), _sum0("quantity_produced").alias("total_produced"),
        F.count(F.lit(1)).alias("record_count"),
    )
    # The factory list needs one column of the whole table, the sums only the range.
    factories = _factories(machines)
    if start is not None or end is not None:
        factories = factories.union(_factories(live(defects))).distinct()
    out = factories.join(agg, "factory_id", "full")
    return out.select(
        "factory_id",
        F.coalesce("total_defective", F.lit(0)).cast("long").alias("total_defective"),
        F.coalesce("total_produced", F.lit(0)).cast("long").alias("total_produced"),
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
    )


def ppm(defects: DataFrame, machines: DataFrame, start=None, end=None) -> DataFrame:
    """Defective parts per million produced, per factory (2 dp, 0 without production)."""
    t = defect_totals(defects, machines, start, end)
    return t.select(
        "factory_id", "total_defective", "total_produced",
        ratio_half_up("total_defective", "total_produced", 2, 1_000_000).alias("ppm"),
    )


def defect_rate(defects: DataFrame, machines: DataFrame, start=None, end=None) -> DataFrame:
    """Defect rate in percent per factory (4 dp, 0 without production)."""
    t = defect_totals(defects, machines, start, end)
    return t.select(
        "factory_id", "total_defective", "total_produced",
        ratio_half_up("total_defective", "total_produced", 4, 100).alias("defect_rate"),
    )


def run_defects(defects: DataFrame) -> DataFrame:
    """Defective quantity per production run over live defects (any date or factory)."""
    d = live(defects).filter(F.col("production_record_id").isNotNull())
    d = d.dropDuplicates(["id"])
    return d.groupBy(F.col("production_record_id").alias("run_id")).agg(
        F.sum(F.col("quantity_defective").cast("long")).alias("run_defective")
    )


def runs_with_defects(runs: DataFrame, defects: DataFrame) -> DataFrame:
    """Live production runs with a tenant, each with its linked defective count."""
    r = live(runs).filter(F.col("factory_id").isNotNull())
    linked = run_defects(defects)
    return r.join(linked, r["id"] == linked["run_id"], "left").withColumn(
        "run_defective", F.coalesce("run_defective", F.lit(0)).cast("long")
    )


def _run_sums(runs: DataFrame, defects: DataFrame, machines: DataFrame, start=None, end=None) -> DataFrame:
    rd = runs_with_defects(runs, defects).filter(in_range("production_date", start, end))
    agg = rd.groupBy("factory_id").agg(
        _sum0("actual_time_minutes").alias("T"),
        _sum0("downtime_minutes").alias("D"),
        _sum0("planned_quantity").alias("P"),
        _sum0("actual_quantity").alias("A"),
        _sum0("run_defective").alias("X"),
    )
    out = _factories(machines).join(agg, "factory_id", "full")
    return out.select("factory_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in "TDPAX"])


def first_pass_yield(runs: DataFrame, defects: DataFrame, machines: DataFrame, start=None, end=None) -> DataFrame:
    """Share of produced units without defects, per factory (4 dp, not clamped)."""
    s = _run_sums(runs, defects, machines, start, end)
    return s.select(
        "factory_id",
        F.col("A").alias("total_produced"),
        F.col("X").alias("total_defective"),
        (F.col("A") - F.col("X")).alias("good_units"),
        ratio_half_up(F.col("A") - F.col("X"), "A", 4, 100, positive_only=False).alias("first_pass_yield"),
    )


def oee(runs: DataFrame, defects: DataFrame, machines: DataFrame, start=None, end=None) -> DataFrame:
    """Availability, performance, quality and OEE per factory from run sums.

    Each ratio is rounded to 4 dp before multiplying; nothing is clamped.
    """
    s = _run_sums(runs, defects, machines, start, end)
    s = s.select(
        "factory_id",
        ratio_half_up(F.col("T") - F.col("D"), "T", 4, positive_only=False).alias("availability"),
        ratio_half_up("A", "P", 4, positive_only=False).alias("performance"),
        ratio_half_up(F.col("A") - F.col("X"), "A", 4, positive_only=False).alias("quality"),
    )
    s = s.withColumn("oee", half_up(F.col("availability") * F.col("performance") * F.col("quality"), 4))
    return s.select(
        "factory_id", "availability", "performance", "quality", "oee",
        *[half_up(F.col(c) * 100, 2).alias(f"{c}_pct") for c in ["availability", "performance", "quality", "oee"]],
    )


def machine_quality(machines: DataFrame, defects: DataFrame, runs: DataFrame, start=None, end=None) -> DataFrame:
    """PPM, defect rate and OEE of every machine over an optional date range.

    Defects count for the machine they name; in the OEE they count for the
    machine of their run. Machines without defects or runs have zeros.
    """
    key = ["factory_id", "machine_id"]
    m = machines.filter(F.col("factory_id").isNotNull()).select("factory_id", F.col("id").alias("machine_id"), F.col("code").alias("machine_code"))
    totals = live_defects(defects, start, end).filter(F.col("machine_id").isNotNull()).groupBy(*key).agg(
        _sum0("quantity_defective").alias("total_defective"), _sum0("quantity_produced").alias("total_produced"))
    ran = runs.filter(in_range("production_date", start, end) & F.col("machine_id").isNotNull())
    sums = runs_with_defects(ran, defects).groupBy(*key).agg(
        _sum0("actual_time_minutes").alias("T"), _sum0("downtime_minutes").alias("D"), _sum0("planned_quantity").alias("P"),
        _sum0("actual_quantity").alias("A"), _sum0("run_defective").alias("X"))
    j = m.join(totals, key, "left").join(sums, key, "left").fillna(0, ["total_defective", "total_produced", *"TDPAX"])
    j = j.select(
        *key, "machine_code", "total_defective", "total_produced",
        ratio_half_up("total_defective", "total_produced", 2, 1_000_000).alias("ppm"),
        ratio_half_up("total_defective", "total_produced", 4, 100).alias("defect_rate_pct"),
        ratio_half_up(F.col("T") - F.col("D"), "T", 4, positive_only=False).alias("availability"),
        ratio_half_up("A", "P", 4, positive_only=False).alias("performance"),
        ratio_half_up(F.col("A") - F.col("X"), "A", 4, positive_only=False).alias("quality"))
    j = j.withColumn("oee", half_up(F.col("availability") * F.col("performance") * F.col("quality"), 4))
    return j.withColumn("oee_pct", half_up(F.col("oee") * 100, 2))


def oee_record_pct(availability_pct, performance_pct, quality_pct) -> F.Column:
    """Stored OEE percent: ``availability * performance * quality / 10000`` (2 dp), in exact decimals."""
    prod = (
        F.coalesce(availability_pct, F.lit(DEFAULT_AVAILABILITY_PCT)).cast("decimal(10,2)")
        * F.coalesce(performance_pct, F.lit(DEFAULT_PERFORMANCE_PCT)).cast("decimal(10,2)")
        * F.coalesce(quality_pct, F.lit(DEFAULT_QUALITY_PCT)).cast("decimal(10,2)")
    )
    return F.round(prod * F.lit("0.0001").cast("decimal(5,4)"), 2).cast("double")


def machine_daily_oee(runs: DataFrame, defects: DataFrame) -> DataFrame:
    """One OEE record per machine and production date (all shifts together)."""
    rd = runs_with_defects(runs, defects).filter(F.col("machine_id").isNotNull())
    s = rd.groupBy("factory_id", "machine_id", F.col("production_date").alias("record_date")).agg(
        _sum0("actual_time_minutes").alias("T"),
        _sum0("downtime_minutes").alias("D"),
        _sum0("planned_quantity").alias("P"),
        _sum0("actual_quantity").alias("A"),
        _sum0("run_defective").alias("X"),
    )
    s = s.select(
        "factory_id", "machine_id", "record_date", F.lit(None).cast("string").alias("shift"),
        ratio_half_up(F.col("T") - F.col("D"), "T", 2, 100, DEFAULT_AVAILABILITY_PCT, False).alias("availability_pct"),
        ratio_half_up("A", "P", 2, 100, DEFAULT_PERFORMANCE_PCT, False).alias("performance_pct"),
        ratio_half_up(F.col("A") - F.col("X"), "A", 2, 100, DEFAULT_QUALITY_PCT, False).alias("quality_pct"),
    )
    return s.withColumn("oee_pct", oee_record_pct(F.col("availability_pct"), F.col("performance_pct"), F.col("quality_pct")))


def _period_start(period: str) -> F.Column:
    if period == "daily":
        return F.col("defect_date")
    if period == "weekly":
        return F.date_trunc("week", F.col("defect_date")).cast("date")
    return F.trunc(F.col("defect_date"), "month")


def quality_trend(defects: DataFrame, period: str = "daily", days: int = 30, as_of="2024-03-31",
                  start=None, end=None) -> DataFrame:
    """PPM and defect rate per factory and period over ``[as_of - days, as_of]``.

    With ``start``/``end`` given the window is that range instead. Gaps are
    not filled.
    """
    if start is None and end is None:
        start, end = days_before(as_of, days), as_of
    d = live_defects(defects, start, end)
    agg = d.groupBy("factory_id", _period_start(period).alias("period_start")).agg(
        _sum0("quantity_defective").alias("total_defective"),
        _sum0("quantity_produced").alias("total_produced"),
    )
    return agg.select(
        "factory_id", "period_start", "total_defective", "total_produced",
        ratio_half_up("total_defective", "total_produced", 2, 1_000_000).alias("ppm"),
        ratio_half_up("total_defective", "total_produced", 4, 100).alias("defect_rate"),
    )


def _ranked_shares(agg: DataFrame, by: list[str], order: list, n: int) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    total = Window.partitionBy(*by)
    running = Window.partitionBy(*by).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_S", F.sum("total_defective").over(total)).withColumn(
        "_R", F.sum("total_defective").over(running)
    )
    return ranked.withColumn("share", ratio_half_up("total_defective", "_S", 2, 100)).withColumn(
        "cumulative_share", ratio_half_up("_R", "_S", 2, 100)
    ).drop("_S", "_R")


def defect_pareto(defects: DataFrame, codes: DataFrame, n: int = 10, start=None, end=None,
                  by_date: bool = False) -> DataFrame:
    """Top ``n`` defect codes per factory by defective quantity with shares of the top-n total.

    With ``by_date`` the ranking is per factory and ``defect_date``.
    """
    d = live_defects(defects, start, end).filter(F.col("defect_code_id").isNotNull())
    keys = ["factory_id"] + (["defect_date"] if by_date else [])
    agg = d.groupBy(*keys, "defect_code_id").agg(
        _sum0("quantity_defective").alias("total_defective"), F.count(F.lit(1)).alias("record_count")
    )
    c = codes.select(
        F.col("id").alias("defect_code_id"), "code", "description", "category_id"
    )
    agg = agg.join(c, "defect_code_id", "inner")
    out = _ranked_shares(agg, keys, [F.desc("total_defective"), F.asc("defect_code_id")], n)
    return out.select(
        *keys, F.col("rank").cast("int"), "defect_code_id", "code", "description", "category_id",
        "total_defective", "record_count", "share", "cumulative_share",
    )


def machine_shift_heatmap(defects: DataFrame, machines: DataFrame, start=None, end=None) -> DataFrame:
    """Defective quantity and PPM per machine and normalised shift."""
    d = live_defects(defects, start, end).filter(F.col("machine_id").isNotNull())
    agg = d.groupBy("factory_id", "machine_id", norm_shift().alias("shift")).agg(
        _sum0("quantity_defective").alias("total_defective"),
        _sum0("quantity_produced").alias("total_produced"),
    )
    m = machines.select(F.col("id").alias("machine_id"), F.col("code").alias("machine_code"),
                        F.col("name").alias("machine_name"))
    out = agg.join(m, "machine_id", "inner")
    return out.select(
        "factory_id", "machine_id", "machine_code", "machine_name", "shift", "total_defective", "total_produced",
        ratio_half_up("total_defective", "total_produced", 2, 1_000_000).alias("ppm"),
    )


def heatmap_matrix(heatmap: DataFrame) -> DataFrame:
    """Machine-by-shift PPM matrix with intensities relative to the factory's worst cell."""
    cells = heatmap.filter(F.col("shift").isin(SHIFTS))
    wide = cells.groupBy("factory_id", "machine_id", "machine_code").pivot("shift", SHIFTS).agg(F.first("ppm"))
    for s in SHIFTS:
        wide = wide.withColumn(f"{s}_ppm", F.coalesce(F.col(s), F.lit(0.0)).cast("double")).drop(s)
    worst = F.max(F.greatest(*[F.col(f"{s}_ppm") for s in SHIFTS])).over(Window.partitionBy("factory_id"))
    wide = wide.withColumn("_M", F.greatest(worst, F.lit(1.0)))
    for s in SHIFTS:
        wide = wide.withColumn(f"{s}_intensity", F.col(f"{s}_ppm") / F.col("_M"))
    return wide.select(
        "factory_id", "machine_id", "machine_code", *[f"{s}_ppm" for s in SHIFTS],
        *[f"{s}_intensity" for s in SHIFTS],
    )


def shift_comparison(defects: DataFrame, start=None, end=None, by_month: bool = False) -> DataFrame:
    """Defect totals and PPM per normalised shift per factory, worst first."""
    d = live_defects(defects, start, end)
    keys = ["factory_id"] + (["month_start"] if by_month else [])
    if by_month:
        d = d.withColumn("month_start", F.trunc("defect_date", "month"))
    agg = d.groupBy(*keys, norm_shift().alias("shift")).agg(
        _sum0("quantity_defective").alias("total_defective"),
        _sum0("quantity_produced").alias("total_produced"),
    )
    agg = agg.withColumn("ppm", ratio_half_up("total_defective", "total_produced", 2, 1_000_000))
    w = Window.partitionBy(*keys).orderBy(F.desc("ppm"))
    agg = agg.withColumn("rank", F.rank().over(w).cast("int")).withColumn("is_worst", F.col("rank") == 1)
    return agg.select(*keys, "shift", "total_defective", "total_produced", "ppm", "rank", "is_worst")


def supplier_quality(defects: DataFrame, runs: DataFrame, start=None, end=None) -> DataFrame:
    """Incidents, totals, rate and rating per normalised material batch, per factory."""
    d = live_defects(defects, start, end).filter(F.col("production_record_id").isNotNull())
    per_run = d.groupBy("factory_id", "production_record_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        _sum0("quantity_defective").alias("d"),
        _sum0("quantity_produced").alias("p"),
    )
    r = runs.filter(F.col("material_batch").isNotNull()).select(
        F.col("id").alias("production_record_id"), F.upper(F.trim("material_batch")).alias("material_batch")
    )
    j = per_run.join(r, "production_record_id", "inner")
    agg = j.groupBy("factory_id", "material_batch").agg(
        F.sum("incidents").cast("long").alias("incident_count"),
        F.sum("d").cast("long").alias("total_defective"),
        F.sum("p").cast("long").alias("total_produced"),
    )
    agg = agg.withColumn("defect_rate", ratio_half_up("total_defective", "total_produced", 4, 100))
    return agg.withColumn(
        "quality_rating",
        F.when(F.col("total_produced") > 0, half_up(F.lit(100.0) - F.col("defect_rate"), 4)).otherwise(100.0),
    )


def operator_performance(defects: DataFrame, days: int = 30, as_of="2024-03-31", k: int = 20) -> DataFrame:
    """The ``k`` operators per factory with the lowest defect rate over a trailing window."""
    d = live_defects(defects, days_before(as_of, days)).filter(F.col("operator_id").isNotNull())
    agg = d.groupBy("factory_id", "operator_id").agg(
        _sum0("quantity_produced").alias("total_produced"),
        _sum0("quantity_defective").alias("total_defective"),
        F.countDistinct("defect_date").alias("active_days"),
    )
    agg = agg.withColumn("defect_rate", ratio_half_up("total_defective", "total_produced", 4, 100))
    agg = agg.withColumn(
        "quality_score",
        F.when(F.col("total_produced") > 0, half_up(F.lit(100.0) - F.col("defect_rate"), 2)).otherwise(100.0),
    )
    w = Window.partitionBy("factory_id").orderBy(F.asc("defect_rate"), F.asc("operator_id"))
    agg = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return agg.select("factory_id", "rank", "operator_id", "total_produced", "total_defective", "active_days",
                      "defect_rate", "quality_score")


def dashboard_kpis(defects: DataFrame, oee_records: DataFrame, machines: DataFrame, days: int = 30,
                   as_of="2024-03-31", unit_cost: float = 50.0) -> DataFrame:
    """Per-factory dashboard: PPM, yield estimate, OEE from daily records, cost of poor quality."""
    since = F.date_sub(F.lit(as_of).cast("date"), days)
    t = defect_totals(defects, machines, start=days_before(as_of, days))
    t = t.select(
        "factory_id", "total_defective", "total_produced", "record_count",
        ratio_half_up("total_defective", "total_produced", 2, 1_000_000).alias("ppm"),
        F.greatest(
            F.lit(0.0),
            ratio_half_up(F.col("total_produced") - F.col("total_defective"), "total_produced", 2, 100, 100.0),
        ).alias("first_pass_yield"),
        half_up(F.lit(unit_cost) * F.col("total_defective"), 2).alias("copq"),
    )
    o = oee_records.filter(F.col("record_date") >= since).groupBy("factory_id").agg(
        F.avg("availability_pct").alias("_a"), F.avg("performance_pct").alias("_p"), F.avg("quality_pct").alias("_q")
    )
    out = t.join(o, "factory_id", "left")
    a = F.coalesce("_a", F.lit(DEFAULT_AVAILABILITY_PCT))
    p = F.coalesce("_p", F.lit(DEFAULT_PERFORMANCE_PCT))
    q = F.coalesce("_q", F.lit(DEFAULT_QUALITY_PCT))
    return out.select(
        "factory_id", "ppm", "first_pass_yield",
        half_up(a, 2).alias("availability_pct"), half_up(p, 2).alias("performance_pct"),
        half_up(q, 2).alias("quality_pct"), half_up(a * p * q / 10000.0, 2).alias("oee_pct"),
        "total_defective", "total_produced", "record_count", "copq",
    )


def daily_report(runs: DataFrame, defects: DataFrame, codes: DataFrame) -> DataFrame:
    """Production and quality summary per factory and date with the day's top five codes."""
    r = live(runs).filter(F.col("factory_id").isNotNull())
    rs = r.groupBy("factory_id", F.col("production_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("run_count"),
        _sum0("planned_quantity").alias("planned"),
        _sum0("actual_quantity").alias("actual"),
        _sum0("downtime_minutes").alias("downtime"),
        F.countDistinct("machine_id").alias("machine_count"),
    )
    d = live_defects(defects)
    ds = d.groupBy("factory_id", F.col("defect_date").alias("report_date")).agg(
        _sum0("quantity_defective").alias("total_defective"),
        _sum0("quantity_produced").alias("total_produced"),
        F.count(F.lit(1)).alias("record_count"),
    )
    top = defect_pareto(defects, codes, n=5, by_date=True)
    top = top.groupBy("factory_id", F.col("defect_date").alias("report_date")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "code", "total_defective"))).alias("_top")
    ).select("factory_id", "report_date",
             F.expr("transform(_top, x -> named_struct('code', x.code, 'total_defective', x.total_defective))")
             .alias("top_defects"))
    out = rs.join(ds, ["factory_id", "report_date"], "full").join(top, ["factory_id", "report_date"], "left")
    zero = ["run_count", "planned", "actual", "downtime", "machine_count", "total_defective", "total_produced",
            "record_count"]
    for c in zero:
        out = out.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    return out.select(
        "factory_id", "report_date", *zero,
        ratio_half_up("total_defective", "total_produced", 2, 1_000_000).alias("ppm"),
        ratio_half_up("total_defective", "total_produced", 4, 100).alias("defect_rate"),
        F.coalesce("top_defects", F.array().cast("array<struct<code:string,total_defective:bigint>>"))
        .alias("top_defects"),
    )


def daily_machine_performance(runs: DataFrame, defects: DataFrame, machines: DataFrame) -> DataFrame:
    """Produced, downtime and defective quantity per machine per day it ran.

    Defects are summed on their own before the join, so a machine's defective
    count is not multiplied by its number of runs that day.
    """
    r = live(runs).filter(F.col("machine_id").isNotNull())
    rs = r.groupBy("factory_id", "machine_id", F.col("production_date").alias("report_date")).agg(
        _sum0("actual_quantity").alias("produced"), _sum0("downtime_minutes").alias("downtime")
    )
    d = live_defects_any_tenant(defects).filter(F.col("machine_id").isNotNull())
    ds = d.groupBy("machine_id", F.col("defect_date").alias("report_date")).agg(
        _sum0("quantity_defective").alias("defective")
    )
    m = machines.select(F.col("id").alias("machine_id"), F.col("code").alias("machine_code"))
    out = rs.join(ds, ["machine_id", "report_date"], "left").join(m, "machine_id", "left")
    return out.select(
        "factory_id", "machine_id", "report_date", "machine_code", "produced", "downtime",
        F.coalesce("defective", F.lit(0)).cast("long").alias("defective"),
    )


def live_defects_any_tenant(defects: DataFrame) -> DataFrame:
    """Live defects, one row per id, including those without a tenant."""
    return live(defects).dropDuplicates(["id"])


def _month_grid(machines: DataFrame, months: list[str]) -> DataFrame:
    firsts = [dt.date.fromisoformat(m[:7] + "-01") for m in months]
    return _factories(machines).withColumn(
        "month_start", F.explode(F.array(*[F.lit(f) for f in firsts]))
    )


def monthly_report(defects: DataFrame, runs: DataFrame, machines: DataFrame,
                   months: list[str] = ("2024-01", "2024-02", "2024-03")) -> DataFrame:
    """Calendar-month summary per factory: totals, PPM, rate, yield, OEE and worst shift."""
    months = list(months)
    grid = _month_grid(machines, months)
    d = live_defects(defects).withColumn("month_start", F.trunc("defect_date", "month"))
    ds = d.groupBy("factory_id", "month_start").agg(
        _sum0("quantity_defective").alias("total_defective"),
        _sum0("quantity_produced").alias("total_produced"),
    )
    rd = runs_with_defects(runs, defects).withColumn("month_start", F.trunc("production_date", "month"))
    rs = rd.groupBy("factory_id", "month_start").agg(
        _sum0("actual_time_minutes").alias("T"), _sum0("downtime_minutes").alias("D"),
        _sum0("planned_quantity").alias("P"), _sum0("actual_quantity").alias("A"),
        _sum0("run_defective").alias("X"),
    )
    sc = shift_comparison(defects, by_month=True).filter(F.col("rank") == 1)
    worst = sc.groupBy("factory_id", "month_start").agg(
        F.min_by("shift", F.struct(F.col("shift").isNull(), F.col("shift"))).alias("worst_shift")
    )
    out = grid.join(ds, ["factory_id", "month_start"], "left").join(rs, ["factory_id", "month_start"], "left")
    out = out.join(worst, ["factory_id", "month_start"], "left")
    for c in ["total_defective", "total_produced", "T", "D", "P", "A", "X"]:
        out = out.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    av = ratio_half_up(F.col("T") - F.col("D"), "T", 4, positive_only=False)
    pf = ratio_half_up("A", "P", 4, positive_only=False)
    ql = ratio_half_up(F.col("A") - F.col("X"), "A", 4, positive_only=False)
    return out.select(
        "factory_id", "month_start", "total_defective", "total_produced",
        ratio_half_up("total_defective", "total_produced", 2, 1_000_000).alias("ppm"),
        ratio_half_up("total_defective", "total_produced", 4, 100).alias("defect_rate"),
        ratio_half_up(F.col("A") - F.col("X"), "A", 4, 100, positive_only=False).alias("first_pass_yield"),
        half_up(half_up(av * pf * ql, 4) * 100, 2).alias("oee_pct"),
        "worst_shift",
    )


def record_ppm_band(defects: DataFrame) -> DataFrame:
    """Per-record PPM (whole number) with a red / amber / green band."""
    d = live(defects).dropDuplicates(["id"])
    p = ratio_half_up("quantity_defective", "quantity_produced", 0, 1_000_000).cast("long")
    d = d.select("id", "factory_id", p.alias("record_ppm"))
    return d.withColumn(
        "band",
        F.when(F.col("record_ppm") > 3000, "red").when(F.col("record_ppm") > 1000, "amber").otherwise("green"),
    )


def metrics_bundle(defects: DataFrame, runs: DataFrame, machines: DataFrame, codes: DataFrame,
                   start="2024-03-02", end="2024-03-31", period: str = "daily") -> DataFrame:
    """PPM, rate, yield, OEE, trend, Pareto and heatmap of one period, one nested row per factory.

    The trend covers the requested range and period; arrays are sorted and
    empty when there is nothing.
    """
    base = _factories(machines)
    p = ppm(defects, machines, start, end).select("factory_id", "ppm")
    r = defect_rate(defects, machines, start, end).select("factory_id", "defect_rate")
    y = first_pass_yield(runs, defects, machines, start, end).select("factory_id", "first_pass_yield")
    o = oee(runs, defects, machines, start, end).select("factory_id", "oee")
    trend = quality_trend(defects, period, start=start, end=end).groupBy("factory_id").agg(
        F.sort_array(F.collect_list(F.struct("period_start", "ppm", "defect_rate"))).alias("trend")
    )
    pareto = defect_pareto(defects, codes, 10, start, end).groupBy("factory_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "code", "total_defective", "share", "cumulative_share")))
        .alias("pareto")
    )
    heat = machine_shift_heatmap(defects, machines, start, end).groupBy("factory_id").agg(
        F.sort_array(F.collect_list(F.struct(
            (-F.col("total_defective")).alias("k1"), F.col("machine_id").alias("k2"),
            F.col("shift").isNull().alias("k3"), F.col("shift").alias("k4"),
            F.struct("machine_id", "shift", "total_defective", "ppm").alias("v"),
        ))).alias("_heat")
    ).select("factory_id", F.expr("transform(_heat, x -> x.v)").alias("heatmap"))
    out = base
    for part in (p, r, y, o, trend, pareto, heat):
        out = out.join(part, "factory_id", "left")
    types = {
        "trend": "array<struct<period_start:date,ppm:double,defect_rate:double>>",
        "pareto": "array<struct<rank:int,code:string,total_defective:bigint,share:double,cumulative_share:double>>",
        "heatmap": "array<struct<machine_id:bigint,shift:string,total_defective:bigint,ppm:double>>",
    }
    return out.select(
        "factory_id", "ppm", "defect_rate", "first_pass_yield", "oee",
        *[F.coalesce(F.col(c), F.array().cast(t)).alias(c) for c, t in types.items()],
    )


def monthly_long_form(defects: DataFrame, runs: DataFrame, machines: DataFrame, codes: DataFrame,
                      months=("2024-01", "2024-02", "2024-03")) -> DataFrame:
    """The monthly report as ``(factory_id, period, section, metric, value)`` rows.

    Sections: ``summary`` (totals and ratios), ``top_defects`` (top ten codes),
    ``shift`` (PPM per shift, ``unknown`` for none) and ``daily`` (PPM per date).
    """
    months = list(months)
    firsts = [dt.date.fromisoformat(m[:7] + "-01") for m in months]
    factories = _factories(machines)
    period = F.date_format("month_start", "yyyy-MM")
    summary = monthly_report(defects, runs, machines, months).select(
        "factory_id", period.alias("period"),
        F.col("total_defective").cast("double"), F.col("total_produced").cast("double"),
        "ppm", "defect_rate", "first_pass_yield", "oee_pct",
    ).unpivot(["factory_id", "period"],
              ["total_defective", "total_produced", "ppm", "defect_rate", "first_pass_yield", "oee_pct"],
              "metric", "value").withColumn("section", F.lit("summary"))
    in_months = F.trunc("defect_date", "month").isin(firsts)
    d = defects.filter(in_months)
    top = _monthly_pareto(d, codes)
    top = top.select("factory_id", period.alias("period"), F.lit("top_defects").alias("section"),
                     F.col("code").alias("metric"), F.col("total_defective").cast("double").alias("value"))
    sh = shift_comparison(d, by_month=True).select(
        "factory_id", period.alias("period"), F.lit("shift").alias("section"),
        F.coalesce("shift", F.lit("unknown")).alias("metric"), F.col("ppm").alias("value"),
    )
    daily = quality_trend(d, "daily", start=min(firsts), end=_month_end(max(firsts))).select(
        "factory_id", F.date_format("period_start", "yyyy-MM").alias("period"), F.lit("daily").alias("section"),
        F.date_format("period_start", "yyyy-MM-dd").alias("metric"), F.col("ppm").alias("value"),
    )
    rest = top.unionByName(sh).unionByName(daily).join(factories, "factory_id", "left_semi")
    cols = ["factory_id", "period", "section", "metric", "value"]
    return summary.select(*cols).unionByName(rest.select(*cols))


def _month_end(first: dt.date) -> dt.date:
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def _monthly_pareto(defects: DataFrame, codes: DataFrame, n: int = 10) -> DataFrame:
    d = live_defects(defects).filter(F.col("defect_code_id").isNotNull()).withColumn(
        "month_start", F.trunc("defect_date", "month")
    )
    agg = d.groupBy("factory_id", "month_start", "defect_code_id").agg(
        _sum0("quantity_defective").alias("total_defective")
    )
    c = codes.select(F.col("id").alias("defect_code_id"), "code")
    agg = agg.join(c, "defect_code_id", "inner")
    w = Window.partitionBy("factory_id", "month_start").orderBy(F.desc("total_defective"), "defect_code_id")
    return agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def shift_oee(runs: DataFrame, defects: DataFrame, start=None, end=None) -> DataFrame:
    """OEE per factory and production shift, from live runs and the live defects linked to them.

    Same ratios as ``oee`` (each rounded to 4 dp before multiplying), grouped
    by the run's shift; runs without a shift form their own group.
    """
    rd = runs_with_defects(runs, defects).filter(in_range("production_date", start, end))
    s = rd.groupBy("factory_id", "shift").agg(
        F.count(F.lit(1)).alias("run_count"),
        _sum0("actual_time_minutes").alias("T"), _sum0("downtime_minutes").alias("D"),
        _sum0("planned_quantity").alias("P"), _sum0("actual_quantity").alias("A"),
        _sum0("run_defective").alias("X"),
    )
    s = s.select(
        "factory_id", "shift", "run_count",
        ratio_half_up(F.col("T") - F.col("D"), "T", 4, positive_only=False).alias("availability"),
        ratio_half_up("A", "P", 4, positive_only=False).alias("performance"),
        ratio_half_up(F.col("A") - F.col("X"), "A", 4, positive_only=False).alias("quality"),
    )
    return s.withColumn("oee", half_up(F.col("availability") * F.col("performance") * F.col("quality"), 4))


OPEN_STATUSES = ["open", "in_progress"]
# Backlog age buckets in days since the defect date: (label, lowest age, highest age or None).
AGE_BUCKETS = [("0_7", 0, 7), ("8_30", 8, 30), ("over_30", 31, None)]


def defect_backlog(defects: DataFrame, as_of="2024-03-31") -> DataFrame:
    """Open defect reports per factory and severity with their age in days at ``as_of``.

    Open means live with status ``open`` or ``in_progress`` (a null status counts
    as open) and dated on or before ``as_of``.
    """
    d = live_defects(defects).filter(
        F.coalesce(F.col("status"), F.lit("open")).isin(OPEN_STATUSES) & (F.col("defect_date") <= F.lit(as_of).cast("date"))
    ).withColumn("_age", F.datediff(F.lit(as_of).cast("date"), F.col("defect_date")))
    buckets = []
    for label, lo, hi in AGE_BUCKETS:
        cond = F.col("_age") >= lo
        if hi is not None:
            cond = cond & (F.col("_age") <= hi)
        buckets.append(F.count_if(cond).alias(f"age_{label}"))
    agg = d.groupBy("factory_id", F.coalesce(F.col("severity"), F.lit("unknown")).alias("severity")).agg(
        F.count(F.lit(1)).alias("open_count"), F.sum(F.col("quantity_defective").cast("long")).alias("open_defective"),
        F.sum("_age").alias("_age_sum"), F.max("_age").cast("int").alias("oldest_days"), *buckets,
    )
    return agg.select(
        "factory_id", "severity", "open_count", "open_defective",
        ratio_half_up("_age_sum", "open_count", 2).alias("mean_age_days"), "oldest_days",
        *[f"age_{label}" for label, _, _ in AGE_BUCKETS],
    )


DAILY_SUMMARY_METRICS = ["run_count", "planned", "actual", "downtime", "machine_count", "total_defective",
                         "total_produced", "record_count", "ppm", "defect_rate"]


def daily_long_form(runs: DataFrame, defects: DataFrame, codes: DataFrame) -> DataFrame:
    """The daily report as ``(factory_id, period, section, metric, value)`` rows, period being the ISO date.

    Sections: ``summary`` (production and quality totals) and ``top_defects``
    (the day's five top codes by defective quantity).
    """
    d = daily_report(runs, defects, codes).withColumn("period", F.date_format("report_date", "yyyy-MM-dd"))
    summary = d.select("factory_id", "period", *[F.col(c).cast("double").alias(c) for c in DAILY_SUMMARY_METRICS])
    summary = summary.unpivot(["factory_id", "period"], DAILY_SUMMARY_METRICS, "metric", "value").withColumn(
        "section", F.lit("summary"))
    top = d.select("factory_id", "period", F.explode("top_defects").alias("t")).select(
        "factory_id", "period", F.lit("top_defects").alias("section"), F.col("t.code").alias("metric"),
        F.col("t.total_defective").cast("double").alias("value"))
    cols = ["factory_id", "period", "section", "metric", "value"]
    return summary.select(*cols).unionByName(top.select(*cols))


# Days of defects, besides the day itself, behind a day's totals and behind its machine risk.
HISTORY_DAYS = 30
HISTORY_RISK_DAYS = 7
NO_MACHINE_RISK = 0.15


def kpi_history(defects: DataFrame, machines: DataFrame, start, end, unit_cost: float = 50.0) -> DataFrame:
    """One KPI row per factory of ``machines`` and day from ``start`` to ``end``, over the defects up to that day.

    ``defects`` hold each live defect once. They are added up once, by machine
    and day; the sliding sums run over these and a full calendar, so days
    without defects have a row too.
    """
    d = defects.filter(in_range("defect_date", days_before(start, max(HISTORY_DAYS, HISTORY_RISK_DAYS)), end) & F.col("factory_id").isNotNull())
    daily = d.groupBy("factory_id", "machine_id", F.col("defect_date").alias("day")).agg(
        _sum0("quantity_defective").alias("defective"), _sum0("quantity_produced").alias("produced"), F.count(F.lit(1)).alias("records"))
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")

    def sliding(rows: DataFrame, calendar: DataFrame, key: list[str], back: int) -> DataFrame:
        """Sums over each calendar day and the ``back`` days before it."""
        window = Window.partitionBy(*key).orderBy(F.unix_date("day")).rangeBetween(-back, 0)
        sums = ["defective", "produced", "records"]
        both = calendar.select(*key, "day", *(F.lit(0).cast("long").alias(c) for c in sums), F.lit(True).alias("wanted"))
        both = both.unionByName(rows.groupBy(*key, "day").agg(*(F.sum(c).alias(c) for c in sums)).withColumn("wanted", F.lit(False)))
        return both.select(*key, "day", "wanted", *(F.sum(c).over(window).alias(c) for c in sums)).filter("wanted").drop("wanted")

    totals = sliding(daily, _factories(machines).select("factory_id", days), ["factory_id"], HISTORY_DAYS)
    active = live(machines).filter(F.col("factory_id").isNotNull()).select("factory_id", F.col("id").alias("machine_id"))
    risky = daily.join(active, ["factory_id", "machine_id"], "left_semi")
    risk = sliding(risky, active.select("*", days), ["factory_id", "machine_id"], HISTORY_RISK_DAYS)
    rate = F.when(F.col("produced") > 0, F.col("defective") / F.col("produced")).otherwise(0.0)
    risk = risk.groupBy("factory_id", "day").agg(F.avg(F.least(F.lit(0.99), 5 * rate + 0.02 * F.col("records"))).alias("risk"))
    good = ratio_half_up(F.col("produced") - F.col("defective"), "produced", 2, 100, 100.0)
    return totals.join(risk, ["factory_id", "day"], "left").select(
        "factory_id", F.col("day").alias("kpi_date"), F.col("defective").alias("total_defective"), F.col("produced").alias("total_produced"),
        ratio_half_up("defective", "produced", 2, 1_000_000).alias("ppm"), F.greatest(F.lit(0.0), good).alias("first_pass_yield"),
        half_up(F.lit(unit_cost) * F.col("defective"), 2).alias("copq"), F.coalesce("risk", F.lit(NO_MACHINE_RISK)).alias("risk_index"))


LEVELS = ["factory_id", "machine_id", "shift", "defect_code"]


def quality_totals(defects: DataFrame, codes: DataFrame) -> DataFrame:
    """Defects, quantities and PPM for every combination of factory, machine, shift and defect code, and all totals.

    ``level`` names the dimensions of a row, so a missing value is told apart from a total. Defects are added up by
    all dimensions first; only these sums are expanded into the 16 levels.
    """
    d = live_defects(defects).withColumn("shift", norm_shift()).groupBy("factory_id", "machine_id", "shift", "defect_code_id").agg(
        F.count(F.lit(1)).alias("defects"), _sum0("quantity_defective").alias("total_defective"), _sum0("quantity_produced").alias("total_produced"))
    c = codes.select(F.col("id").alias("defect_code_id"), F.col("code").alias("defect_code"))
    sums = [F.sum(c).alias(c) for c in ("defects", "total_defective", "total_produced")]
    level = F.array_compact(F.array(*(F.when(F.grouping(name) == 0, F.lit(name)) for name in LEVELS)))
    cube = d.join(c, "defect_code_id", "left").cube(*LEVELS).agg(level.alias("level"), *sums).filter(F.col("defects") > 0)
    return cube.select("level", *LEVELS, "defects", "total_defective", "total_produced",
                       ratio_half_up("total_defective", "total_produced", 2, 1_000_000).alias("ppm"))


def quality_board(defects: DataFrame) -> DataFrame:
    """Defects, open and critical ones, quantities and PPM of every machine and day. Takes one row per live defect."""
    d = defects.filter(F.col("factory_id").isNotNull() & F.col("machine_id").isNotNull())
    unsettled = F.coalesce(F.col("status"), F.lit("open")).isin("open", "in_progress")
    board = d.groupBy("factory_id", "machine_id", "defect_date").agg(
        F.count(F.lit(1)).alias("defects"), F.count_if(unsettled).alias("open_defects"),
        F.count_if(F.col("severity") == "critical").alias("critical_defects"),
        _sum0("quantity_defective").alias("total_defective"), _sum0("quantity_produced").alias("total_produced"))
    return board.withColumn("ppm", ratio_half_up("total_defective", "total_produced", 2, 1_000_000))
