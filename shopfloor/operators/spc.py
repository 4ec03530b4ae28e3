"""Statistical process control over pooled good readings.

A series is ``(factory_id, machine_id, metric_name)`` ordered by
``recorded_at, id``. The per-series row caps are ranking filters that Spark
turns into a group limit ahead of the shuffle, so a hot series never lands
whole in one task.

Means and limits are compared in exact decimal arithmetic on the readings'
unscaled integers (``value * 10^6``): a subgroup mean is beyond the upper
limit exactly when ``k * s_i > S + A2 * n * R`` (sums over ``k`` subgroups of
size ``n``), so floating-point summation order cannot flip a point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import half_up, ratio_half_up
from shopfloor.functions.ranking import number_rows
from shopfloor.sources.tables import live_defects

SERIES = ["factory_id", "machine_id", "metric_name"]
SCALE = 10**6  # readings carry six decimals

# Standard X-bar / R chart constants per subgroup size n: (A2, D3, D4).
CONTROL_CONSTANTS = {
    2: (1.880, 0.000, 3.267),
    3: (1.023, 0.000, 2.574),
    4: (0.729, 0.000, 2.282),
    5: (0.577, 0.000, 2.114),
    6: (0.483, 0.000, 2.004),
    7: (0.419, 0.076, 1.924),
    8: (0.373, 0.136, 1.864),
    9: (0.337, 0.184, 1.816),
    10: (0.308, 0.223, 1.777),
}

# Capability grades by Cpk lower bound, best first.
CPK_GRADES = [(2.0, "world_class"), (1.67, "excellent"), (1.33, "capable"), (1.0, "marginal"), (0.67, "incapable")]
CAPABLE_CPK = 1.33
DEFAULT_USL, DEFAULT_LSL = 55.0, 45.0


def _dec(x) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast("decimal(38,0)")


def unscaled(col: str = "metric_value") -> Column:
    return (F.col(col) * F.lit(SCALE)).cast("decimal(38,0)")


def take_series(good: DataFrame, cap: int | None, newest: bool) -> DataFrame:
    """Number each series' readings (``_rn`` from 1) and keep the first ``cap``.

    ``newest`` numbers from the latest reading; otherwise from the oldest.
    With a cap the ranking filter becomes a group limit before the shuffle;
    without one the readings are numbered per day and offset by the earlier
    days' counts, so no task holds a whole series.
    """
    order = [F.desc("recorded_at"), F.desc("id")] if newest else [F.asc("recorded_at"), F.asc("id")]
    if cap is None:
        day = F.datediff(F.to_date("recorded_at"), F.lit("1970-01-01"))
        return number_rows(good, SERIES, order, -day if newest else day)
    out = good.withColumn("_rn", F.row_number().over(Window.partitionBy(*SERIES).orderBy(*order)))
    return out.filter(F.col("_rn") <= cap)


def _spec(limits: dict[str, tuple[float, float]] | None, which: int, default: float) -> Column:
    out = F.lit(default)
    for metric, pair in (limits or {}).items():
        out = F.when(F.col("metric_name") == metric, F.lit(float(pair[which]))).otherwise(out)
    return out.cast("double")


def process_capability(good: DataFrame, limits: dict[str, tuple[float, float]] | None = None,
                       cap: int | None = 500, usl: float = DEFAULT_USL, lsl: float = DEFAULT_LSL) -> DataFrame:
    """Cp, Cpu, Cpl and Cpk per series from its newest ``cap`` readings.

    ``limits`` maps a metric to ``(usl, lsl)``; others use ``usl`` and ``lsl``.
    """
    s = take_series(good, cap, newest=True) if cap is not None else good
    agg = s.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sum(unscaled()).alias("_S"),
        F.stddev_samp(F.col("metric_value").cast("double")).alias("_sigma"),
    )
    agg = agg.withColumn("_usl", _spec(limits, 0, usl)).withColumn("_lsl", _spec(limits, 1, lsl))
    mean = F.col("_S").cast("double") / (F.col("n") * F.lit(float(SCALE)))
    sigma = F.col("_sigma")
    status = F.when(F.col("n") < 10, "insufficient_data").when(sigma == 0, "zero_variance").otherwise("ok")
    agg = agg.withColumn("status", status)
    ok = F.col("status") == "ok"
    cp = (F.col("_usl") - F.col("_lsl")) / (6 * sigma)
    cpu = (F.col("_usl") - mean) / (3 * sigma)
    cpl = (mean - F.col("_lsl")) / (3 * sigma)
    cpk = F.least(cpu, cpl)
    grade = F.lit("critical")
    for bound, name in reversed(CPK_GRADES):
        grade = F.when(cpk >= bound, name).otherwise(grade)
    return agg.select(
        *SERIES, "n", "status",
        F.when(ok, ratio_half_up("_S", F.col("n") * F.lit(SCALE), 4)).alias("mean"),
        F.when(ok, half_up(sigma, 4)).alias("sigma"),
        F.when(ok, half_up(cp, 4)).alias("cp"),
        F.when(ok, half_up(cpu, 4)).alias("cpu"),
        F.when(ok, half_up(cpl, 4)).alias("cpl"),
        F.when(ok, half_up(cpk, 4)).alias("cpk"),
        F.when(ok, cpk >= CAPABLE_CPK).alias("capable"),
        F.when(ok, grade).alias("grade"),
    )


def _constants(n: int) -> tuple[int, int, int]:
    if n not in CONTROL_CONSTANTS:
        raise ValueError(f"subgroup size must be between 2 and 10, not {n}")
    return tuple(int(round(c * 1000)) for c in CONTROL_CONSTANTS[n])


def _subgroup_sums(good: DataFrame, n: int, cap: int | None) -> DataFrame:
    """Complete subgroups with exact sums, joined to their series' totals (``k``, ``S``, ``R``)."""
    s = take_series(good, cap, newest=False).withColumn("subgroup_index", F.floor((F.col("_rn") - 1) / n).cast("int"))
    u = unscaled()
    g = s.groupBy(*SERIES, "subgroup_index").agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(u).alias("_si"), (F.max(u) - F.min(u)).alias("_ri")
    ).filter(F.col("_cnt") == n)
    w = Window.partitionBy(*SERIES)
    g = g.withColumn("_k", F.count(F.lit(1)).over(w)).withColumn("_tot_s", F.sum("_si").over(w)).withColumn(
        "_tot_r", F.sum("_ri").over(w)
    )
    return g.filter(F.col("_k") >= 3)


def _flags(n: int) -> tuple[Column, Column]:
    a2, d3, d4 = _constants(n)
    k, S, R, si, ri = (F.col(c).cast("decimal(38,0)") for c in ["_k", "_tot_s", "_tot_r", "_si", "_ri"])
    lhs = _dec(1000) * k * si
    spread = _dec(a2) * _dec(n) * R
    x_out = (lhs > _dec(1000) * S + spread) | (lhs < _dec(1000) * S - spread)
    rl = _dec(1000) * k * ri
    r_out = (rl > _dec(d4) * R) | (rl < _dec(d3) * R)
    return x_out, r_out


def spc_subgroups(good: DataFrame, n: int = 5, cap: int | None = 1000) -> DataFrame:
    """Consecutive subgroups of ``n`` readings (oldest ``cap``) with mean, range and out-of-control flags."""
    g = _subgroup_sums(good, n, cap)
    x_out, r_out = _flags(n)
    return g.select(
        *SERIES, "subgroup_index",
        ratio_half_up("_si", F.lit(n * SCALE), 4).alias("mean"),
        ratio_half_up("_ri", F.lit(SCALE), 4).alias("range"),
        x_out.alias("x_out"), r_out.alias("r_out"),
    )


def xbar_r_chart(good: DataFrame, n: int = 5, cap: int | None = 1000) -> DataFrame:
    """X-bar and R control limits and out-of-control counts per series."""
    a2, d3, d4 = _constants(n)
    g = _subgroup_sums(good, n, cap)
    x_out, r_out = _flags(n)
    g = g.withColumn("_x", x_out).withColumn("_ro", r_out)
    c = g.groupBy(*SERIES).agg(
        F.first("_k").cast("long").alias("_k"), F.first("_tot_s").alias("_tot_s"), F.first("_tot_r").alias("_tot_r"),
        F.count_if("_x").cast("int").alias("out_of_control"), F.count_if("_ro").cast("int").alias("r_out_count"),
    )
    k, S, R = (F.col(c).cast("decimal(38,0)") for c in ["_k", "_tot_s", "_tot_r"])
    spread = _dec(a2) * _dec(n) * R
    return c.select(
        *SERIES, F.lit(n).cast("int").alias("subgroup_size"), F.col("_k").cast("int").alias("subgroup_count"),
        ratio_half_up(S, k * _dec(n * SCALE), 4).alias("center"),
        ratio_half_up(_dec(1000) * S + spread, k * _dec(n * SCALE * 1000), 4, positive_only=False).alias("ucl"),
        ratio_half_up(_dec(1000) * S - spread, k * _dec(n * SCALE * 1000), 4, positive_only=False).alias("lcl"),
        ratio_half_up(R, k * _dec(SCALE), 4).alias("r_center"),
        ratio_half_up(_dec(d4) * R, k * _dec(SCALE * 1000), 4).alias("r_ucl"),
        ratio_half_up(_dec(d3) * R, k * _dec(SCALE * 1000), 4).alias("r_lcl"),
        "out_of_control", "r_out_count", (F.col("out_of_control") == 0).alias("stable"),
    )


RUN_RULE_MIN = 9
RULE_SPAN = 8  # a run rule looks at most this many readings ahead
FRAME_BUCKET = 100_000


def _rule_input(good: DataFrame, cap: int | None) -> DataFrame:
    """Numbered readings with series size ``_n`` and exact sum ``_S``, partitioned into ``_fb`` frames.

    Capped series form one frame each. Uncapped ones are cut into frames of
    ``FRAME_BUCKET`` positions, each extended by copies (``_copy``) of the next
    frame's first ``RULE_SPAN`` readings, so every run that starts in a frame
    can be seen inside it.
    """
    s = take_series(good, cap, newest=False)
    stats = s.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"), F.sum(unscaled()).alias("_S"))
    s = s.join(stats.filter(F.col("_n") >= RUN_RULE_MIN), SERIES, "inner")
    if cap is not None:
        return s.withColumn("_fb", F.lit(0)).withColumn("_copy", F.lit(False))
    s = s.withColumn("_fb", F.floor((F.col("_rn") - 1) / FRAME_BUCKET)).withColumn("_copy", F.lit(False))
    head = s.filter(((F.col("_rn") - 1) % FRAME_BUCKET < RULE_SPAN) & (F.col("_fb") > 0))
    return s.unionByName(head.withColumn("_fb", F.col("_fb") - 1).withColumn("_copy", F.lit(True)))


def nelson_rule_2(good: DataFrame, cap: int | None = 200) -> DataFrame:
    """Start positions of nine consecutive readings strictly on one side of the series mean."""
    s = _rule_input(good, cap)
    lhs = unscaled() * F.col("_n").cast("decimal(38,0)")
    s = s.withColumn("_above", (lhs > F.col("_S")).cast("int")).withColumn("_below", (lhs < F.col("_S")).cast("int"))
    frame = Window.partitionBy(*SERIES, "_fb").orderBy("_rn").rowsBetween(0, RULE_SPAN)
    s = s.withColumn("_a", F.sum("_above").over(frame)).withColumn("_b", F.sum("_below").over(frame)).withColumn(
        "_c", F.count(F.lit(1)).over(frame)
    )
    s = s.filter(~F.col("_copy") & (F.col("_c") == 9) & ((F.col("_a") == 9) | (F.col("_b") == 9)))
    return s.select(
        *SERIES, (F.col("_rn") - 1).cast("int").alias("position"), F.lit(2).cast("int").alias("rule"),
        F.when(F.col("_a") == 9, "above").otherwise("below").alias("direction"), F.lit("high").alias("severity"),
    )


def nelson_rule_3(good: DataFrame, cap: int | None = 200) -> DataFrame:
    """Start positions of six strictly rising or falling readings (equal neighbours break a run)."""
    s = _rule_input(good, cap)
    order = Window.partitionBy(*SERIES, "_fb").orderBy("_rn")
    s = s.withColumn("_d", F.signum(F.lead("metric_value").over(order) - F.col("metric_value")))
    frame = order.rowsBetween(0, 4)
    s = s.withColumn("_sum", F.sum("_d").over(frame)).withColumn("_cnt", F.count("_d").over(frame))
    s = s.filter(~F.col("_copy") & (F.col("_cnt") == 5) & (F.abs(F.col("_sum")) == 5))
    return s.select(
        *SERIES, (F.col("_rn") - 1).cast("int").alias("position"), F.lit(3).cast("int").alias("rule"),
        F.when(F.col("_sum") > 0, "up").otherwise("down").alias("direction"), F.lit("medium").alias("severity"),
    )


def process_shift_summary(good: DataFrame, cap: int | None = 200) -> DataFrame:
    """Per series: shift detected, violation count, mean and the first five violations."""
    s = take_series(good, cap, newest=False)
    stats = s.groupBy(*SERIES).agg(F.count(F.lit(1)).cast("int").alias("n"), F.sum(unscaled()).alias("_S"))
    v = nelson_rule_2(good, cap).unionByName(nelson_rule_3(good, cap))
    vs = v.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("rule", "position"))).alias("_v"))
    out = stats.join(vs, SERIES, "left")
    enough = F.col("n") >= RUN_RULE_MIN
    count = F.coalesce(F.size("_v"), F.lit(0)).cast("int")
    empty = F.array().cast("array<struct<rule:int,position:int>>")
    return out.select(
        *SERIES, "n",
        F.when(enough, "ok").otherwise("insufficient_data").alias("status"),
        F.when(enough, count > 0).otherwise(False).alias("shift_detected"),
        F.when(enough, count).otherwise(0).cast("int").alias("violation_count"),
        F.when(enough, ratio_half_up("_S", F.col("n") * F.lit(SCALE), 4)).alias("mean"),
        F.when(enough & F.col("_v").isNotNull(), F.slice("_v", 1, 5)).otherwise(empty).alias("first_violations"),
    )


def stability_score(subgroups: DataFrame, machines: DataFrame) -> DataFrame:
    """Per factory: ``max(0, 100 * (1 - 10 * out_of_control / subgroups))`` (2 dp), 100 with none."""
    f = machines.select("factory_id").filter(F.col("factory_id").isNotNull()).distinct()
    c = subgroups.groupBy("factory_id").agg(
        F.count(F.lit(1)).alias("total_subgroups"), F.count_if("x_out").alias("out_of_control")
    )
    out = f.join(c, "factory_id", "left")
    t = F.coalesce("total_subgroups", F.lit(0)).cast("long")
    o = F.coalesce("out_of_control", F.lit(0)).cast("long")
    score = F.greatest(F.lit(0.0), ratio_half_up(F.lit(100) * (t - F.lit(10) * o), t, 2, default=100.0))
    return out.select("factory_id", t.alias("total_subgroups"), o.alias("out_of_control"), score.alias("score"))


# Size of a quantile sketch: its ranks err by about 0.0004 of all readings; smaller days are kept exactly.
SKETCH_SIZE = 8192
LOW_SHARE, HIGH_SHARE = 0.00135, 0.99865


def daily_distributions(good: DataFrame) -> DataFrame:
    """A quantile sketch of every series and day."""
    return good.groupBy(*SERIES, F.to_date("recorded_at").alias("day")).agg(
        F.kll_sketch_agg_double(F.col("metric_value").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"), F.count(F.lit(1)).alias("readings"))


def percentile_capability(distributions: DataFrame, start, end, usl: float = DEFAULT_USL, lsl: float = DEFAULT_LSL) -> DataFrame:
    """Process capability of the period from percentiles, for measures that follow no normal distribution.

    The percentiles that hold 99.73% of the readings take the place of six standard deviations. Only the daily
    sketches are read.
    """
    d = distributions.filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    d = d.groupBy(*SERIES).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantile = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    d = d.select(*SERIES, "readings", quantile(LOW_SHARE).alias("p_low"), quantile(0.5).alias("median"), quantile(HIGH_SHARE).alias("p_high"))
    low, middle, high = F.col("p_low"), F.col("median"), F.col("p_high")
    upper, lower = F.try_divide(usl - middle, high - middle), F.try_divide(middle - lsl, middle - low)
    ppk = F.when(upper.isNotNull() & lower.isNotNull(), F.least(upper, lower))
    return d.select("*", F.try_divide(F.lit(usl - lsl), high - low).alias("pp"), ppk.alias("ppk"))


# --------------------------------------------------------------------------- control chart of defective shares


def defect_samples(defects: DataFrame) -> DataFrame:
    """Quantity produced and defective per machine and day, for the days with production."""
    d = live_defects(defects).filter(F.col("machine_id").isNotNull())
    total = lambda c: F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")
    return d.groupBy("factory_id", "machine_id", "defect_date").agg(
        total("quantity_produced").alias("produced"), total("quantity_defective").alias("defective")).filter(F.col("produced") > 0)


def defect_charts(samples: DataFrame) -> DataFrame:
    """Each machine's centre line: its defective share over all samples."""
    return samples.groupBy("factory_id", "machine_id").agg(
        F.count(F.lit(1)).alias("days"), (F.sum("defective") / F.sum("produced")).alias("center"))


def defect_control_chart(samples: DataFrame, charts: DataFrame) -> DataFrame:
    """Every sample with its machine's three-sigma limits, which narrow as a day's production grows (p chart).

    Reports that claim more defects than units can put the centre outside 0 to 1; such a machine has no limits.
    """
    share, center = F.col("defective") / F.col("produced"), F.col("center")
    s = F.when(center.between(0, 1), F.sqrt(center * (1 - center) / F.col("produced")))
    rows = samples.join(charts, ["factory_id", "machine_id"]).select(
        "factory_id", "machine_id", "defect_date", "produced", "defective", share.alias("share"), "center",
        F.when(s.isNotNull(), F.greatest(F.lit(0.0), center - 3 * s)).alias("lcl"), (center + 3 * s).alias("ucl"))
    return rows.withColumn("out_of_control", (F.col("share") > F.col("ucl")) | (F.col("share") < F.col("lcl")))
