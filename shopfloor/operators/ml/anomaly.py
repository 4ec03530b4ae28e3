"""Anomaly scoring of recent defect reports and the alerts raised from it.

The model is an isolation forest (Liu, Ting and Zhou, 2008) per factory:
each tree is grown from at most 256 rows drawn by a seeded hash, and every
row is scored against all trees of its factory as
``-2 ** (-mean_path / c(256))``, in [-1, 0], lower being more anomalous.
A factory's trees grow in one task, whose input is capped by the sample size
whatever the factory's row count. That task also scores the factory's rows, so
that each row moves once and no forest does; only the forest of a factory with
more than ``ROWS_PER_TASK`` rows is copied to the tasks that share its rows.
The most anomalous ``ceil(0.08 * n)`` rows per factory are flagged with an exact
per-group cut.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import half_up
from shopfloor.functions.ranking import first_k_per_group
from shopfloor.operators.ml.trees import mean_over_trees
from shopfloor.operators.quality import days_before
from shopfloor.session import materialise
from shopfloor.sources.tables import live_defects

FEATURES = ["quantity_defective", "quantity_produced", "defect_rate", "temperature", "humidity"]
TREES = 200
SAMPLE = 256
CONTAMINATION = 0.08
MIN_ROWS = 10
SEED = 42
ROWS_PER_TASK = 50_000
OVERSAMPLE = 1.5

# Alert severity by score (strictly below the bound).
SEVERITY_BANDS = [(-0.6, "critical"), (-0.4, "high")]


def anomaly_input(defects: DataFrame, runs: DataFrame, as_of="2024-03-31", days: int = 30) -> DataFrame:
    """Live defects of the window with their run's temperature and humidity; nulls 0."""
    d = live_defects(defects, days_before(as_of, days))
    r = runs.select(F.col("id").alias("production_record_id"), F.col("temperature").cast("double").alias("_t"),
                    F.col("humidity").cast("double").alias("_h"))
    d = d.join(r, "production_record_id", "left")
    qd, qp = F.col("quantity_defective").cast("double"), F.col("quantity_produced").cast("double")
    return d.select(
        "id", "factory_id", "machine_id", "created_at", "defect_date",
        F.coalesce(qd, F.lit(0.0)).alias("quantity_defective"), F.coalesce(qp, F.lit(0.0)).alias("quantity_produced"),
        F.when(qp > 0, qd / qp).otherwise(F.lit(0.0)).alias("defect_rate"),
        F.coalesce("_t", F.lit(0.0)).alias("temperature"), F.coalesce("_h", F.lit(0.0)).alias("humidity"),
    )


def standardise(df: DataFrame, cols: list[str], by: str = "factory_id") -> DataFrame:
    """Population z-scores within ``by``; a constant feature becomes 0."""
    stats = df.groupBy(by).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                               *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    out = df.join(stats, by, "inner")
    for c in cols:
        s = F.col(f"_s_{c}")
        out = out.withColumn(f"z_{c}", F.when(s > 0, (F.col(c) - F.col(f"_m_{c}")) / s).otherwise(F.lit(0.0)))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def contamination_k(df: DataFrame, share: float = CONTAMINATION, min_rows: int = MIN_ROWS) -> DataFrame:
    """Rows to flag per factory: ``ceil(share * n)`` for factories with at least ``min_rows`` rows."""
    frac = Fraction(str(share)).limit_denominator(10**6)
    num, den = frac.numerator, frac.denominator
    n = F.count(F.lit(1))
    return df.groupBy("factory_id").agg(n.alias("_n"), F.floor((n * num + den - 1) / den).cast("long").alias("k")).filter(
        F.col("_n") >= min_rows
    ).select("factory_id", "_n", "k")


def flag_lowest(scored: DataFrame, share: float = CONTAMINATION, min_rows: int = MIN_ROWS) -> DataFrame:
    """Keep factories with enough rows and flag the ``ceil(share * n)`` lowest scores (ties by id)."""
    k = contamination_k(scored, share, min_rows)
    s = scored.join(k.select("factory_id"), "factory_id", "left_semi")
    bucket = F.floor(F.col("score") * 4096).cast("long")
    return first_k_per_group(s, ["factory_id"], bucket, [F.col("score"), F.col("id")], k, "is_anomaly")


def stand_in_scores(window: DataFrame) -> DataFrame:
    """A fixed score for checking the alert rules: ``-min(1, 10 * defect_rate)``."""
    return window.withColumn("score", -F.least(F.lit(1.0), F.col("defect_rate") * 10))


def severity(score: Column, medium: bool = True) -> Column:
    out = F.lit("medium" if medium else "high")
    for bound, name in reversed(SEVERITY_BANDS):
        out = F.when(score < bound, name).otherwise(out)
    return out


def format_alerts(flagged: DataFrame, machines: DataFrame) -> DataFrame:
    """One alert per flagged defect whose machine belongs to the same factory."""
    m = machines.select(F.col("id").alias("machine_id"), F.col("factory_id").alias("_mf"),
                        F.col("code").alias("machine_code"))
    a = flagged.filter(F.col("is_anomaly")).join(
        m, (flagged["machine_id"] == m["machine_id"]) & (flagged["factory_id"] == m["_mf"]), "inner"
    ).drop(m["machine_id"]).drop("_mf")
    desc = F.format_string("%s: %.2f%% of units defective, anomaly score %.2f", F.col("machine_code"),
                           F.col("defect_rate") * 100, F.col("score"))
    return a.select(
        F.col("id").alias("defect_id"), "factory_id", "machine_id", "machine_code", half_up("score", 4).alias("score"),
        severity(F.col("score")).alias("severity"), F.lit("production_anomaly").alias("alert_type"),
        desc.alias("description"),
    )


# --------------------------------------------------------------------------- isolation forest


def average_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


# A forest as in ``trees``; ``length`` is the path length of a row that ends in a leaf.
FOREST_SCHEMA = """factory_id long, trees int, psi int, feature array<int>, threshold array<double>, left array<int>,
                   length array<double>"""


def grow_forest(x: np.ndarray, tree: np.ndarray, trees: int, limit: int, rng: np.random.Generator):
    """Grow all trees of a forest together, level by level; row ``x[i]`` belongs to the sample of ``tree[i]``.

    Every level draws a feature and a threshold for each node that still holds different rows, and moves
    all rows to its children at once. Rows are kept column by column and in the order of their nodes.
    """
    feature, threshold, left, length = ([] for _ in range(4))
    first, count, rows, columns = 0, trees, np.asarray(tree), np.ascontiguousarray(x.T)
    paths = np.array([average_path(n) for n in range(np.bincount(rows).max(initial=0) + 1)])
    for depth in range(limit + 1):
        sizes = np.bincount(rows, minlength=count)
        full = np.flatnonzero(sizes)
        low, high = np.zeros((count, len(columns))), np.zeros((count, len(columns)))
        if len(full):
            # Sorting short integers takes time that grows with their number only.
            order = np.argsort(rows.astype(np.uint16) if count <= 1 << 16 else rows, kind="stable")
            columns, rows = columns.take(order, axis=1), rows[order]
            starts = np.cumsum(sizes[full]) - sizes[full]
            for f, column in enumerate(columns):
                low[full, f], high[full, f] = np.minimum.reduceat(column, starts), np.maximum.reduceat(column, starts)
        chosen = np.where(high > low, rng.random(low.shape), -1.0)
        splits = (chosen.max(axis=1) >= 0) & (depth < limit)
        by = np.where(splits, chosen.argmax(axis=1), 0)
        at = np.arange(count)
        cut = low[at, by] + rng.random(count) * (high[at, by] - low[at, by])
        children = 2 * (np.cumsum(splits) - 1)
        feature.append(np.where(splits, by, -1))
        threshold.append(cut)
        left.append(np.where(splits, first + count + children, -1))
        length.append(depth + paths[sizes])
        going = np.flatnonzero(splits[rows])
        columns, rows = columns.take(going, axis=1), rows[going]
        rows = children[rows] + (columns[by[rows], np.arange(len(rows))] >= cut[rows])
        first, count = first + count, 2 * int(splits.sum())
        if not count:
            break
    return tuple(np.concatenate(c) for c in (feature, threshold, left, length))


def _samples(rows: pd.DataFrame, trees: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that the trees of one factory grow from, and the tree of each: the ``SAMPLE`` drawn rows with the smallest hashes."""
    x = rows[[f"z_{c}" for c in FEATURES]].to_numpy(float)
    if rows["_n"].iloc[0] <= SAMPLE:
        return np.tile(x, (trees, 1)), np.repeat(np.arange(trees), len(x))
    row = np.repeat(np.arange(len(x)), rows["_trees"].map(len))
    tree, order = np.concatenate(rows["_trees"].to_numpy()), np.concatenate(rows["_order"].to_numpy())
    by = np.lexsort((rows["id"].to_numpy()[row], order, tree))
    row, tree = row[by], tree[by]
    first = np.arange(len(tree)) - np.searchsorted(tree, tree) < SAMPLE
    return x[row[first]], np.unique(tree[first], return_inverse=True)[1]


def _grow_trees(key: tuple, rows: pd.DataFrame, trees: int) -> pd.DataFrame:
    """Grow every tree of one factory from its hash-drawn samples (about 1.5 * SAMPLE rows per tree)."""
    x, tree = _samples(rows, trees)
    count, psi = int(tree.max()) + 1, int(np.bincount(tree).max())
    limit = math.ceil(math.log2(max(psi, 2)))
    rng = np.random.default_rng([SEED, int(key[0]) & 0x7FFFFFFF])
    nodes = grow_forest(x, tree, count, limit, rng)
    return pd.DataFrame([(int(key[0]), count, psi, *nodes)], columns=["factory_id", "trees", "psi", "feature", "threshold", "left", "length"])


def _score_group(key: tuple, rows: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
    x = rows[[f"z_{c}" for c in FEATURES]].to_numpy(dtype=float)
    mean = np.empty(len(x))
    if len(x):
        f = forest.iloc[0]
        mean = mean_over_trees(x, int(f["trees"]), f["feature"], f["threshold"], f["left"], f["length"]) / max(average_path(int(f["psi"])), 1e-12)
    return pd.DataFrame({"id": rows["id"].astype("int64"), "factory_id": np.full(len(rows), int(key[0]), dtype="int64"), "score": -np.power(2.0, -mean)})


def _drawn(trees: int, seed: int) -> dict[str, Column]:
    """The trees whose samples a row may join and its place in their order; not needed where every tree takes all rows.

    Each row joins about 1.5 * SAMPLE / n of the trees' samples (all of them in small factories), so a
    tree draws about 384 rows and keeps the 256 with the smallest hash.
    """
    keep = F.least(F.lit(1.0), F.lit(OVERSAMPLE * SAMPLE) / F.col("_n"))
    joined = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)),
                      lambda t: F.pmod(F.xxhash64(F.lit(seed), t, F.col("id")), F.lit(1_000_000)) < keep * 1_000_000)
    return {"_trees": F.when(F.col("_n") > SAMPLE, joined),
            "_order": F.transform("_trees", lambda t: F.xxhash64(F.lit(seed + 1), t, F.col("id")))}


def isolation_scores(window: DataFrame, trees: int = TREES, seed: int = SEED) -> DataFrame:
    """Score every row of factories with at least ``MIN_ROWS`` rows; returns ``id, factory_id, score``."""
    k = materialise(contamination_k(window), "anomaly_sizes")
    w = window.join(k.select("factory_id", "_n"), "factory_id", "inner")
    z = standardise(w, FEATURES).select("id", "factory_id", "_n", *[f"z_{c}" for c in FEATURES])
    draws = _drawn(trees, seed)
    drawn = lambda rows: rows.withColumn("_trees", draws["_trees"]).withColumn("_order", draws["_order"])
    out_schema = "id bigint, factory_id bigint, score double"
    # Python stages get an explicit partition count: adaptive execution would otherwise merge the small
    # shuffle ahead of them into one or two tasks and run every factory's trees serially.
    spark = window.sparkSession
    parts = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def grow_and_score(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _score_group(key, rows, _grow_trees(key, rows, trees))

    # The draws are made after the rows were moved and sorted, which they would make much larger.
    here = z.filter(F.col("_n") <= ROWS_PER_TASK).repartition(parts, "factory_id").sortWithinPartitions("factory_id")
    scores = drawn(here).groupBy("factory_id").applyInPandas(grow_and_score, out_schema)
    large = k.filter(F.col("_n") > ROWS_PER_TASK)
    if large.isEmpty():
        return scores

    z = z.filter(F.col("_n") > ROWS_PER_TASK)
    sample = drawn(z).filter(F.size("_trees") > 0)
    forest = sample.repartition(parts, "factory_id").groupBy("factory_id").applyInPandas(lambda key, rows: _grow_trees(key, rows, trees), FOREST_SCHEMA)
    salts = F.ceil(F.col("_n") / ROWS_PER_TASK).cast("int")
    rows = z.withColumn("_salt", F.pmod(F.xxhash64(F.col("id")), salts.cast("long")).cast("int"))
    copies = forest.join(large.select("factory_id", salts.alias("_salts")), "factory_id", "inner").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    rows = rows.repartition(parts, "factory_id", "_salt")
    copies = copies.repartition(parts, "factory_id", "_salt")
    return scores.unionByName(rows.groupBy("factory_id", "_salt").cogroup(copies.groupBy("factory_id", "_salt")).applyInPandas(
        _score_group, out_schema
    ))


def detect_anomalies(window: DataFrame) -> DataFrame:
    """Isolation-forest scores and the flagged share per factory.

    The scores are written once before the cut, which reads them several times.
    """
    scored = materialise(isolation_scores(window), "anomaly_scores")
    flagged = flag_lowest(scored)
    return flagged.select("id", "factory_id", "score", "is_anomaly")


def peak_hour_profile(window: DataFrame) -> DataFrame:
    """Stand-in clusters by time of entry: ``cluster = floor(hour / 8)``, profiled like real clusters."""
    hour = F.coalesce(F.hour("created_at"), F.lit(0))
    d = window.withColumn("hour", hour).withColumn("cluster", F.floor(F.col("hour") / 8).cast("int"))
    return cluster_profile(d)


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Per factory and cluster: size, mean defect rate (4 dp), most frequent hour (smallest on ties), label."""
    hours = labelled.groupBy("factory_id", "cluster", "hour").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("factory_id", "cluster").orderBy(F.desc("_c"), "hour")
    peak = hours.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "factory_id", "cluster", F.col("hour").cast("int").alias("peak_hour")
    )
    agg = labelled.groupBy("factory_id", "cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg("defect_rate").alias("_rate")
    )
    out = agg.join(peak, ["factory_id", "cluster"], "inner")
    return out.select(
        "factory_id", "cluster", "size", half_up("_rate", 4).alias("avg_defect_rate"), "peak_hour",
        F.concat(F.lit("Cluster "), (F.col("cluster") + 1).cast("string")).alias("label"),
    )
