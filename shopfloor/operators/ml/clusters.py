"""K-means clustering of defect reports, for every factory and start at once.

Lloyd's iterations run as Spark jobs over all factories together: each task
scores its partition's points against the current centres with NumPy and
emits only per-(factory, start, cluster) sums, which are added up by a small
aggregate. Only the centres (factories x starts x k rows) travel to the
driver between iterations, as the model state; iterations stop when no
point changes cluster. The
start with the lowest within-cluster cost wins per factory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.ml.anomaly import standardise
from shopfloor.session import materialise

FEATURES = ["hour", "weekday", "defect_rate"]
K = 3
STARTS = 10
SEED = 42
MIN_ROWS = 10


def clustering_input(window: DataFrame) -> DataFrame:
    """Hour of entry (null 0), weekday with Sunday 0, and defect rate, standardised per factory."""
    d = window.select(
        "id", "factory_id", F.coalesce(F.hour("created_at"), F.lit(0)).cast("double").alias("hour"),
        (F.dayofweek("defect_date") - 1).cast("double").alias("weekday"), F.col("defect_rate").cast("double"),
    )
    n = d.groupBy("factory_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= MIN_ROWS)
    d = d.join(n, "factory_id", "inner")
    return standardise(d, FEATURES).select("id", "factory_id", "_n", *[f"z_{c}" for c in FEATURES])


def _centre_map(centres: list[tuple], k: int) -> dict[int, np.ndarray]:
    """factory_id -> array (starts, k, features) of centre coordinates."""
    out: dict[int, np.ndarray] = {}
    for fid, start, cluster, *coords in centres:
        arr = out.setdefault(int(fid), np.zeros((STARTS, k, len(FEATURES))))
        arr[int(start), int(cluster)] = coords
    return out


def _labels(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre per start (smallest index on ties) and its squared distance: shapes (points, starts)."""
    d2 = ((x[:, None, None, :] - c[None, :, :, :]) ** 2).sum(axis=3)
    lab = d2.argmin(axis=2)
    return lab, np.take_along_axis(d2, lab[:, :, None], axis=2)[:, :, 0]


def _iteration(current: dict, previous: dict | None, k: int):
    cols = [f"z_{c}" for c in FEATURES]

    def run(batches):
        for pdf in batches:
            rows = []
            for fid, g in pdf.groupby("factory_id"):
                c = current.get(int(fid))
                if c is None:
                    continue
                x = g[cols].to_numpy(dtype=float)
                lab, _ = _labels(x, c)
                changed = np.zeros(STARTS) if previous is None else None
                if previous is not None:
                    plab, _ = _labels(x, previous[int(fid)])
                    changed = (lab != plab).sum(axis=0)
                for s in range(STARTS):
                    for j in range(k):
                        mask = lab[:, s] == j
                        n = int(mask.sum())
                        sums = x[mask].sum(axis=0) if n else np.zeros(len(FEATURES))
                        rows.append((int(fid), s, j, n, *[float(v) for v in sums],
                                     int(changed[s]) if j == 0 else 0))
            yield pd.DataFrame(rows, columns=["factory_id", "start", "cluster", "n",
                                              *[f"s{i}" for i in range(len(FEATURES))], "changed"])

    return run


PARTIAL_SCHEMA = ("factory_id bigint, start int, cluster int, n long, "
                  + ", ".join(f"s{i} double" for i in range(len(FEATURES))) + ", changed long")


def _initial_centres(points: DataFrame, k: int) -> DataFrame:
    p = points.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))))
    w = Window.partitionBy("factory_id", "start").orderBy(F.xxhash64(F.lit(SEED), "start", "id"), "id")
    p = p.withColumn("cluster", (F.row_number().over(w) - 1).cast("int")).filter(F.col("cluster") < k)
    return p.select("factory_id", "start", "cluster", *[F.col(f"z_{c}").alias(f"c{i}") for i, c in enumerate(FEATURES)])


def _collect(df: DataFrame) -> list[tuple]:
    cols = ["factory_id", "start", "cluster"] + [f"c{i}" for i in range(len(FEATURES))]
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def cluster_defects(window: DataFrame, k: int = K) -> DataFrame:
    """Cluster label (0 to k-1) of every defect of factories with at least ``MIN_ROWS`` rows.

    Each iteration scores every point under the current centres and under the
    previous ones in one pass over the points, in vectorised tasks that emit
    only per-(factory, start, cluster) sums. When no assignment changed, the
    current centres are the means of their members: a fixed point of Lloyd's
    iteration.
    """
    spark: SparkSession = window.sparkSession
    parts = max(2 * spark.sparkContext.defaultParallelism, 2)
    points = materialise(clustering_input(window).repartition(parts), "kmeans_points").select(
        "id", "factory_id", *[f"z_{c}" for c in FEATURES])
    centres = _collect(_initial_centres(points, k))
    previous, seen = None, set()
    while True:
        if centres != previous and tuple(centres) in seen:
            raise RuntimeError("the cluster centres alternate between states and do not settle")
        seen.add(tuple(centres))
        cur = _centre_map(centres, k)
        prev = _centre_map(previous, k) if previous is not None else None
        part = points.mapInPandas(_iteration(cur, prev, k), PARTIAL_SCHEMA)
        agg = part.groupBy("factory_id", "start", "cluster").agg(
            F.sum("n").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(FEATURES))],
            F.sum("changed").alias("changed"),
        ).collect()
        sums = {(r["factory_id"], r["start"], r["cluster"]): r for r in agg}
        if previous is not None and all(r["changed"] == 0 for r in agg):
            break
        updated = []
        for fid, start, cluster, *coords in centres:
            r = sums.get((fid, start, cluster))
            if r is not None and r["n"] > 0:
                coords = [r[f"s{i}"] / r["n"] for i in range(len(FEATURES))]
            updated.append((fid, start, cluster, *coords))
        previous, centres = centres, sorted(updated)
    return _final_labels(points, centres, k)


def _final_labels(points: DataFrame, centres: list[tuple], k: int) -> DataFrame:
    cur = _centre_map(centres, k)
    cols = [f"z_{c}" for c in FEATURES]

    def costs(batches):
        for pdf in batches:
            rows = []
            for fid, g in pdf.groupby("factory_id"):
                _, d2 = _labels(g[cols].to_numpy(dtype=float), cur[int(fid)])
                rows += [(int(fid), s, float(v)) for s, v in enumerate(d2.sum(axis=0))]
            yield pd.DataFrame(rows, columns=["factory_id", "start", "cost"])

    total = points.mapInPandas(costs, "factory_id bigint, start int, cost double").groupBy("factory_id", "start").agg(
        F.sum("cost").alias("cost")).collect()
    best: dict[int, tuple[float, int]] = {}
    for r in total:
        key = (r["cost"], r["start"])
        if r["factory_id"] not in best or key < best[r["factory_id"]]:
            best[r["factory_id"]] = key

    def label(batches):
        for pdf in batches:
            out = []
            for fid, g in pdf.groupby("factory_id"):
                lab, _ = _labels(g[cols].to_numpy(dtype=float), cur[int(fid)])
                s = best[int(fid)][1]
                out.append(pd.DataFrame({"id": g["id"].astype("int64").to_numpy(),
                                         "factory_id": np.full(len(g), int(fid), dtype="int64"),
                                         "cluster": lab[:, s].astype("int32")}))
            yield pd.concat(out) if out else pd.DataFrame({"id": [], "factory_id": [], "cluster": []})

    return points.mapInPandas(label, "id bigint, factory_id bigint, cluster int")
