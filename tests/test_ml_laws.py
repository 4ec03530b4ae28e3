"""Laws of the learned stages, checked on the tables and on small made-up inputs."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.operators.ml import anomaly, clusters, evaluation, features
from shopfloor.plans import ml
from shopfloor.sources.tables import Tables


@pytest.fixture(scope="module")
def feats(spark, root):
    return ml.defect_features_job(spark, root).persist()


def test_split_is_exact_and_depends_only_on_ids(spark, feats):
    split = features.stratified_split(feats).toPandas()
    sizes = split.groupby(["factory_id", "label"]).agg(n=("id", "size"), test=("split", lambda s: (s == "test").sum()))
    assert len(sizes) > 0
    assert all(row.test == math.ceil(0.2 * row.n) for row in sizes.itertuples())
    shuffled = features.stratified_split(feats.repartition(7).orderBy(F.rand(3))).toPandas()
    assert dict(zip(split.id, split.split)) == dict(zip(shuffled.id, shuffled.split))
    assert dict(zip(split.id, split.split)) != dict(zip(*features.stratified_split(feats, seed=7).toPandas()[
        ["id", "split"]].T.values))


def test_anomaly_flags_lowest_share(spark, root):
    got = ml.detect_anomalies_job(spark, root).toPandas()
    assert len(got) > 0 and got.score.between(-1, 0).all()
    for _, g in got.groupby("factory_id"):
        flagged, rest = g[g.is_anomaly], g[~g.is_anomaly]
        assert len(flagged) == math.ceil(0.08 * len(g))
        assert flagged.score.max() <= rest.score.min()


def test_isolation_forest_finds_planted_outliers(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        big = i % 50 == 0  # eight planted outliers with thousands of defects
        qd = 3000 + rng.random() * 100 if big else rng.random() * 5
        rows.append((i, 1, 1, dt.datetime(2024, 3, 30), dt.date(2024, 3, 30), qd, 1000.0, qd / 1000.0,
                     20 + rng.random(), 40 + rng.random()))
    window = spark.createDataFrame(rows, "id long, factory_id long, machine_id long, created_at timestamp_ntz, "
                                         "defect_date date, quantity_defective double, quantity_produced double, "
                                         "defect_rate double, temperature double, humidity double")
    got = anomaly.detect_anomalies(window).toPandas()
    planted = set(range(0, 400, 50))
    assert planted <= set(got[got.is_anomaly].id)


def test_kmeans_result_is_a_fixed_point(spark, root):
    t = Tables(spark, root)
    window = anomaly.anomaly_input(t.defect_records, t.production_records)
    labels = clusters.cluster_defects(window).toPandas()
    pts = clusters.clustering_input(window).toPandas().merge(labels, on=["id", "factory_id"])
    cols = [f"z_{c}" for c in clusters.FEATURES]
    for _, g in pts.groupby("factory_id"):
        centres = g.groupby("cluster")[cols].mean()
        x = g[cols].to_numpy()
        c = centres.to_numpy()
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        own = d[np.arange(len(x)), [list(centres.index).index(k) for k in g.cluster]]
        assert (own <= d.min(axis=1) + 1e-9).all()
        assert set(g.cluster) <= {0, 1, 2}


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(5)
    rows = [(1, i, rng.random() < 0.4, round(rng.random(), 1)) for i in range(60)]
    df = spark.createDataFrame([(f, i, int(y), p) for f, i, y, p in rows], "factory_id long, id long, label int, "
                                                                          "probability double")
    got = evaluation.roc_auc(df).collect()[0].roc_auc
    pos = [p for _, _, y, p in rows if y]
    neg = [p for _, _, y, p in rows if not y]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert got == round(wins / (len(pos) * len(neg)), 4)
