"""How the rows of a factory reach its isolation forest."""

import random

import numpy as np

from shopfloor.operators.ml import anomaly


def test_rows_move_once_and_sharing_them_changes_no_score(spark, monkeypatch):
    draw = random.Random(2)
    rows = [(i, 1 if i < 40 else 2, *(draw.random() for _ in anomaly.FEATURES)) for i in range(500)]
    window = spark.createDataFrame(rows, "id long, factory_id long, " + ", ".join(f"{c} double" for c in anomaly.FEATURES))
    scored = anomaly.isolation_scores(window, trees=20)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "CoGroup" not in plan
    scores = {r.id: r.score for r in scored.collect()}
    assert len(scores) == len(rows)
    monkeypatch.setattr(anomaly, "ROWS_PER_TASK", 100)
    assert {r.id: r.score for r in anomaly.isolation_scores(window, trees=20).collect()} == scores


def test_leaves_tell_how_far_their_rows_are_from_the_root():
    rng = np.random.default_rng(4)
    x, tree = rng.integers(0, 6, (600, 3)).astype(float), rng.integers(0, 5, 600)
    feature, threshold, left, length = anomaly.grow_forest(x, tree, 5, 4, rng)
    ends, depth = tree.copy(), np.zeros(600, int)
    while (inner := feature[ends] >= 0).any():
        at = ends[inner]
        ends[inner], depth[inner] = left[at] + (x[inner, feature[at]] >= threshold[at]), depth[inner] + 1
    assert depth.max() == 4
    for leaf in np.unique(ends):
        here = ends == leaf
        assert len(set(tree[here])) == 1 and length[leaf] == depth[here][0] + anomaly.average_path(here.sum())
        assert depth[here][0] == 4 or len(np.unique(x[here], axis=0)) == 1
