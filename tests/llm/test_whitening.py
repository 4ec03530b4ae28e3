"""Whitened vectors against a plain covariance of small tables."""

import numpy as np
import pytest

from shopfloor.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


def expected(rows, weigh_copies):
    x = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:4]
    return n, ((n * x - sums) ** 2).sum(axis=1), np.abs((x - sums / n) @ axes[:, order]) / np.sqrt(values[order]), values[order] / values.sum()


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_a_plain_covariance(spark, weigh_copies):
    rng = np.random.default_rng(5)
    drawn = (rng.normal(size=(40, 6)) * [5, 3, 2, 1, 0.5, 0.2]).tolist()
    rows = [(k, drawn[k % 40 if k < 60 else 0]) for k in range(200)]  # one vector makes up most rows
    broken = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    found = whiten(spark.createDataFrame(rows + broken, SCHEMA).repartition(3), weigh_copies=weigh_copies).collect()
    n, deviation, white, shares = expected(rows, weigh_copies)
    assert len(found) == 4 * len(rows)
    for r in found:
        assert r.n == n and int(r.deviation) == deviation[r.vec_id]
        assert abs(r.whitened) == pytest.approx(white[r.vec_id][r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(shares[r.component - 1]) and r.identity_error < 1e-9


def test_exact_deviation_of_large_components(spark):
    rows = [(1, [3e9, -1e9]), (2, [-2e9, 4e9]), (3, [1e9, 1e9])]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = {k: [int(256 * c) for c in v] for k, v in rows}
    sums = [sum(v[d] for v in x.values()) for d in range(2)]
    assert found == {k: sum((3 * v[d] - sums[d]) ** 2 for d in range(2)) for k, v in x.items()}


def test_degenerate_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], SCHEMA)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.n == 1 and r.deviation == 0 for r in same)


def test_other_columns_do_not_clash(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], "a", 5), (2, [0.0, 1.5], "b", 6)], "vec_id long, embedding array<float>, key string, v int")
    assert whiten(rows).count() == 4
