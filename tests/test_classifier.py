"""All factories' classifiers from one run, on made-up defects whose label the machine decides."""

import random
import tracemalloc

import numpy as np
import pytest

from shopfloor.operators.ml import trees

COLUMNS = ("id long, factory_id long, label int, temperature double, humidity double, quantity_produced double, quantity_defective double, defect_rate double, "
           "defect_rate_log double, heat_index double, machine_code string, shift string, operator string, material_batch string, defect_code string")
LIGHT = {"trees": 30, "depth": 12, "least": 5}


def made_up(sizes):
    """Per factory: its number of defects. Negative: all of one class."""
    draw, rows = random.Random(4), []
    for factory, n in sizes.items():
        for _ in range(abs(n)):
            machine = draw.randrange(20)
            label = 1 if n < 0 else int(machine % 3 == 0)
            t = draw.random() * 40
            rows.append((len(rows), factory, label, t, 50.0, 100.0, float(label), 0.0, 0.0, t, f"M-{machine}", "night", str(draw.randrange(9)), None, "SCR"))
    return rows


def test_isotonic_equals_its_definition():
    rng = np.random.default_rng(3)
    score, label = rng.integers(0, 15, 60) / 10, rng.integers(0, 2, 60)
    points, level = trees.isotonic(score, label)
    mean = lambda a, b: label[(score >= points[a]) & (score <= points[b])].mean()
    want = [max(min(mean(a, b) for b in range(k, len(points))) for a in range(k + 1)) for k in range(len(points))]
    assert level == pytest.approx(want)


def test_best_split_equals_a_search_of_all():
    rng = np.random.default_rng(8)
    bins, node, label = rng.integers(0, 6, (80, 3)), rng.integers(0, 3, 80), rng.integers(0, 2, 80)
    by, at, gain = trees.best_splits(bins, node, 3, np.ones(80), label.astype(float), 4, np.ones((3, 3), bool))

    def impurity(y):
        return 2 * y.sum() * (len(y) - y.sum()) / max(len(y), 1)

    for k in range(3):
        x, y = bins[node == k], label[node == k]
        gains = {(f, b): impurity(y) - impurity(y[x[:, f] <= b]) - impurity(y[x[:, f] > b])
                 for f in range(3) for b in range(6) if min((x[:, f] <= b).sum(), (x[:, f] > b).sum()) >= 4}
        assert gain[k] == pytest.approx(max(gains.values())) == gains[by[k], at[k]]


def test_a_split_weighs_draws_and_counts_rows():
    # Row 0 was drawn nine times. It alone would make the purest child, but a child needs two rows.
    bins, drawn, label = np.array([[0], [10], [40], [63], [63]]), np.array([9, 1, 1, 1, 1]), np.array([1, 0, 1, 0, 0])
    by, at, gain = trees.best_splits(bins, np.zeros(5, int), 1, drawn, drawn * label, 2, np.ones((1, 1), bool))
    before, left, right = 2 * 10 * 3 / 13, 2 * 10 * 1 / 11, 0
    assert (by[0], at[0]) == (0, 40) and gain[0] == pytest.approx(before - left - right)


def test_small_nodes_take_little_memory():
    rng, nodes = np.random.default_rng(5), 4000
    node = np.repeat(np.arange(nodes), 12)
    bins, label = rng.integers(0, trees.BINS, (len(node), 9)), rng.integers(0, 2, len(node)).astype(float)
    tried = np.tile(np.arange(9) < 3, (nodes, 1))
    tracemalloc.start()
    trees.best_splits(bins, node, nodes, np.ones(len(node)), label, 5, tried)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000


def test_trees_grown_in_turns_make_one_forest(monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 9, (300, 4)).astype(float)
    label = (x[:, 0] + x[:, 2] > 8).astype(int)
    monkeypatch.setattr(trees, "GROWN", 1000)
    (feature, threshold, left, value), gains = trees.grow_classifier(x, label, 8, 6, 5, np.random.default_rng(1))
    inner = np.flatnonzero(feature >= 0)
    assert sorted([*range(8), *left[inner], *left[inner] + 1]) == list(range(len(feature)))
    score = trees.mean_over_trees(x, 8, feature, threshold, left, value)
    assert score[label == 1].mean() > score[label == 0].mean() + 0.5 and gains.argsort()[2:].tolist() in ([0, 2], [2, 0])
