"""Forests of binary trees in numpy, for use inside tasks.

All trees of a forest share one table of nodes: node ``t`` is the root of tree
``t``, and ``left`` is the first of two neighbouring children. A row goes to the
second child if its feature reaches the threshold.
"""

from __future__ import annotations

import numpy as np

# Pairs of a row and a tree that are followed at once.
PAIRS = 16_384
BINS = 64
# Rows of all trees that are grown at once, few enough for a processor's cache.
GROWN = 80_000
# Where the count of positive rows begins in a sum that counts both classes.
UPPER = 26


def mean_over_trees(x: np.ndarray, trees: int, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mean over all trees of the ``value`` of the leaf that each row ends in.

    Thresholds are numbered per feature and each value of a row is replaced by how many it reaches, so that a node fits in
    one number: its first child, its threshold and its feature. Leaves lead to themselves.
    """
    feature, left = np.asarray(feature, np.int64), np.asarray(left, np.int64)
    cut, reached = np.full(len(feature), 0xFFFFFF), np.zeros(x.shape, np.int64)
    for f in range(x.shape[1]):
        here = feature == f
        cuts, cut[here] = np.unique(np.asarray(threshold)[here], return_inverse=True)
        reached[:, f] = np.where(np.isnan(x[:, f]), 0, np.searchsorted(cuts, x[:, f], side="right"))
    node = np.where(feature >= 0, left, np.arange(len(feature))) << 32 | cut << 8 | np.maximum(feature, 0)
    depth, level = 0, np.arange(trees)
    while len(level := level[feature[level] >= 0]):
        depth, level = depth + 1, np.concatenate([left[level], left[level] + 1])
    out, some = np.empty(len(x)), max(1, PAIRS // trees)
    for at in range(0, len(x), some):
        rows = reached[at : at + some]
        first = np.arange(len(rows))[:, None] * x.shape[1]
        place = np.tile(np.arange(trees), (len(rows), 1))
        for _ in range(depth):
            now = node.take(place, mode="clip")
            place = (now >> 32) + (rows.take(first + (now & 0xFF), mode="clip") > (now >> 8 & 0xFFFFFF))
        out[at : at + some] = np.asarray(value).take(place, mode="clip").mean(axis=1)
    return out


def bin_edges(column: np.ndarray) -> np.ndarray:
    """Up to ``BINS - 1`` rising thresholds that divide the values evenly; none for a constant column."""
    return np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))[1:]


def best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, drawn: np.ndarray, positive: np.ndarray, least: int, tried: np.ndarray):
    """The feature and bin that lower each node's Gini impurity most, and by how much.

    ``node`` (from 0) and ``drawn``, how often a row was drawn, belong to the rows of ``bins``; ``positive`` is ``drawn`` for
    positive rows and 0 for others. ``least`` is the number of rows that a child must have, and ``tried`` marks the features
    that each node may use, equally many for all.
    """
    draw = 2 * np.asarray(drawn, np.int64) + (positive > 0)
    size, total = np.bincount(node, minlength=nodes), np.bincount(node, both_classes(draw), nodes).astype(np.int64)
    number, divided = divisible(size, total, least)
    rows = np.flatnonzero(number[node] >= 0)
    by, at, gain = np.zeros(nodes, int), np.zeros(nodes, int), np.zeros(nodes)
    if len(rows):
        features = np.nonzero(tried[divided])[1].reshape(len(divided), -1)
        by[divided], at[divided], gain[divided], _, _ = split_nodes(
            bins.ravel(), rows * bins.shape[1], number[node[rows]], draw[rows], size[divided], total[divided], least, features, (1.0, 1.0))
    return by, at, gain


def both_classes(draw: np.ndarray) -> np.ndarray:
    """How often rows were drawn, with positive rows counted in the upper bits, so that one sum counts both classes.

    ``draw`` is twice the number of times, plus the label.
    """
    code = np.arange(int(draw.max(initial=0)) + 1)
    return (code >> 1 << np.where(code & 1, UPPER, 0)).take(draw, mode="clip")


def by_class(total: np.ndarray, balance: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The weight of the positive rows and of all rows in sums of ``both_classes``."""
    hits = balance[1] * (total >> UPPER)
    return hits, hits + balance[0] * (total & ((1 << UPPER) - 1))


def divisible(size: np.ndarray, total: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """A new number for each node that can be split, -1 for others, and the nodes that can."""
    found = np.flatnonzero((size >= 2 * least) & (total >> UPPER > 0) & (total & ((1 << UPPER) - 1) > 0))
    number = np.full(len(size), -1)
    number[found] = np.arange(len(found))
    return number, found


def split_nodes(bins: np.ndarray, row: np.ndarray, node: np.ndarray, draw: np.ndarray, size: np.ndarray, total: np.ndarray, least: int,
                features: np.ndarray, balance: tuple[float, float]):
    """The best feature and bin of nodes that can be split, the gain, and the size and total of the first child.

    ``row`` is where each row begins in the flat ``bins``. For each feature, rows and draws are counted per node and bin;
    running sums over the bins that have rows then hold what lies on the left of every possible split.
    """
    nodes = len(size)
    by, at, gain, left_size, left_total = np.zeros(nodes, int), np.zeros(nodes, int), np.zeros(nodes), np.zeros(nodes, int), np.zeros(nodes, int)
    begin, before = np.cumsum(size) - size, np.cumsum(total) - total
    own, counts = node * BINS, both_classes(draw).astype(float)

    def purity(part: np.ndarray) -> np.ndarray:
        hits, weight = by_class(part, balance)
        return hits * hits / weight

    whole = purity(total)
    for feature in features.T:
        key = own + bins.take(row + feature.take(node, mode="clip"), mode="clip")
        rows = np.bincount(key, minlength=nodes * BINS)
        place = np.flatnonzero(rows)
        owner = place // BINS
        first_rows = rows.take(place, mode="clip").cumsum() - begin.take(owner, mode="clip")
        running = np.bincount(key, counts, nodes * BINS).take(place, mode="clip").astype(np.int64).cumsum()
        possible = np.flatnonzero((first_rows >= least) & (size.take(owner, mode="clip") - first_rows >= least))
        if not len(possible):
            continue
        place, owner, first_rows, running = (a.take(possible, mode="clip") for a in (place, owner, first_rows, running))
        left = running - before.take(owner, mode="clip")
        found = purity(left) + purity(total.take(owner, mode="clip") - left)
        # The lowest bits of each number give way to its place, so that the largest of a node tells where it stands.
        lowest = (1 << len(found).bit_length()) - 1
        ranked = (found.view(np.int64) | lowest) - np.arange(len(found))
        starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        first = lowest - (np.maximum.reduceat(ranked, starts) & lowest)
        its = owner[first]
        gained = 2 * (found[first] - whole[its])
        better = gained > gain[its]
        first, its = first[better], its[better]
        by[its], at[its], gain[its] = feature[its], place[first] & (BINS - 1), gained[better]
        left_size[its], left_total[its] = first_rows[first], left[first]
    return by, at, gain, left_size, left_total


def grow_classifier(x: np.ndarray, label: np.ndarray, trees: int, depth: int, least: int, rng: np.random.Generator):
    """Grow ``trees`` classification trees, each on as many rows as there are, drawn with replacement.

    Both classes weigh the same. Every node tries as many random features as the root of their number.
    Returns the node table, whose value is the share of positive weight, and the gain of each feature.
    """
    edges = [bin_edges(c) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)], axis=1).astype(np.uint8)
    cuts = np.zeros((x.shape[1], BINS))
    for f, e in enumerate(edges):
        cuts[f, : len(e)] = e
    some, tables, gains = max(1, GROWN // len(x)), [], np.zeros(x.shape[1])
    for begin in range(0, trees, some):
        table, gain = _grow_together(bins, cuts, label, min(some, trees - begin), depth, least, rng)
        tables.append(table)
        gains += gain
    return _one_table(tables, trees, some), gains


def _one_table(tables: list, trees: int, some: int) -> tuple:
    """The node tables of ``some`` trees each (the last may have fewer) as one, with all roots in front."""
    roots, others, behind = [], [], trees
    for k, (feature, threshold, left, value) in enumerate(tables):
        n = min(some, trees - k * some)
        table = feature.astype(np.int32), threshold, np.where(left < 0, left, left - n + behind).astype(np.int32), value
        roots.append([c[:n] for c in table])
        others.append([c[n:] for c in table])
        behind += len(feature) - n
    return tuple(np.concatenate(c) for c in zip(*roots, *others))


def _grow_together(bins: np.ndarray, cuts: np.ndarray, label: np.ndarray, trees: int, depth: int, least: int, rng: np.random.Generator):
    """Grow some trees together, level by level; ``cuts`` has the thresholds between the ``bins`` of each feature."""
    n, width = bins.shape
    bins, some = bins.ravel(), max(1, int(np.sqrt(width)))
    balance = tuple(n / (2 * np.maximum(np.bincount(label, minlength=2), 1)))
    drawn = np.bincount((rng.integers(0, n, (trees, n)) + np.arange(trees)[:, None] * n).ravel(), minlength=trees * n)
    pairs = np.flatnonzero(drawn)
    node, row = np.divmod(pairs, n)
    draw, row = 2 * drawn[pairs] + label[row], row * width
    size, total = np.bincount(node, minlength=trees), np.bincount(node, both_classes(draw), trees).astype(np.int64)
    feature, threshold, left, value, gains, first = [], [], [], [], np.zeros(width), 0
    for level in range(depth + 1):
        count = len(size)
        hits, weight = by_class(total, balance)
        value.append(hits / weight)
        by, at, gain, left_size, left_total = (np.zeros(count, kind) for kind in (int, int, float, int, int))
        number, divided = divisible(size, total, least)
        if level < depth and len(divided):
            # Rows in leaves are left behind.
            node = number.take(node, mode="clip")
            going = np.flatnonzero(node >= 0)
            node, row, draw = (a.take(going, mode="clip") for a in (node, row, draw))
            tried = np.sort(rng.random((len(divided), width)).argsort(axis=1)[:, :some], axis=1)
            by[divided], at[divided], gain[divided], left_size[divided], left_total[divided] = split_nodes(
                bins, row, node, draw, size[divided], total[divided], least, tried, balance)
        splits = gain > 1e-9
        gains += np.bincount(by, np.where(splits, gain, 0), width)
        children = 2 * (np.cumsum(splits) - 1)
        feature.append(np.where(splits, by, -1))
        threshold.append(cuts[by, at])
        left.append(np.where(splits, first + count + children, -1))
        first += count
        if not splits.any():
            break
        if not splits[divided].all():
            going = np.flatnonzero(splits[divided].take(node, mode="clip"))
            node, row, draw = (a.take(going, mode="clip") for a in (node, row, draw))
        second = bins.take(row + by[divided].take(node, mode="clip"), mode="clip") > at[divided].astype(np.uint8).take(node, mode="clip")
        node = children[divided].take(node, mode="clip") + second
        size = np.stack([left_size, size - left_size], axis=1)[splits].ravel()
        total = np.stack([left_total, total - left_total], axis=1)[splits].ravel()
    return tuple(np.concatenate(c) for c in (feature, threshold, left, value)), gains


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the labels, as points to interpolate between."""
    points, place = np.unique(score, return_inverse=True)
    pools = []  # weight, mean and number of points of each pool
    for w, s in zip(np.bincount(place), np.bincount(place, label)):
        pools.append((float(w), s / w, 1))
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            (w2, m2, n2), (w1, m1, n1) = pools.pop(), pools.pop()
            pools.append((w1 + w2, (w1 * m1 + w2 * m2) / (w1 + w2), n1 + n2))
    return points, np.repeat([m for _, m, _ in pools], [n for _, _, n in pools])
