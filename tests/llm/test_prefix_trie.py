"""Prefix tries against dictionaries of all openings."""

import random
from collections import Counter, defaultdict

import pytest

from shopfloor.llm.prefix_trie import median_first, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def openings(rows, ids=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *ids}}
    members = defaultdict(list)
    for c, s in said.items():
        for d in range(len(s) + 1):
            members[s[:d]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].split()) if p else 0
    nodes = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}
    return nodes, {(c, min(members[s]), len(s)) for c, s in said.items()}


def made_up_chats(n):
    """Chats whose turns are drawn from a few made-up sentences; many are equal, and one is long."""
    draw = random.Random(7)
    rows = []
    for conv in range(n):
        same = conv % 3 == 0
        for turn in range(4 if same else draw.randrange(1, 7)):
            text = "hello there" if same else draw.choice(["yes", "no", "tell me more", None, ""])
            rows.append((conv, turn, ["user", None][turn % 2], text))
    rows += [(n, turn, "user", "again and again") for turn in range(300)] + [(n + 1, turn, "user", "again and again") for turn in range(299)]
    return rows


@pytest.mark.parametrize("shard_turns", [3, 40, 50_000])
def test_equals_a_dictionary_of_openings(spark, shard_turns):
    rows = made_up_chats(150)
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), shard_turns=shard_turns)
    want_nodes, want_ends = openings(rows)
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(want_nodes) and set(found) == want_nodes
    assert {tuple(r) for r in ends.collect()} == want_ends


def test_conversations_without_turns_and_null_ids(spark):
    rows = [(5, None, "user", "first"), (5, 1, None, None), (None, 1, "user", "lost")]
    ids = spark.createDataFrame([(5,), (2,), (2,), (None,)], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    want_nodes, want_ends = openings(rows[:2], [2, 5])
    assert {tuple(r) for r in nodes.collect()} == want_nodes
    assert {tuple(r) for r in ends.collect()} == want_ends


def test_empty_table(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0


def test_median_first_gives_every_place_once():
    assert sorted(median_first(10)) == list(range(10)) and next(median_first(9)) == 4 and not list(median_first(0))
