"""The trie of conversation prefixes: which openings conversations share, and what a cache of them saves.

Turns are numbered through a dictionary of the distinct ones, so a conversation
is a list of whole numbers. Equal conversations are grouped, and the distinct
ones are range-sorted and cut into shards of a fixed number of turns. Each shard
is read into a ternary search tree, median first, which keeps it balanced, and
summed from the leaves up without recursion.

All conversations with one opening stand next to each other in the sorted order.
So a node is complete in its shard unless its opening also begins the next
shard's first conversation or the last shard's last one. Only such boundary nodes
are merged across shards, by adding up: a node's own words and its place as a
child count in the first shard that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.spread import spread_join
from shopfloor.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
# Turns that a shard holds; its tree is built in one piece.
SHARD_TURNS = 50_000
PARTS = """node binary, parent binary, parent_first long, first long, depth long, n_convs long, n_children long,
           n_leaves long, saved_tokens long, ending binary"""


class TernaryTree:
    """Sequences of turn codes; node 0 is the empty opening. Nodes are numbered parents first."""

    def __init__(self):
        self.code, self.words, self.parent, self.depth = [None], [0], [-1], [0]
        self.low, self.same, self.high = [0], [0], [0]
        self.members, self.first, self.ending = [0], [None], [None]

    def child(self, node: int, code: int, words: int) -> int:
        """The child of ``node`` for ``code``, made if missing. Children of a node form a binary tree under ``same``."""
        links, at = self.same, node
        while links[at]:
            at = links[at]
            if code == self.code[at]:
                return at
            links = self.low if code < self.code[at] else self.high
        links[at] = len(self.code)
        for column, value in ((self.code, code), (self.words, words), (self.parent, node), (self.depth, self.depth[node] + 1), (self.low, 0),
                              (self.same, 0), (self.high, 0), (self.members, 0), (self.first, None), (self.ending, None)):
            column.append(value)
        return links[at]

    def insert(self, codes, words, members: int, first: int, ending: bytes) -> int:
        """Add a sequence that ``members`` conversations share, the smallest of them ``first``; returns its last node."""
        node = 0
        for depth in range(len(codes) + 1):
            self.members[node] += members
            self.first[node] = first if self.first[node] is None else min(first, self.first[node])
            if depth < len(codes):
                node = self.child(node, codes[depth], words[depth])
        self.ending[node] = ending
        return node


def median_first(n: int) -> Iterator[int]:
    """0 to ``n - 1``, the middle first, then the middles of both halves, and so on."""
    ranges = [(0, n)] if n else []
    for begin, end in ranges:
        middle = (begin + end) // 2
        yield middle
        ranges += [r for r in ((begin, middle), (middle + 1, end)) if r[0] < r[1]]


def shared_length(a, b) -> int:
    """Number of leading codes that two sequences share; -1 if there is no other sequence."""
    if a is None or b is None:
        return -1
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


def shard_nodes(rows: pd.DataFrame, before, after) -> pd.DataFrame:
    """The nodes of one sorted shard, between the last sequence before it and the first after it."""
    tree = TernaryTree()
    codes, words = [c.tolist() for c in rows["codes"]], [w.tolist() for w in rows["words"]]
    members, firsts, keys = rows["members"].tolist(), rows["first"].tolist(), rows["key"].tolist()
    tips = [0] * len(codes)
    for k in median_first(len(codes)):
        tips[k] = tree.insert(codes[k], words[k], members[k], firsts[k], keys[k])
    open_before, open_after = shared_length(codes[0], before), shared_length(codes[-1], after)

    # Boundary nodes have a key, the digest of their opening.
    boundary, earlier = {}, set()
    for k, shared, is_earlier in ((0, open_before, True), (-1, open_after, False)):
        path, node = [], tips[k]
        while node >= 0:
            path.append(node)
            node = tree.parent[node]
        opening = xxhash.xxh3_128()
        for depth, node in enumerate(path[::-1][: shared + 1]):
            opening.update(b"" if not depth else tree.code[node].to_bytes(8, "little", signed=True))
            boundary[node] = opening.digest()
            if is_earlier:
                earlier.add(node)

    n = len(tree.code)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    goes_on = tips[-1] if after is not None and open_after == len(codes[-1]) else -1
    for node in range(n - 1, -1, -1):
        if not tree.same[node] and node != goes_on:
            leaves[node] += 1
        counted_before = node in earlier
        saved[node] += (tree.members[node] - (not counted_before)) * tree.words[node]
        if node:
            up = tree.parent[node]
            children[up] += not counted_before
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    out = [(boundary.get(k), boundary.get(tree.parent[k]), None if k == 0 or tree.parent[k] in boundary else tree.first[tree.parent[k]],
            tree.first[k], tree.depth[k], tree.members[k], children[k], leaves[k], saved[k], tree.ending[k]) for k in range(n)]
    found = pd.DataFrame(out, columns=["node", "parent", "parent_first", "first", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"])
    return found.astype({"parent_first": "Int64"})


def turn_sequences(turns: DataFrame, conversations: DataFrame | None, columns: tuple[str, str, str, str]) -> DataFrame:
    """``conv``, its turns' ``codes`` and ``words`` in order, and ``key``, a digest of the codes."""
    conv, turn, role, text = (F.col(c) for c in columns)
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    t = turns.filter(conv.isNotNull()).select(conv.cast("long").alias("conv"), turn.alias("turn"), said.alias("said"),
                                              F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    t = materialise(t, "prefix-trie")
    dictionary = t.groupBy("said").agg(F.min("words").alias("words"), F.count(F.lit(1)).alias("uses"))
    dictionary = materialise(dictionary.withColumn("code", F.monotonically_increasing_id()), "prefix-trie")
    coded = spread_join(t.select("conv", "turn", "said"), dictionary, "said", "uses", "conv")
    # Sorting puts nulls first.
    listed = coded.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", F.xxhash64("said").alias("tie"), "code", "words"))).alias("t"))
    if conversations is not None:
        ids = conversations.select(F.col(columns[0]).cast("long").alias("conv")).filter("conv is not null")
        listed = ids.union(t.select("conv")).distinct().join(listed, "conv", "left")
    codes = F.coalesce(F.transform("t", lambda x: x["code"]), F.array().cast("array<long>"))
    s = listed.select("conv", codes.alias("codes"), F.coalesce(F.transform("t", lambda x: x["words"]), F.array().cast("array<long>")).alias("words"))
    return materialise(s.withColumn("key", F.unhex(F.sha2(F.array_join("codes", ","), 256))), "prefix-trie")


def sorted_shards(distinct: DataFrame, shard_turns: int) -> DataFrame:
    """``distinct`` in the order of ``codes``, cut into numbered shards of about ``shard_turns`` turns."""
    turns = distinct.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    parts = max(2, -(-turns // shard_turns))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            numbers = []
            for codes in batch["codes"]:
                if size >= shard_turns:
                    shard, size = shard + 1, 0
                numbers.append(shard)
                size += len(codes) + 1
            yield batch.assign(shard=numbers)

    ordered = distinct.repartitionByRange(parts, "codes").sortWithinPartitions("codes")
    return materialise(ordered.mapInPandas(cut, "key binary, codes array<long>, words array<long>, members long, first long, shard long"), "prefix-trie")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text", shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """All openings that conversations share, and where each conversation ends.

    ``turns`` has one row per turn; ``conversations`` may name ids that have no
    turns. A node is a distinct sequence of first turns (role and text), from
    the empty one. The first result has a row per node: ``conv_id`` (its smallest
    conversation, which with ``depth`` identifies it), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (words that a
    cache of openings need not read again, in the node's subtree). The second has
    a row per conversation: its id (``member``) and the node that it ends in.

    Turns are ordered by ``turn``, null first; those that share a number by
    digest. A null role or text is empty, and rows that repeat are turns that
    repeat. Rows with a null conversation id belong to no conversation and are
    left out. Without conversations both results are empty. The codes of one
    conversation, 16 bytes a turn, must fit in a task.
    """
    sequences = turn_sequences(turns, conversations, (id_column, turn_column, role_column, text_column))
    distinct = sequences.groupBy("key", "codes", "words").agg(F.count(F.lit(1)).alias("members"), F.min("conv").alias("first"))
    shards = sorted_shards(distinct, shard_turns)

    # One row per shard.
    order = Window.orderBy("shard")
    ends = shards.groupBy("shard").agg(F.min("codes").alias("head"), F.max("codes").alias("tail"))
    ends = ends.select("shard", F.lag("tail").over(order).alias("before"), F.lead("head").over(order).alias("after"))

    def build(rows: pd.DataFrame, neighbours: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[sorted(range(len(rows)), key=[c.tolist() for c in rows["codes"]].__getitem__)]
        return shard_nodes(rows, neighbours["before"].iloc[0], neighbours["after"].iloc[0])

    parts = materialise(shards.groupBy("shard").cogroup(ends.groupBy("shard")).applyInPandas(build, PARTS), "prefix-trie")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.filter("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("parent_first").alias("parent_first"), F.min("first").alias("first"), F.first("depth").alias("depth"), *sums, F.max("ending").alias("ending"))
    merged = materialise(merged, "prefix-trie")
    nodes = parts.filter("node is null").unionByName(merged)
    # As many rows look up a boundary node as it has children.
    parents = merged.select(F.col("node").alias("parent"), F.col("first").alias("found"), "n_children").withColumnRenamed("n_children", "lookups")
    below = spread_join(nodes.filter("parent is not null"), parents, "parent", "lookups", "first").withColumn("parent_first", F.col("found"))
    nodes = materialise(nodes.filter("parent is null").unionByName(below.drop("found")), "prefix-trie")

    tips = nodes.filter("ending is not null").select(F.col("ending").alias("key"), "first", "depth")
    tips = materialise(tips.join(sequences.groupBy("key").agg(F.count(F.lit(1)).alias("members")), "key"), "prefix-trie")
    ended = spread_join(sequences.select("conv", "key"), tips, "key", "members", "conv")
    return (nodes.select(F.col("first").alias("conv_id"), "depth", F.col("parent_first").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"),
            ended.select(F.col("conv").alias("member"), F.col("first").alias("conv_id"), "depth"))
