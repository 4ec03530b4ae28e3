"""Exact top-k search by inner product, in order of vector length.

Vectors are rotated onto the principal axes of the table and sorted by
descending length. The score of a pair is the product over the leading axes
plus a rest that, by Cauchy-Schwarz, is at most the product of both remaining
lengths. Pairs whose bound is below the query's k-th best score so far are
dropped, and a task ends once no query can gain from shorter vectors. All
others are scored in whole numbers.

Queries are worked off in blocks of a fixed size; each block is sent to all
tasks, which read their vectors once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import materialise, run_dir

QUERY_BLOCK = 8192
# The longest vectors, which give each query its first bound.
HEAD = 4096
SCALE = 256
RESULT = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Components times 256, rounded down, and the squared length. Vectors that are null or hold null or non-finite components are left out."""
    usable = F.col(vector_column).isNotNull() & F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(SCALE * x.cast("double")))
    rows = vectors.filter(F.coalesce(usable, F.lit(False)) & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("v"))
    return rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Right singular vectors of the table, the strongest first, from the sum of the partitions' Gram matrices."""

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            v = np.stack(batch["v"]).astype(float) if len(batch) else np.zeros((0, dimensions))
            total += v.T @ v
        yield pd.DataFrame({"row": range(dimensions), "sums": list(total)})

    sums = vectors.select("v").mapInPandas(gram, "row int, sums array<double>").select("row", F.posexplode("sums").alias("column", "x"))
    total = np.zeros((dimensions, dimensions))
    for r in sums.groupBy("row", "column").agg(F.sum("x").alias("x")).collect():
        total[r["row"], r["column"]] = r["x"]
    return np.linalg.eigh((total + total.T) / 2)[1][:, ::-1]


class QueryBlock:
    """A block of queries with the best scores found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.vectors, self.axes, self.k = ids, vectors, axes, k
        self.leading = max(1, vectors.shape[1] // 4)
        self.rotated, self.rest, self.length = self.split(vectors)
        self.bound = np.full(len(ids), -np.inf)

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leading rotated components, the length of the others, and the whole length."""
        turned = vectors @ self.axes
        return turned[:, : self.leading], np.linalg.norm(turned[:, self.leading :], axis=1), np.linalg.norm(vectors, axis=1)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of queries, ids and scores that may belong to the best; raises the bounds."""
        leading, rest, length = self.split(vectors)
        live = np.flatnonzero(self.length * length.max() * (1 + 1e-9) + 1e-3 >= self.bound)
        queries, found, scores = [], [], []
        for at in range(0, len(live), 512):
            rows = live[at : at + 512]
            most = self.rotated[rows] @ leading.T + np.outer(self.rest[rows], rest)
            open_queries = (most + np.abs(most) * 1e-9 + 1e-3 >= self.bound[rows, None]).any(axis=1)
            rows = rows[open_queries]
            if not len(rows):
                continue
            # Products of whole numbers below 2**53 are exact in floating point.
            exact = self.vectors[rows] @ vectors.T
            exact[self.ids[rows, None] == ids[None, :]] = -np.inf
            if len(ids) >= self.k:
                self.bound[rows] = np.maximum(self.bound[rows], np.partition(exact, -self.k, axis=1)[:, -self.k])
            q, v = np.nonzero((exact >= self.bound[rows, None]) & np.isfinite(exact))
            queries.append(rows[q])
            found.append(ids[v])
            scores.append(exact[q, v].astype(np.int64))
        none = np.empty(0, np.int64)
        return np.concatenate([none, *queries]), np.concatenate([none, *found]), np.concatenate([none, *scores])


def best_of(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    starts = np.searchsorted(queries, queries)
    keep = np.arange(len(queries)) - starts < k
    return queries[keep], ids[keep], scores[keep]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself left out.

    ``queries`` and ``vectors`` have the same columns. Components count as
    whole 256ths. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller id, and a query with fewer than
    ``k`` candidates returns all of them. Vectors that are null, or hold null or
    non-finite components, take no part. Vectors must be of one length. Rows
    that repeat an id count once. Without queries or vectors the result is empty.
    """
    spark = vectors.sparkSession
    table = materialise(whole_vectors(vectors, id_column, vector_column).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id"), "vector-search")
    asked = materialise(whole_vectors(queries, id_column, vector_column).dropDuplicates(["vec_id"]), "vector-search")
    n, first = asked.count(), table.first()
    if not n or first is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    axes = principal_axes(table, len(first["v"]))
    head = table.orderBy(F.desc("length"), "vec_id").limit(HEAD).toPandas().drop_duplicates("vec_id")
    blocks = -(-n // QUERY_BLOCK)
    found = f"{run_dir(spark, 'vector-search')}/found"
    for number in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
        if not len(rows):
            continue
        block = QueryBlock(rows["vec_id"].to_numpy(), np.stack(rows["v"]).astype(float), axes, k)
        block.search(head["vec_id"].to_numpy(), np.stack(head["v"]).astype(float))
        table.select("vec_id", "v").mapInPandas(scan(block, k), RESULT).write.mode("append").parquet(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(RESULT).parquet(found).distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def scan(block: QueryBlock, k: int):
    """A task: its vectors, longest first, against one block of queries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = (np.empty(0, np.int64),) * 3
        for batch in batches:
            for part in (batch[at : at + 2048] for at in range(0, len(batch), 2048)):
                part = part.drop_duplicates("vec_id")
                new = block.search(part["vec_id"].to_numpy(), np.stack(part["v"]).astype(float))
                queries, ids, scores = (np.concatenate(x) for x in zip(best, new))
                once = np.unique(np.stack([queries, ids, scores]), axis=1)
                best = best_of(*once, k)
        queries, ids, scores = best
        keep = scores >= block.bound[queries]
        yield pd.DataFrame({"query_id": block.ids[queries[keep]], "vec_id": ids[keep], "score": scores[keep]})

    return run
