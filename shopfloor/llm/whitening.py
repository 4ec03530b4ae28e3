"""Whitening of vectors by a covariance in which equal vectors weigh as one, or as many as they are.

Components count as whole 256ths, so equal vectors are exactly equal and are
grouped first. Sums, covariance and projection run over the distinct vectors,
each with its weight; every vector is whitened once and its result is joined
back to all rows that hold it.

The covariance is a sum of products of centred blocks, one per task. Only sums
as large as the vectors are wide reach the driver, which finds the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.spread import spread_join
from shopfloor.session import materialise

SCALE = 256
# Tasks that each hold one sum of products, whatever the number of vectors.
SUM_TASKS = 512
# Eigenvalues below this part of the whole variance are rounding errors.
LEAST_SHARE = 1e-13


def whole_rows(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``v`` (components times 256, rounded down) and ``key`` (digest of ``v``) of every usable row."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & (F.size(vector_column) > 0)
    whole = F.transform(vector_column, lambda x: F.floor(SCALE * x.cast("double")))
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_column).alias("id"), whole.alias("v"))
    return rows.withColumn("key", F.unhex(F.md5(F.array_join("v", ","))))


def summed(fit: DataFrame, column: str, of_block: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of_block(vectors, weights)``, a matrix, over all blocks of ``fit``."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for rows in (batch[at : at + 4096] for at in range(0, len(batch), 4096)):
                total = total + of_block(np.stack(rows[column]), rows["weight"].to_numpy())
        if not np.isscalar(total):
            yield pd.DataFrame({"row": range(len(total)), "part": TaskContext.get().partitionId(), "sums": list(total)})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that reruns round alike.
        return pd.DataFrame({"row": rows["row"][:1], "sums": [np.sum(np.stack(rows.sort_values("part")["sums"]), axis=0)]})

    parts = fit.select(column, "weight").coalesce(SUM_TASKS).mapInPandas(add, f"row int, part int, sums array<{kind}>")
    rows = parts.groupBy("row").applyInPandas(merge, f"row int, sums array<{kind}>").toPandas().sort_values("row")
    return np.stack(rows["sums"])


def covariance(fit: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance with divisor ``n``, centred before multiplying."""

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return (centred * weights[:, None]).T @ centred

    return summed(fit, column, products, "double") / n


def principal_components(cov: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns, each with its largest entry positive."""
    values, axes = np.linalg.eigh((cov + cov.T) / 2)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return values, axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])


def squared_deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Sum over the dimensions of ``(n * x - sums) ** 2`` for every vector, in exact whole numbers."""
    most = float(np.abs(vectors).max(initial=1)) * vectors.shape[1]
    if most * max(float(np.abs(sums).max()), most) >= 2.0**62:
        vectors, sums = vectors.astype(object), sums.astype(object)
    squares, products = (vectors * vectors).sum(axis=1), vectors @ sums
    rest = sum(int(s) ** 2 for s in sums)
    return [n * n * int(a) - 2 * n * int(b) + rest for a, b in zip(squares, products)]


def whiten(vectors: DataFrame, components: int = 4, weigh_copies: bool = False, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every vector on the leading principal components, scaled to unit variance.

    Returns one row per input row and component: the id, ``component`` (from 1,
    by falling variance), ``n`` (weight of all vectors in the fit), ``deviation``
    (decimal: squared distance from the mean times ``n`` squared, exact),
    ``whitened``, ``explained`` (the component's part of the whole variance) and
    ``identity_error`` (how far the covariance of what is returned is from the
    identity, at its worst entry).

    Equal vectors weigh as one in the fit, or each with ``weigh_copies``. Rows
    whose vector is null, empty, or holds null or non-finite components are left
    out; all vectors must be of one length. Rows that repeat are all returned,
    those with a null id too. A component without variance, as with a single
    distinct vector, has a null ``whitened``. Vectors with fewer dimensions than
    ``components`` have as many components as dimensions. An empty table gives
    an empty result.
    """
    rows = materialise(whole_rows(vectors, id_column, vector_column), "whitening")
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    fit = materialise(rows.groupBy("key", "v").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight), "whitening")
    n = fit.agg(F.sum("weight")).first()[0]
    if not n:
        kinds = {"component": "int", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}
        return rows.select(F.col("id").alias(id_column), *(F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()))
    sums = summed(fit, "v", lambda v, w: (v * w[:, None]).sum(axis=0)[None, :], "long")[0]
    mean = sums / n
    cov = covariance(fit, "v", mean, n)
    values, axes = principal_components(cov, components)
    spread = values > LEAST_SHARE * max(np.trace(cov), 0)
    scaled = axes[:, spread] / np.sqrt(values[spread])

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch[at : at + 4096] for at in range(0, len(batch), 4096)):
                v = np.stack(part["v"])
                yield pd.DataFrame({"key": part["key"], "copies": part["copies"], "weight": part["weight"],
                                    "deviation": [str(d) for d in squared_deviations(v, n, sums)], "w": list((v - mean) @ scaled)})

    white = materialise(fit.mapInPandas(project, "key binary, copies long, weight long, deviation string, w array<double>"), "whitening")
    error = None
    if spread.any():
        middle = summed(white, "w", lambda v, w: (v * w[:, None]).sum(axis=0)[None, :], "double")[0] / n
        error = float(np.abs(covariance(white, "w", middle, n) - np.eye(int(spread.sum()))).max())
    shares = values / np.trace(cov) if spread.any() else [None] * len(values)
    found = spread_join(rows.select("id", "key"), white.drop("weight"), "key", "copies", "id")
    parts = F.array(*(F.struct(F.lit(k + 1).alias("component"), (F.get("w", F.lit(k)) if spread[k] else F.lit(None).cast("double")).alias("whitened"),
                               F.lit(None if s is None else float(s)).cast("double").alias("explained")) for k, s in enumerate(shares)))
    found = found.select("id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.explode(parts).alias("c"))
    return found.select(F.col("id").alias(id_column), "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained",
                        F.lit(error).cast("double").alias("identity_error"))
