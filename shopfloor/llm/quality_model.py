"""Text quality by a small convolutional network over bytes, in numpy.

A text is read as UTF-8 bytes in blocks of four. Filters see two neighbouring
blocks at a time, so they run over overlapping chunks of eight bytes that cover
the whole text. The strongest response of each filter anywhere in the text is
combined into one probability. Long texts are read in slices whose maxima are
merged; the score is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4
FILTERS = 32
DEPTH = 8  # numbers that describe a byte
SLICE = 1 << 18  # bytes read at once
# Labelled documents that the model is fitted on, at most; a bounded sample in hash order.
TRAINING_DOCUMENTS = 3000
# A step learns a good text from a random stretch of this many bytes; a poor text may be so in one place only and is read whole.
STRETCH = 4096
THRESHOLD = 0.3


def blocks_of(text: str | None) -> bytes:
    """The text in UTF-8 between spaces, padded to whole blocks; two at least."""
    raw = b" " + (text or "").encode("utf-8", "surrogatepass") + b" "
    return raw + b" " * (-len(raw) % BLOCK + (BLOCK if len(raw) <= BLOCK else 0))


@dataclass
class QualityModel:
    """Weights: bytes to numbers, two filter halves, filter biases, output weights and bias."""

    depth: np.ndarray
    left: np.ndarray
    right: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, seed: int) -> QualityModel:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        width = BLOCK * DEPTH
        return cls(normal(256, DEPTH, scale=0.5), normal(width, FILTERS, scale=0.2), normal(width, FILTERS, scale=0.2),
                   np.zeros(FILTERS, np.float32), normal(FILTERS, scale=0.1), np.full(1, 1.0, np.float32))

    def responses(self, raw: bytes) -> np.ndarray:
        """Response of every filter (columns) to every chunk (rows)."""
        blocks = self.depth[np.frombuffer(raw, np.uint8)].reshape(-1, BLOCK * DEPTH)
        found = blocks[:-1] @ self.left
        found += blocks[1:] @ self.right
        return found

    def strongest(self, texts: list[bytes]) -> np.ndarray:
        """The strongest response of each filter for each text."""
        best = np.full((len(texts), FILTERS), -np.inf, np.float32)
        at = 0
        while at < len(texts):
            if len(texts[at]) > SLICE:
                for start in range(0, len(texts[at]) - BLOCK, SLICE):
                    np.maximum(best[at], self.responses(texts[at][start : start + SLICE + BLOCK]).max(axis=0), out=best[at])
                at += 1
                continue
            end, size = at, 0
            while end < len(texts) and size + len(texts[end]) <= SLICE:
                size += len(texts[end])
                end += 1
            # Each text's own chunks: the chunk across two texts is left out.
            edges = np.cumsum([0] + [len(t) // BLOCK for t in texts[at:end]])
            bounds = np.column_stack([edges[:-1], edges[1:] - 1]).ravel()[:-1]
            best[at:end] = np.maximum.reduceat(self.responses(b"".join(texts[at:end])), bounds, axis=0)[::2]
            at = end
        return best

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each whole text."""
        features = np.maximum(self.strongest([blocks_of(t) for t in texts]) + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(features @ self.out + self.out_bias, -30, 30).astype(float)))


def fit(texts: list[str | None], labels: np.ndarray, seed: int = 5, steps: int = 900, batch: int = 48, rate: float = 0.01) -> QualityModel:
    """Fit the network by Adam on the log loss. Only the chunks that won a maximum carry a gradient."""
    model, rng = QualityModel.new(seed), np.random.default_rng(seed)
    if not len(texts):
        return model
    raw = [blocks_of(t) for t in texts]
    labels = np.asarray(labels, np.float32)
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    names = ("depth", "left", "right", "bias", "out", "out_bias")
    mean, square = ({n: np.zeros_like(getattr(model, n)) for n in names} for _ in range(2))
    for step in range(1, steps + 1):
        # A third of each batch is of poor quality, however rare that is.
        picks = [g for g in groups if len(g)]
        chosen = np.concatenate([rng.choice(g, batch // 3 if k == 0 and len(picks) > 1 else batch - batch // 3) for k, g in enumerate(picks)])
        chunks = np.empty((len(chosen), FILTERS, 2 * BLOCK), np.uint8)
        best = np.empty((len(chosen), FILTERS), np.float32)
        for row, k in enumerate(chosen):
            text = raw[k]
            if labels[k] == 1 and len(text) > STRETCH:
                start = BLOCK * int(rng.integers(0, (len(text) - STRETCH) // BLOCK + 1))
                text = text[start : start + STRETCH]
            found = model.responses(text)
            top = found.argmax(axis=0)
            best[row] = found[top, np.arange(FILTERS)]
            chunks[row] = np.frombuffer(text, np.uint8)[BLOCK * top[:, None] + np.arange(2 * BLOCK)]
        active = np.maximum(best + model.bias, 0)
        p = 1 / (1 + np.exp(-np.clip(active @ model.out + model.out_bias, -30, 30)))
        error = (p - labels[chosen]) / len(chosen)
        back = error[:, None] * model.out * (active > 0)
        numbers = model.depth[chunks]  # text, filter, byte, depth
        inputs = numbers.reshape(len(chosen), FILTERS, -1)
        weights = np.concatenate([model.left, model.right]).T
        wide = np.einsum("tf,tfw->wf", back, inputs)
        half = BLOCK * DEPTH
        towards = (back[:, :, None] * weights).reshape(-1, DEPTH)
        depth = np.column_stack([np.bincount(chunks.ravel(), towards[:, d], 256) for d in range(DEPTH)])
        gradients = {"depth": depth, "left": wide[:half], "right": wide[half:], "bias": back.sum(axis=0), "out": active.T @ error + 1e-4 * model.out, "out_bias": error.sum(keepdims=True)}
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for n, g in gradients.items():
            mean[n] = 0.9 * mean[n] + 0.1 * g
            square[n] = 0.99 * square[n] + 0.01 * g * g
            change = pace * (mean[n] / (1 - 0.9**step)) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-7)
            setattr(model, n, (getattr(model, n) - change).astype(np.float32))
    return model


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Fit a model on at most ``sample`` labelled documents that are not held out."""
    rows = labels.filter(F.col("quality").isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column)).select(F.col(id_column).alias("_id"), F.col("quality").alias("_quality"))
    rows = rows.orderBy(F.xxhash64("_id"), "_id", "_quality").limit(sample)
    texts = docs.select(F.col(id_column).alias("_of"), F.col(text_column).alias("_text"))
    found = texts.join(F.broadcast(rows), F.col("_of") == F.col("_id")).select("_id", "_quality", "_text").toPandas()
    found = found.sort_values(["_id", "_quality", "_text"], kind="stable")
    return fit(found["_text"].tolist(), found["_quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if it reaches ``threshold``) to ``docs``.

    Only the text is read. A null text scores as an empty one. Columns of
    ``docs`` called ``score`` or ``predicted`` are replaced.
    """
    columns = [c for c in docs.columns if c not in ("score", "predicted")]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([np.empty(0), *(model.scores(batch[at : at + 500].tolist()) for at in range(0, len(batch), 500))]))

    scored = docs.select(*columns, score(F.col(text_column)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
