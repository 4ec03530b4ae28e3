"""Packing documents into fixed token windows at target source proportions.

Every source is a queue of its documents' tokens. Deficit round-robin serves
the queues: in each round, which is one window long on average, a queue earns
its share of the window and serves as many whole quanta as its credit covers;
what is left is carried into the next round. The queues start with different
credits, so that small sources do not all have their turns at the same time. As
credit only depends on the round, the round of every quantum has a closed form;
where a round begins in the stream follows from the sums of the rounds before.

The served tokens form one gapless stream that is cut every ``window`` tokens,
so only the last window needs padding.

Between the stages an id takes two bytes if the vocabulary allows; the pieces
that are returned hold four-byte ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.tokenizer import Vocabulary
from shopfloor.session import materialise

WINDOW = 1024
QUANTUM = 256
# Rounds whose turns one task adds up.
BLOCK = 1024


def turns(source: str | None, at: int, length: int, total: int, rounds: int, quantum: int) -> list[tuple[int, int, int]]:
    """Cut ``length`` tokens that stand at ``at`` in a queue of ``total`` into one piece per round: round, begin and end in the queue."""
    quanta = -(-total // quantum)
    credit = zlib.crc32((source or "").encode("utf-8", "surrogatepass")) & 0xFFFF  # at the start, in 65536ths of a quantum
    pieces = []
    for k in range(at // quantum, (at + length - 1) // quantum + 1):
        turn = ((k + 1 << 16) - 1 - credit) * rounds // (quanta << 16)
        begin, end = max(k * quantum, at), min((k + 1) * quantum, at + length)
        if pieces and pieces[-1][0] == turn:
            begin = pieces.pop()[1]
        pieces.append((turn, begin, end))
    return pieces


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, end_id: int, kind: str, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Ids of every document with its end id, as numbers of ``kind``, and where they stand among its task's tokens of the same source."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = vocabulary.encoder(), TaskContext.get().partitionId(), {}
        for batch in batches:
            for rows in (batch[at : at + 500] for at in range(0, len(batch), 500)):
                out = []
                for key, text, source in zip(rows["doc_id"], rows["text"], rows["source"]):
                    ids = np.append(np.asarray(encoder([text or ""])[0]), end_id).astype(kind)
                    out.append((key, source, part, seen.get(source, 0), len(ids), ids.tobytes()))
                    seen[source] = seen.get(source, 0) + len(ids)
                yield pd.DataFrame(out, columns=["doc_id", "source", "part", "at", "n", "ids"]).astype({"doc_id": "Int64"})

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.col(source_column).cast("string").alias("source"))
    return rows.mapInPandas(encode, "doc_id long, source string, part long, at long, n long, ids binary")


def pack(docs: DataFrame, vocabulary: Vocabulary, window: int = WINDOW, quantum: int = QUANTUM, end_id: int = 0,
         id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens with every source at its share of all tokens.

    Returns one row per piece: its document, ``start`` in the document's ids,
    ``length``, ``ids`` (little-endian unsigned 32-bit), their ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null text
    is empty and consists of ``end_id``. Documents without a source form a
    source of their own. Rows that repeat are packed as often as they occur. An
    empty table gives an empty result.
    """
    kind = "<u2" if max(vocabulary.largest_id(), end_id) < 1 << 16 else "<u4"
    width = np.dtype(kind).itemsize
    encoded = materialise(encode_documents(docs, vocabulary, end_id, kind, id_column, text_column, source_column), "packing")
    parts = materialise(encoded.groupBy("source", "part").agg(F.sum("n").alias("tokens")), "packing")
    rounds = max(1, -(-(parts.agg(F.sum("tokens")).first()[0] or 0) // window))
    queue = Window.partitionBy("source")
    earlier = queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialise(parts.select(F.col("source").alias("of"), F.col("part").alias("in_part"), F.sum("tokens").over(queue).alias("total"),
                                       F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset")), "packing")
    placed = encoded.join(offsets, (encoded["part"] == offsets["in_part"]) & encoded["source"].eqNullSafe(offsets["of"]))
    placed = placed.withColumn("at", F.col("offset") + F.col("at"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(source, *piece) for source, at, n, total in batch.itertuples(index=False, name=None) for piece in turns(source, at, n, total, rounds, quantum)]
            yield pd.DataFrame(out, columns=["of", "in_turn", "begin", "end"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in (batch[at : at + 500] for at in range(0, len(batch), 500)):
                out = [(key, source, n, turn, begin, begin - at, ids[width * (begin - at) : width * (end - at)])
                       for key, source, at, n, total, ids in rows.itertuples(index=False, name=None)
                       for turn, begin, end in turns(source, at, n, total, rounds, quantum)]
                yield pd.DataFrame(out, columns=["doc_id", "source", "doc_tokens", "turn", "begin", "start", "ids"]).astype({"doc_id": "Int64"})

    # Where each turn of a source begins in the stream: sums within blocks of rounds, and over the blocks before.
    served = placed.select("source", "at", "n", "total").mapInPandas(measure, "of string, in_turn long, begin long, end long")
    served = served.groupBy("of", "in_turn").agg(F.min("begin").alias("first"), F.sum(F.col("end") - F.col("begin")).alias("tokens"))
    served = materialise(served.withColumn("block", F.floor(F.col("in_turn") / BLOCK)), "packing")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = served.groupBy("block").agg(F.sum("tokens").alias("tokens")).select("block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("block").orderBy("in_turn", F.col("of").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    served = served.withColumn("within", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(blocks, "block")
    served = materialise(served.select("of", "in_turn", (F.col("ahead") + F.col("within") - F.col("first")).alias("shift")), "packing")

    pieces = placed.select("doc_id", "source", "at", "n", "total", "ids").mapInPandas(
        cut, "doc_id long, source string, doc_tokens long, turn long, begin long, start long, ids binary")
    # Merged at every size: the turns grow with the documents, so no plan may count on broadcasting them.
    pieces = pieces.join(served.hint("merge"), (F.col("turn") == F.col("in_turn")) & F.col("source").eqNullSafe(F.col("of")))
    pieces = pieces.withColumn("spot", F.col("begin") + F.col("shift")).withColumn("stop", F.col("spot") + F.floor(F.length("ids") / width))
    pieces = pieces.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("spot") / window), F.floor((F.col("stop") - 1) / window))))
    head = F.greatest(F.col("spot"), F.col("sequence_id") * window)
    length = (F.least(F.col("stop"), (F.col("sequence_id") + 1) * window) - head).cast("long")
    skipped = head - F.col("spot")
    pieces = pieces.select("doc_id", (F.col("start") + skipped).alias("start"), length.alias("length"), "doc_tokens", "sequence_id",
                           (head - F.col("sequence_id") * window).alias("offset"), "source",
                           F.substring("ids", (width * skipped + 1).cast("int"), (width * length).cast("int")).alias("ids"))

    def widen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(i, kind).astype("<u4").tobytes() for i in batch["ids"]]
            yield batch.assign(ids=ids, ids_crc32=[zlib.crc32(i) for i in ids]).astype({"doc_id": "Int64"})

    return pieces.mapInPandas(widen, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, ids binary")
