"""A join for keys that very many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this part of all rows is split, so there are fewer split keys than this.
SHARES = 1024


def spread_join(rows: DataFrame, table: DataFrame, key: str, carried: str, by: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which holds each ``key`` once and in ``carried`` how many rows have it.

    Rows of a common key are dealt by the hash of column ``by`` over several
    pieces, each of which meets a copy of the table's row. ``table`` is read
    three times and should be a written one.
    """
    total = table.agg(F.sum(carried)).first()[0] or 0
    limit = max(1, -(-total // SHARES))
    pieces = F.greatest(F.lit(1), F.ceil(F.col(carried) / limit)).cast("int")
    common = table.filter(F.col(carried) > limit).select(key, pieces.alias("_pieces"))
    dealt = rows.join(F.broadcast(common), key, "left").withColumn(
        "_piece", F.coalesce(F.pmod(F.xxhash64(by), F.col("_pieces")), F.lit(0)).cast("int")).drop("_pieces")
    copies = table.withColumn("_piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop(carried)
    return dealt.join(copies, [key, "_piece"]).drop("_piece")
