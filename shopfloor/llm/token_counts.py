"""Token counts of documents through a lasting cache of digests.

The cache is a Parquet folder of ``tokenizer`` (digest of the tokenizer file),
``content`` (digest of the text) and ``n_tokens``. A run joins its documents to
the cache, encodes each distinct missing text once and appends the new counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tokenizer import Vocabulary
from shopfloor.session import path_exists

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def content_digest(text):
    """Digest of the text as the tokenizer receives it; a null text counts as empty."""
    return F.unhex(F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256))


def cached_counts(spark, cache: str, tokenizer: str) -> DataFrame:
    """Digest and count of the texts that the cache holds for one tokenizer."""
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache) if path_exists(spark, cache) else spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs may have added the same text; the counts are equal.
    return rows.filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 1024) -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every whole text.

    A null text counts as empty: no bytes, no tokens. Repeated rows and texts
    are encoded once and returned as often as they occur. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.col(text_column)
    keyed = docs.select(F.col(id_column), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), content_digest(text).alias("content"))
    known = cached_counts(spark, cache, vocabulary.digest)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = vocabulary.encoder()
        for batch in batches:
            counts = [len(encoder([t])[0]) for t in batch["text"]]
            yield pd.DataFrame({"tokenizer": vocabulary.digest, "content": batch["content"], "n_tokens": counts})

    # Copies that meet in one map task collapse before the texts are moved.
    texts = docs.select(content_digest(text).alias("content"), F.coalesce(text, F.lit("")).alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    missing = texts.join(known, "content", "left_anti")
    missing.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts = cached_counts(spark, cache, vocabulary.digest)
    return keyed.join(counts, "content").select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
