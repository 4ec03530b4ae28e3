"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the input tables. What it returns is written to the shared folder and
read again as the next stage's documents, so a lost executor repeats one stage
at most.

Every stage takes a null text for an empty one, rows without an id or source,
repeated rows and other columns of any name. Empty texts are judged like all
others by the quality model; after it they stay, until the source mix, which has
no use for documents without words. Without documents, every stage returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import line_dedup, near_duplicates, packing, quality_model, source_mix
from shopfloor.llm.queries import read, vocabulary
from shopfloor.session import materialise


def carried(docs: DataFrame) -> DataFrame:
    """Id, text and source, and the other columns as one, whose names then clash with no operator's."""
    return docs.select("doc_id", "text", "source", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``carried`` took up; ``n_chars`` follows the text."""
    now = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*(now.get(c, F.col("row")[c]).alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = quality_model.train_quality_model(docs, read(spark, sf_dir, "labels"))
    return restored(quality_model.score_quality(carried(docs), model).filter("predicted = 1"), docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across sites."""
    return restored(line_dedup.remove_widespread_lines(carried(docs)), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles. Rows that repeat are one document."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select(F.struct("doc_id", "text_key").alias("key")).distinct()
    # One key for both steps, so that the texts are shuffled once.
    rows = carried(docs).withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return restored(rows.join(materialise(kept, "pipeline"), "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the mix of all sources at target weights, repeated as often as taken."""
    return restored(source_mix.mixed_documents(carried(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), "pipeline")
    return docs
