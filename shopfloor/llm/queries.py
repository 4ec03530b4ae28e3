"""Jobs over the text tables, each from ``(spark, root)`` to a DataFrame.

``root`` is the folder with ``documents``, ``labels``, ``embeddings`` and
``pages``. Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import archives, line_dedup, near_duplicates, packing, personal_data, quality_model, repetition, source_mix, token_counts, url_rules, vector_search, whitening
from shopfloor.llm.tokenizer import Vocabulary
from shopfloor.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
# Rules of the crawl: host, path and verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]

# The longest rule that fits each page's URL, by comparing every URL with every rule.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages),
rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block'))
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(max_by(rule_verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def vocabulary(path: str | None = None) -> Vocabulary:
    """The tokenizer file at ``path``; by default the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that recur across sites, and what was removed."""
    docs = read(spark, root, "documents")
    return line_dedup.remove_widespread_lines(docs).select("doc_id", "text", "removed_lines", "removed_chars")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model fitted on the labels that are not held out."""
    docs = read(spark, root, "documents")
    model = quality_model.train_quality_model(docs, read(spark, root, "labels"))
    scored = quality_model.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", quality_model.held_out().alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2 and 3 takes of each document."""
    return source_mix.mix_sources(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "finish")


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the rules."""
    found = repetition.judge_repetition(read(spark, root, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(read(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_account", "n_url")


def document_token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document. ``cache`` is the folder of a lasting cache; by default the run starts one of its own."""
    return token_counts.count_tokens(read(spark, root, "documents"), vocabulary(), cache or f"{run_dir(spark, 'token-counts')}/cache")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    pieces = packing.pack(read(spark, root, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    vectors = read(spark, root, "embeddings")
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages as read back from normalised web archives."""
    return archives.archive_pages(read(spark, root, "pages"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs."""
    found = near_duplicates.near_duplicates(read(spark, root, "documents"), words_per_shingle=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the four leading principal components of the distinct ones, at unit variance."""
    white = whitening.whiten(read(spark, root, "embeddings"), 4)
    return white.select("vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl rules allow or block each page's URL, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, root, "pages").select("page_id", "url"), rules)
