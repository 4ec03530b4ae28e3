"""Quality rules on repetition: how much of a text stands inside repeated n-grams and lines.

Words are hashed once per text; rolling hashes of several n-gram lengths follow
from them in numpy. For each length the characters of words inside n-grams that
occur more than once are counted, each word once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
BASE_NGRAM = 8
# Largest share of a text's word characters inside repeated n-grams, by n-gram length, and inside repeated lines.
NGRAM_SHARES = {5: 0.30, 8: 0.25, 10: 0.20}
LINE_SHARE = 0.30
_MIX = np.uint64(0x9E3779B97F4A7C15)

COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, dup_line_chars long, " + ", ".join(f"dup_{n}gram_chars long" for n in NGRAM_SHARES)


def in_repeated_ngrams(words: np.ndarray, n: int) -> np.ndarray | None:
    """Which words stand in an ``n``-word window found twice or more, or None if there is no such window."""
    if len(words) <= n:
        return None
    rolled = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        rolled = rolled * _MIX + words[k : k + len(rolled)]
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return None
    at = np.flatnonzero(np.isin(rolled, twice))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + n, -1)
    return np.cumsum(change[:-1]) > 0


def repetition(text: str | None) -> tuple[int, ...]:
    """The counts of ``COLUMNS`` for one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen, dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(line) - sum(map(line.count, WHITE))
        elif line.strip(WHITE):
            seen.add(line)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    inside = {n: in_repeated_ngrams(hashes, n) for n in {*NGRAM_SHARES, BASE_NGRAM}}
    lengths = None
    chars = []
    for n in NGRAM_SHARES:
        if inside[n] is None:
            chars.append(0)
            continue
        if lengths is None:
            lengths = np.fromiter((len(w) if w.isascii() else len(w.decode("utf-8", "surrogatepass")) for w in words), np.int64, len(words))
        chars.append(int(lengths[inside[n]].sum()))
    repeated = 0 if inside[BASE_NGRAM] is None else int(inside[BASE_NGRAM].sum())
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), dup_lines, repeated, dup_line_chars, *chars)


def judge_repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count repetition in every whole text and judge it.

    Words are separated by ASCII white space. Returns per row: the id,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in repeated
    8-word windows), the characters in repeated lines and n-grams,
    ``base_failed`` (under 20 words, or over 30% of them in repeated windows)
    and ``kept`` (not failed, and no share above its limit). Null and empty
    texts have no words and fail.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", *(c.split()[0] for c in COLUMNS.split(", "))]
        for batch in batches:
            yield pd.DataFrame([(k, *repetition(t)) for k, t in zip(batch["id"], batch["text"])], columns=names).astype({"id": "Int64"})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = rows.mapInPandas(count, f"id long, {COLUMNS}").withColumnRenamed("id", id_column)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    repetitive = F.col("dup_line_chars") > LINE_SHARE * F.col("word_chars")
    for n, share in NGRAM_SHARES.items():
        repetitive |= F.col(f"dup_{n}gram_chars") > share * F.col("word_chars")
    return counts.withColumn("base_failed", failed).withColumn("kept", ~(failed | repetitive))
