"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is the set of its distinct word shingles. The steps:

1. Each text is sketched once: MinHash values grouped into bands, a parity
   bitmap (odd sketch) of its one-permutation MinHash samples, and a digest of
   the whole set. Documents with equal sets form one class; only one member of
   each class goes on.
2. Classes that share a band meet at the band's centre, the member whose bands
   are busiest. A group of copies links to its centre in as many pairs as it
   has members, not in all pairs.
3. Members of a band that are still in different components afterwards are
   compared with each other, so that no link is missed behind a centre.
4. In both passes the XOR population count of two odd sketches drops pairs that
   are clearly below the threshold; all others are confirmed on the full sets.

Two sets at the threshold of 0.8 share no band with probability below 1e-5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.spread import spread_join
from shopfloor.session import materialise

BANDS = 30
ROWS = 5
SAMPLE_BITS = 13  # 8192 one-permutation samples
SKETCH_BITS = 12  # folded into 4096 parity bits
# Standard deviations that a sketch's estimate may fall short of the threshold by.
SKETCH_SLACK = 4.0

_rng = np.random.default_rng(20240229)
_MULTIPLIERS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_MIX = _rng.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEED = _rng.integers(1, 2**63, BANDS, dtype=np.uint64)
_SHINGLE_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINAL_MIX = np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, ASCII letters lower-cased.

    Words are separated by ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_per_shingle, len(words))
    mixed = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _SHINGLE_MIX + hashes[k : k + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _FINAL_MIX
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of MinHash values."""
    lowest = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[at : at + 2048, None] * _MULTIPLIERS).min(axis=0), out=lowest)
    keys = (((lowest >> np.uint64(7)).reshape(BANDS, ROWS) * _BAND_MIX).sum(axis=1, dtype=np.uint64) + _BAND_SEED) * _FINAL_MIX
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """Parity bitmap of the smallest hash in each of 8192 ranges, and the number of ranges in use."""
    ranges = shingles >> np.uint64(64 - SAMPLE_BITS)
    first = np.ones(len(shingles), bool)
    first[1:] = ranges[1:] != ranges[:-1]
    samples = shingles[first]
    bits = ((samples * _FINAL_MIX) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    parity = np.bincount(bits, minlength=1 << SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64), len(samples)


def sketch_documents(docs: DataFrame, words_per_shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, digest of the text, set size, set digest (null for a text without words), bands and odd sketch of every document."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text_key, text in zip(batch["id"], batch["text_key"], batch["text"]):
                s = shingle_set(text, words_per_shingle)
                if len(s):
                    bitmap, used = odd_sketch(s)
                    rows.append((key, text_key, len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(s), bitmap, used))
                else:
                    rows.append((key, text_key, 0, None, None, None, 0))
            yield pd.DataFrame(rows, columns=["id", "text_key", "n_shingles", "set_key", "bands", "bitmap", "used"]).astype({"id": "Int64"})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    return rows.mapInPandas(sketch, "id long, text_key long, n_shingles long, set_key binary, bands array<long>, bitmap array<long>, used long")


def sketches_allow(a: str, b: str, percent: int) -> Column:
    """Whether two odd sketches leave room for a similarity of ``percent`` or more.

    The population count of the XOR estimates how many samples differ; the
    samples shared by two sets at the threshold follow from the set sizes.
    """
    bits, ranges, similarity = float(1 << SKETCH_BITS), float(1 << SAMPLE_BITS), percent / 100
    odd = F.aggregate(F.zip_with(f"{a}.bitmap", f"{b}.bitmap", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    differ = -bits / 2 * F.log(F.greatest(1 - 2 * odd / bits, F.lit(1 / bits)))
    used, sizes = F.col(f"{a}.used") + F.col(f"{b}.used"), F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    in_use = lambda n: ranges * (1 - F.exp(-n / ranges))
    union = sizes / (1 + similarity)
    expected = similarity * in_use(union) * used / (in_use(F.col(f"{a}.n_shingles")) + in_use(F.col(f"{b}.n_shingles")))
    # Sampling of the union without replacement, pairs of bits that cancel out, and a little for small sets.
    sampling = similarity * (1 - similarity) * in_use(union) * (1 - in_use(union) / union)
    variance = sampling + (bits / 4 * (F.exp(4 * differ / bits) - 1) - differ) / 4 + 0.1
    return (used - differ) / 2 >= expected - SKETCH_SLACK * F.sqrt(variance)


def similar_sizes(a: str, b: str, percent: int) -> Column:
    """Two sets can only be that similar if the smaller is that large a part of the larger."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def confirm(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set digests whose full sets are ``percent`` similar or more."""
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select(F.col("b").alias("set_key"))).distinct()
    # One text stands for all with its set, also where rows repeat.
    chosen = materialise(classes.join(keys, "set_key", "left_semi").select(F.col("first.id").alias("of"), F.col("first.text_key").alias("text_key")), "near-duplicates")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in (batch["text"][at : at + 200] for at in range(0, len(batch), 200)):
                found = [shingle_set(t, words_per_shingle) for t in texts]
                yield pd.DataFrame({"set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in found], "shingles": [s.view(np.int64) for s in found]})

    # Merged at every size: the chosen texts grow with the documents, so no plan may count on broadcasting them.
    texts = docs.withColumn("key", F.xxhash64("text")).join(chosen.hint("merge"), (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("of")), "left_semi")
    texts = texts.dropDuplicates(["key"]).select("text")
    full = materialise(texts.mapInPandas(sets, "set_key binary, shingles array<long>"), "near-duplicates")
    left = full.select(F.col("set_key").alias("a"), F.col("shingles").alias("left_set"))
    right = full.select(F.col("set_key").alias("b"), F.col("shingles").alias("right_set"))
    # Compared row by row in the JVM: a batch of pairs with both their sets would not fit a Python worker.
    shared = F.size(F.array_intersect("left_set", "right_set"))
    similar = (100 + percent) * shared >= percent * (F.size("left_set") + F.size("right_set"))
    return pairs.join(left, "a").join(right, "b").filter(similar).select("a", "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included), ``kept`` (it is the row
    with that smallest id) and ``text_key`` (hash of the text). Texts that are
    null, empty or only white space have no shingles, link with nothing and are
    kept. Rows that repeat an id are grouped by their own text; of different
    texts that share a group's smallest id, or a group without any id, one is
    kept. Rows that repeat as a whole are all kept or all dropped. An empty table
    gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = materialise(sketch_documents(docs, words_per_shingle, "id", "text"), "near-duplicates")
    # Rows in order of id, those without one last.
    whole_row = F.struct(F.col("id").isNull().alias("without_id"), "id", "text_key")
    classes = materialise(
        sketches.filter("set_key is not null").groupBy("set_key").agg(
            F.min(whole_row).alias("first"), F.count(F.lit(1)).alias("members"), F.first("n_shingles").alias("n_shingles"), F.first("used").alias("used"),
            F.first("bands").alias("bands"), F.first("bitmap").alias("bitmap")),
        "near-duplicates")

    banded = classes.select("set_key", F.explode("bands").alias("band"))
    busy = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = materialise(banded.join(busy, "band"), "near-duplicates")
    score = shared.groupBy("set_key").agg(F.sum("members").alias("score"))
    centres = shared.join(score, "set_key").groupBy("band").agg(F.max(F.struct("score", "set_key"))["set_key"].alias("centre"))
    shared = materialise(shared.join(centres, "band"), "near-duplicates")

    sketch = classes.select("set_key", "n_shingles", F.struct("n_shingles", "used", "bitmap", "bands").alias("sketch"))
    spokes = shared.filter("set_key != centre").select(F.col("set_key").alias("a"), F.col("centre").alias("b")).distinct()
    spokes = (spokes.join(sketch.select(F.col("set_key").alias("a"), F.col("sketch").alias("x")), "a")
              .join(sketch.select(F.col("set_key").alias("b"), F.col("sketch").alias("y")), "b")
              .filter(similar_sizes("x", "y", percent) & sketches_allow("x", "y", percent)).select("a", "b"))
    spokes = materialise(spokes, "near-duplicates")
    links = materialise(confirm(spokes, docs, classes, words_per_shingle, percent), "near-duplicates")
    grouped = connected_components(links)

    # What a band holds besides its centre's component, against the rest of the band.
    labels = grouped.select(F.col("node").alias("set_key"), "component")
    placed = shared.filter("members > 2").join(labels, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    centred = labels.select(F.col("set_key").alias("centre"), F.col("component").alias("main"))
    placed = placed.join(centred, "centre", "left").withColumn("main", F.coalesce("main", "centre"))
    open_bands = placed.groupBy("band").agg(F.max(F.col("component") != F.col("main")).alias("open")).filter("open").select("band")
    placed = materialise(placed.filter("set_key != centre").join(open_bands, "band").join(sketch.select("set_key", "sketch"), "set_key"), "near-duplicates")
    stray = placed.filter("component != main").select("band", F.col("set_key").alias("a"), F.col("component").alias("ca"), F.col("sketch").alias("x"))
    other = placed.select("band", F.col("set_key").alias("b"), F.col("component").alias("cb"), F.col("main"), F.col("sketch").alias("y"))
    across = stray.join(other, (stray["band"] == other["band"]) & (F.col("ca") != F.col("cb")) & ((F.col("cb") == F.col("main")) | (F.col("a") < F.col("b")))
                        & similar_sizes("x", "y", percent) & sketches_allow("x", "y", percent)
                        # A pair that meets in several bands counts in one of them.
                        & (F.array_min(F.array_intersect("x.bands", "y.bands")) == stray["band"])).select("a", "b").distinct()
    across = materialise(across, "near-duplicates")
    if not across.isEmpty():
        more = confirm(across, docs, classes, words_per_shingle, percent)
        links = materialise(links.union(more), "near-duplicates")
        grouped = connected_components(links)

    member = classes.select("set_key", "first").join(grouped.select(F.col("node").alias("set_key"), "component"), "set_key")
    smallest = member.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = member.join(smallest, "component").select("set_key", "smallest")
    own = classes.select("set_key", "first", "members").join(linked, "set_key", "left").select("set_key", F.coalesce("smallest", "first").alias("kept_row"), "members")
    rows = sketches.select("id", "n_shingles", "text_key", "set_key")
    found = spread_join(rows.filter("set_key is not null"), materialise(own, "near-duplicates"), "set_key", "members", "id")
    alone = rows.filter("set_key is null").withColumn("kept_row", whole_row)
    found = found.unionByName(alone)
    return found.select(F.col("id").alias(id_column), "n_shingles", F.col("kept_row.id").alias("component_id"), (whole_row == F.col("kept_row")).alias("kept"), "text_key")
