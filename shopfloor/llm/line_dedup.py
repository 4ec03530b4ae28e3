"""Removal of lines that recur across sites, such as menus, notices and licences.

The spread of a line is the number of distinct sites it stands on. HyperLogLog
sketches of the sites are merged per line hash in one aggregation; lines whose
estimate is near the threshold are then counted exactly. An article that many
sites reprint is no boilerplate, so texts that are copies of each other count as
one text on one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.near_duplicates import near_duplicates
from shopfloor.session import materialise

MIN_SITES = 10
# A sketch of 2**10 registers errs by 3.3%; the exact count covers four times that on both sides.
SKETCH_LG = 10
NEAR = 0.13


def line_key(line: Column) -> Column:
    """Hash of a line without outer white space."""
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines in ``lines`` (site, line) that stand on ``min_sites`` distinct sites or more."""
    spread = materialise(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG))).alias("sites"))
                         .filter(F.col("sites") >= min_sites * (1 - NEAR)), "line-dedup")
    clear = spread.filter(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = spread.filter(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites")).filter(F.col("sites") >= min_sites)
    return clear.union(exact.select("line"))


def one_site_per_copies(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``site`` and ``line`` of ``found`` (digest, site, line), where a line counts for one site per group of copies.

    ``texts`` (digest, text) holds the texts of ``found``. Copies share 80% of
    their five-word shingles.
    """
    # Equal texts have equal digests; one of them stands for all.
    distinct = materialise(texts.join(found.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"]), "line-dedup")
    groups = near_duplicates(distinct, id_column="digest").select("digest", F.col("component_id").alias("copies"))
    # Which site stands for a group differs from group to group, so that no site stands for most of them.
    chosen = F.min(F.struct(F.xxhash64("site", "copies").alias("turn"), "site"))["site"]
    return found.distinct().join(groups, "digest").groupBy("line", "copies").agg(chosen.alias("site")).select("site", "line")


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source") -> DataFrame:
    """Remove boilerplate lines from the texts; all rows and columns of ``docs`` stay.

    A line counts as boilerplate if it stands on ``min_sites`` sites or more,
    without regard to outer white space. Copies of a text count as one text on
    one site, so what they share is not boilerplate for that alone. A text that
    holds nothing else becomes empty. Null and empty texts stay as they are;
    blank lines are never removed; a null site is no site. Two columns are
    added, or replaced if they exist: ``removed_lines`` and ``removed_chars``.
    """
    text = F.col(text_column)
    lines = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"), F.col(site_column).alias("site"), F.explode(F.split(text, "\n")).alias("line"))
    keyed = lines.filter(F.col("line").rlike(r"\S")).select("id", "digest", F.xxhash64("site").alias("site"), F.col("site").isNull().alias("no_site"), line_key(F.col("line")).alias("line"))
    # Copies can only lower a count, so they are looked for among the texts that hold lines on enough sites.
    likely = materialise(widespread_lines(keyed.filter(~F.col("no_site")).select("site", "line"), min_sites), "line-dedup")
    hits = materialise(keyed.join(likely, "line"), "line-dedup")
    counted = one_site_per_copies(hits.filter(~F.col("no_site")).select("digest", "site", "line"), docs.select(F.xxhash64(text).alias("digest"), text.alias("text")))
    common = materialise(widespread_lines(materialise(counted, "line-dedup"), min_sites), "line-dedup")
    found = materialise(hits.join(common, "line").groupBy(F.col("id").alias("of")).agg(F.collect_set("line").alias("common")), "line-dedup")

    # The other columns travel as one, so that their names clash with none of those used here.
    columns = [c for c in docs.columns if c not in ("removed_lines", "removed_chars")]
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.struct(*(c for c in columns if c != text_column)).alias("row"))
    split = F.split("text", "\n")
    kept = F.filter(split, lambda x: ~(F.array_contains("common", line_key(x)) & x.rlike(r"\S")))
    # Merged at every size: what was found grows with the documents, so no plan may count on broadcasting it.
    marked = rows.join(found.hint("merge"), rows["id"].eqNullSafe(found["of"]), "left").withColumn("kept", F.when(F.col("common").isNotNull(), kept))
    shorter = F.array_join("kept", "\n")
    cut = F.col("kept").isNotNull()
    return marked.select(*(F.when(cut, shorter).otherwise(F.col("text")).alias(c) if c == text_column else F.col("row")[c].alias(c) for c in columns),
                         F.when(cut, F.size(split) - F.size("kept")).otherwise(0).cast("long").alias("removed_lines"),
                         F.when(cut, F.char_length("text") - F.char_length(shorter)).otherwise(0).cast("long").alias("removed_chars"))
