"""Allow and block rules for URLs, found by joining hashed host and path expressions.

A rule names a host, with all its subdomains, and the beginning of a path. Each
URL is expanded into the host suffixes and path prefixes that a rule could name:
only those with as many labels and slashes as some rule has. Expressions and
rules meet on the first digits of their digests; the full digests confirm the
match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.spread import spread_join
from shopfloor.session import materialise

# Host and path behind the first "://".
PARTS = r"://([^/?#]*)([^?#]*)"
PREFIX_DIGITS = 8
# Up to this many rules (about 150 bytes each) are sent to all tasks; more are joined by a shuffle.
SENT_RULES = 100_000


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(host: Column, path: Column) -> Column:
    """Digest of an expression. A host holds no slash, so the first one ends it."""
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def prepared_rules(rules: DataFrame) -> DataFrame:
    """Each distinct host and path once, with its digest and shape: labels, slashes and characters behind the last slash.

    Of rules for the same host and path, the one whose verdict comes last in code point order counts: block before allow.
    """
    r = rules.select(lower_ascii(F.coalesce("host", F.lit(""))).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
    r = r.filter(~F.contains("rule_host", F.lit("/"))).groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    shape = F.struct((F.length("rule_host") - F.length(F.replace("rule_host", F.lit("."), F.lit(""))) + 1).alias("labels"),
                     slashes(F.col("rule_path")).alias("slashes"), F.length(F.substring_index("rule_path", "/", -1)).alias("rest"))
    r = r.withColumn("shape", shape).withColumn("digest", digest(F.col("rule_host"), F.col("rule_path")))
    return r.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))


def expressions(urls: DataFrame, shapes: list[tuple[int, int, int]]) -> DataFrame:
    """``urls`` (row, host, path) once per shape that it has, with the digest of that host suffix and path prefix."""
    wanted = F.array(*(F.struct(F.lit(a).alias("labels"), F.lit(b).alias("slashes"), F.lit(c).alias("rest")) for a, b, c in shapes))
    e = urls.withColumn("shape", F.explode(wanted))
    suffix = F.call_function("substring_index", "host", F.lit("."), -F.col("shape.labels"))
    folder = F.when(F.col("shape.slashes") > 0, F.length(F.call_function("substring_index", "path", F.lit("/"), F.col("shape.slashes"))) + 1).otherwise(0)
    e = e.withColumn("end", folder + F.col("shape.rest"))
    fits = (F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1 >= F.col("shape.labels")) & (F.col("end") <= F.length("path"))
    e = e.filter(fits).select("row", digest(suffix, F.substring("path", F.lit(1), F.col("end"))).alias("found"))
    return e.withColumn("prefix", F.substring("found", 1, PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_column: str = "page_id", url_column: str = "url", sent_rules: int = SENT_RULES) -> DataFrame:
    """The verdict on every row's URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    Of two rules of one length, that with the longer host decides.

    Returns per row of ``pages``: the id, ``host`` (ASCII letters lower-cased),
    ``path``, ``rule`` (host and path of the rule, or null) and ``verdict``
    (``otherwise`` without a rule). URLs that are null or without ``://`` have an
    empty host and path. Rows that repeat are all returned, those with a null id
    too. Without rules every URL gets ``otherwise``. An empty table gives an
    empty result.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), lower_ascii(F.regexp_extract(url, PARTS, 1)).alias("host"), F.regexp_extract(url, PARTS, 2).alias("path"))
    # Numbered and written, so that repeated rows stay apart.
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()), "url-rules")
    known = materialise(prepared_rules(rules), "url-rules")
    shapes = [tuple(r["shape"]) for r in known.select("shape").distinct().collect()]
    if not shapes:
        return rows.select(F.col("id").alias(id_column), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    asked = expressions(rows.select("row", "host", "path"), shapes)
    known = known.drop("shape")
    if known.count() <= sent_rules:
        met = asked.join(F.broadcast(known), "prefix")
    else:
        asked = materialise(asked, "url-rules")
        common = asked.groupBy("prefix").agg(F.count(F.lit(1)).alias("carried"))
        by_prefix = known.groupBy("prefix").agg(F.collect_list(F.struct("digest", "rule_host", "rule_path", "verdict")).alias("rules"))
        met = spread_join(asked, materialise(by_prefix.join(common, "prefix"), "url-rules"), "prefix", "carried", "row")
        met = met.select("row", "found", F.inline("rules"))
    met = met.filter(F.col("found") == F.col("digest"))
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("of_host"), F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    best = met.groupBy("row").agg(F.max(rank).alias("best"))
    judged = rows.join(best, "row", "left")
    return judged.select(F.col("id").alias(id_column), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
