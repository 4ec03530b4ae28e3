"""Mixing sources to target weights by weighted fair queueing, on DataFrames only.

The documents of a source stand in a shuffled queue. A document's virtual
finish time is the number of its source's words up to its end, divided by the
source's target; a source that has to give more than it has repeats its queue.
Sorted by finish time over ranges of it, the copies form the mix, which is cut
where the budget is spent. As the targets sum up to the budget, that is near
virtual time 1. The copy in which a source reaches its target is divided there,
so that a long document does not carry its source past the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
# Queues are summed by slices of the shuffle hash, so that no task sorts a whole source.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Column) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source in ``sizes`` (source, size).

    The sources share the sum of all sizes by weight. A target stops at
    ``MAX_COPIES`` times its source's size and the excess goes to the others by
    weight. Sorted by size over weight, the sources that stop come first, so one
    pass of running sums finds them all. ``weights`` may use ``place``, the
    source's place in code point order, null last, from 0.

    The table has one row per source and is sorted as a whole.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = by_source.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    s = named.select("source", "source_size", weights.cast("double").alias("weight"), (MAX_COPIES * F.col("source_size")).alias("most"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    budget, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    spent = F.coalesce(F.sum("most").over(earlier), F.lit(0))
    used = F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    s = s.select("*", ((budget - spent) / (weight - used)).alias("level"))
    s = s.withColumn("stops", F.col("most") < F.col("level") * F.col("weight"))
    # The level after the last source that stops is the largest of all.
    level = F.max("level").over(everything)
    return s.select("source", "source_size", F.when(F.col("stops"), F.col("most").cast("double")).otherwise(F.least(level * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def queues(docs: DataFrame, weights: Column | None, seed: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Every document with its size, its source's size and target, its place ``end`` in its source's queue and its hash ``turn``."""
    weights = weights if weights is not None else F.col("place") % 3 + 1
    docs = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       shuffled(seed, id_column, text_column).alias("turn"))
    sizes = materialise(docs.withColumn("slice", F.shiftrightunsigned("turn", 52)), "source-mix")
    targets = materialise(source_targets(sizes, weights), "source-mix")

    sums = sizes.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("slice").alias("part"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    upto = Window.partitionBy("source", "slice").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = sizes.withColumn("within", F.sum("size").over(upto))
    queued = queued.join(sums, queued["source"].eqNullSafe(sums["of"]) & (F.col("slice") == F.col("part")))
    queued = queued.select("id", "source", "size", "turn", (F.col("ahead") + F.col("within")).alias("end"))
    t = targets.withColumnRenamed("source", "of").withColumn("target", F.coalesce("target", F.lit(0.0)))
    return queued.join(t, queued["source"].eqNullSafe(t["of"])).drop("of")


def shuffled(seed: int, id_column: str, text_column: str) -> Column:
    """A document's place in the shuffle. It depends on id and text only, so a rerun gives the same mix."""
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))


def servings() -> Column:
    """What a document may give: ``finish``, ``turn`` and ``words`` of every copy up to its source's target.

    A target that is no whole number ends within a word, which is a serving of its own.
    """
    whole, pieces = F.floor("target"), []
    for copy in range(MAX_COPIES):
        begin = F.col("end") - F.col("size") + copy * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), whole - begin))
        last = ((begin <= whole) & (whole < begin + F.col("size")) & (whole < F.col("target"))).cast("long")
        pieces += [(begin + words, words), (whole + 1, last)]
    served = F.array(*(F.struct(F.try_divide(end.cast("double"), F.col("target")).alias("finish"), F.col("turn"), words.alias("words")) for end, words in pieces))
    return F.filter(served, lambda s: s["words"] > 0)


def end_of_budget(queued: DataFrame) -> tuple[float, int, int] | None:
    """Finish time and turn of the serving in which the budget is spent, and the words it still gives; None if all fit.

    Servings are summed by ranges of finish time; only the range in which the budget ends is sorted.
    """
    served = queued.select(F.inline("servings")).withColumn("range", F.floor(F.col("finish") * SLICES))
    budget = queued.select("source", "source_size").distinct().agg(F.sum("source_size")).first()[0] or 0
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = served.groupBy("range").agg(F.sum("words").alias("words")).withColumn("sum", F.sum("words").over(upto))
    full = ranges.filter(F.col("sum") > budget).orderBy("range").first()
    if full is None:
        return None
    left = budget - (full["sum"] - full["words"])
    upto = Window.orderBy("finish", "turn").rowsBetween(Window.unboundedPreceding, 0)
    last = served.filter(F.col("range") == full["range"]).withColumn("sum", F.sum("words").over(upto)).filter(F.col("sum") > left).orderBy("sum").first()
    return last["finish"], last["turn"], left - (last["sum"] - last["words"])


def planned(docs: DataFrame, weights: Column | None, seed: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """``queues`` with ``taken``: the words of all servings that come before the end of the budget."""
    queued = materialise(queues(docs, weights, seed, id_column, text_column, source_column).withColumn("servings", servings()), "source-mix")
    finish, turn, words = end_of_budget(queued) or (float("inf"), 0, 0)
    last = F.struct(F.lit(finish).alias("finish"), F.lit(turn).cast("long").alias("turn"))

    def given(s: Column) -> Column:
        place = F.struct(s["finish"].alias("finish"), s["turn"].alias("turn"))
        return F.when(place < last, s["words"]).when(place == last, F.lit(words)).otherwise(0).cast("long")

    return queued.withColumn("taken", F.aggregate("servings", F.lit(0).cast("long"), lambda total, s: total + given(s)))


def mix_sources(docs: DataFrame, weights: Column | None = None, seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Returns per row of ``docs``: its id, ``size`` (words between ASCII white
    space), ``source_size``, ``target``, ``taken`` (words
    that the mix takes of it, up to ``MAX_COPIES`` times its size) and
    ``finish`` (virtual finish time of its first copy). Weights default to 1, 2, 3, repeating, in code
    point order of the sources; a null source is one more source and comes
    last. Null and empty texts have size 0. A source without words has target 0
    and its documents have no finish time. An empty table gives an empty result.
    """
    plan = planned(docs, weights, seed, id_column, text_column, source_column)
    return plan.select(F.col("id").alias(id_column), "size", "source_size", "target", "taken", F.try_divide(F.col("end").cast("double"), F.col("target")).alias("finish"))


def mixed_documents(docs: DataFrame, weights: Column | None = None, seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix itself: documents in order of virtual finish time, repeated as often as taken.

    The columns are those of ``docs``. The last copy of a document that the
    budget cuts holds the words up to the cut. Documents without words are not
    part of a mix. Rows that repeat share evenly in what is taken of them.
    """
    plan = planned(docs, weights, seed, id_column, text_column, source_column)
    plan = plan.groupBy(F.col("id").alias("of"), F.col("turn").alias("of_turn"), F.col("source").alias("of_source")).agg(
        F.floor(F.avg("taken")).alias("taken"), F.max("size").alias("size"), F.max(F.col("end") / F.col("target")).alias("finish"), F.max(F.col("source_size") / F.col("target")).alias("lap"))
    plan = materialise(plan.filter("taken > 0"), "source-mix")
    # The other columns travel as one, so that their names clash with none of the plan's.
    rest = [c for c in docs.columns if c != text_column]
    rows = docs.select(F.col(id_column).alias("key"), shuffled(seed, id_column, text_column).alias("turn"), F.col(source_column).alias("source"), F.col(text_column).alias("text"), F.struct(*rest).alias("row"))
    same = (F.col("turn") == F.col("of_turn")) & F.col("key").eqNullSafe(F.col("of")) & F.col("source").eqNullSafe(F.col("of_source"))
    copies = rows.join(plan, same).withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))))
    words = F.least(F.col("taken") - F.col("copy") * F.col("size"), F.col("size")).cast("int")
    # Split where a word ends, so that each part is a word with the white space before it.
    parts = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words < F.col("size"), F.array_join(F.slice(parts, F.lit(1), words), "")).otherwise(F.col("text"))
    placed = copies.select("row", "key", text.alias("text"), (F.col("finish") + F.col("copy") * F.col("lap")).alias("at"))
    placed = placed.repartitionByRange("at", "key").sortWithinPartitions("at", "key")
    return placed.select(*(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
