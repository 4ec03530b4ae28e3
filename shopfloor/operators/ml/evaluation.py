"""Binary classifier evaluation per factory from labels and probabilities.

ROC AUC is the rank-sum statistic: the share of (positive, negative) pairs
where the positive scores higher, ties counting one half. It is computed from
counts per distinct score, never by pairing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import half_up, ratio_half_up


def _ratio(num, den):
    return ratio_half_up(num, den, 4)


def roc_auc(scored: DataFrame, by: str = "factory_id") -> DataFrame:
    """AUC per group; null when a class is absent."""
    per = scored.groupBy(by, "probability").agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg")
    )
    below = Window.partitionBy(by).orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = per.groupBy(by).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
    return agg.select(by, half_up(auc, 4).alias("roc_auc"))


def classifier_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC per factory."""
    pred = F.col("probability") > threshold
    pos = F.col("label") == 1
    c = scored.groupBy("factory_id").agg(
        F.count_if(pos).alias("n_positive"), F.count_if(~pos).alias("n_negative"),
        F.count_if(pos & pred).alias("tp"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(~pos & ~pred).alias("tn"), F.count_if(pos & ~pred).alias("fn"),
    )
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    c = c.withColumn("_p", p).withColumn("_r", r)
    f1 = F.when(F.col("_p") + F.col("_r") > 0, 2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(0.0)
    out = c.select(
        "factory_id", *[F.col(x).cast("long") for x in ["n_positive", "n_negative", "tp", "fp", "tn", "fn"]],
        _ratio(F.col("tp") + F.col("tn"), F.col("n_positive") + F.col("n_negative")).alias("accuracy"),
        _ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        _ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
        half_up(f1, 4).alias("f1"),
    )
    return out.join(roc_auc(scored), "factory_id", "left")


def class_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per factory and class, with their plain and support-weighted means.

    A class has a row if it occurs among the factory's labels or predictions.
    """
    predicted, label = F.col("probability") > threshold, F.col("label") == 1
    counts = scored.groupBy("factory_id").agg(
        F.count_if(label & predicted).alias("tp"), F.count_if(~label & predicted).alias("fp"),
        F.count_if(~label & ~predicted).alias("tn"), F.count_if(label & ~predicted).alias("fn"))
    one = lambda name, hits, wrong, missed: F.struct(F.lit(name).alias("class"), F.col(hits).alias("hits"),
                                                     (F.col(hits) + F.col(wrong)).alias("named"), (F.col(hits) + F.col(missed)).alias("support"))
    rows = counts.select("factory_id", F.inline(F.array(one("0", "tn", "fn", "fp"), one("1", "tp", "fp", "fn"))))
    share = lambda n: F.when(F.col(n) > 0, F.col("hits") / F.col(n)).otherwise(0.0)
    rows = rows.filter("named + support > 0").withColumns({"p": share("named"), "r": share("support")})
    rows = rows.withColumn("f", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0))
    classes = rows.select("factory_id", "class", _ratio("hits", "named").alias("precision"), _ratio("hits", "support").alias("recall"),
                          half_up("f", 4).alias("f1"), "support")
    mean = lambda c: half_up(F.avg(c), 4)
    weighted = lambda c: half_up(F.sum(F.col(c) * F.col("support")) / F.sum("support"), 4)
    means = [rows.groupBy("factory_id").agg(F.lit(name).alias("class"), of("p").alias("precision"), of("r").alias("recall"),
                                            of("f").alias("f1"), F.sum("support").alias("support"))
             for name, of in (("macro avg", mean), ("weighted avg", weighted))]
    return classes.unionByName(means[0]).unionByName(means[1])


def stand_in_scores(features: DataFrame) -> DataFrame:
    """A fixed score for checking the evaluation: ``min(1, heat_index / 60)``."""
    return features.select("factory_id", "id", "label", F.least(F.lit(1.0), F.col("heat_index") / 60.0).alias("probability"))
