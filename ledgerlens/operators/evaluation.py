"""Classifier evaluation as aggregates: confusion counts, precision/recall/F1, ROC points, AUC.

Rows are first reduced to one row per distinct score with positive and
negative counts (a partial aggregate).  Cumulative counts and the rank-sum
AUC are then computed over that distinct-score frame, whose size is bounded by
the score's resolution (two-decimal scores give at most 101 rows).  Model
probabilities with many distinct values are evaluated with MLlib's
``BinaryClassificationEvaluator`` instead, which sorts by score in a
range-partitioned, distributed way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.running import sums_by_value


def confusion_counts(df: DataFrame, label: str, predicted: F.Column) -> DataFrame:
    """Four rows (actual, predicted, row_count), zero counts included."""
    a = F.coalesce(F.col(label).cast("boolean"), F.lit(False))
    p = F.coalesce(predicted, F.lit(False))
    one = df.agg(
        F.count_if(a & p).alias("tt"), F.count_if(a & ~p).alias("tf"),
        F.count_if(~a & p).alias("ft"), F.count_if(~a & ~p).alias("ff"))
    def cell(actual: bool, pred: bool, col: str) -> F.Column:
        return F.struct(F.lit(actual).alias("actual"), F.lit(pred).alias("predicted"), F.col(col).alias("row_count"))
    return one.select(F.explode(F.array(
        cell(True, True, "tt"), cell(True, False, "tf"), cell(False, True, "ft"), cell(False, False, "ff"))).alias("r")).select("r.*")


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct score: pos, neg."""
    a = F.coalesce(F.col(label).cast("boolean"), F.lit(False))
    return df.groupBy(F.col(score).alias("score")).agg(F.count_if(a).alias("pos"), F.count_if(~a).alias("neg"))


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score s: tpr, fpr and precision of the rule score >= s."""
    counts = score_counts(df.filter(F.col(score).isNotNull()), label, score)
    w = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy()
    c = (counts.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
         .withColumn("P", F.sum("pos").over(tot)).withColumn("N", F.sum("neg").over(tot)))
    return c.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"))


def roc_by_group(df: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    """For each group and distinct score: threshold, tpr and fpr of the rule score >= threshold, and the group's ``auc``.

    Running counts are split by ranges of the score, so a group of any size is spread over many tasks.
    Rows without a score are left out, and what an empty class leaves undefined is null.
    """
    true = F.coalesce(F.col(label).cast("boolean"), F.lit(False))
    counts = df.where(F.col(score).isNotNull()).groupBy(*groups, F.col(score).alias("threshold")).agg(F.count_if(true).alias("pos"), F.count_if(~true).alias("neg"))
    points = sums_by_value(counts, groups, "threshold", ["pos", "neg"])
    pairs = F.col("pos") * (F.col("neg_to_here") - F.col("neg") / 2)
    totals = points.groupBy(*groups).agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"), F.sum(pairs).alias("pairs"))
    totals = totals.select(*(F.col(name).alias(f"_{name}") for name in groups), "all_pos", "all_neg", "pairs")
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in groups]
    share = lambda kind: F.try_divide((F.col(f"all_{kind}") - F.col(f"{kind}_to_here") + F.col(kind)).cast("double"), F.col(f"all_{kind}").cast("double"))
    joined = points.join(totals, same) if groups else points.crossJoin(F.broadcast(totals))  # one row without groups
    return joined.select(
        *groups, "threshold", share("pos").alias("tpr"), share("neg").alias("fpr"), F.try_divide("pairs", F.col("all_pos").cast("double") * F.col("all_neg")).alias("auc"))


def rank_sum_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: probability that a random positive scores above a random negative (ties count 1/2)."""
    counts = score_counts(df.filter(F.col(score).isNotNull()), label, score)
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    c = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return c.agg(F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)),
                              (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))


def threshold_metrics(df: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """One row: rows, tp, fp, fn, tn, precision, recall, f1, accuracy (nulls where undefined)."""
    a = F.coalesce(F.col(label).cast("boolean"), F.lit(False))
    p = F.col(score) > threshold
    m = df.agg(F.count("*").alias("rows"), F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
               F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))
    prec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    rec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    m = m.withColumn("precision", prec).withColumn("recall", rec)
    return m.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))) \
        .withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("rows").cast("double")))
