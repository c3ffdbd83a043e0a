"""Classifier evaluation computed from counts.

Accuracy and support-weighted precision, recall and F1 come from the
confusion counts (a handful of rows). The ROC curve is exact at every
distinct score: scores are counted per value and the running sums are
computed by range buckets (``running_totals``), so the number of distinct
scores never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.operators.running import running_totals


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.groupBy(F.col(label).cast("int").alias("label"),
                      F.col(prediction).cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """One row per class label with a zero-filled count per predicted class."""
    counts = confusion_counts(df, label, prediction)
    grid = df.sparkSession.createDataFrame([(c,) for c in classes], "label int")
    per = counts.groupBy("label").agg(*[F.sum(F.when(F.col("prediction") == c, F.col("n")).otherwise(0))
                                        .alias(f"pred_{c}") for c in classes])
    return grid.join(per, "label", "left").select(
        "label", *[F.coalesce(f"pred_{c}", F.lit(0)).cast("bigint").alias(f"pred_{c}") for c in classes]
    ).orderBy("label")


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, accuracy, and precision, recall and F1 averaged over classes with
    weights equal to each class's share of true labels (weighted recall is
    therefore accuracy). Per-class precision or F1 with an empty denominator is 0."""
    counts = confusion_counts(df, label, prediction)
    n = F.col("n")
    zero = F.lit(0).cast("bigint")
    as_true = F.struct(F.col("label").alias("c"), n.alias("t"), zero.alias("pr"),
                       F.when(F.col("label") == F.col("prediction"), n).otherwise(zero).alias("tp"))
    as_pred = F.struct(F.col("prediction").alias("c"), zero.alias("t"), n.alias("pr"), zero.alias("tp"))
    per_class = (counts.select(F.explode(F.array(as_true, as_pred)).alias("s")).select("s.*")
                 .where(F.col("c").isNotNull()))
    stats = per_class.groupBy("c").agg(F.sum("t").alias("true_c"), F.sum("pr").alias("pred_c"),
                                       F.sum("tp").alias("tp_c"))
    p = F.when(F.col("pred_c") > 0, F.col("tp_c") / F.col("pred_c")).otherwise(0.0)
    r = F.when(F.col("true_c") > 0, F.col("tp_c") / F.col("true_c")).otherwise(0.0)
    per = stats.select("c", "true_c", "tp_c", p.alias("p"), r.alias("r"))
    per = per.withColumn("f", F.when(F.col("p") + F.col("r") > 0,
                                     2.0 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0))
    total = F.sum("true_c")
    return per.agg(total.cast("bigint").alias("n"),
                   (F.sum("tp_c") / total).alias("accuracy"),
                   (F.sum(F.col("true_c") * F.col("p")) / total).alias("precision"),
                   (F.sum(F.col("true_c") * F.col("r")) / total).alias("recall"),
                   (F.sum(F.col("true_c") * F.col("f")) / total).alias("f1"))


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    counted = df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    return running_totals(counted, [], "threshold", ["pos", "neg"], descending=True)


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """threshold, fpr, tpr at every distinct score (descending), after a first
    (NULL, 0, 0) point; collinear points kept. Empty without both classes."""
    cum = _score_counts(df, label, score)
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    points = cum.select("threshold", (F.col("cum_neg") / N).alias("fpr"), (F.col("cum_pos") / P).alias("tpr"))
    origin = totals.select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                           F.lit(0.0).alias("tpr"))
    return origin.unionByName(points).where((P > 0) & (N > 0))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """positives, negatives and the exact area under the ROC curve by
    trapezoids (ties count half), summed in integer arithmetic."""
    cum = _score_counts(df, label, score)
    area = F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")))
    agg = cum.agg(F.sum("pos").cast("bigint").alias("positives"),
                  F.sum("neg").cast("bigint").alias("negatives"), area.alias("_area"))
    den = 2.0 * F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select("positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_area").cast("double") / den).alias("auc"))
