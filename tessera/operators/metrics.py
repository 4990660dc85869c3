"""Binary-classification metrics computed as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

METRIC_NAMES = ["TP", "FP", "TN", "FN", "Precision", "Recall", "F1"]


def confusion_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """TP, FP, TN, FN in one aggregate pass (per ``by`` group when given)."""
    y, p = F.col(label), F.col(prediction)
    aggs = [
        F.count_if((p == 1) & (y == 1)).alias("TP"),
        F.count_if((p == 1) & (y == 0)).alias("FP"),
        F.count_if((p == 0) & (y == 0)).alias("TN"),
        F.count_if((p == 0) & (y == 1)).alias("FN"),
    ]
    return df.groupBy(*by).agg(*aggs)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add Precision, Recall and F1; a zero denominator gives NULL."""
    tp, fp, fn = (F.col(c).cast("double") for c in ("TP", "FP", "FN"))
    prec = F.try_divide(tp, tp + fp)
    rec = F.try_divide(tp, tp + fn)
    return counts.select(
        "*", prec.alias("Precision"), rec.alias("Recall"),
        F.try_divide(2 * prec * rec, prec + rec).alias("F1"),
    )


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Seven ``(metric, value)`` rows: TP, FP, TN, FN, Precision, Recall, F1 as doubles."""
    wide = with_rates(confusion_counts(df, label, prediction))
    wide = wide.select(*[F.col(m).cast("double").alias(m) for m in METRIC_NAMES])
    return wide.unpivot([], METRIC_NAMES, "metric", "value")


def roc_auc(df: DataFrame, label: str, score: str, slices: int = 64) -> DataFrame:
    """Exact tie-aware ROC area: the share of (positive, negative) pairs where the positive
    scores higher, ties counting one half. One row ``(auc, n_pos, n_neg)``.

    Scales without a global sort in one task: rows are reduced to one row per distinct
    score, range-partitioned into ``slices`` ordered slices, the negatives below each slice
    come from a prefix sum over the slice totals (one row per slice), and the negatives
    below each score within a slice from a window over that slice only.
    """
    y = F.col(label)
    per_score = (
        df.filter(y.isNotNull() & F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("s"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
        .repartitionByRange(slices, "s")
        .withColumn("slice", F.spark_partition_id())
    )
    # Stored, so that both uses below see the same slices: boundaries come from a sample.
    per_score = materialize(df.sparkSession, per_score, "roc-scores")
    totals = per_score.groupBy("slice").agg(F.sum("neg").alias("slice_neg"))
    prefix = totals.select(
        "slice",
        F.coalesce(F.sum("slice_neg").over(
            Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("neg_before_slice"),
    )
    within = Window.partitionBy("slice").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(F.broadcast(prefix), "slice").select(
        "pos", "neg",
        (F.col("neg_before_slice") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("below"),
    )
    agg = ranked.agg(
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
    )
    return agg.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("wins") / F.col("n_pos").cast("double") / F.col("n_neg")).alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def binned_roc_auc(df: DataFrame, label: str, score: str, num_bins: int = 1000) -> float | None:
    """ROC area from MLlib's evaluator over at most ``num_bins`` score thresholds."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = df.select(F.col(score).cast("double").alias("_score"),
                     F.col(label).cast("double").alias("_label"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                       metricName="areaUnderROC", numBins=num_bins)
    return ev.evaluate(data)
