"""Model evaluation over tables of labels with predictions or scores.

Every operator takes the grouping keys (for example ``model`` and ``split``) so one
pass evaluates many models at once. All are aggregations with map-side partial
combining; threshold curves use the two-level running totals, so no group is ever
sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.running import descending_running_totals


def _present(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def confusion_matrix(df: DataFrame, keys: Sequence[str] = ("model", "split"),
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Row count per key, predicted class and true class; empty cells have no row."""
    return (
        _present(df, label, prediction)
        .groupBy(*keys, prediction, label)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def accuracy(df: DataFrame, keys: Sequence[str] = ("model", "split"),
             label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label exactly, and its complement."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return (
        _present(df, label, prediction)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
        .withColumn("error", 1.0 - F.col("accuracy"))
    )


def rmse(df: DataFrame, keys: Sequence[str] = ("model", "split"),
         label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error per key."""
    diff = F.col(label) - F.col(prediction)
    return (
        _present(df, label, prediction)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(diff * diff)).alias("rmse"))
    )


def regression_summary(df: DataFrame, keys: Sequence[str] = ("model", "split"),
                       label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE and R² = 1 - MSE / population variance of the label (null for a constant label)."""
    diff = F.col(label) - F.col(prediction)
    agg = (
        _present(df, label, prediction)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(diff * diff).alias("_mse"),
             F.var_pop(label).alias("_var"))
    )
    return agg.select(
        *keys, "n", F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1.0 - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def residuals(df: DataFrame, keep: Sequence[str], label: str = "label",
              prediction: str = "prediction") -> DataFrame:
    """Label minus prediction per row, keeping the identifying columns."""
    return _present(df, label, prediction).select(
        *keep, (F.col(label) - F.col(prediction)).alias("residual"))


def threshold_curve(df: DataFrame, keys: Sequence[str] = ("model", "split"),
                    score: str = "score", label: str = "label") -> DataFrame:
    """Counts behind ROC and F-measure curves, one row per key and distinct score.

    At threshold t, rows with score >= t count as predicted 1. Columns: keys,
    threshold, point_no (1 for the highest score), tp, fp, pos, neg (the group's
    positives and negatives). Groups without both classes are left out.
    """
    keys = list(keys)
    used = _present(df, score, label)
    per_score = used.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("n_pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("n_neg"),
    ).withColumn("one", F.lit(1).cast("long"))
    totals = per_score.groupBy(*keys).agg(F.sum("n_pos").alias("pos"), F.sum("n_neg").alias("neg"))
    totals = totals.where((F.col("pos") > 0) & (F.col("neg") > 0))
    cum = descending_running_totals(per_score, keys, "threshold", ["n_pos", "n_neg", "one"])
    return cum.join(totals, keys, "inner").select(
        *keys, "threshold", F.col("cum_one").cast("int").alias("point_no"),
        F.col("cum_n_pos").alias("tp"), F.col("cum_n_neg").alias("fp"),
        "n_pos", "n_neg", "pos", "neg",
    )


def roc_points(curve: DataFrame, keys: Sequence[str] = ("model", "split")) -> DataFrame:
    """ROC points: (0, 0) with point_no 0, one point per distinct score, then (1, 1)."""
    keys = list(keys)
    inner = curve.select(
        *keys, "point_no", "threshold",
        (F.col("fp") / F.col("neg")).alias("fpr"), (F.col("tp") / F.col("pos")).alias("tpr"),
    )
    ends = curve.groupBy(*keys).agg(F.max("point_no").alias("m"))
    first = ends.select(*keys, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    last = ends.select(*keys, (F.col("m") + 1).cast("int").alias("point_no"),
                       F.lit(None).cast("double").alias("threshold"),
                       F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return first.unionByName(inner).unionByName(last)


def area_under_roc(curve: DataFrame, keys: Sequence[str] = ("model", "split")) -> DataFrame:
    """Trapezoid area under the ROC polyline; each point's segment starts at the point
    before it, whose counts are this point's running counts minus its own."""
    fpr = F.col("fp") / F.col("neg")
    tpr = F.col("tp") / F.col("pos")
    prev_fpr = (F.col("fp") - F.col("n_neg")) / F.col("neg")
    prev_tpr = (F.col("tp") - F.col("n_pos")) / F.col("pos")
    return curve.groupBy(*keys).agg(
        F.sum(F.col("n_pos") + F.col("n_neg")).alias("n"),
        F.sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2.0).alias("auc"),
    )


def f1_by_threshold(curve: DataFrame, keys: Sequence[str] = ("model", "split")) -> DataFrame:
    """F-measure 2TP / (2TP + FP + FN) at every distinct score."""
    fn = F.col("pos") - F.col("tp")
    return curve.select(
        *keys, "threshold",
        (2.0 * F.col("tp") / (2.0 * F.col("tp") + F.col("fp") + fn)).alias("f1"),
    )


def best_threshold(f1: DataFrame, keys: Sequence[str] = ("model", "split")) -> DataFrame:
    """The threshold of highest F-measure per key; among equal F-measures the highest threshold."""
    best = f1.groupBy(*keys).agg(F.max(F.struct("f1", "threshold")).alias("_b"))
    return best.select(*keys, F.col("_b.threshold").alias("threshold"), F.col("_b.f1").alias("f1"))


def majority_labels(df: DataFrame, *keys: str, label: str = "label", n: str | None = None) -> DataFrame:
    """Per group: ``n_labelled`` rows, the most frequent label as ``majority_label`` and its number
    ``n_majority``. On equal numbers the smallest label wins. ``n`` names a column of row counts."""
    counted = df.groupBy(*keys, label).agg((F.sum(n) if n else F.count(F.lit(1))).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("n"), F.col(label).alias("label")))  # the greatest number, then the smallest label
    return counted.groupBy(*keys).agg(F.sum("_n").alias("n_labelled"), best.alias("_b")).select(
        *keys, "n_labelled", F.col("_b.label").alias("majority_label"), (-F.col("_b.n")).alias("n_majority"))
