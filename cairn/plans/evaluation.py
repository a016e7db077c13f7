"""Evaluation jobs over the ``predictions`` table written by model runs.

Binary classifiers (labels 0/1): logistic, tuned_logistic, tree, linear_svc, kmeans2.
Score regressors (a 0..100 score): one_vs_rest, linear, naive_bayes. Scored
classifiers (a score column, higher meaning more likely 1): logistic,
tuned_logistic, tree, linear_svc. Each job evaluates every model and split in one
pass, grouping by ``(model, split)``.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``predictions``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import calibration as cb
from cairn.operators import evaluation as ev
from cairn.session import scratch_path, written_to
from cairn.sources.tables import read_table

# Model names as written by the model runs, grouped by kind.
CLASSIFIER_MODELS = ["logistic", "tuned_logistic", "tree", "linear_svc", "kmeans2"]
REGRESSOR_MODELS = ["one_vs_rest", "linear", "naive_bayes"]
SCORED_MODELS = ["logistic", "tuned_logistic", "tree", "linear_svc"]

KEYS = ["model", "split"]


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "predictions")


def _curve(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _predictions(spark, base_dir).where(F.col("model").isin(SCORED_MODELS))
    return ev.threshold_curve(scored, KEYS, "score", "label")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per classifier, split, predicted class and true class."""
    pred = _predictions(spark, base_dir).where(F.col("model").isin(CLASSIFIER_MODELS))
    return ev.confusion_matrix(pred, KEYS).select(
        "model", "split", "prediction", "label", F.col("n").cast("bigint"))


def accuracy_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and test error of every model on each split."""
    return ev.accuracy(_predictions(spark, base_dir), KEYS).select(
        "model", "split", "n", "accuracy", "error")


def rmse_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root mean squared error of every model on each split."""
    return ev.rmse(_predictions(spark, base_dir), KEYS).select("model", "split", "n", "rmse")


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of every scored classifier and split: both ends plus one per distinct score."""
    return ev.roc_points(_curve(spark, base_dir), KEYS).select(
        "model", "split", F.col("point_no").cast("int"), "threshold", "fpr", "tpr")


def area_under_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of every scored classifier and split; ties count as half."""
    return ev.area_under_roc(_curve(spark, base_dir), KEYS).select(
        "model", "split", F.col("n").cast("bigint"), "auc")


def f1_by_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """F-measure at every distinct score of every scored classifier and split."""
    return ev.f1_by_threshold(_curve(spark, base_dir), KEYS).select("model", "split", "threshold", "f1")


def best_f1_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score threshold of best F-measure per scored classifier and split."""
    f1 = ev.f1_by_threshold(_curve(spark, base_dir), KEYS)
    return ev.best_threshold(f1, KEYS).select("model", "split", "threshold", "f1")


def calibrate_classifier_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of failing for every scored test row, comparable between classifiers.

    A model's probabilities follow a step function of its score that never falls, fitted to its
    labelled training rows. The steps are written at ``out_dir``; models without such rows give none.
    """
    rows = _predictions(spark, base_dir).where(F.col("model").isin(SCORED_MODELS) & cb.finite("score"))
    curves = {m: cb.isotonic_curve(rows.where((F.col("model") == m) & (F.col("split") == "train"))) for m in SCORED_MODELS}
    steps = [(m, *step) for m, curve in curves.items() for step in zip(*curve)]
    written_to(spark.createDataFrame(steps, "model string, score double, probability double"), out_dir or scratch_path(spark, "calibration"))
    fitted = {m: curve for m, curve in curves.items() if curve[0]}
    return rows.where((F.col("split") == "test") & F.col("model").isin(list(fitted))).select(
        "prediction_id", "model", "score", cb.calibrated(fitted).alias("probability"))



def regression_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label minus prediction for every training row of the score regressors."""
    pred = _predictions(spark, base_dir).where(
        F.col("model").isin(REGRESSOR_MODELS) & (F.col("split") == "train"))
    return ev.residuals(pred, ["prediction_id", "model", "student_id"])


def regression_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and R² of every score regressor on each split."""
    pred = _predictions(spark, base_dir).where(F.col("model").isin(REGRESSOR_MODELS))
    return ev.regression_summary(pred, KEYS).select("model", "split", "n", "rmse", "r2")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """One comparable test score per model: accuracy for classifiers, RMSE for regressors."""
    test = _predictions(spark, base_dir).where(F.col("split") == "test")
    is_clf = F.col("model").isin(CLASSIFIER_MODELS)
    acc = ev.accuracy(test.where(is_clf), KEYS).select(
        "model", F.lit("accuracy").alias("metric"), "split", "n", F.col("accuracy").alias("value"))
    err = ev.rmse(test.where(F.col("model").isin(REGRESSOR_MODELS)), KEYS).select(
        "model", F.lit("rmse").alias("metric"), "split", "n", F.col("rmse").alias("value"))
    return acc.unionByName(err)


_CLF = "('logistic','tuned_logistic','tree','linear_svc','kmeans2')"
_REG = "('one_vs_rest','linear','naive_bayes')"
_SCORED = "('logistic','tuned_logistic','tree','linear_svc')"

CONFUSION_MATRIX_SQL = f"""
SELECT model, split, prediction, label, COUNT(*)::BIGINT AS n
FROM predictions
WHERE model IN {_CLF} AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY model, split, prediction, label
"""

ACCURACY_BY_MODEL_SQL = """
SELECT model, split, COUNT(*)::BIGINT AS n,
       AVG(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - AVG(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS error
FROM predictions WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY model, split
"""

RMSE_BY_MODEL_SQL = """
SELECT model, split, COUNT(*)::BIGINT AS n, SQRT(AVG((label - prediction) ^ 2)) AS rmse
FROM predictions WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY model, split
"""

_CURVE_SQL = f"""
WITH g AS (
  SELECT model, split, score AS threshold,
         SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos,
         SUM(CASE WHEN label <> 1 THEN 1 ELSE 0 END) AS n_neg
  FROM predictions
  WHERE model IN {_SCORED} AND label IS NOT NULL AND score IS NOT NULL
  GROUP BY model, split, score
), c AS (
  SELECT *, SUM(n_pos) OVER w AS tp, SUM(n_neg) OVER w AS fp,
         ROW_NUMBER() OVER w AS point_no,
         SUM(n_pos) OVER (PARTITION BY model, split) AS pos,
         SUM(n_neg) OVER (PARTITION BY model, split) AS neg
  FROM g
  WINDOW w AS (PARTITION BY model, split ORDER BY threshold DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), curve AS (SELECT * FROM c WHERE pos > 0 AND neg > 0)
"""

ROC_CURVE_SQL = _CURVE_SQL + """
SELECT model, split, point_no::INT AS point_no, threshold, fp / neg AS fpr, tp / pos AS tpr FROM curve
UNION ALL
SELECT DISTINCT model, split, 0, NULL::DOUBLE, 0.0, 0.0 FROM curve
UNION ALL
SELECT model, split, (MAX(point_no) + 1)::INT, NULL::DOUBLE, 1.0, 1.0 FROM curve GROUP BY model, split
"""

AREA_UNDER_ROC_SQL = _CURVE_SQL + """
SELECT model, split, SUM(n_pos + n_neg)::BIGINT AS n,
       SUM((fp / neg - (fp - n_neg) / neg) * (tp / pos + (tp - n_pos) / pos) / 2) AS auc
FROM curve GROUP BY model, split
"""

F1_BY_THRESHOLD_SQL = _CURVE_SQL + """
SELECT model, split, threshold, 2.0 * tp / (2.0 * tp + fp + (pos - tp)) AS f1 FROM curve
"""

BEST_F1_THRESHOLD_SQL = _CURVE_SQL + """
, f AS (SELECT model, split, threshold, 2.0 * tp / (2.0 * tp + fp + (pos - tp)) AS f1 FROM curve)
SELECT model, split, threshold, f1 FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model, split ORDER BY f1 DESC, threshold DESC) AS rn FROM f)
WHERE rn = 1
"""

REGRESSION_RESIDUALS_SQL = f"""
SELECT prediction_id, model, student_id, label - prediction AS residual
FROM predictions
WHERE model IN {_REG} AND split = 'train' AND label IS NOT NULL AND prediction IS NOT NULL
"""

REGRESSION_SUMMARY_SQL = f"""
SELECT model, split, COUNT(*)::BIGINT AS n, SQRT(AVG((label - prediction) ^ 2)) AS rmse,
       CASE WHEN VAR_POP(label) > 0 THEN 1 - AVG((label - prediction) ^ 2) / VAR_POP(label) END AS r2
FROM predictions
WHERE model IN {_REG} AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY model, split
"""

MODEL_COMPARISON_SQL = f"""
SELECT model,
       CASE WHEN model IN {_CLF} THEN 'accuracy' ELSE 'rmse' END AS metric,
       split, COUNT(*)::BIGINT AS n,
       CASE WHEN model IN {_CLF} THEN AVG(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)
            ELSE SQRT(AVG((label - prediction) ^ 2)) END AS value
FROM predictions
WHERE split = 'test' AND label IS NOT NULL AND prediction IS NOT NULL
  AND (model IN {_CLF} OR model IN {_REG})
GROUP BY model, split
"""
