"""Model jobs on the encoded current students.

Status classifiers: features are the five category codes, the label is the failing
status (total score at most 150), rows with a null are left out, and the split is
60/40 keyed by seed 22 and id. Math-score models: features are the five codes and
the reading and writing pass flags, the label is the math score, and the split is
70/30 keyed by seed 1 and id. Each task's table is built once, written, and read back by
every model fitted on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import evaluation as ev
from cairn.operators import models as md
from cairn.operators import students as st
from cairn.plans.students import current, split_column
from cairn.session import scratch_path, written, written_to

STATUS_FEATURES = list(st.FEATURE_CODES)
SCORE_FEATURES = [*st.FEATURE_CODES, "pass_reading", "pass_writing"]
STATUS_SPLIT = (22, 0.6)
SCORE_SPLIT = (1, 0.7)


def _prepared(spark: SparkSession, base_dir: str, features: list[str], label: str,
              split: tuple[int, float], path: str | None) -> DataFrame:
    enc = st.encoded_students(written(current(spark, base_dir), "current-students"))
    rows = enc.select("id", *features, label).dropna().withColumn("split", split_column(*split))
    table = written_to(rows, path or scratch_path(spark, "encoded-table"))
    return md.assemble(table, features, label, keep=("id", "split"))


def status_data(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The encoded classification table, written at ``path``, as id, split, features and label."""
    return _prepared(spark, base_dir, STATUS_FEATURES, "status", STATUS_SPLIT, path)


def score_data(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The encoded regression table, written at ``path``, as id, split, features and label."""
    return _prepared(spark, base_dir, SCORE_FEATURES, "math_score", SCORE_SPLIT, path)


def _parts(data: DataFrame):
    return data.where(F.col("split") == "train").drop("split"), data.where(F.col("split") == "test").drop("split")


# --------------------------------------------------------------------------- single models

def kmeans_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-cluster k-means (seed 1) on the training codes; raw cluster id as the predicted status."""
    train, test = _parts(status_data(spark, base_dir))
    return md.kmeans_classifier(train, test)[1]


def logistic_regression_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unregularised logistic regression of the failing status: id, label, prediction, probability."""
    train, test = _parts(status_data(spark, base_dir))
    return md.logistic_regression(train, test)[1].select("id", "label", "prediction", "probability")


def tuned_logistic_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic status model with the decision threshold at the best training F-measure."""
    train, test = _parts(status_data(spark, base_dir))
    return md.tuned_logistic_regression(train, test)[1].select(
        "id", "label", "prediction", "probability", "threshold")


def decision_tree_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-5 Gini tree of the failing status: id, label, prediction."""
    train, test = _parts(status_data(spark, base_dir))
    return md.decision_tree(train, test)[1]


def linear_svc_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear support-vector classifier of the failing status: id, label, prediction, margin."""
    train, test = _parts(status_data(spark, base_dir))
    return md.linear_svc(train, test)[1].select("id", "label", "prediction", "margin")


def one_vs_rest_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Math score as a class, one logistic model per score: id, label, prediction."""
    train, test = _parts(score_data(spark, base_dir))
    return md.one_vs_rest(train, test)[1]


def elastic_net_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net linear regression of the math score: id, label, prediction."""
    train, test = _parts(score_data(spark, base_dir))
    return md.linear_regression(train, test)[1]


def naive_bayes_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes with each math score a class: id, label, prediction."""
    train, test = _parts(score_data(spark, base_dir))
    return md.naive_bayes(train, test)[1]


def elastic_net_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of the elastic-net math model, one row per term."""
    train, test = _parts(score_data(spark, base_dir))
    model, _ = md.linear_regression(train, test)
    return spark.createDataFrame(md.coefficients(model, SCORE_FEATURES), "term string, value double")


def training_objective_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training loss per iteration of the logistic status model and the elastic-net math model."""
    s_train, s_test = _parts(status_data(spark, base_dir))
    logit, _ = md.logistic_regression(s_train, s_test)
    r_train, r_test = _parts(score_data(spark, base_dir))
    lin, _ = md.linear_regression(r_train, r_test)
    rows = [("logistic", i, v) for i, v in md.objective_history(logit)]
    rows += [("linear", i, v) for i, v in md.objective_history(lin)]
    return spark.createDataFrame(rows, "model string, iteration int, loss double")


def decision_tree_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category code's share of the fitted status tree's total impurity gain."""
    train, test = _parts(status_data(spark, base_dir))
    gains = md.decision_tree(train, test)[0].stages[2].featureImportances.toArray()
    return spark.createDataFrame([(i, name, float(gains[i])) for i, name in enumerate(STATUS_FEATURES)],
                                 "slot int, feature string, importance double")


def decision_tree_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted status tree as nodes: split feature with threshold or category set
    (original codes), and leaf predictions (original status values)."""
    train, test = _parts(status_data(spark, base_dir))
    model, _ = md.decision_tree(train, test)
    labels, slots, tree = model.stages[0], model.stages[1], model.stages[2]
    inverse = {f: {idx: val for val, idx in m.items()} for f, m in slots.categoryMaps.items()}
    nodes = md.tree_nodes(tree.toDebugString, STATUS_FEATURES, labels.labels)
    out = []
    for (nid, parent, depth, side, leaf, feat, kind, thr, cats, pred) in nodes:
        if kind == "categorical":
            fi = STATUS_FEATURES.index(feat)
            cats = sorted(float(inverse[fi][int(c)]) for c in cats)
        out.append((nid, parent, depth, side, leaf, feat, kind, thr, cats, pred))
    return spark.createDataFrame(out, "node_id int, parent_id int, depth int, side string, is_leaf boolean, "
                                      "feature string, split_type string, threshold double, "
                                      "categories array<double>, prediction double")


# --------------------------------------------------------------------------- comparisons

def _tagged(predictions: dict[str, DataFrame], split: str = "test") -> DataFrame:
    parts = [p.select(F.lit(name).alias("model"), F.lit(split).alias("split"), "id", "label", "prediction")
             for name, p in predictions.items()]
    return reduce(DataFrame.unionByName, parts)


def compare_classifiers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test accuracy of the five status classifiers, one row per model.

    Leaves in ``out_dir`` the encoded ``table``, the test ``predictions``, a ``confusion`` matrix
    per model, and the training ``roc``, ``auc`` and ``f1`` by threshold of the logistic model.
    """
    out = out_dir or scratch_path(spark, "classifiers")
    train, test = _parts(status_data(spark, base_dir, f"{out}/table"))
    logit, logit_pred = md.logistic_regression(train, test)
    predictions = written_to(_tagged({
        "kmeans2": md.kmeans_classifier(train, test)[1],
        "logistic": logit_pred,
        "tuned_logistic": md.tuned_logistic_regression(train, test, model=logit)[1],
        "tree": md.decision_tree(train, test)[1],
        "linear_svc": md.linear_svc(train, test)[1],
    }), f"{out}/predictions")
    written_to(ev.confusion_matrix(predictions), f"{out}/confusion")
    scored = md.logistic_scores(logit, train).select(
        F.lit("logistic").alias("model"), F.lit("train").alias("split"), "label", F.col("probability").alias("score"))
    curve = written(ev.threshold_curve(scored), "training-curve")
    for name, measure in {"roc": ev.roc_points, "auc": ev.area_under_roc, "f1": ev.f1_by_threshold}.items():
        written_to(measure(curve), f"{out}/{name}")
    return ev.accuracy(predictions).select("model", F.lit("accuracy").alias("metric"), "split", "n", F.col("accuracy").alias("value"))


def compare_regressors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test RMSE of the three math-score models, one row per model.

    Leaves in ``out_dir`` the encoded ``table``, the test ``predictions``, and ``training``: RMSE
    and R² of the linear model on its training rows.
    """
    out = out_dir or scratch_path(spark, "regressors")
    train, test = _parts(score_data(spark, base_dir, f"{out}/table"))
    linear, linear_pred = md.linear_regression(train, test)
    predictions = written_to(_tagged({
        "one_vs_rest": md.one_vs_rest(train, test)[1],
        "linear": linear_pred,
        "naive_bayes": md.naive_bayes(train, test)[1],
    }), f"{out}/predictions")
    written_to(ev.regression_summary(_tagged({"linear": linear.transform(train)}, "train")), f"{out}/training")
    return ev.rmse(predictions).select("model", F.lit("rmse").alias("metric"), "split", "n", F.col("rmse").alias("value"))
