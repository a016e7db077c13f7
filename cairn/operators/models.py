"""Supervised models and k-means used as a classifier, on Spark ML.

Each operator fits on a training DataFrame with a ``features`` vector column and a
``label`` double column, and scores a test DataFrame, keeping its ``id``. Fitting
is Spark ML's distributed optimisers; only model-sized results reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, OneVsRest)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators import evaluation as ev

#: Counted feature rows that one task sums over when a classifier is fitted.
ROWS_PER_PARTITION = 50_000


def assemble(df: DataFrame, feature_cols: Sequence[str], label_col: str, keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` columns, ``features`` (the listed columns in order) and ``label`` as double."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in feature_cols],
                     F.col(label_col).cast("double").alias("label"))
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(cast).select(
        *keep, "features", "label")


def kmeans_classifier(train: DataFrame, test: DataFrame, k: int = 2, seed: int = 1, align: bool = False):
    """k-means on the training features. The raw cluster id is the predicted class or, with
    ``align``, the cluster's most frequent training label (null for a cluster without any)."""
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(train)
    found = model.transform(test)
    if align:
        classes = ev.majority_labels(model.transform(train), "cluster").select("cluster", F.col("majority_label").alias("prediction"))
        return model, found.join(classes, "cluster", "left").select("id", "label", "prediction")
    return model, found.select("id", "label", F.col("cluster").cast("double").alias("prediction"))


def ml_kmeans(df: DataFrame, k: int, seed: int, max_iter: int = 20):
    """Library k-means on a ``features`` column; returns the model and its centres."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(df)
    return model, [[float(v) for v in c] for c in model.clusterCenters()]


def logistic_regression(train: DataFrame, test: DataFrame, max_iter: int = 100, reg: float = 0.0):
    """Unregularised binary logistic regression; prediction = probability of 1 above 0.5."""
    model = LogisticRegression(maxIter=max_iter, regParam=reg, family="binomial").fit(train)
    return model, logistic_scores(model, test, 0.5)


def logistic_scores(model, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of label 1 for every row, and 1 as prediction where it is above ``threshold``."""
    prob = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(
        "id", "label", (prob > threshold).cast("double").alias("prediction"), prob.alias("probability"))


def tuned_logistic_regression(train: DataFrame, test: DataFrame, max_iter: int = 100, model=None):
    """Logistic regression whose threshold is the training probability of best F-measure
    (ties to the highest), found with the exact threshold curve. A logistic model
    already fitted on ``train`` may be passed in to avoid fitting it again."""
    if model is None:
        model, _ = logistic_regression(train, test, max_iter)
    scored = logistic_scores(model, train, 0.5).select(
        F.lit("m").alias("model"), F.lit("train").alias("split"), "label", F.col("probability").alias("score"))
    curve = ev.threshold_curve(scored, ["model", "split"], "score", "label")
    best = ev.best_threshold(ev.f1_by_threshold(curve, ["model", "split"]), ["model", "split"]).first()
    threshold = float(best["threshold"]) if best is not None else 0.5
    pred = logistic_scores(model, test, threshold).withColumn("threshold", F.lit(threshold))
    return model, pred


def decision_tree(train: DataFrame, test: DataFrame, max_depth: int = 5, max_bins: int = 32,
                  max_categories: int = 4):
    """Depth-limited Gini tree. Labels are indexed by descending frequency and slots with
    at most ``max_categories`` values are categorical; both indexers are fitted on
    train and test together. Predictions are mapped back to the original labels."""
    both = train.unionByName(test)
    labels = StringIndexer(inputCol="label", outputCol="_label_idx", stringOrderType="frequencyDesc").fit(both)
    slots = VectorIndexer(inputCol="features", outputCol="_feat_idx", maxCategories=max_categories).fit(both)
    tree = DecisionTreeClassifier(labelCol="_label_idx", featuresCol="_feat_idx", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, predictionCol="_pred_idx")
    back = IndexToString(inputCol="_pred_idx", outputCol="_pred_label", labels=labels.labels)
    model = Pipeline(stages=[labels, slots, tree, back]).fit(train)
    pred = model.transform(test).select("id", "label", F.col("_pred_label").cast("double").alias("prediction"))
    return model, pred


def linear_svc(train: DataFrame, test: DataFrame, max_iter: int = 10, reg: float = 0.1):
    """Binary linear support-vector classifier; prediction = 1 when the margin is positive."""
    model = LinearSVC(maxIter=max_iter, regParam=reg).fit(train)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    pred = model.transform(test).select("id", "label", (margin > 0).cast("double").alias("prediction"),
                                        margin.alias("margin"))
    return model, pred


def _counted(rows: DataFrame, *columns: str) -> DataFrame:
    """Distinct feature rows (and ``columns``) with their number ``n``."""
    counted = rows.groupBy(vector_to_array("features").alias("_x"), *columns).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return counted.withColumn("features", array_to_vector("_x"))


def _highest_score(model, rows: DataFrame) -> DataFrame:
    """``rows`` with the class whose logistic model gives the highest score, the first of equals.

    The one-vs-rest model's own ``transform`` plans a step for each class, which takes minutes with a hundred classes.
    """
    weights = np.array([m.coefficients.toArray() for m in model.models])
    intercepts = np.array([m.intercept for m in model.models])

    # Defined here so it travels to the Python workers by value.
    def predict(batches):
        import numpy as np
        import pandas as pd
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["_x"].to_numpy())
                scores = sum(x[:, i, None] * weights[:, i] for i in range(x.shape[1])) + intercepts
                yield pd.DataFrame({"_x": pdf["_x"], "_pred_idx": scores.argmax(1).astype(float)})

    return rows.select("_x").mapInPandas(predict, "_x array<double>, _pred_idx double")


def _class_predictions(train: DataFrame, test: DataFrame, labelled: DataFrame, estimator,
                       predict: Callable = lambda model, rows: model.transform(rows)):
    """Fit a classifier with each label of ``labelled`` as a class, and map predictions back to labels.

    The model is fitted on counted feature rows and asked once for each distinct one of them, so
    neither depends on the number of rows. There are few such rows; since a fit is many short jobs, they
    are kept in as few partitions as they fill.
    """
    labels = StringIndexer(inputCol="label", outputCol="_label_idx", stringOrderType="frequencyDesc").fit(labelled)
    back = IndexToString(inputCol="_pred_idx", outputCol="_pred_label", labels=labels.labels)
    counted = _counted(train, "label").persist()
    try:
        filled = counted.coalesce(1 + counted.count() // ROWS_PER_PARTITION)
        model = Pipeline(stages=[labels, estimator, back]).fit(filled)
    finally:
        counted.unpersist()
    fitted = back.transform(predict(model.stages[1], _counted(test))).select("_x", F.col("_pred_label").cast("double").alias("prediction"))
    pred = test.withColumn("_x", vector_to_array("features")).join(fitted, "_x").select("id", "label", "prediction")
    return model, pred


def one_vs_rest(train: DataFrame, test: DataFrame, max_iter: int = 10, tol: float = 1e-6,
                parallelism: int = 8):
    """Each label value of train or test a class, one logistic model (with intercept) per class;
    the class of highest score wins and is mapped back to its label value."""
    lr = LogisticRegression(maxIter=max_iter, tol=tol, fitIntercept=True)
    ovr = OneVsRest(classifier=lr, labelCol="_label_idx", featuresCol="features", weightCol="n",
                    predictionCol="_pred_idx", parallelism=parallelism)
    return _class_predictions(train, test, train.unionByName(test), ovr, _highest_score)


def naive_bayes(train: DataFrame, test: DataFrame, smoothing: float = 1.0):
    """Multinomial naive Bayes with each label value of train a class (features must be non-negative)."""
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="_label_idx", weightCol="n",
                    featuresCol="features", predictionCol="_pred_idx")
    return _class_predictions(train, test, train, nb)


def linear_regression(train: DataFrame, test: DataFrame, max_iter: int = 10, reg: float = 0.3,
                      l1_ratio: float = 0.8):
    """Elastic-net linear regression."""
    model = LinearRegression(maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio).fit(train)
    pred = model.transform(test).select("id", "label", "prediction")
    return model, pred


def objective_history(model) -> list[tuple[int, float]]:
    """Training loss per recorded iteration, iteration 0 being the starting loss."""
    return list(enumerate(float(v) for v in model.summary.objectiveHistory))


def coefficients(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """Intercept and coefficients as (term, value) pairs."""
    return [("intercept", float(model.intercept))] + [
        (n, float(v)) for n, v in zip(names, model.coefficients.toArray())]


_SPLIT = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)$")
_LEAF = re.compile(r"^(\s*)Predict: (\S+)$")


def tree_nodes(debug_string: str, feature_names: Sequence[str], labels: Sequence[str]) -> list[tuple]:
    """Nodes of a fitted tree from its printed form, in pre-order.

    Each node: node_id, parent_id, depth, side ('left'/'right', null for the root),
    is_leaf, feature, split_type ('continuous'/'categorical'), threshold,
    categories, prediction (the original label for leaves).
    """
    nodes: list[tuple] = []
    stack: list[tuple[int, int]] = []  # (indent, node_id) of open split nodes
    pending_side: dict[int, str] = {}
    for raw in debug_string.splitlines()[1:]:
        if not raw.strip():
            continue
        m = _SPLIT.match(raw)
        if m:
            indent, kind, feat, op, value = len(m.group(1)), m.group(2), int(m.group(3)), m.group(4), m.group(5)
            if kind == "Else":
                while stack and stack[-1][0] > indent:
                    stack.pop()
                pending_side[stack[-1][1]] = "right"
                continue
            while stack and stack[-1][0] >= indent:
                stack.pop()
            parent = stack[-1][1] if stack else None
            side = pending_side.get(parent, "left") if parent is not None else None
            nid = len(nodes)
            if op in ("<=", ">"):
                nodes.append((nid, parent, len(stack), side, False, feature_names[feat], "continuous",
                               float(value), None, None))
            else:
                cats = [float(v) for v in value.strip("{}").split(",") if v.strip()]
                nodes.append((nid, parent, len(stack), side, False, feature_names[feat], "categorical",
                              None, cats, None))
            if parent is not None:
                pending_side[parent] = "right"
            pending_side[nid] = "left"
            stack.append((indent, nid))
            continue
        m = _LEAF.match(raw)
        if m:
            indent = len(m.group(1))
            while stack and stack[-1][0] >= indent:
                stack.pop()
            parent = stack[-1][1] if stack else None
            side = pending_side.get(parent, "left") if parent is not None else None
            nid = len(nodes)
            idx = int(float(m.group(2)))
            nodes.append((nid, parent, len(stack), side, True, None, None, None, None, float(labels[idx])))
            if parent is not None:
                pending_side[parent] = "right"
    return nodes
