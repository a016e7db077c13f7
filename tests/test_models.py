import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cairn.operators import models as md
from cairn.plans import models as plan


@pytest.fixture(scope="module")
def status(spark, medium_dir):
    data = plan.status_data(spark, medium_dir)
    train, test = plan._parts(data)
    return train, test


def _majority(test):
    shares = [r["count"] for r in test.groupBy("label").count().collect()]
    return max(shares) / sum(shares)


def test_split_shares(status):
    train, test = status
    n_train, n_test = train.count(), test.count()
    n = n_train + n_test
    assert abs(n_train / n - 0.6) <= 4 * (0.24 / n) ** 0.5


def test_logistic_and_tree_beat_majority(status):
    train, test = status
    floor = _majority(test) - 0.02
    for fit in (md.logistic_regression, md.decision_tree):
        pred = fit(train, test)[1]
        acc = pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc >= floor, fit.__name__


def test_logistic_probabilities(status):
    train, test = status
    pdf = md.logistic_regression(train, test)[1].join(test.select("id", "features"), "id").toPandas()
    assert pdf["probability"].between(0, 1).all()
    pdf["key"] = pdf["features"].apply(lambda v: tuple(v.toArray()))
    assert (pdf.groupby("key")["probability"].nunique() == 1).all()
    assert ((pdf["probability"] > 0.5).astype(float) == pdf["prediction"]).all()


def test_tuned_threshold_is_a_training_probability(status):
    train, test = status
    model, pred = md.tuned_logistic_regression(train, test)
    ths = {r.threshold for r in pred.select("threshold").distinct().collect()}
    assert len(ths) == 1
    (t,) = ths
    train_probs = {r.probability for r in md.logistic_scores(model, train, 0.5).collect()}
    assert t in train_probs
    rows = pred.collect()
    assert all((r.probability > t) == (r.prediction == 1.0) for r in rows)


def test_svc_prediction_follows_margin(status):
    train, test = status
    rows = md.linear_svc(train, test)[1].collect()
    assert all(r.prediction in (0.0, 1.0) and (r.prediction == 1.0) == (r.margin > 0) for r in rows)


def test_kmeans_classifier_predicts_cluster_ids(status):
    train, test = status
    pdf = md.kmeans_classifier(train, test)[1].join(test.select("id", "features"), "id").toPandas()
    assert set(pdf["prediction"]) <= {0.0, 1.0}
    pdf["key"] = pdf["features"].apply(lambda v: tuple(v.toArray()))
    assert (pdf.groupby("key")["prediction"].nunique() == 1).all()


def test_tree_structure_is_a_binary_tree(spark, medium_dir):
    nodes = plan.decision_tree_structure(spark, medium_dir).collect()
    leaves = [n for n in nodes if n.is_leaf]
    inner = [n for n in nodes if not n.is_leaf]
    assert len(leaves) == len(inner) + 1
    assert max(n.depth for n in nodes) <= 5
    assert {n.prediction for n in leaves} <= {0.0, 1.0}
    children = {}
    for n in nodes:
        if n.parent_id is not None:
            children.setdefault(n.parent_id, []).append(n.side)
    assert all(sorted(v) == ["left", "right"] for v in children.values())
    assert set(children) == {n.node_id for n in inner}


def test_elastic_net_is_affine_and_not_worse_than_mean(spark, medium_dir):
    data = plan.score_data(spark, medium_dir)
    train, test = plan._parts(data)
    model, pred = md.linear_regression(train, test)
    coef = dict(md.coefficients(model, plan.SCORE_FEATURES))
    assert len(coef) == 8
    pdf = pred.join(test.select("id", "features"), "id").toPandas()
    X = np.array([v.toArray() for v in pdf["features"]])
    expect = coef["intercept"] + X @ np.array([coef[n] for n in plan.SCORE_FEATURES])
    assert np.allclose(expect, pdf["prediction"], atol=1e-9)
    mean = train.select(F.avg("label")).first()[0]
    rmse = np.sqrt(((pdf["label"] - pdf["prediction"]) ** 2).mean())
    base = np.sqrt(((pdf["label"] - mean) ** 2).mean())
    assert rmse <= 1.05 * base


def test_objective_history_laws(spark, medium_dir):
    rows = plan.training_objective_history(spark, medium_dir).collect()
    for model, cap in (("logistic", 100), ("linear", 10)):
        its = sorted((r.iteration, r.loss) for r in rows if r.model == model)
        assert [i for i, _ in its] == list(range(len(its)))
        assert 1 <= len(its) <= cap + 1
        assert its[-1][1] <= its[0][1]


def test_class_models_hand_case(spark):
    rows = [(1, Vectors.dense([9.0, 0.0, 0.0]), 2.0), (2, Vectors.dense([0.0, 9.0, 0.0]), 5.0),
            (3, Vectors.dense([0.0, 0.0, 9.0]), 7.0)]
    df = spark.createDataFrame(rows, ["id", "features", "label"])
    for fit in (md.naive_bayes, md.one_vs_rest):
        got = {r.id: r.prediction for r in fit(df, df)[1].collect()}
        assert got == {1: 2.0, 2: 5.0, 3: 7.0}, fit.__name__


def test_one_vs_rest_asks_all_classes_in_one_step(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, (80, 2)).astype(float)
    rows = [(i, v.tolist(), float(v[0] + (v[1] > 2))) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, features array<double>, label double").withColumn(
        "features", md.array_to_vector("features"))
    model, pred = md.one_vs_rest(df, df)
    labels, classes = model.stages[0].labels, model.stages[1]
    expected = {r.id: float(labels[int(r._pred_idx)]) for r in classes.transform(df).collect()}
    assert {r.id: r.prediction for r in pred.collect()} == expected and len(set(expected.values())) > 3
    assert "rawPrediction" not in pred._jdf.queryExecution().analyzed().toString()  # one such step for each class


def test_compare_jobs_cover_every_model(spark, small_dir, scratch):
    cls = {r.model: r for r in plan.compare_classifiers(spark, small_dir, f"{scratch}/classifiers").collect()}
    assert set(cls) == {"kmeans2", "logistic", "tuned_logistic", "tree", "linear_svc"}
    assert all(0 <= r.value <= 1 and r.metric == "accuracy" and r.split == "test" for r in cls.values())
    left = {name: spark.read.parquet(f"{scratch}/classifiers/{name}") for name in ("table", "confusion", "roc", "auc", "f1")}
    sizes = {r.model: r.n for r in left["confusion"].groupBy("model").agg(F.sum("n").alias("n")).collect()}
    assert sizes == {m: r.n for m, r in cls.items()} and 0.5 < left["auc"].first().auc <= 1
    assert left["auc"].first().n + cls["logistic"].n == left["table"].count() and not left["roc"].isEmpty() and not left["f1"].isEmpty()
    reg = {r.model: r for r in plan.compare_regressors(spark, small_dir, f"{scratch}/regressors").collect()}
    assert 0 <= spark.read.parquet(f"{scratch}/regressors/training").first().r2 <= 1
    assert set(reg) == {"one_vs_rest", "linear", "naive_bayes"}
    assert all(r.value >= 0 and r.metric == "rmse" for r in reg.values())


def test_score_found_only_in_the_test_split(spark):
    """Multinomial naive Bayes by its formula; the label 99 is frequent, but never in train."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 5, (60, 3)).astype(float)
    y = np.repeat([10.0, 20.0, 30.0, 40.0], [25, 15, 12, 8])
    schema = "id long, features array<double>, label double"

    def table(x, y):
        rows = [(i, v.tolist(), float(c)) for i, (v, c) in enumerate(zip(x, y))]
        return spark.createDataFrame(rows, schema).withColumn("features", md.array_to_vector("features"))

    got = md.naive_bayes(table(x, y), table(x[:50], np.full(50, 99.0)))[1].collect()
    scores = {}
    for c in np.unique(y):
        sums = x[y == c].sum(0) + 1
        scores[c] = np.log(((y == c).sum() + 1) / (len(y) + 4)) + x[:50] @ np.log(sums / sums.sum())
    best = np.array(list(scores))[np.argmax(list(scores.values()), 0)]
    assert {r.id: r.prediction for r in got} == dict(enumerate(best))
