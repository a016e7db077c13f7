import math
import uuid
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from cairn.operators import logistic, profile as pf
from cairn.operators.column_types import column_types
from cairn.plans import student_insights as plan
from cairn.plans import students
from tests.oracle import assert_matches


def test_profile_equals_the_table(spark, small_dir):
    assert_matches(plan.profile_student_file(spark, small_dir), small_dir, plan.PROFILE_STUDENT_FILE_SQL)


def test_types_need_every_value(spark):
    columns = {"int": ["1", "-2147483648"], "bigint": ["1", "2147483648"], "double": ["1", "2.5e3"], "timestamp": ["2026-01-01 00:00:00"],
               "string": ["1", "x"], "too_big": ["99999999999999999999"], "nan": ["NaN"], "date": ["2026-02-30 00:00:00"], "none": [None], "pad": [" 1"]}
    df = spark.createDataFrame([tuple(v[i] if i < len(v) else None for v in columns.values()) for i in (0, 1)],
                               ", ".join(f"{c} string" for c in columns))
    got = column_types(df)
    assert got.pop("too_big") == "double"
    assert got == {c: c if c in ("int", "bigint", "double", "timestamp") else "string" for c in columns if c != "too_big"}


def _newton(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.pinv((x * (p * (1 - p))[:, None]).T @ x) @ (x.T @ (y - p))
    return 1 / (1 + np.exp(-x @ w))


def test_logistic_fit_has_greatest_likelihood(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 4, (600, 3))
    x[:, 2] = 2 * x[:, 0]  # says nothing new
    y = (rng.random(600) < 1 / (1 + np.exp(1 - 0.8 * x[:, 0] + 0.5 * x[:, 1]))).astype(int)
    df = spark.createDataFrame([(*map(int, r), int(v)) for r, v in zip(x, y)], "a int, b int, c int, label int")
    weights = logistic.fit_logistic(df, ["a", "b", "c"], "label")
    got = df.select("a", "b", logistic.probability(["a", "b", "c"], weights).alias("p")).collect()
    expected = {(int(a), int(b)): p for (a, b, _), p in zip(x, _newton(x, y))}
    assert all(abs(r.p - expected[r.a, r.b]) < 1e-6 for r in got)


def test_logistic_fit_of_separable_and_single_labels(spark):
    df = spark.createDataFrame([(i, int(i > 4)) for i in range(10)] * 3, "a int, label int")
    weights = logistic.fit_logistic(df, ["a"], "label")
    chances = df.select("label", logistic.probability(["a"], weights).alias("p")).collect()
    assert all(abs(r.label - r.p) < 1e-3 for r in chances)
    ones = logistic.fit_logistic(df.where("label = 1"), ["a"], "label")
    assert df.select(F.min(logistic.probability(["a"], ones))).first()[0] == 1.0
    assert logistic.fit_logistic(df.where("FALSE"), ["a"], "label") is None


def test_missing_status(spark, small_dir):
    got = plan.predict_missing_status(spark, small_dir).toPandas().set_index("id")
    data = students.st.encoded_students(students.current(spark, small_dir)).toPandas().dropna(subset=students.st.FEATURE_CODES)
    codes = data[students.st.FEATURE_CODES].to_numpy(float)
    known = data["status"].notna().to_numpy()
    order = np.argsort(~known, kind="stable")
    # The same fit over single rows, in which rows without a status have no weight.
    x, y = np.column_stack([np.ones(known.sum()), codes[known]]), data["status"][known].to_numpy(float)
    w = np.zeros(6)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.pinv((x * (p * (1 - p))[:, None]).T @ x) @ (x.T @ (y - p))
    unknown = data[~known]
    assert len(order) == len(data) and set(got.index) == set(unknown["id"]) and len(got) > 0
    expected = 1 / (1 + np.exp(-np.column_stack([np.ones(len(unknown)), codes[~known]]) @ w))
    for i, p in zip(unknown["id"], expected):
        assert math.isclose(got.loc[i, "probability"], p, rel_tol=0.05) and got.loc[i, "prediction"] == int(p > 0.5)


def test_principal_components(spark, small_dir):
    got = plan.score_principal_components(spark, small_dir).toPandas()
    table = got.pivot(index="component", columns="variable", values="loading").to_numpy()
    assert np.allclose(table @ table.T, np.eye(8)) and np.allclose(table.T @ table, np.eye(8))
    explained = got.groupby("component")["explained"].first().to_numpy()
    assert math.isclose(explained.sum(), 1) and (np.diff(explained) <= 1e-12).all()
    data = students.encoded_scores(spark, small_dir).dropna().toPandas()
    variances = np.linalg.eigvalsh(np.corrcoef(data.to_numpy(float).T))[::-1]
    assert np.allclose(explained, variances / 8)
    few = spark.createDataFrame([(1, 5, 2), (2, 5, 1), (None, 7, 9)], "a int, b int, c int")
    rows = pf.principal_components(few, ["a", "b", "c"]).orderBy("component", "variable").collect()
    assert [(r.component, r.variable) for r in rows] == [(1, "a"), (1, "c"), (2, "a"), (2, "c")]
    assert rows[0].loading > 0 > rows[1].loading and math.isclose(rows[0].explained, 1)
    assert pf.principal_components(few.limit(1), ["a", "b", "c"]).count() == 0
