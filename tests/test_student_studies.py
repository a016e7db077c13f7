import math
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from cairn.operators import model_choice as mc
from cairn.operators import profile as pf
from cairn.operators import students as st
from cairn.plans import student_insights as plan
from cairn.plans import students
from tests.oracle import assert_matches


def test_history_and_course_effect_match_sql(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        assert_matches(plan.track_student_history(spark, base), base, plan.TRACK_STUDENT_HISTORY_SQL)
        assert_matches(plan.preparation_course_effect(spark, base), base, plan.PREPARATION_COURSE_EFFECT_SQL)


def test_history_of_one_student(spark):
    day = lambda n: datetime(2026, 1, n)
    row = lambda n, lunch, math_score: (1, day(n), day(9), "female", None, None, lunch, None, math_score, 5, 6)
    # Made-up versions: late, repeated, out of range, unchanged but for white space, and one that comes back.
    raw = [row(3, "free", 7), row(1, "free", None), row(2, " Free", None), row(2, " Free", None), row(4, "free", 101), row(5, "paid", None), row(6, "free", 7)]
    df = spark.createDataFrame(raw, "student_id bigint, recorded_at timestamp, ingested_at timestamp, gender string, race_ethnicity string, "
                               "parental_level_of_education string, lunch string, test_preparation_course string, math_score int, reading_score int, writing_score int")
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.changed) for r in st.student_history(df).orderBy("valid_from").collect()]
    assert got == [(1, 3, []), (3, 5, ["math_score"]), (5, 6, ["lunch", "math_score"]), (6, None, ["lunch", "math_score"])]


def test_matched_differences_without_matches(spark):
    df = spark.createDataFrame([("a", True, 5, None), ("b", False, 2, None), (None, True, 4, None), (None, False, 1, None)],
                               "s string, t boolean, x int, y int")
    got = {r.subject: tuple(r)[1:] for r in pf.matched_differences(df, F.col("t"), ["s"], ["x", "y"]).collect()}
    assert got == {"x": (2, 2, 1, 3.0, 3.0), "y": (0, 0, 0, None, None)}
    assert pf.matched_differences(df.limit(0), F.col("t"), ["s"], ["x", "y"]).count() == 2


def test_bandwidth_likelihoods(spark, small_dir):
    far = spark.createDataFrame([("m", 0.0), ("m", 100.0), ("m", None), ("one", 1.0)], "measure string, value double")
    got = {r.bandwidth: r for r in pf.bandwidth_likelihoods(far, [1, 2]).collect()}
    assert math.isclose(got[1].log_likelihood, -5000.918939, abs_tol=1e-6) and got[2].chosen and not got[1].chosen
    found = plan.choose_density_bandwidth(spark, small_dir).toPandas()
    values = students.total_measures(students.current(spark, small_dir)).dropna().toPandas()
    for r in found.itertuples():
        v = values["value"][values["measure"] == r.measure].to_numpy()
        kernel = np.exp(-((v[:, None] - v) / r.bandwidth) ** 2 / 2)
        np.fill_diagonal(kernel, 0)
        expected = np.log(kernel.sum(1) / ((len(v) - 1) * r.bandwidth * math.sqrt(2 * math.pi))).mean()
        assert r.n == len(v) and math.isclose(r.log_likelihood, expected, rel_tol=1e-9)
    assert (found[found["chosen"]].set_index("measure")["log_likelihood"] == found.groupby("measure")["log_likelihood"].max()).all()


def test_tuned_status_model(spark, small_dir, scratch):
    path = f"{scratch}/status-model"
    found = plan.tune_status_model(spark, small_dir, path).toPandas().set_index(["encoding", "penalty"])
    rows = students.classification_rows(spark, small_dir).toPandas()
    codes, y = rows[st.FEATURE_CODES].to_numpy(float), rows["status"].to_numpy(float)
    assert len(found) == 8 and found["chosen"].sum() == 1 and (found["n"] == len(rows)).all()
    # The same folds with plain gradient steps over single rows.
    total, penalty = 0.0, 0.1
    for fold in range(5):
        out = (rows["id"] % 5 == fold).to_numpy()
        mean, spread = codes[~out].mean(0), codes[~out].std(0, ddof=1)
        z = np.column_stack([np.ones(len(y)), (codes - mean) / spread])
        w = np.zeros(6)
        for _ in range(20_000):
            w -= 0.5 * (z[~out].T @ (1 / (1 + np.exp(-z[~out] @ w)) - y[~out]) / (~out).sum() + penalty * np.append(0, w[1:]))
        total += np.logaddexp(0, np.where(y[out] == 1, -1, 1) * (z[out] @ w)).sum()
    assert math.isclose(found.loc[("codes", penalty), "log_loss"], total / len(y), rel_tol=1e-6)
    assert found.loc[found["chosen"], "log_loss"].item() == found["log_loss"].min()
    assert "intercept" in {r.term for r in spark.read.parquet(path).collect()}


def test_no_candidates_if_a_fold_holds_all_of_one_status(spark):
    df = spark.createDataFrame([(i, i % 3, int(i == 5)) for i in range(20)], "id int, a int, status int")
    counted = mc.count_rows(df, ["a"], "status", F.col("id") % 5)
    assert mc.cross_validate(counted, ["a"], [1.0]).count() == 0
