from fractions import Fraction

import numpy as np
import pytest

from cairn.operators import calibration as cb
from cairn.operators import evaluation as ev
from cairn.plans import evaluation as plan
from tests.oracle import assert_matches

CASES = [
    ("confusion_matrix", plan.confusion_matrix, plan.CONFUSION_MATRIX_SQL),
    ("accuracy_by_model", plan.accuracy_by_model, plan.ACCURACY_BY_MODEL_SQL),
    ("rmse_by_model", plan.rmse_by_model, plan.RMSE_BY_MODEL_SQL),
    ("roc_curve", plan.roc_curve, plan.ROC_CURVE_SQL),
    ("area_under_roc", plan.area_under_roc, plan.AREA_UNDER_ROC_SQL),
    ("f1_by_threshold", plan.f1_by_threshold, plan.F1_BY_THRESHOLD_SQL),
    ("best_f1_threshold", plan.best_f1_threshold, plan.BEST_F1_THRESHOLD_SQL),
    ("regression_residuals", plan.regression_residuals, plan.REGRESSION_RESIDUALS_SQL),
    ("regression_summary", plan.regression_summary, plan.REGRESSION_SUMMARY_SQL),
    ("model_comparison", plan.model_comparison, plan.MODEL_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium_dir, name, job, sql):
    assert_matches(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def _scored(spark):
    rows = [("m", "s", 0.9, 1.0), ("m", "s", 0.8, 0.0), ("m", "s", 0.7, 1.0),
            ("m", "s", 0.6, 1.0), ("m", "s", 0.2, 0.0),
            # a group with one class only gives no curve
            ("m", "t", 0.5, 1.0), ("m", "t", 0.4, 1.0),
            # nulls are left out
            ("m", "s", None, 1.0), ("m", "s", 0.3, None)]
    return spark.createDataFrame(rows, "model string, split string, score double, label double")


def test_threshold_curve_hand_case(spark):
    curve = ev.threshold_curve(_scored(spark))
    roc = {r.point_no: (r.fpr, r.tpr) for r in ev.roc_points(curve).collect()}
    assert roc == {0: (0.0, 0.0), 1: (0.0, 1 / 3), 2: (0.5, 1 / 3), 3: (0.5, 2 / 3),
                   4: (0.5, 1.0), 5: (1.0, 1.0), 6: (1.0, 1.0)}
    f1 = {r.threshold: Fraction(r.f1).limit_denominator(100) for r in ev.f1_by_threshold(curve).collect()}
    assert f1 == {0.9: Fraction(1, 2), 0.8: Fraction(2, 5), 0.7: Fraction(2, 3),
                  0.6: Fraction(6, 7), 0.2: Fraction(3, 4)}
    (auc,) = ev.area_under_roc(curve).collect()
    assert auc.n == 5 and abs(auc.auc - 2 / 3) < 1e-12
    (best,) = ev.best_threshold(ev.f1_by_threshold(curve)).collect()
    assert best.threshold == 0.6


def test_running_totals_do_not_depend_on_block_count(spark):
    from pyspark.sql import functions as F

    from cairn.operators.running import descending_running_totals
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).cast("double").alias("v"),
        F.lit(1).alias("one"))
    a = descending_running_totals(df, ["g"], "v", ["one"], n_blocks=2)
    b = descending_running_totals(df, ["g"], "v", ["one"], n_blocks=97)
    ra = sorted((r.g, r.v, r.cum_one) for r in a.collect())
    rb = sorted((r.g, r.v, r.cum_one) for r in b.collect())
    assert ra == rb
    by_group = {}
    for g, v, c in ra:
        by_group.setdefault(g, []).append((v, c))
    for rows in by_group.values():
        rows.sort(reverse=True)
        assert [c for _, c in rows] == list(range(1, len(rows) + 1))


def test_calibration_is_the_nearest_rising_curve(spark, small_dir):
    hand = spark.createDataFrame([(1.0, 0.0), (2.0, 1.0), (3.0, 0.0), (4.0, 1.0), (float("nan"), 1.0), (9.0, None)], "score double, label double")
    tests = spark.createDataFrame([("m", s) for s in (0.0, 1.0, 2.9, 3.5, 4.0, 70.0)], "model string, score double")
    curves = {"m": cb.isotonic_curve(hand)}
    assert [r.p for r in tests.select(cb.calibrated(curves).alias("p")).collect()] == [0, 0, 0.5, 0.5, 1, 1]
    rows = spark.read.parquet(f"{small_dir}/predictions.parquet").where("score IS NOT NULL").toPandas()
    got = plan.calibrate_classifier_scores(spark, small_dir).toPandas()
    assert len(got) == ((rows["split"] == "test") & rows["model"].isin(got["model"].unique())).sum() > 0
    for model, part in got.groupby("model"):
        train = rows[(rows["model"] == model) & (rows["split"] == "train") & rows["label"].isin([0, 1])]
        sums = train.groupby("score")["label"].agg(["sum", "count"])
        s, n = (np.append(0, sums[c].cumsum()) for c in ("sum", "count"))
        # The highest of the lowest means over all runs of scores around a place.
        value = [max(min((s[k] - s[j]) / (n[k] - n[j]) for k in range(i + 1, len(s))) for j in range(i + 1)) for i in range(len(sums))]
        at = np.maximum(np.searchsorted(sums.index, part["score"], side="right") - 1, 0)
        assert np.allclose(part["probability"], np.array(value)[at])
