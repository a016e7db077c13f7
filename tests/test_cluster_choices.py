import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import kmeans as km
from cairn.operators import models as md
from cairn.plans import clustering, restarts, student_insights, students
from cairn.plans import cluster_choices as plan
from tests import brute_kmeans as bk


def _sets(spark, base):
    out = {}
    for r in clustering.usable_points(spark, base).orderBy("set_id", "point_id").collect():
        out.setdefault(r.set_id, []).append(r.x)
    return {s: np.array(x) for s, x in out.items()}


def _nearest(x, centers):
    d2 = np.array([((x - c) ** 2).sum(1) for c in centers.values()]).T
    return np.array(list(centers))[(d2 <= d2.min(1, keepdims=True) * (1 + 1e-12)).argmax(1)], d2.min(1)


def test_choose_cluster_count(spark, small_dir):
    got = plan.choose_cluster_count(spark, small_dir).toPandas()
    sets = _sets(spark, small_dir)
    assert {(r.set_id, r.k) for r in got.itertuples()} == {(s, k) for s, x in sets.items() for k in range(2, 11) if len(x) >= k}
    for s in list(sets)[:6]:
        x, best = sets[s], {}
        for k in (2, 3, 7, 10):
            if len(x) < k:
                continue
            row = got[(got.set_id == s) & (got.k == k)].iloc[0]
            centers = dict(enumerate(x[:k]))
            for it in range(10):
                old, (labels, _) = centers, _nearest(x, centers)
                centers = {c: x[labels == c].mean(0) for c in np.unique(labels)}
                if it and all(np.abs(v - old[c]).max() <= 1e-9 for c, v in centers.items()):
                    break
            labels, d2 = _nearest(x, centers)
            assert row.n_points == len(x) and row.n_clusters == len(np.unique(labels))
            assert row.wssse == pytest.approx(d2.sum(), rel=1e-9, abs=1e-9)
            if row.n_clusters > 1:
                assert row.silhouette == pytest.approx(bk.silhouette(x, labels), rel=1e-6, abs=1e-9)
            else:
                assert math.isnan(row.silhouette)
    for _, rows in got.groupby("set_id"):
        if rows.silhouette.notna().any():
            near = rows[rows.silhouette >= rows.silhouette.max() - 1e-6]
            assert rows[rows.chosen].k.tolist() == [near.k.min()]


def test_classify_points_by_cluster(spark, small_dir):
    points = plan.labelled_points(spark, small_dir).toPandas()
    got = {r.set_id: r for r in plan.classify_points_by_cluster(spark, small_dir).collect()}
    for s, rows in points.groupby("set_id"):
        train = rows[rows.split == "train"]
        if len(train) in (0, len(rows)):
            assert s not in got
            continue
        r = got.pop(s)
        assert (r.k, r.n_train, r.n_test) == (train.label.nunique(), len(train), len(rows) - len(train))
        share = train.label.value_counts(normalize=True).max()
        assert r.majority_share == pytest.approx(share) and r.train_accuracy >= share - 1e-12 and 0 <= r.test_accuracy <= 1
        assert abs(len(train) / len(rows) - 0.6) <= 4 * math.sqrt(0.24 / len(rows))
        if r.k == 1:
            assert r.train_accuracy == pytest.approx(share)
    assert not got


def test_clusters_aligned_with_classes(spark):
    # Two groups; the last test point is nearest to the group labelled 1.
    rows = [(i, [float(i % 2) * 9, 0.1 * i], float((i + 1) % 2)) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, features array<double>, label double").withColumn("features", md.array_to_vector("features"))
    pred = md.kmeans_classifier(df, df, align=True)[1]
    assert pred.where(F.col("prediction") != F.col("label")).count() == 0 and pred.count() == 20


def test_compare_initialisations(spark, small_dir):
    got = {(r.request_id, r.init): r for r in plan.compare_initialisations(spark, small_dir).collect()}
    runs = restarts.kmeans_restart_runs(spark, small_dir).toPandas().groupby("request_id")
    req = {r.request_id: r for r in clustering.requests(spark, small_dir, "sample").collect()}
    assert set(got) == {(i, kind) for i in runs.groups for kind in ("sample", "uniform")}
    for i, rows in runs:
        a, b = got[i, "sample"], got[i, "uniform"]
        assert a.n == b.n == len(rows)
        assert (a.min_distance, a.mean_distance) == pytest.approx((rows.final_distance.min(), rows.final_distance.mean()))
        assert (a.mean_iterations, a.mean_clusters) == pytest.approx((rows.iterations.mean(), rows.n_clusters.mean()))
        assert b.min_distance <= b.mean_distance + 1e-9 and 1 <= b.mean_iterations <= req[i].max_iter and 1 <= b.mean_clusters <= req[i].k
        if req[i].k == 1 and req[i].max_iter > 1:
            assert a.min_distance == pytest.approx(b.min_distance)


def test_starts_far_from_all_points_vanish(spark):
    points = spark.createDataFrame([(7, [float(v)]) for v in (1, 2, 3)], "set_id long, x array<double>")
    found = km.lloyd(points, {(1, 0): {0: [2.0], 1: [900.0]}, (2, 0): {0: [1.0]}}, 5, group_col="set_id", set_of={1: 7, 2: 7})
    assert found.final == {(1, 0): {0: [2.0]}, (2, 0): {0: [2.0]}}
    starts = plan.uniform_starts(spark.createDataFrame([(1, 3, 2, 5, 4), (2, 3, 0, 5, 4)], "request_id long, k int, runs int, seed long, dims int"))
    rows = starts.collect()
    assert len(rows) == 6 and all(len(r.x) == 4 and 0 < min(r.x) and max(r.x) < 8 for r in rows) and len({tuple(r.x) for r in rows}) == 6


def test_student_score_profiles(spark, small_dir):
    got = {r.cluster: r for r in student_insights.student_score_profiles(spark, small_dir).collect()}
    scored = students.current(spark, small_dir).select("student_id", *students.st.SCORE_COLUMNS).dropna().orderBy("student_id").toPandas()
    x = scored[students.st.SCORE_COLUMNS].to_numpy(float)
    # The loop over single students.
    single = spark.createDataFrame([(0, v.tolist()) for v in x], "grp long, x array<double>")
    centers = km.lloyd(single, {(0, 0): dict(enumerate(x[:3].tolist()))}, 10).final[0, 0]
    labels, _ = _nearest(x, {c: np.array(v) for c, v in centers.items()})
    assert set(got) == set(labels) and sum(r.n for r in got.values()) == len(x)
    for c, r in got.items():
        own = x[labels == c]
        assert r.n == len(own) and (r.mean_math, r.mean_reading, r.mean_writing) == pytest.approx(tuple(own.mean(0)))
        assert r.failing_share == pytest.approx((own.sum(1) <= 150).mean())


@pytest.fixture
def few_specs(spark, tmp_path):
    rows = [(1, 3000, 3, 4, 0.5, 11, None), (2, 400, 1, 3, 2.0, 12, None), (3, 50, 5, 2, 0.0, 13, None), (4, 2, 3, 2, 1.0, 14, None),
            (5, 30, 3, 4, 1.0, 1, "spread_sweep"), (6, 900, 4, 2, 30.0, 15, None)]
    schema = "spec_id bigint, n_points bigint, k int, dim int, stddev double, seed bigint, sweep string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/blob_specs.parquet")
    return str(tmp_path), {r[0]: r for r in rows if r[0] not in (4, 5)}


def test_compared_restarts_end_without_the_driver(spark, small_dir, monkeypatch):
    def no_loop(*args, **kwargs):
        raise AssertionError("runs on small sets must not be led by the driver")

    monkeypatch.setattr(km, "lloyd", no_loop)
    assert {r.init for r in plan.compare_initialisations(spark, small_dir).collect()} == {"sample", "uniform"}
