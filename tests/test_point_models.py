import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.operators.quantiles import exact_quantiles
from cairn.plans import clustering
from cairn.plans import point_models as plan


def _usable(spark, base):
    sets = {r.set_id: r for r in spark.read.parquet(f"{base}/point_sets.parquet").collect()}
    rows = clustering.usable_points(spark, base).toPandas()
    rows["label"] = [None if v is None or not v.strip() else v.strip().lower() for v in rows.label]
    return sets, rows


def test_exact_quantiles_of_large_and_small_groups(spark):
    rng = np.random.default_rng(5)
    groups = {"large": rng.normal(size=60_000), "ties": rng.integers(0, 4, 30_000) / 2.0, "two": np.array([1.0, 2.0]), "one": np.array([7.0])}
    rows = pd.DataFrame([(g, float(v)) for g, values in groups.items() for v in values], columns=["g", "v"])
    df = spark.createDataFrame(rows).unionByName(spark.createDataFrame([("one", None), ("none", None)], "g string, v double"))
    fractions = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", fractions).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g] == pytest.approx(np.quantile(values, fractions).tolist(), abs=1e-12)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_prepare_point_table(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    sets, rows = _usable(spark, base)
    paths = plan.write_prepared_points(spark, base, f"{scratch}/prepared-{folder}")
    got = spark.read.parquet(paths["points"]).toPandas()
    expected = []
    for s, part in rows.groupby("set_id"):
        x = np.stack(part.x)
        keep = np.full(len(x), part.label.isna().all())
        for _, of in part.groupby("label"):
            q1, q3 = np.quantile(np.stack(of.x), [0.25, 0.75], axis=0)
            keep |= ((x >= q1 - 5 * (q3 - q1) - 1e-9) & (x <= q3 + 5 * (q3 - q1) + 1e-9)).all(1)
        x = x[keep]
        spread = x.std(0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
        flat = (x == x[:1]).all(0)
        z = np.where(flat, 0.0, (x - x.mean(0)) / np.where(flat, 1.0, spread))
        expected += [(p, s, str(label), z_) for p, label, z_ in zip(part.point_id[keep], part.label[keep], z)]
    key = lambda r: (r[0] if r[0] == r[0] else -1, r[1], r[2], [round(v, 6) for v in r[3]])
    found = sorted(((r.point_id, r.set_id, str(r.label), r.x) for r in got.itertuples()), key=key)
    expected.sort(key=key)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert all(np.abs(np.array(a[3]) - b[3]).max() < 1e-9 for a, b in zip(found, expected))
    rejected = spark.read.parquet(paths["rejected"]).groupBy("reason").count().collect()
    assert {r.reason for r in rejected} <= {"unusable vector", "fits no label"}
    known = spark.read.parquet(f"{base}/points.parquet").where(F.col("set_id").isin(list(sets)))
    assert sum(r["count"] for r in rejected) == known.count() - len(got)


def _mixture(x, k, rounds):
    mean, variance, weight, ids = x[:k].copy(), np.ones(k), np.full(k, 1 / k), np.arange(k)
    for step in range(rounds + 1):
        d2 = ((x[:, None] - mean) ** 2).sum(2)
        log = np.log(weight) - x.shape[1] / 2 * np.log(2 * np.pi * variance) - d2 / (2 * variance)
        most = log.max(1, keepdims=True)
        total = most + np.log(np.exp(log - most).sum(1, keepdims=True))
        if step == rounds:
            return ids, weight, variance, mean, total.mean()
        share = np.exp(log - total)
        left = share.sum(0) >= 1e-12
        share, ids = share[:, left], ids[left]
        size = share.sum(0)
        weight, mean = size / len(x), share.T @ x / size[:, None]
        variance = np.maximum((share * ((x[:, None] - mean) ** 2).sum(2)).sum(0) / size / x.shape[1], 1e-6)


def test_fit_cluster_mixtures(spark, small_dir):
    points = plan.prepare_point_table(spark, small_dir).orderBy("point_id").toPandas()
    got = plan.fit_cluster_mixtures(spark, small_dir).toPandas()
    asked = clustering.requests(spark, small_dir, "first").collect()
    for r in asked:
        rows = got[got.request_id == r.request_id].sort_values("component")
        x = points[points.set_id == r.set_id].x
        if len(x) < r.k:
            assert rows.empty
            continue
        ids, weight, variance, mean, likelihood = _mixture(np.stack(x), r.k, r.max_iter)
        assert rows.component.tolist() == ids.tolist() and rows.weight.sum() == pytest.approx(1)
        assert np.abs(rows.weight - weight).max() < 1e-6 and np.abs(rows.variance - variance).max() < 1e-6
        assert np.abs(np.stack(rows["mean"]) - mean).max() < 1e-6
        assert rows.log_likelihood.tolist() == pytest.approx([likelihood] * len(ids), abs=1e-6)
    assert set(got.request_id) <= {r.request_id for r in asked}


def test_check_point_labels(spark, medium_dir):
    sets, rows = _usable(spark, medium_dir)
    got = plan.check_point_labels(spark, medium_dir).toPandas()
    rows = rows[[sets[s].label_kind == "labelled" for s in rows.set_id]]
    enough = {s for s, part in rows.groupby("set_id") if part.label.notna().sum() >= 2}
    assert sorted(got.point_id) == sorted(rows[rows.set_id.isin(enough)].point_id)
    assert ((got.verdict == "missing") == got.label.isna()).all() and ((got.verdict == "agrees") == (got.label == got.prediction)).all()
    for s, part in rows[rows.label.notna()].groupby("set_id"):
        if len(part) < 1000:
            continue
        x, labels, half = np.stack(part.x), part.label.to_numpy(), part.point_id.to_numpy() % 2
        right = 0
        for h in (0, 1):
            names = np.unique(labels[half != h])
            medians = np.stack([np.median(x[(half != h) & (labels == n)], axis=0) for n in names])
            right += (names[((x[half == h][:, None] - medians) ** 2).sum(2).argmin(1)] == labels[half == h]).sum()
        agrees = (got[(got.set_id == s) & got.label.notna()].verdict == "agrees").mean()
        assert agrees >= max(right / len(part), part.label.value_counts(normalize=True).max()) - 0.02


def test_labels_of_one_half_only(spark, scratch):
    rows = [(2 * i, 1, [float(i)], label) for i, label in enumerate(["a", "a", " B", "", None])] + [(20, 2, [1.0], "a"), (22, 2, [2.0], None)]
    base = f"{scratch}/one-half"
    spark.createDataFrame(rows, "point_id bigint, set_id bigint, x array<double>, label string").write.parquet(f"{base}/points.parquet")
    spark.createDataFrame([(1, 1, "labelled"), (2, 1, "labelled")], "set_id bigint, dims int, label_kind string").write.parquet(
        f"{base}/point_sets.parquet")
    got = {r.point_id: (r.label, r.prediction, r.verdict) for r in plan.check_point_labels(spark, base).collect()}
    assert got == {0: ("a", "a", "agrees"), 2: ("a", "a", "agrees"), 4: ("b", "a", "suspect"), 6: (None, "a", "missing"), 8: (None, "a", "missing")}
