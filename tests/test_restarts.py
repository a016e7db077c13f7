import hashlib
import statistics

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import kmeans as km
from cairn.plans import clustering as cl
from cairn.plans import restarts as rs
from tests import brute_kmeans as bk


def u(*parts):
    h = int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:13], 16)
    return (h + 0.5) / 2 ** 52


def _requests_with_points(base_dir, mode=None):
    con = duckdb.connect()
    for t in ("points", "point_sets", "cluster_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    where = f"WHERE r.init_mode = '{mode}'" if mode else ""
    rows = con.execute(cl._USABLE_SQL + f"""
        SELECT r.request_id, r.k, r.max_iter, r.runs, r.seed, u.point_id, u.x
        FROM cluster_requests r JOIN up u ON r.set_id = u.set_id {where}
        ORDER BY r.request_id, u.point_id""").fetchall()
    out = {}
    for rid, k, mi, runs, seed, pid, x in rows:
        d = out.setdefault(rid, dict(k=k, max_iter=mi, runs=runs, seed=seed, ids=[], x=[]))
        d["ids"].append(pid)
        d["x"].append(x)
    for d in out.values():
        d["X"] = np.array(d["x"], dtype=float)
    return out


def _draw(d, run):
    order = sorted(range(len(d["ids"])), key=lambda i: (u(d["seed"], run, d["ids"][i]), d["ids"][i]))
    return order[: d["k"]]


def test_sampled_centroids_match_python_draw(spark, small_dir):
    reqs = _requests_with_points(small_dir, "sample")
    got = {}
    for r in rs.sample_initial_centroids(spark, small_dir).collect():
        got.setdefault((r.request_id, r.run), {})[r.cluster] = r.point_id
    expected = {}
    for rid, d in reqs.items():
        if len(d["ids"]) < d["k"]:
            continue
        for run in range(d["runs"]):
            expected[(rid, run)] = {c: d["ids"][i] for c, i in enumerate(_draw(d, run))}
    assert got == expected


def test_draws_are_the_lowest_whatever_the_bound(spark, monkeypatch):
    points = spark.range(500).selectExpr("1L AS request_id", "id AS point_id", "array(double(id)) AS x")
    req = spark.createDataFrame([(1, 4, 30, 7)], "request_id long, k int, runs int, seed int")
    compared = []
    lowest = rs._lowest_draws
    monkeypatch.setattr(rs, "_lowest_draws", lambda ids, runs, *a: compared.append(runs.count()) or lowest(ids, runs, *a))
    expected = {(run, c): i for run in range(30)
                for c, i in enumerate(sorted(range(500), key=lambda i: u(7, run, i))[:4])}
    for spare, passes in ((30, 1), (-11, 2)):  # with the second, about five draws are expected below the bound
        monkeypatch.setattr(rs, "SPARE_DRAWS", spare)
        assert {(r.run, r.cluster): r.point_id for r in rs.sampled_centroids(points, req).collect()} == expected
        assert len(compared) == passes and 0 < compared[-1] <= 30
        compared.clear()


def test_restart_runs_match_brute_force(spark, small_dir):
    reqs = _requests_with_points(small_dir, "sample")
    got = {(r.request_id, r.run): r for r in rs.kmeans_restart_runs(spark, small_dir).collect()}
    n = 0
    for rid, d in reqs.items():
        if len(d["ids"]) < d["k"]:
            continue
        for run in range(d["runs"]):
            idx = _draw(d, run)
            init = {c: d["X"][i] for c, i in enumerate(idx)}
            hist, final, _ = bk.lloyd(d["X"], init, d["max_iter"])
            r = got[(rid, run)]
            assert r.iterations == len(hist)
            assert r.final_distance == pytest.approx(sum(v[1] for v in hist[-1].values()), rel=1e-9)
            assert r.n_clusters == len(final)
            assert 1 <= r.iterations <= d["max_iter"] and r.n_clusters <= d["k"]
            n += 1
    assert n == len(got)


def test_restart_statistics_are_functions_of_runs(spark, small_dir):
    runs = rs.kmeans_restart_runs(spark, small_dir).collect()
    stats = {(r.request_id, r.measure): r for r in rs.kmeans_restart_statistics(spark, small_dir).collect()}
    by_req = {}
    for r in runs:
        by_req.setdefault(r.request_id, []).append(r)
    for rid, rows in by_req.items():
        for m in ("final_distance", "iterations"):
            vals = [float(getattr(r, m)) for r in rows]
            s = stats[(rid, m)]
            assert s.n == len(vals)
            assert s.mean == pytest.approx(statistics.fmean(vals))
            assert s.median == pytest.approx(statistics.median(vals))
            assert (s.min, s.max) == (min(vals), max(vals))
            if len(vals) >= 2:
                assert s.std == pytest.approx(statistics.stdev(vals), rel=1e-9, abs=1e-12)
            else:
                assert s.std is None


def test_resume_skips_finished_runs(spark, small_dir, scratch):
    import uuid
    state = f"{scratch}/restart-state-{uuid.uuid4().hex}"
    full = {(r.request_id, r.run): r for r in rs.kmeans_restart_runs(spark, small_dir).collect()}
    req = cl.requests(spark, small_dir, "sample")
    pts = cl.request_points(spark, small_dir, "sample").select("request_id", "point_id", "x")
    init = rs._collect_init(rs.sampled_centroids(pts, req))
    caps = {r.request_id: r.max_iter for r in req.collect()}
    from cairn.operators import kmeans as km
    km.lloyd(pts.withColumnRenamed("request_id", "grp"), init, caps, group_col="grp",
             state_dir=state, stop_after_steps=3)
    resumed = {(r.request_id, r.run): r for r in rs.kmeans_restart_runs(spark, small_dir, state).collect()}
    assert full.keys() == resumed.keys()
    for k, r in full.items():
        assert (r.iterations, r.n_clusters) == (resumed[k].iterations, resumed[k].n_clusters)
        assert r.final_distance == pytest.approx(resumed[k].final_distance, rel=1e-12)


def test_uniform_centroids_within_bounds(spark, medium_dir):
    bounds = {}
    for r in cl.point_set_bounds(spark, medium_dir).collect():
        bounds.setdefault(r.set_id, {})[r.pos] = (r.min, r.max)
    sets = dict(duckdb.sql(f"SELECT request_id, set_id FROM read_parquet('{medium_dir}/cluster_requests.parquet')").fetchall())
    rows = rs.uniform_initial_centroids(spark, medium_dir).collect()
    again = {(r.request_id, r.cluster): r.x for r in rs.uniform_initial_centroids(spark, medium_dir).collect()}
    pos_in_range = []
    for r in rows:
        b = bounds[sets[r.request_id]]
        assert len(r.x) == len(b)
        assert again[(r.request_id, r.cluster)] == r.x
        for p, v in enumerate(r.x):
            lo, hi = b[p]
            assert lo <= v <= hi
            if hi > lo:
                pos_in_range.append((v - lo) / (hi - lo))
    m = len(pos_in_range)
    assert abs(np.mean(pos_in_range) - 0.5) <= 5 * (1 / (12 * m)) ** 0.5


def test_library_kmeans_laws(spark, small_dir):
    reqs = _requests_with_points(small_dir)
    rows = rs.library_kmeans_wssse(spark, small_dir).collect()
    assert rows
    for r in rows:
        d = reqs[r.request_id]
        assert r.n_points == len(d["ids"]) and r.k == d["k"]
        X = d["X"]
        assert r.tss == pytest.approx(float(((X - X.mean(0)) ** 2).sum()), rel=1e-9)
        assert -1e-9 <= r.wssse <= r.tss * (1 + 1e-12)
        if r.k == 1:
            assert r.wssse == pytest.approx(r.tss, rel=1e-9)


def test_small_sets_stay_whole_and_busy_ones_are_shared(spark):
    points = spark.range(4400).select(F.when(F.col("id") < 4000, 0).otherwise(F.col("id") % 40 + 1).cast("bigint").alias("grp"),
                                      F.array(F.col("id").cast("double")).alias("x"))
    starts = {(0, run): {0: [0.0], 1: [9.0]} for run in range(50)} | {(g, 0): {0: [0.0]} for g in range(1, 41)}
    tasks = {r.grp: (r.n, r.tasks) for r in km.share_out(points, starts, "grp").withColumn("task", F.spark_partition_id()).groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("task").alias("tasks")).collect()}
    assert tasks[0][0] == 4000 and tasks[0][1] >= spark.sparkContext.defaultParallelism
    assert all(n == 10 and shares <= 2 for g, (n, shares) in tasks.items() if g)
    whole = km.lloyd(points, starts, 5)
    last = km.lloyd(points, starts, 5, every_iteration=False)
    assert len(last.history) < len(whole.history)
    assert last.final_distances() == pytest.approx(whole.final_distances())


def _no_loop(*args, **kwargs):
    raise AssertionError("runs on small sets must not be led by the driver")


def test_runs_on_small_sets_end_without_the_driver(spark, small_dir, monkeypatch):
    monkeypatch.setattr(km, "lloyd", _no_loop)
    assert rs.kmeans_restart_statistics(spark, small_dir).count() > 0


def test_settled_runs_equal_the_shared_loop(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(s, [float(v) for v in rng.normal(size=2)]) for s, n in ((7, 60), (8, 300)) for _ in range(n)]
    points = spark.createDataFrame(rows, "set_id long, x array<double>")
    # Group 3 has a centroid far from all points, which vanishes; groups 1 and 2 share a set.
    set_of, caps = {1: 7, 2: 7, 3: 8}, {1: 1, 2: 30, 3: 30}
    init = {(g, run): {c: [float(v) for v in rng.normal(size=2)] for c in range(3)} | ({3: [1e3, 1e3]} if g == 3 else {})
            for g in set_of for run in range(4)}
    starts = spark.createDataFrame([(set_of[g], g, run, c, x, caps[g]) for (g, run), cs in init.items() for c, x in cs.items()],
                                   "set_id long, request_id long, run int, cluster int, x array<double>, max_iter int")
    expected = km.lloyd(points, init, caps, group_col="set_id", set_of=set_of)
    far = expected.final_distances()
    # All sets in one task each; the larger one in the loop; problems of a set in several tasks.
    for cells, work in ((1 << 22, 1 << 25), (200, 1 << 25), (1 << 22, 500)):
        monkeypatch.setattr(km, "SET_CELLS", cells)
        monkeypatch.setattr(km, "TASK_WORK", work)
        got = {(r.request_id, r.run): r for r in km.settle(points, starts).collect()}
        assert got.keys() == init.keys()
        for key, r in got.items():
            assert (r.set_id, r.iterations, r.n_clusters) == (set_of[key[0]], expected.iterations[key], len(expected.final[key]))
            assert r.final_distance == pytest.approx(far[key], rel=1e-12)
            assert {c.cluster: c.center for c in r.centers} == {c: pytest.approx(x) for c, x in expected.final[key].items()}
