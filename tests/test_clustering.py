import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import kmeans as km
from cairn.plans import clustering as cl
from tests import brute_kmeans as bk
from tests.oracle import assert_matches


def _usable_by_request(base_dir):
    """Usable points per 'first' request from DuckDB, ordered by point_id."""
    sql = cl._USABLE_SQL + """
    SELECT r.request_id, r.k, r.max_iter, u.point_id, u.x, u.label
    FROM cluster_requests r JOIN up u ON r.set_id = u.set_id
    WHERE r.init_mode = 'first' ORDER BY r.request_id, u.point_id"""
    con = duckdb.connect()
    for t in ("points", "point_sets", "cluster_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    out = {}
    for rid, k, mi, pid, x, label in con.execute(sql).fetchall():
        d = out.setdefault(rid, {"k": k, "max_iter": mi, "ids": [], "x": [], "label": []})
        d["ids"].append(pid)
        d["x"].append(x)
        d["label"].append(label)
    return {rid: {**d, "X": np.array(d["x"], dtype=float)} for rid, d in out.items()}


def _brute(base_dir):
    res = {}
    for rid, d in _usable_by_request(base_dir).items():
        if len(d["ids"]) < d["k"]:
            continue
        init = {c: d["X"][c] for c in range(d["k"])}
        res[rid] = (d, *bk.lloyd(d["X"], init, d["max_iter"]))
    return res


def test_hand_case(spark):
    pts = spark.createDataFrame(
        [(1, i, [float(a), float(b)]) for i, (a, b) in enumerate([(0, 0), (0, 2), (10, 0), (10, 3), (10, 6)])],
        "grp long, point_id long, x array<double>")
    init = {(1, 0): {0: [0.0, 0.0], 1: [10.0, 0.0], 2: [100.0, 100.0]}}
    res = km.lloyd(pts, init, 10, group_col="grp")
    it = {r.iteration: r for r in res.iteration_df(spark, "grp").collect()}
    assert sorted(it) == [1, 2]
    assert it[1].intra_distance == pytest.approx(4.0) and it[2].intra_distance == pytest.approx(3.0)
    assert it[2].converged and not it[1].converged
    assert it[1].n_clusters == 2  # the far centroid vanishes and is not renumbered
    hist = res.history_df(spark, "grp").collect()
    assert sum(r.wssse for r in hist if r.iteration == 1) == pytest.approx(49.0)
    assert sum(r.wssse for r in hist if r.iteration == 2) == pytest.approx(20.0)
    assert res.final[(1, 0)] == {0: [0.0, 1.0], 1: [10.0, 3.0]}


def test_tie_goes_to_lower_cluster(spark):
    pts = spark.createDataFrame([(1, 0, [5.0, 0.0])], "grp long, point_id long, x array<double>")
    (row,) = km.assign(pts, {(1, 0): {0: [0.0, 0.0], 1: [10.0, 0.0]}}, "grp").collect()
    assert row.cluster == 0 and row.distance == 5.0


def test_max_iter_below_one_is_rejected(spark):
    pts = spark.createDataFrame([(1, 0, [5.0])], "grp long, point_id long, x array<double>")
    with pytest.raises(ValueError):
        km.lloyd(pts, {(1, 0): {0: [1.0]}}, 0, group_col="grp")


def test_lloyd_matches_brute_force(spark, small_dir):
    brute = _brute(small_dir)
    stats = cl.lloyd_cluster_stats(spark, small_dir).collect()
    got = {}
    for r in stats:
        got.setdefault(r.request_id, {}).setdefault(r.iteration, {})[r.cluster] = (r.n, r.mean_distance, r.wssse)
    assert set(got) == set(brute)
    for rid, (_, hist, _, _) in brute.items():
        assert len(got[rid]) == len(hist), rid
        for i, stats_i in enumerate(hist, start=1):
            assert set(got[rid][i]) == set(stats_i)
            for c, (n, md, sse) in stats_i.items():
                gn, gmd, gsse = got[rid][i][c]
                assert gn == n and gmd == pytest.approx(md, rel=1e-9) and gsse == pytest.approx(sse, rel=1e-9)


def test_final_outputs_match_brute_force(spark, small_dir):
    brute = _brute(small_dir)
    cents = {}
    for r in cl.lloyd_final_centroids(spark, small_dir).collect():
        cents.setdefault(r.request_id, {}).setdefault(r.cluster, {})[r.pos] = r.value
    assign = {(r.request_id, r.point_id): (r.cluster, r.distance)
              for r in cl.lloyd_assignments(spark, small_dir).collect()}
    wssse = {r.request_id: r for r in cl.lloyd_wssse(spark, small_dir).collect()}
    sil = {r.request_id: r.silhouette for r in cl.silhouette_lloyd(spark, small_dir).collect()}
    for rid, (d, _, final, _) in brute.items():
        assert set(cents[rid]) == set(final)
        for c, vec in final.items():
            assert [cents[rid][c][p] for p in range(len(vec))] == pytest.approx(list(vec), rel=1e-9, abs=1e-9)
        labels, dist = bk.assign(d["X"], final)
        for pid, c, dd in zip(d["ids"], labels, dist):
            assert assign[(rid, pid)][0] == c and assign[(rid, pid)][1] == pytest.approx(dd, rel=1e-9, abs=1e-12)
        assert wssse[rid].n_points == len(d["ids"]) and wssse[rid].n_clusters == len(final)
        assert wssse[rid].wssse == pytest.approx(float((dist ** 2).sum()), rel=1e-9)
        if len(set(labels)) >= 2:
            assert sil[rid] == pytest.approx(bk.silhouette(d["X"], labels), rel=1e-6, abs=1e-9)
        else:
            assert rid not in sil


def test_majority_labels_match_brute_force(spark, small_dir):
    brute = _brute(small_dir)
    con = duckdb.connect()
    kinds = dict(con.execute(
        f"SELECT r.request_id, s.label_kind FROM read_parquet('{small_dir}/cluster_requests.parquet') r "
        f"JOIN read_parquet('{small_dir}/point_sets.parquet') s ON r.set_id = s.set_id").fetchall())
    got = {(r.request_id, r.cluster): r for r in cl.cluster_majority_labels(spark, small_dir).collect()}
    expected = {}
    for rid, (d, _, final, _) in brute.items():
        if kinds[rid] != "labelled":
            continue
        labels, _ = bk.assign(d["X"], final)
        per = {}
        for c, lab in zip(labels, d["label"]):
            if lab is None:
                continue
            lab = lab.strip().lower()
            per.setdefault(int(c), {}).setdefault(lab, 0)
            per[int(c)][lab] += 1
        for c, counts in per.items():
            best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
            expected[(rid, c)] = (sum(counts.values()), best[0], best[1])
    assert set(got) == set(expected)
    for key, (n, lab, nm) in expected.items():
        r = got[key]
        assert (r.n_labelled, r.majority_label, r.n_majority) == (n, lab, nm)
        assert r.purity == pytest.approx(nm / n)


@pytest.mark.parametrize("job,sql", [
    (cl.point_vector_rejects, cl.POINT_VECTOR_REJECTS_SQL),
    (cl.point_set_bounds, cl.POINT_SET_BOUNDS_SQL),
    (cl.point_centroid_distances, cl.POINT_CENTROID_DISTANCES_SQL),
    (cl.assign_initial_centroids, cl.ASSIGN_INITIAL_CENTROIDS_SQL),
    (cl.first_centroid_update, cl.FIRST_CENTROID_UPDATE_SQL),
], ids=["rejects", "bounds", "distances", "assign_initial", "first_update"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql):
    assert_matches(job(spark, small_dir), small_dir, sql)
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_rejects_and_usable_partition_the_points(spark, small_dir):
    n_all = spark.read.parquet(f"{small_dir}/points.parquet").count()
    n_bad = cl.point_vector_rejects(spark, small_dir).count()
    n_ok = cl.usable_points(spark, small_dir).count()
    assert n_bad + n_ok == n_all and n_bad > 0


def test_embedding_summary_fixture(spark, medium_dir):
    rows = {r.cluster: r for r in cl.embedding_cluster_summary(spark, medium_dir).collect()}
    expected = {0: (167, 0.984693, 161.960005), 1: (155, 0.981580, 149.389442), 2: (178, 0.985491, 172.912400)}
    for c, (n, md, w) in expected.items():
        assert rows[c].n == n
        assert math.isclose(rows[c].mean_distance, md, abs_tol=1e-6)
        assert math.isclose(rows[c].wssse, w, abs_tol=1e-6)


def test_resume_gives_identical_history(spark, small_dir, scratch):
    import uuid
    state = f"{scratch}/lloyd-state-{uuid.uuid4().hex}"
    req = cl.requests(spark, small_dir, "first")
    pts = cl.request_points(spark, small_dir, "first").withColumnRenamed("request_id", "grp")
    init = cl.initial_centers(cl.first_k_points(pts.withColumnRenamed("grp", "request_id"), req))
    caps = {r.request_id: r.max_iter for r in req.collect()}
    full = km.lloyd(pts, init, caps, group_col="grp")
    km.lloyd(pts, init, caps, group_col="grp", state_dir=state, stop_after_steps=2)
    resumed = km.lloyd(pts, init, caps, group_col="grp", state_dir=state)
    key = lambda h: (h[0], h[1], h[2], h[3])
    a = sorted(full.history, key=key)
    b = sorted(resumed.history, key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and x[5] == pytest.approx(y[5], rel=1e-12)
    assert full.final.keys() == resumed.final.keys()
    assert full.iterations == resumed.iterations


def test_engines_agree(spark, small_dir):
    req = cl.requests(spark, small_dir, "first")
    pts = cl.request_points(spark, small_dir, "first")
    init = cl.initial_centers(cl.first_k_points(pts, req))
    caps = {r.request_id: r.max_iter for r in req.collect()}
    grp = pts.withColumnRenamed("request_id", "grp")
    a = km.lloyd(grp, init, caps, group_col="grp", engine="vectorized")
    b = km.lloyd(grp, init, caps, group_col="grp", engine="sql")
    assert a.iterations == b.iterations and a.converged == b.converged
    ha = sorted(a.history, key=lambda h: h[:4])
    hb = sorted(b.history, key=lambda h: h[:4])
    assert [h[:5] for h in ha] == [h[:5] for h in hb]
    for x, y in zip(ha, hb):
        assert x[5] == pytest.approx(y[5], rel=1e-9) and x[6] == pytest.approx(y[6], rel=1e-9)


def test_lloyd_job_writes_outputs_and_resumes(spark, small_dir, scratch):
    import uuid
    out = f"{scratch}/lloyd-job-{uuid.uuid4().hex}"
    req = cl.requests(spark, small_dir, "first")
    pts = cl.request_points(spark, small_dir, "first").withColumnRenamed("request_id", "grp")
    init = cl.initial_centers(cl.first_k_points(pts.withColumnRenamed("grp", "request_id"), req))
    caps = {r.request_id: r.max_iter for r in req.collect()}
    km.lloyd(pts, init, caps, group_col="grp", state_dir=f"{out}/state", stop_after_steps=2)
    paths = cl.run_lloyd_requests(spark, small_dir, out)
    hist = spark.read.parquet(paths["history"])
    expected = cl.lloyd_cluster_stats(spark, small_dir)
    key = ["request_id", "iteration", "cluster", "n"]
    assert sorted(map(tuple, hist.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))
    assert spark.read.parquet(paths["assignments"]).count() == cl.lloyd_assignments(spark, small_dir).count()
    assert spark.read.parquet(paths["centroids"]).count() == cl.lloyd_final_centroids(spark, small_dir).count()


def test_model_batches_respect_the_limit():
    centers = {(g, r): {0: [0.0] * 10, 1: [1.0] * 10} for g in range(5) for r in range(4)}
    one = km.model_bytes({(0, 0): centers[(0, 0)]})
    batches = km.model_batches(centers, limit=one * 3)
    assert sum(len(b) for b in batches) == len(centers)
    assert all(km.model_bytes(b) <= one * 3 for b in batches)
    assert {k for b in batches for k in b} == set(centers)


def test_batched_steps_give_the_same_history(spark):
    pts = spark.createDataFrame(
        [(g, i, [float(i % 7), float((i * 3) % 5)]) for g in (1, 2) for i in range(40)],
        "grp long, point_id long, x array<double>")
    init = {(g, r): {0: [0.0, 0.0], 1: [6.0, 4.0], 2: [float(r), 1.0]} for g in (1, 2) for r in range(3)}
    whole = km.lloyd(pts, init, 10, group_col="grp")
    original = km.MODEL_BROADCAST_LIMIT_BYTES
    try:
        km.MODEL_BROADCAST_LIMIT_BYTES = km.model_bytes({(1, 0): init[(1, 0)]}) * 2
        assert len(km.model_batches(init)) == 3
        split = km.lloyd(pts, init, 10, group_col="grp")
    finally:
        km.MODEL_BROADCAST_LIMIT_BYTES = original
    assert sorted(whole.history) == sorted(split.history)


def test_points_are_dealt_evenly_to_tasks(spark):
    """A table stored group by group, in one file, with one large group."""
    points = spark.range(0, 8000, 1, 1).selectExpr("if(id < 7000, 1L, 2L) AS grp", "array(double(id)) AS x")
    sizes = km.spread(points, "grp").where("grp = 1").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 7000 and len(sizes) > 1 and sizes.max() <= 1.5 * 7000 / len(sizes)
