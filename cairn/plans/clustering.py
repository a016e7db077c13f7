"""Clustering jobs over typed point sets and clustering requests.

Tables: ``points`` (point_id, set_id, x array<double>, label), ``point_sets``
(set_id, dims, label_kind) and ``cluster_requests`` (request_id, set_id, k,
max_iter, runs, init_mode, seed).

A point is *usable* when x is non-null, has exactly the set's ``dims`` values and
all are finite; every other point is listed by ``point_vector_rejects`` and left
out of clustering. Requests with ``init_mode = 'first'`` start from the k usable
points of smallest point_id; all of them run together in one keyed Lloyd loop
(see ``cairn.operators.kmeans``), one Spark job per iteration for all requests.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.vectors import euclidean_distance, usable_vector, vector_reject_reason
from cairn.operators import kmeans as km
from cairn.operators.evaluation import majority_labels
from cairn.session import scratch_path, written_to
from cairn.sources.tables import read_table


# --------------------------------------------------------------------------- inputs

def usable_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable points with their set: set_id, point_id, x, label."""
    sets = read_table(spark, base_dir, "point_sets").select("set_id", "dims")
    pts = read_table(spark, base_dir, "points").select("point_id", "set_id", "x", "label")
    return pts.join(sets, "set_id").where(usable_vector(F.col("x"), F.col("dims"))).drop("dims")


def requests(spark: SparkSession, base_dir: str, init_mode: str | None = None) -> DataFrame:
    req = read_table(spark, base_dir, "cluster_requests").select(
        "request_id", "set_id", "k", "max_iter", "runs", "init_mode", "seed")
    return req if init_mode is None else req.where(F.col("init_mode") == init_mode)


def request_points(spark: SparkSession, base_dir: str, init_mode: str | None = None) -> DataFrame:
    """Usable points of every request's set: request_id, point_id, x, label.

    A set serving several requests contributes its points once per request; the
    request table is a small catalogue, so Spark broadcasts it into the join.
    """
    req = requests(spark, base_dir, init_mode).select("request_id", "set_id")
    return usable_points(spark, base_dir).join(req, "set_id").select("request_id", "point_id", "x", "label")


def requested_points(spark: SparkSession, base_dir: str, init_mode: str | None = None) -> DataFrame:
    """Usable points of every set that some request names, once: set_id, point_id, x, label."""
    wanted = requests(spark, base_dir, init_mode).select("set_id").distinct()
    return usable_points(spark, base_dir).join(wanted, "set_id", "left_semi")


def first_k_points(points: DataFrame, req: DataFrame, group_col: str = "request_id", set_col: str | None = None) -> DataFrame:
    """The k points of smallest point_id per group, numbered 0..k-1 as initial centroids.
    With ``set_col``, groups share the points of their set.

    ``row_number() <= literal`` lets Spark keep only the top rows of each group on
    the map side before the shuffle, so a hot group costs no more than k rows per task.
    """
    k_max = req.agg(F.max("k")).first()[0] or 0
    by = set_col or group_col
    w = Window.partitionBy(by).orderBy("point_id")
    return (
        points.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.lit(k_max))
        .join(req.select(*dict.fromkeys([by, group_col]), "k"), by)
        .where(F.col("_rn") <= F.col("k"))
        .select(group_col, (F.col("_rn") - 1).cast("int").alias("cluster"), "point_id", "x", "k")
    )


def initial_centers(first: DataFrame, group_col: str = "request_id") -> dict:
    """Collect the (small) initial centroid rows; groups with fewer than k rows are dropped."""
    by_group: dict = {}
    ks: dict = {}
    for r in first.collect():
        by_group.setdefault((r[group_col], 0), {})[r["cluster"]] = list(r["x"])
        ks[(r[group_col], 0)] = r["k"]
    return {key: cs for key, cs in by_group.items() if len(cs) == ks[key]}


def _first_mode_run(spark: SparkSession, base_dir: str, state_dir: str | None = None):
    """The clustering of the 'first' requests, the points of their sets, and each request's set."""
    rows = requests(spark, base_dir, "first")
    req = rows.collect()
    sets = {r["request_id"]: r["set_id"] for r in req}
    pts = requested_points(spark, base_dir, "first")
    init = initial_centers(first_k_points(pts, rows, set_col="set_id"))
    result = km.lloyd(pts, init, {r["request_id"]: r["max_iter"] for r in req}, group_col="set_id",
                      state_dir=state_dir, set_of=sets)
    return result, pts, sets


def _final_assignments(spark: SparkSession, base_dir: str, result: km.LloydResult) -> DataFrame:
    """Every point of every 'first' request with its nearest final centroid."""
    return km.assign(request_points(spark, base_dir, "first"), result.final, "request_id").drop("run")


def run_lloyd_requests(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The clustering job for 'first' requests, with its outputs written under ``out_dir``:
    ``iterations`` (per request and iteration), ``history`` (per cluster, too), ``centroids``
    (final, long form) and ``assignments`` (final).

    Progress is kept in ``out_dir/state``; a rerun after a stop resumes from the last
    completed iteration. Each call writes its outputs into a folder of its own, so that
    nothing written earlier is replaced; returned are their paths by name.
    """
    root = out_dir.rstrip("/")
    result, _, _ = _first_mode_run(spark, base_dir, state_dir=f"{root}/state")
    outputs = {
        "iterations": result.iteration_df(spark, "request_id").select(
            "request_id", "iteration", "n_clusters", "intra_distance", "converged"),
        "history": result.history_df(spark, "request_id").drop("finished"),
        "centroids": result.centers_df(spark, "request_id")
        .select("request_id", F.explode("centers").alias("c"))
        .select("request_id", F.col("c.cluster").alias("cluster"), F.posexplode("c.center").alias("pos", "value")),
        "assignments": _final_assignments(spark, base_dir, result).select("request_id", "point_id", "cluster", "distance"),
    }
    run = f"{root}/outputs-{uuid4().hex}"
    for name, rows in outputs.items():
        written_to(rows, f"{run}/{name}")
    return {name: f"{run}/{name}" for name in outputs}


# --------------------------------------------------------------------------- jobs

def point_vector_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points clustering must leave out, with the first reason: null, wrong_length, non_finite."""
    sets = read_table(spark, base_dir, "point_sets").select("set_id", "dims")
    pts = read_table(spark, base_dir, "points").select("point_id", "set_id", "x")
    reason = vector_reject_reason(F.col("x"), F.col("dims"))
    return (
        pts.join(sets, "set_id")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("point_id", "set_id", "reason", F.size("x").alias("n_values"))
        .withColumn("n_values", F.when(F.col("n_values") >= 0, F.col("n_values")).cast("int"))
    )


def point_set_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum of every coordinate of every set over its usable points."""
    pts = usable_points(spark, base_dir)
    counts = pts.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    per_pos = (
        pts.select("set_id", F.posexplode("x").alias("pos", "v"))
        .groupBy("set_id", "pos").agg(F.min("v").alias("min"), F.max("v").alias("max"))
    )
    return per_pos.join(counts, "set_id").select(
        "set_id", F.col("pos").cast("int"), "n", "min", "max")


def cluster_points_lloyd(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per 'first' request and iteration: non-empty clusters, intra-cluster distance, converged.

    Centroids, assignments and history are written as ``run_lloyd_requests`` does, under
    ``out_dir`` or a fresh folder under the session's checkpoint folder. Call it with the
    folder of a stopped run to resume that run.
    """
    paths = run_lloyd_requests(spark, base_dir, out_dir or scratch_path(spark, "lloyd-requests"))
    return spark.read.parquet(paths["iterations"])


def cluster_size_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 'first' request and iteration: points, smallest and largest cluster, vanished clusters."""
    result, _, _ = _first_mode_run(spark, base_dir)
    k = requests(spark, base_dir, "first").select("request_id", "k")
    sizes = result.history_df(spark, "request_id").groupBy("request_id", "iteration").agg(
        F.sum("n").alias("n_points"), F.min("n").alias("smallest"), F.max("n").alias("largest"),
        F.count(F.lit(1)).alias("_left"))
    return sizes.join(k, "request_id").select(
        "request_id", F.col("iteration").cast("int"), "n_points", "smallest", "largest",
        (F.col("k") - F.col("_left")).cast("int").alias("n_vanished"))


def lloyd_cluster_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 'first' request, iteration and non-empty cluster: n, mean distance, squared-error sum."""
    result, _, _ = _first_mode_run(spark, base_dir)
    return result.history_df(spark, "request_id").select(
        "request_id", "iteration", "cluster", "n", "mean_distance", "wssse")


def lloyd_final_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final centroid coordinates of each 'first' request in long form."""
    result, _, _ = _first_mode_run(spark, base_dir)
    return (
        result.centers_df(spark, "request_id")
        .select("request_id", F.explode("centers").alias("c"))
        .select("request_id", F.col("c.cluster").alias("cluster"),
                F.posexplode("c.center").alias("pos", "value"))
        .select("request_id", "cluster", F.col("pos").cast("int"), "value")
    )


def lloyd_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable point's nearest final centroid per 'first' request, with its distance."""
    result, _, _ = _first_mode_run(spark, base_dir)
    return _final_assignments(spark, base_dir, result).select("request_id", "point_id", "cluster", "distance")


def lloyd_wssse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-set sum of squared errors of each 'first' request's final centroids."""
    result, pts, sets = _first_mode_run(spark, base_dir)
    sums = km.cluster_sums(pts, result.final, "set_id", set_of=sets)
    rows = [(group, int(sum(s.n for s in found.values())), len(result.final[group, 0]), sum(s.squared for s in found.values()))
            for (group, _), found in sums.items()]
    return spark.createDataFrame(rows, "request_id bigint, n_points bigint, n_clusters int, wssse double")


def silhouette_lloyd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of each 'first' request's final clustering (two or more clusters)."""
    result, pts, sets = _first_mode_run(spark, base_dir)
    sums = km.cluster_sums(pts, result.final, "set_id", set_of=sets)
    found = km.silhouettes(pts, result.final, sums, "set_id", set_of=sets)
    return spark.createDataFrame([(group, float(s)) for (group, _), s in found.items()], "request_id bigint, silhouette double")


def cluster_majority_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority class label and purity of each final cluster of 'first' requests on labelled sets."""
    result, _, _ = _first_mode_run(spark, base_dir)
    labelled = (
        requests(spark, base_dir, "first")
        .join(read_table(spark, base_dir, "point_sets").where(F.col("label_kind") == "labelled"), "set_id")
        .select("request_id")
    )
    points = request_points(spark, base_dir, "first").join(labelled, "request_id", "left_semi")
    assigned = km.assign(points, result.final, "request_id")
    named = assigned.select("request_id", "cluster", F.lower(F.trim("label")).alias("label")).where("label IS NOT NULL")
    return majority_labels(named, "request_id", "cluster").withColumn("purity", F.col("n_majority") / F.col("n_labelled"))


def point_centroid_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance from every usable point to every initial centroid of each 'first' request."""
    req = requests(spark, base_dir, "first")
    pts = request_points(spark, base_dir, "first")
    init = initial_centers(first_k_points(pts, req))
    parts = [km.attach_model(pts, km.centers_table(spark, batch, "request_id").drop("run"), "request_id")
             for batch in km.model_batches(init) or [{}]]
    return (
        reduce(DataFrame.unionByName, parts)
        .select("request_id", "point_id", "x", F.explode("centers").alias("c"))
        .select("request_id", "point_id", F.col("c.cluster").alias("cluster"),
                euclidean_distance(F.col("x"), F.col("c.center")).alias("distance"))
    )


def assign_initial_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest initial centroid (ties to the lower id) of every usable point per 'first' request."""
    req = requests(spark, base_dir, "first")
    pts = request_points(spark, base_dir, "first")
    init = initial_centers(first_k_points(pts, req))
    return km.assign(pts, init, "request_id").select("request_id", "point_id", "cluster", "distance")


def first_centroid_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids after one assignment and mean update from the initial centroids."""
    req = requests(spark, base_dir, "first")
    pts = request_points(spark, base_dir, "first")
    init = initial_centers(first_k_points(pts, req))
    assigned = km.assign(pts, init, "request_id")
    return km.coordinate_means(assigned, ["request_id", "cluster"]).select(
        "request_id", "cluster", "pos", "value", "n")


def embedding_cluster_summary(spark: SparkSession, base_dir: str, k: int = 3,
                              max_iter: int = 5) -> DataFrame:
    """Cluster the embedding vectors into k groups from the first k rows for at most
    ``max_iter`` Lloyd iterations; size, mean distance and squared-error sum of each
    group in the last iteration run."""
    emb = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("x"))
    finite_rows = emb.where(usable_vector(F.col("x"), F.size("x")))
    dims = finite_rows.agg(F.min_by(F.size("x"), "point_id")).first()[0]
    if dims is None:
        return spark.createDataFrame([], "cluster int, n bigint, mean_distance double, wssse double")
    pts = finite_rows.where(F.size("x") == dims).withColumn("grp", F.lit(0).cast("bigint"))
    first = pts.orderBy("point_id").limit(k).collect()
    if len(first) < k:
        return spark.createDataFrame([], "cluster int, n bigint, mean_distance double, wssse double")
    init = {(0, 0): {i: list(r["x"]) for i, r in enumerate(first)}}
    result = km.lloyd(pts, init, max_iter, group_col="grp")
    last = result.iterations[(0, 0)]
    return (
        result.history_df(spark, "grp")
        .where(F.col("iteration") == last)
        .select("cluster", "n", "mean_distance", "wssse")
    )


# --------------------------------------------------------------------------- reference SQL
# The same results stated in DuckDB SQL over views named after the tables.

_USABLE_SQL = """
WITH up AS (
  SELECT p.point_id, p.set_id, p.x, p.label
  FROM points p JOIN point_sets s ON p.set_id = s.set_id
  WHERE p.x IS NOT NULL AND len(p.x) = s.dims
    AND list_bool_and(list_transform(p.x, lambda v: v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)))
)"""

_FIRST_INIT_SQL = _USABLE_SQL + """
, req AS (SELECT request_id, set_id, k FROM cluster_requests WHERE init_mode = 'first')
, rp AS (SELECT r.request_id, r.k, u.point_id, u.x FROM req r JOIN up u ON r.set_id = u.set_id)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY point_id) AS rn FROM rp)
, ok AS (SELECT request_id FROM ranked GROUP BY request_id, k HAVING count(*) >= k)
, rpk AS (SELECT * FROM rp WHERE request_id IN (SELECT request_id FROM ok))
, init AS (SELECT request_id, CAST(rn - 1 AS INT) AS cluster, x AS c FROM ranked
           WHERE rn <= k AND request_id IN (SELECT request_id FROM ok))
, d AS (SELECT rpk.request_id, rpk.point_id, rpk.x, init.cluster, list_distance(rpk.x, init.c) AS distance
        FROM rpk JOIN init ON rpk.request_id = init.request_id)
, a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, point_id
                                                     ORDER BY distance, cluster) AS pick FROM d)
        WHERE pick = 1)
"""

POINT_VECTOR_REJECTS_SQL = """
SELECT p.point_id, p.set_id,
       CASE WHEN p.x IS NULL THEN 'null' WHEN len(p.x) <> s.dims THEN 'wrong_length'
            ELSE 'non_finite' END AS reason,
       CAST(len(p.x) AS INT) AS n_values
FROM points p JOIN point_sets s ON p.set_id = s.set_id
WHERE NOT (p.x IS NOT NULL AND len(p.x) = s.dims
           AND list_bool_and(list_transform(p.x, lambda v: v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v))))
"""

POINT_SET_BOUNDS_SQL = _USABLE_SQL + """
, cnt AS (SELECT set_id, count(*) AS n FROM up GROUP BY set_id)
, e AS (SELECT set_id, unnest(x) AS v, unnest(range(len(x))) AS pos FROM up)
SELECT e.set_id, CAST(pos AS INT) AS pos, cnt.n, min(v) AS min, max(v) AS max
FROM e JOIN cnt ON e.set_id = cnt.set_id GROUP BY e.set_id, pos, cnt.n
"""

POINT_CENTROID_DISTANCES_SQL = _FIRST_INIT_SQL + """
SELECT request_id, point_id, cluster, distance FROM d
"""

ASSIGN_INITIAL_CENTROIDS_SQL = _FIRST_INIT_SQL + """
SELECT request_id, point_id, cluster, distance FROM a
"""

FIRST_CENTROID_UPDATE_SQL = _FIRST_INIT_SQL + """
, e AS (SELECT request_id, cluster, unnest(x) AS v, unnest(range(len(x))) AS pos FROM a)
, n AS (SELECT request_id, cluster, count(*) AS n FROM a GROUP BY request_id, cluster)
SELECT e.request_id, e.cluster, CAST(pos AS INT) AS pos, avg(v) AS value, n.n
FROM e JOIN n ON e.request_id = n.request_id AND e.cluster = n.cluster
GROUP BY e.request_id, e.cluster, pos, n.n
"""
