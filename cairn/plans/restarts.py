"""Restart jobs: seeded initial centroids, many independent Lloyd runs, their statistics.

Requests with ``init_mode = 'sample'`` ask for ``runs`` independent restarts. Run r
draws k distinct usable points: those with the smallest keyed uniform of
(seed, r, point_id), so the draw is uniform without replacement and depends on
nothing but those values. Each run then goes to its end beside the points of its set. Where
progress is to be kept in a folder, all runs advance together in the keyed Lloyd loop instead,
one Spark job per iteration; finished runs drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.keyed_random import digest_bound, keyed_digest, keyed_uniform
from cairn.operators import kmeans as km
from cairn.plans import clustering as cl
from cairn.session import written

#: How many draws more than k are expected below the bound: so many roots of k, and so many besides.
SPARE_DEVIATIONS = 6
SPARE_DRAWS = 30


def sampled_centroids(points: DataFrame, req: DataFrame, group_col: str = "request_id", set_col: str | None = None) -> DataFrame:
    """k distinct points per group and run, numbered 0..k-1 by their draw order.

    ``points``: group, point_id, x. ``req``: group, k, runs, seed. With ``set_col``, which both
    then have, groups share the points of their set. Groups with fewer than k points give no rows.

    Only ids are drawn, and only draws low enough to be among the k lowest are compared; the bound follows
    from the number of points. Should a run have fewer than k draws below it, all of its draws are compared.
    The vectors of the drawn points are fetched last.
    """
    by = set_col or group_col
    ids = points.select(by, "point_id")
    sizes = ids.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    runs = written(
        req.where("runs > 0 AND k > 0").join(sizes, by).where("_n >= k")
        .select(*dict.fromkeys([by, group_col]), "k", "seed", "_n", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)).alias("run")), "restarts")
    ids = km.spread(ids, by)
    likely = (F.col("k") + SPARE_DEVIATIONS * F.sqrt("k") + SPARE_DRAWS) / F.col("_n")
    drawn = written(_lowest_draws(ids, runs, group_col, likely), "drawn-points")
    short = runs.join(drawn.select(group_col, "run").distinct(), [group_col, "run"], "left_anti")
    if not short.isEmpty():
        drawn = drawn.unionByName(written(_lowest_draws(ids, short, group_col, F.lit(1.0)), "drawn-points"))
    return points.select(by, "point_id", "x").join(drawn, [by, "point_id"]).select(
        group_col, F.col("run").cast("int").alias("run"), (F.col("_rn") - 1).cast("int").alias("cluster"), "point_id", "x")


def _lowest_draws(ids: DataFrame, runs: DataFrame, group_col: str, bound: Column) -> DataFrame:
    """The k lowest draws of every run, numbered from 1 in ``_rn``, if as many are below ``bound``."""
    by = ids.columns[0]
    draw = [F.col("seed"), F.col("run"), F.col("point_id")]
    low = ids.join(F.broadcast(runs.withColumn("_bound", digest_bound(bound))), by).where(keyed_digest(*draw) < F.col("_bound"))
    run = Window.partitionBy(group_col, "run")
    return (
        low.withColumn("_u", keyed_uniform(*draw)).withColumn("_rn", F.row_number().over(run.orderBy("_u", "point_id"))).where("_rn <= k")
        .withColumn("_got", F.count(F.lit(1)).over(run)).where("_got = k")
        .select(*dict.fromkeys([by, group_col]), "k", "run", "point_id", "_rn")
    )


def _collect_init(sampled: DataFrame, group_col: str = "request_id") -> dict:
    init: dict = {}
    for r in sampled.collect():
        init.setdefault((r[group_col], r["run"]), {})[r["cluster"]] = list(r["x"])
    return init


def _run(points: DataFrame, req: DataFrame, state_dir: str | None = None) -> tuple[km.LloydResult, dict, dict]:
    """All runs of the requests in one loop; also the initial centroids and each request's set."""
    init = _collect_init(sampled_centroids(points, req, set_col="set_id"))
    rows = req.select("request_id", "set_id", "max_iter").collect()
    sets = {r["request_id"]: r["set_id"] for r in rows}
    return km.lloyd(points, init, {r["request_id"]: r["max_iter"] for r in rows}, group_col="set_id",
                    state_dir=state_dir, set_of=sets, every_iteration=False), init, sets


def restart_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The end of every run of the sampling requests, final centroids included (see ``settle``)."""
    points, req = cl.requested_points(spark, base_dir, "sample"), cl.requests(spark, base_dir, "sample")
    starts = sampled_centroids(points, req, set_col="set_id").join(req.select("request_id", "set_id", "max_iter"), "request_id")
    return km.settle(points, starts)


# --------------------------------------------------------------------------- jobs

def sample_initial_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """k distinct usable points per sampling request and run, drawn without replacement."""
    return sampled_centroids(cl.requested_points(spark, base_dir, "sample"), cl.requests(spark, base_dir, "sample"), set_col="set_id")


def kmeans_restart_runs(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per sampling request and run: iterations, final intra-cluster distance, surviving clusters.

    With ``state_dir`` progress is kept there, and a later call with the same folder goes on from it.
    """
    if state_dir:
        points, req = cl.requested_points(spark, base_dir, "sample"), cl.requests(spark, base_dir, "sample")
        runs = _run(points, req, state_dir)[0].runs_df(spark, "request_id")
    else:
        runs = written(restart_runs(spark, base_dir).drop("centers"), "restart-ends")
    return runs.select("request_id", "run", "iterations", "final_distance", "n_clusters")


def kmeans_best_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final centroids of each sampling request's best run, written as a table and read back.

    The best run has the lowest final distance; of runs within a relative 1e-9 of it, the
    lowest number counts.
    """
    runs = written(restart_runs(spark, base_dir), "restart-ends")
    lowest = F.min("final_distance").over(Window.partitionBy("request_id"))
    tied = runs.withColumn("_lowest", lowest).where(F.col("final_distance") <= F.col("_lowest") * (1 + 1e-9))
    best = tied.groupBy("request_id").agg(F.min(F.struct("run", "iterations", "final_distance")).alias("_b"))
    centers = runs.select("request_id", "run", F.explode("centers").alias("_c"))
    return written(best.select("request_id", "_b.*").join(centers, ["request_id", "run"]).select(
        "request_id", "run", "iterations", "final_distance", F.col("_c.cluster").alias("cluster"),
        F.col("_c.center").alias("centroid")), "best-restarts")


def run_statistics(runs: DataFrame, group_col: str, measures: list[str]) -> DataFrame:
    """Mean, sample std (null below two), min, max and exact median of each measure per group."""
    long = runs.select(group_col, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures
    ])).alias("_e")).select(group_col, "_e.*")
    return long.groupBy(group_col, "measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.percentile("v", 0.5).alias("median"),
    )


def kmeans_restart_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stability over restarts: statistics of final distances and iteration counts per request.

    The results of single runs are kept as a table below the session's checkpoint folder.
    """
    runs = kmeans_restart_runs(spark, base_dir)
    return run_statistics(runs, "request_id", ["final_distance", "iterations"]).select(
        "request_id", "measure", "n", "mean", "std", "min", "max", "median")


def uniform_initial_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """k centroids per request drawn uniformly inside the bounding box of its set's usable points.

    Coordinate p of cluster c is min_p + u(seed, c, p) * (max_p - min_p). Bounds are
    gathered per set as arrays ordered by position (one value per dimension).
    """
    bounds = cl.point_set_bounds(spark, base_dir)
    per_set = bounds.groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "min", "max"))).alias("b"))
    req = cl.requests(spark, base_dir)
    clusters = req.where("k > 0").select("request_id", "set_id", "seed",
                          F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("cluster"))
    x = F.transform("b", lambda e: e["min"] + keyed_uniform(F.col("seed"), F.col("cluster"), e["pos"])
                    * (e["max"] - e["min"]))
    return clusters.join(per_set, "set_id").select(
        "request_id", F.col("cluster").cast("int"), x.alias("x"))


def library_kmeans_wssse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard k-means per request (seeded random distinct starting points, Lloyd updates),
    with n_points, k, tss and the wssse of the final centres."""
    pts = cl.requested_points(spark, base_dir)
    result, init, sets = _run(pts, cl.requests(spark, base_dir).withColumn("runs", F.lit(1)))
    sums = km.cluster_sums(pts, result.final, "set_id", set_of=sets)
    whole = km.total_deviation(pts, {key: centers[0] for key, centers in init.items()}, "set_id", set_of=sets)
    rows = [(key[0], int(whole[key].n), len(init[key]), whole[key].deviation, sum(s.squared for s in found.values()))
            for key, found in sums.items()]
    return spark.createDataFrame(rows, "request_id bigint, n_points bigint, k int, tss double, wssse double")
