"""Choosing and judging clusterings of point sets: how many clusters, from which starting
points, and how well clusters stand for class labels.

Every job runs all of its clusterings together: each iteration reads the points once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.keyed_random import keyed_uniform
from cairn.operators import kmeans as km
from cairn.operators.evaluation import majority_labels
from cairn.plans import clustering as cl
from cairn.plans.restarts import _collect_init, sampled_centroids
from cairn.plans.students import split_column
from cairn.session import written
from cairn.sources.tables import read_table

MOST_CLUSTERS = 10
MAX_ITER = 10
#: Silhouettes this close to the best count as equal to it.
SILHOUETTE_TIE = 1e-6
CLASS_SEED = 1
SPLIT = (22, 0.6)
#: Random starting positions lie between 0 and this in every coordinate.
UNIFORM_RANGE = 8.0


def choose_cluster_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost and silhouette of two to ten clusters on every point set, the best number marked.

    Each clustering starts from the set's first k usable points.
    """
    points = cl.usable_points(spark, base_dir).select("set_id", "point_id", "x")
    sets = read_table(spark, base_dir, "point_sets").select("set_id", F.lit(MOST_CLUSTERS).alias("k"))
    first: dict = {}
    for row in cl.first_k_points(points, sets, "set_id").collect():
        first.setdefault(row["set_id"], {})[row["cluster"]] = list(row["x"])
    init = {(s, k): {c: x for c, x in found.items() if c < k}
            for s, found in first.items() for k in range(2, min(MOST_CLUSTERS, len(found)) + 1)}
    final = km.lloyd(points, init, MAX_ITER, group_col="set_id").final
    sums = km.cluster_sums(points, final, "set_id")
    silhouette = km.silhouettes(points, final, sums, "set_id")
    rows = []
    for s in first:
        scores = {k: silhouette.get((s, k)) for k in range(2, MOST_CLUSTERS + 1) if (s, k) in final}
        best = max((v for v in scores.values() if v is not None), default=None)
        chosen = next((k for k, v in scores.items() if v is not None and v >= best - SILHOUETTE_TIE), None)
        for k, score in scores.items():
            found = sums[s, k].values()
            rows.append((s, k, int(round(sum(c.n for c in found))), len(found), sum(c.squared for c in found),
                         None if score is None else float(score), k == chosen))
    return spark.createDataFrame(rows, "set_id bigint, k int, n_points bigint, n_clusters int, wssse double, "
                                       "silhouette double, chosen boolean")


def labelled_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable points of labelled sets with trimmed, lower-cased labels, split into train and test by id."""
    sets = read_table(spark, base_dir, "point_sets").where("label_kind = 'labelled'").select("set_id")
    label = F.lower(F.trim("label"))
    return cl.usable_points(spark, base_dir).join(sets, "set_id", "left_semi").where("label IS NOT NULL").select(
        "set_id", "point_id", "x", label.alias("label"), split_column(*SPLIT, key="point_id").alias("split"))


def classify_points_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters as classes: per labelled set, k-means with as many clusters as labels on the
    training points; each cluster predicts its most frequent training label.

    The model, a table of set_id, cluster and predicted label, is written below the session's checkpoint folder.
    """
    points = written(labelled_points(spark, base_dir), "labelled-points")
    train = points.where("split = 'train'")
    req = train.groupBy("set_id").agg(F.count_distinct("label").cast("int").alias("k"), F.lit(1).alias("runs"),
                                      F.lit(CLASS_SEED).alias("seed"))
    result = km.lloyd(train, _collect_init(sampled_centroids(train, req, "set_id"), "set_id"), 2 * MAX_ITER, group_col="set_id")
    counted = written(km.assign(points, result.final, "set_id").groupBy("set_id", "cluster", "split", "label").agg(
        F.count(F.lit(1)).alias("n")), "cluster-labels")
    trained = counted.where("split = 'train'")
    model = written(majority_labels(trained, "set_id", "cluster", n="n").select(
        "set_id", "cluster", F.col("majority_label").alias("predicted")), "cluster-classes")
    hit = F.when(F.col("predicted") == F.col("label"), F.col("n")).otherwise(0)  # a cluster without training points is never right

    def of(split: str, what: Column) -> Column:
        return F.sum(F.when(F.col("split") == split, what).otherwise(0))

    scores = counted.join(model, ["set_id", "cluster"], "left").groupBy("set_id").agg(
        of("train", F.col("n")).alias("n_train"), of("test", F.col("n")).alias("n_test"),
        of("train", hit).alias("_train"), of("test", hit).alias("_test"))
    most = majority_labels(trained, "set_id", n="n").select("set_id", "n_majority")
    return scores.where("n_train > 0 AND n_test > 0").join(most, "set_id").join(req.select("set_id", "k"), "set_id").select(
        "set_id", "k", "n_train", "n_test", (F.col("n_majority") / F.col("n_train")).alias("majority_share"),
        (F.col("_train") / F.col("n_train")).alias("train_accuracy"), (F.col("_test") / F.col("n_test")).alias("test_accuracy"))


def uniform_starts(req: DataFrame, most: float = UNIFORM_RANGE) -> DataFrame:
    """k centroids per request and run, every coordinate drawn from 0 to ``most`` whatever the data.
    ``req``: request_id, k, runs, seed, dims."""
    position = F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("cluster")
    runs = req.where("runs > 0 AND k > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)).alias("run"))
    x = F.transform(F.sequence(F.lit(0), F.col("dims") - 1),
                    lambda p: keyed_uniform(F.col("seed"), "uniform", F.col("run"), F.col("cluster"), p) * most)
    return runs.select("*", position).select("request_id", "run", "cluster", x.alias("x"))


def compare_initialisations(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means restarts from sampled points against restarts from random positions: distances,
    iterations and surviving clusters, per request."""
    points = cl.requested_points(spark, base_dir, "sample")
    req = cl.requests(spark, base_dir, "sample").join(read_table(spark, base_dir, "point_sets").select("set_id", "dims"), "set_id")
    sampled = written(sampled_centroids(points, req, set_col="set_id").drop("point_id"), "sampled-starts")
    uniform = uniform_starts(req).join(sampled.select("request_id").distinct(), "request_id", "left_semi")
    # Both kinds run together: even runs start from sampled points, odd ones from random positions.
    starts = sampled.withColumn("run", F.col("run") * 2).unionByName(uniform.withColumn("run", F.col("run") * 2 + 1))
    ends = km.settle(points, starts.join(req.select("request_id", "set_id", "max_iter"), "request_id"))
    init = F.when(F.col("run") % 2 == 0, "sample").otherwise("uniform").alias("init")
    return written(ends.groupBy("request_id", init).agg(
        F.count(F.lit(1)).alias("n"), F.min("final_distance").alias("min_distance"), F.avg("final_distance").alias("mean_distance"),
        F.avg("iterations").alias("mean_iterations"), F.avg("n_clusters").alias("mean_clusters")), "compared-starts")
