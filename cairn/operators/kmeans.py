"""Lloyd k-means for many independent problems at once.

A *problem* is one ``(group, run)`` pair: a clustering request (the group) and one
restart of it (the run). All problems advance together, one Spark job per
iteration:

1. the current centroids of the active problems are sent to all tasks, in batches of
   bounded size;
2. each task assigns its cached points to their nearest centroids (ties to the lower id)
   with numpy and adds up counts, distances and coordinates by cluster, over all its points;
3. one ``groupBy`` adds the tasks' sums.

Problems on the same points share them: they are cached once and read once per iteration.
Only k x d numbers per problem come back to the driver, which tests convergence
and builds the next model table, so the plan never grows with the iteration count.

The sums also give each cluster's squared deviation from its own mean (``ClusterSums``), from
which costs and silhouettes follow without joining points to means.
Empty clusters vanish and keep their ids. An iteration's distances are measured
to the centroids in force when it starts. Convergence is tested from iteration 2:
no centroid present before and after the update moved more than ``tol`` in any
coordinate.

Restarts of which only the end is wanted need not wait for each other: ``settle`` keeps them in
tables and runs each to its end beside the points of its set (only sets too large for one task
take the loop above), so the driver's work does not grow with their number.

Optionally the iterations are appended to a state table under a shared folder, several at a
time, and a new call with the same folder resumes from the last ones kept there with
identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.vectors import TIE_RTOL, nearest_center
from cairn.session import MODEL_BROADCAST_LIMIT_BYTES, written

Key = tuple[int, int]

CENTERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
]), False)

HISTORY_SCHEMA = T.StructType([
    T.StructField("grp", T.LongType(), False),
    T.StructField("run", T.IntegerType(), False),
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("n", T.LongType(), False),
    T.StructField("sum_distance", T.DoubleType(), False),
    T.StructField("sum_sq_distance", T.DoubleType(), False),
    T.StructField("finished", T.BooleanType(), False),
    T.StructField("converged", T.BooleanType(), False),
])
# Kept with the last iteration before each save, from which a run can go on.
STATE_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("center", T.ArrayType(T.DoubleType(), False))])
#: Iterations between two saves.
SAVE_EVERY = 5


class ClusterSums(NamedTuple):
    """What one pass over the points tells about a cluster."""

    n: float
    distance: float
    squared: float
    mean: list[float]
    deviation: float  # summed squared distance to the cluster's own mean


@dataclass
class LloydResult:
    """Driver-side outcome of a keyed Lloyd run; all of it is model-sized."""

    history: list[tuple] = field(default_factory=list)
    final: dict[Key, dict[int, list[float]]] = field(default_factory=dict)
    iterations: dict[Key, int] = field(default_factory=dict)
    converged: dict[Key, bool] = field(default_factory=dict)

    def history_df(self, spark: SparkSession, group_col: str) -> DataFrame:
        """One row per problem, iteration and non-empty cluster: n, mean_distance, wssse."""
        df = spark.createDataFrame(self.history, HISTORY_SCHEMA)
        return df.select(
            F.col("grp").alias(group_col), "run", "iteration", "cluster", "n",
            (F.col("sum_distance") / F.col("n")).alias("mean_distance"),
            F.col("sum_sq_distance").alias("wssse"), "finished", "converged",
        )

    def iteration_df(self, spark: SparkSession, group_col: str) -> DataFrame:
        """One row per problem and iteration: n_clusters, intra_distance, converged."""
        return (
            self.history_df(spark, group_col)
            .groupBy(group_col, "run", "iteration")
            .agg(F.count(F.lit(1)).cast("int").alias("n_clusters"),
                 F.sum("mean_distance").alias("intra_distance"),
                 F.max("converged").alias("converged"))
        )

    def runs_df(self, spark: SparkSession, group_col: str) -> DataFrame:
        """One row per problem: iterations, final_distance (last intra distance),
        n_clusters (surviving), converged."""
        far = self.final_distances()
        rows = [(*key, self.iterations[key], far[key], len(c), self.converged[key]) for key, c in self.final.items() if key in far]
        return spark.createDataFrame(
            rows, f"{group_col} long, run int, iterations int, final_distance double, n_clusters int, converged boolean")

    def final_distances(self) -> dict[Key, float]:
        """The last intra distance of every problem."""
        far: dict = {}
        for g, run, iteration, _, n, summed, *_ in self.history:
            if iteration == self.iterations[g, run]:
                far[g, run] = far.get((g, run), 0.0) + summed / n
        return far

    def centers_df(self, spark: SparkSession, group_col: str) -> DataFrame:
        """Final centroids as a model table: group, run, centers array<struct<cluster, center>>."""
        return centers_table(spark, self.final, group_col)


def centers_table(spark: SparkSession, centers: Mapping[Key, Mapping[int, list[float]]],
                  group_col: str) -> DataFrame:
    rows = [(int(g), int(r), [(int(c), [float(v) for v in vec]) for c, vec in sorted(cs.items())])
            for (g, r), cs in centers.items()]
    schema = T.StructType([
        T.StructField(group_col, T.LongType(), False),
        T.StructField("run", T.IntegerType(), False),
        T.StructField("centers", CENTERS_TYPE, False),
    ])
    return spark.createDataFrame(rows, schema)


def model_bytes(centers: Mapping[Key, Mapping[int, list[float]]]) -> int:
    """Upper estimate of a model table's in-memory size."""
    return sum(32 + sum(24 + 8 * len(v) for v in cs.values()) for cs in centers.values())


def model_batches(centers: Mapping[Key, Mapping[int, list[float]]],
                  limit: int | None = None) -> list[dict]:
    """Split problems into batches whose model tables each fit the broadcast limit
    (``MODEL_BROADCAST_LIMIT_BYTES`` unless given); a batch closes before a problem
    that would push it over."""
    if limit is None:
        limit = MODEL_BROADCAST_LIMIT_BYTES
    by_group: dict = {}
    for key, cs in centers.items():
        by_group.setdefault(key[0], {})[key] = cs
    batches: list[dict] = []
    current: dict = {}
    size = 0
    for group in sorted(by_group):
        for key, cs in sorted(by_group[group].items()):
            b = model_bytes({key: cs})
            if current and size + b > limit:
                batches.append(current)
                current, size = {}, 0
            current[key] = cs
            size += b
    if current:
        batches.append(current)
    return batches


def attach_model(points: DataFrame, model: DataFrame, group_col: str) -> DataFrame:
    """Join points to one batch of a driver-built model (see ``model_batches``) on the group."""
    return points.join(F.broadcast(model), group_col, "inner")


def _by_width(centers: Mapping[Key, Mapping[int, list[float]]]) -> dict[int, dict]:
    """Problems grouped by vector width."""
    out: dict[int, dict] = {}
    for key, cs in centers.items():
        width = len(next(iter(cs.values())))
        out.setdefault(width, {})[key] = cs
    return out


def _assigned_parts(points: DataFrame, centers: Mapping[Key, Mapping[int, list[float]]],
                    group_col: str, x: str):
    """Per vector width: (width, points of that width joined to their model rows with
    the nearest centre in ``_b``)."""
    spark = points.sparkSession
    parts = [(width, part) for width, all_ in sorted(_by_width(centers).items()) for part in model_batches(all_)]
    for width, part in parts:
        model = centers_table(spark, part, group_col)
        joined = attach_model(points.where(F.size(x) == width), model, group_col)
        yield width, joined.withColumn("_b", nearest_center(F.col(x), F.col("centers"))).drop("centers")


def assign(points: DataFrame, centers: Mapping[Key, Mapping[int, list[float]]], group_col: str,
           x: str = "x", engine: str = "vectorized") -> DataFrame:
    """Each point's nearest centroid for every run of its group: adds run, cluster, distance.

    "vectorized" computes distances with numpy inside each task (all input columns
    pass through); "sql" uses built-in array expressions. Both take the problems in
    batches of bounded size. Ties within TIE_RTOL go to the lower cluster id in both.
    Without centroids there are no rows.
    """
    if not centers:
        return points.where(F.lit(False)).select(
            "*", F.lit(0).alias("run"), F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    if engine == "sql":
        out = None
        for _, part in _assigned_parts(points, centers, group_col, x):
            part = (part.withColumn("cluster", F.col("_b.cluster"))
                    .withColumn("distance", F.sqrt(F.col("_b.d2"))).drop("_b"))
            out = part if out is None else out.unionByName(part)
        return out
    parts = [_assign_batch(points, batch, group_col, x) for batch in model_batches(centers)]
    return reduce(DataFrame.unionByName, parts)


def _assign_batch(points: DataFrame, centers: Mapping[Key, Mapping[int, list[float]]], group_col: str,
                  x: str) -> DataFrame:
    import numpy as np
    spark = points.sparkSession
    model: dict = {}
    for (g, r), cs in centers.items():
        ids = sorted(cs)
        model.setdefault(int(g), []).append((int(r), ids, np.array([cs[c] for c in ids], dtype=float)))
    shared = spark.sparkContext.broadcast(model)
    block_cells = BLOCK_CELLS
    tie_rtol = TIE_RTOL
    schema = T.StructType(points.schema.fields + [
        T.StructField("run", T.IntegerType(), False),
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("distance", T.DoubleType(), False),
    ])

    # Defined here so it travels to the Python workers by value.
    def nearest(batches):
        import numpy as np
        import pandas as pd
        runs_by_group = shared.value
        for pdf in batches:
            parts = []
            for g, sub in pdf.groupby(group_col, sort=False):
                runs = runs_by_group.get(int(g))
                if not runs:
                    continue
                X = np.stack(sub[x].to_numpy()).astype(float)
                n, d = X.shape
                for run, ids, C in runs:
                    ids_arr = np.asarray(ids, dtype=np.int32)
                    step = max(1, block_cells // max(1, len(ids) * d))
                    cl = np.empty(n, dtype=np.int32)
                    dist = np.empty(n)
                    for lo in range(0, n, step):
                        d2 = ((X[lo:lo + step, None, :] - C[None, :, :]) ** 2).sum(-1)
                        j = (d2 <= d2.min(1, keepdims=True) * (1.0 + tie_rtol)).argmax(1)
                        cl[lo:lo + step] = ids_arr[j]
                        dist[lo:lo + step] = np.sqrt(d2[np.arange(len(j)), j])
                    out = sub.copy()
                    out["run"] = np.int32(run)
                    out["cluster"] = cl
                    out["distance"] = dist
                    parts.append(out)
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return points.mapInPandas(nearest, schema)


def _cluster_sums(sums: Sequence[float], center: Sequence[float]) -> ClusterSums | None:
    """From sums over a cluster's points: coordinates less ``center``, distance and squared
    distance to it, and count. None for an empty cluster."""
    *shift, distance, squared, n = sums
    if n <= 0:
        return None
    return ClusterSums(n, distance, squared, [c + s / n for c, s in zip(center, shift)],
                       max(squared - sum(s * s for s in shift) / n, 0.0))


def _all_cluster_sums(sums, ids: Sequence[int], centers) -> dict[int, ClusterSums]:
    """``_cluster_sums`` of the non-empty clusters of one problem; ``sums`` and ``centers`` are arrays."""
    import numpy as np
    sums = sums.reshape(len(ids), -1)
    used = np.flatnonzero(sums[:, -1] > 0)
    shift, (distance, squared, n) = sums[used, :-3], sums[used, -3:].T
    means = centers[used] + shift / n[:, None]
    deviation = np.maximum(squared - np.einsum("ij,ij->i", shift, shift) / n, 0.0)
    values = zip(n.tolist(), distance.tolist(), squared.tolist(), means.tolist(), deviation.tolist())
    return {ids[i]: ClusterSums(*v) for i, v in zip(used.tolist(), values)}


def _step_stats_sql(points: DataFrame, centers: Mapping[Key, Mapping[int, list[float]]],
                    group_col: str, x: str) -> dict:
    """One iteration with built-in expressions only: nearest centre by array lambdas,
    then one aggregate of coordinates, distance sums and counts as (pos, value) pairs."""
    parts = None
    for _, part in _assigned_parts(points, centers, group_col, x):
        values = F.concat(F.col(x), F.array(F.sqrt(F.col("_b.d2")), F.col("_b.d2"), F.lit(1.0)))
        long = part.select(group_col, "run", F.col("_b.cluster").alias("cluster"),
                           F.posexplode(values).alias("pos", "v"))
        parts = long if parts is None else parts.unionByName(long)
    sums: dict = {}
    for r in parts.groupBy(group_col, "run", "cluster", "pos").agg(F.sum("v").alias("s")).collect():
        sums.setdefault((r[group_col], r["run"]), {}).setdefault(r["cluster"], {})[r["pos"]] = r["s"]
    out: dict = {}
    for key, clusters in sums.items():
        for c, values in clusters.items():
            *total, distance, squared, n = (values[i] for i in range(len(values)))
            out.setdefault(key, {})[c] = _cluster_sums(
                [s - n * v for s, v in zip(total, centers[key][c])] + [distance, squared, n], centers[key][c])
    return out


# Coordinates that a task works on at a time.
BLOCK_CELLS = 1 << 20
TASKS_PER_CORE = 2
#: Points that a task keeps, about.
TASK_POINTS = 1 << 20
#: Sums of one problem are added up in pieces of this many numbers.
PIECE = 1024
#: Coordinates of a set that fit one task.
SET_CELLS = 1 << 22
#: Coordinates that a task's problems compare in one iteration, about.
TASK_WORK = 1 << 25
#: Differences of coordinates that stay in a processor's cache.
CACHED_CELLS = 1 << 17


def added(points: DataFrame, problems: Mapping[Key, tuple], add: Callable, group_col: str, x: str,
           set_of: Mapping[int, int] | None, number: str | None) -> dict:
    """Add up ``add(X, w, *problem)``, an array of numbers, over all points of each problem.

    Each task adds over all its points before anything is shuffled, and Spark adds the tasks'
    sums; ``X`` is a block of points and ``w`` the column ``number``, or ones. Problems are shared by broadcast.
    Only points of sets that a problem uses are sent to Python.
    """
    import numpy as np
    by_set: dict = {}
    for (group, run), problem in problems.items():
        by_set.setdefault(group if set_of is None else set_of[group], []).append(((group, run), problem))
    shared = points.sparkSession.sparkContext.broadcast(by_set)
    block_cells, piece = BLOCK_CELLS, PIECE

    # Defined here so it travels to the Python workers by value, needing no import of this package there.
    def partial_sums(batches):
        import numpy as np
        import pyarrow as pa
        totals: dict = {}
        for batch in batches:
            sets = batch.column(0).to_numpy(zero_copy_only=False)
            for s in np.unique(sets):
                todo = shared.value.get(int(s), ())
                if not todo:
                    continue
                rows = batch.filter(pa.array(sets == s))
                X = rows.column(1).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
                X = np.asfortranarray(X)  # a coordinate's values lie together, which is faster with few coordinates
                w = rows.column(2).to_numpy(zero_copy_only=False)
                step = max(1, block_cells // max(1, X.shape[1]))
                for lo in range(0, len(X), step):
                    for key, problem in todo:
                        new = add(X[lo:lo + step], w[lo:lo + step], *problem)
                        totals[key] = totals[key] + new if key in totals else new
        if totals:
            pieces = [(*key, lo, sums[lo:lo + piece]) for key, sums in totals.items() for lo in range(0, len(sums), piece)]
            g, r, lo, sums = zip(*pieces)
            yield pa.RecordBatch.from_arrays(
                [pa.array(g, pa.int64()), pa.array(r, pa.int32()), pa.array(lo, pa.int32()), pa.array(sums, pa.list_(pa.float64()))],
                ["grp", "run", "lo", "sums"])

    try:
        open_sets = F.expr(f"`{group_col}` IN ({', '.join(str(int(s)) for s in by_set)})") if by_set else F.lit(False)
        rows = points.where(open_sets).select(F.col(group_col).cast("bigint"), x, (F.col(number) if number else F.lit(1.0)).cast("double").alias("_w"))
        total = F.aggregate(F.slice("s", 2, F.size("s")), F.element_at("s", 1), lambda a, b: F.zip_with(a, b, lambda p, q: p + q))
        found = (rows.mapInArrow(partial_sums, "grp bigint, run int, lo int, sums array<double>")
                 .groupBy("grp", "run", "lo").agg(F.collect_list("sums").alias("s")).select("grp", "run", "lo", total.alias("s")).toArrow())
    finally:
        shared.unpersist()
    pieces: dict = {}
    for chunk in found.to_batches():
        g, r, lo = (chunk.column(i).to_pylist() for i in range(3))
        ends = chunk.column(3).value_lengths().to_numpy(zero_copy_only=False).cumsum()
        values = chunk.column(3).flatten().to_numpy(zero_copy_only=False)
        for *key, at, sums in zip(g, r, lo, np.split(values, ends[:-1])):
            pieces.setdefault(tuple(key), {})[at] = sums
    return {key: np.concatenate([part[at] for at in sorted(part)]) for key, part in pieces.items()}


def share_out(points: DataFrame, centers: Mapping[Key, Mapping[int, list[float]]], group_col: str,
              set_of: Mapping[int, int] | None = None) -> DataFrame:
    """The points that problems use, in tasks of about equal work, each set's in as few tasks as that allows.

    A set's work is its number of points times the coordinates of all centroids they are compared with. The sets
    are laid end to end by their work and cut into tasks, so a small set is whole in one task, where each
    of its problems is added up once, and a large or busy one is shared by many.
    """
    spark = points.sparkSession
    compared: dict = {}
    for (group, _), cs in centers.items():
        s = group if set_of is None else set_of[group]
        compared[s] = compared.get(s, 1) + sum(map(len, cs.values()))
    sizes = {s: n for s, n in points.groupBy(group_col).count().collect() if s in compared}
    total = sum(n * compared[s] for s, n in sizes.items())
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, -(-sum(sizes.values()) // TASK_POINTS))
    places, start = [], 0.0
    for s in sorted(sizes):
        length = tasks * sizes[s] * compared[s] / total
        places.append((int(s), start, length))
        start += length
    place = spark.createDataFrame(places, "_set long, _start double, _length double")
    task = F.least(F.floor(F.col("_start") + F.rand(0) * F.col("_length")), F.lit(tasks - 1)).cast("int")
    return (points.join(F.broadcast(place), F.col(group_col) == F.col("_set")).withColumn("_task", task)
            .repartitionById(tasks, "_task").select(*points.columns).sortWithinPartitions(group_col))


def spread(points: DataFrame, group_col: str) -> DataFrame:
    """The points dealt evenly to all cores, those of a group together in each task.

    Tables are often stored group by group. Without this, a large group, or one that many problems
    use, would be left to the few tasks that read it.
    """
    tasks = TASKS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
    return points.repartition(tasks).sortWithinPartitions(group_col)


def _nearest(tie_rtol: float) -> Callable:
    """A function from points and centres to the nearest centre's number and squared distance."""
    def nearest(X, C):
        import numpy as np
        d2 = np.empty((len(X), len(C)))
        for c, center in enumerate(C):
            away = X - center
            d2[:, c] = np.einsum("ij,ij->i", away, away)
        j = (d2 <= d2.min(1, keepdims=True) * (1.0 + tie_rtol)).argmax(1)
        return j, d2[np.arange(len(X)), j]
    return nearest


def _adding(tie_rtol: float) -> Callable:
    """A function that assigns weighted points to their nearest centre and adds them up by centre:
    coordinates less the centre, distance, squared distance and count."""
    def add(X, w, C):
        import numpy as np
        away = X.T[None] - C[:, :, None]
        d2 = np.einsum("cij,cij->cj", away, away)
        best = d2.min(0)
        values = np.stack([np.sqrt(best), best, np.ones(len(X))])
        out = []
        for shift, near in zip(away, d2 <= best * (1.0 + tie_rtol)):
            member = np.where(near, w, 0.0)
            w = w - member  # of equally near centres the first has it
            out += [shift @ member, values @ member]
        return np.concatenate(out)
    return add


def cluster_sums(points: DataFrame, centers: Mapping[Key, Mapping[int, list[float]]], group_col: str = "grp", x: str = "x",
                 set_of: Mapping[int, int] | None = None, weight: str | None = None) -> dict[Key, dict[int, ClusterSums]]:
    """Assign every point to its nearest centre, for all problems in one pass, and add up each
    non-empty cluster. ``set_of`` names the value of ``group_col`` that a problem's group uses;
    ``weight`` a column that says how many points a row stands for."""
    import numpy as np
    add = _adding(TIE_RTOL)

    out: dict = {}
    for batch in model_batches(centers):
        problems = {key: (np.array([cs[c] for c in sorted(cs)], dtype=float),) for key, cs in batch.items()}
        for key, sums in added(points, problems, add, group_col, x, set_of, weight).items():
            out[key] = _all_cluster_sums(sums, sorted(batch[key]), problems[key][-1])
    return out


def labelled_sums(points: DataFrame, centers: Mapping[Key, Mapping[int, list[float]]], label: str, group_col: str = "grp",
                  x: str = "x") -> dict[Key, dict[int, ClusterSums]]:
    """``cluster_sums`` for clusters that are given: ``label`` is a column of the numbers of ``centers``,
    which should lie near their clusters. Every number must have a centre."""
    import numpy as np

    def add(X, w, ids, C):
        import numpy as np
        j = np.searchsorted(ids, w)
        member = np.zeros((len(X), len(C)))
        member[np.arange(len(X)), j] = 1.0
        away = X - C[j]
        squared = np.einsum("ij,ij->i", away, away)
        return (member.T @ np.concatenate([away, np.sqrt(squared)[:, None], squared[:, None], np.ones((len(X), 1))], 1)).ravel()

    out: dict = {}
    for batch in model_batches(centers):
        problems = {key: (np.array(sorted(cs)), np.array([cs[c] for c in sorted(cs)], dtype=float)) for key, cs in batch.items()}
        for key, sums in added(points, problems, add, group_col, x, None, label).items():
            out[key] = _all_cluster_sums(sums, sorted(batch[key]), problems[key][-1])
    return out


def silhouettes(points: DataFrame, centers: Mapping[Key, Mapping[int, list[float]]], sums: Mapping[Key, Mapping[int, ClusterSums]],
                group_col: str = "grp", x: str = "x", set_of: Mapping[int, int] | None = None) -> dict[Key, float]:
    """Mean silhouette under squared distance of every problem with two or more clusters.

    The mean squared distance from a point to a cluster equals the squared distance to its mean
    plus the cluster's mean squared deviation, so one pass with the ``sums`` of ``cluster_sums`` is
    enough. For the point's own cluster the mean over the other points is n / (n - 1) times that. A point alone in its
    cluster, or without any distance, has silhouette 0.
    """
    import numpy as np
    nearest = _nearest(TIE_RTOL)

    def add(X, w, C, number, means, spread, n):
        import numpy as np
        own = number[nearest(X, C)[0]]
        away = np.stack([np.einsum("ij,ij->i", X - m, X - m) + s for m, s in zip(means, spread)], 1)
        rows = np.arange(len(X))
        count = n[own]
        a = away[rows, own] * count / np.maximum(count - 1, 1)
        away[rows, own] = np.inf
        b = away.min(1)
        most = np.maximum(a, b)
        s = np.where((count > 1) & (most > 0), (b - a) / np.where(most > 0, most, 1), 0.0)
        return np.array([(s * w).sum(), w.sum()])

    out: dict = {}
    for batch in model_batches({key: centers[key] for key, found in sums.items() if len(found) > 1}):
        problems = {}
        for key, cs in batch.items():
            used = sorted(sums[key])
            found = [sums[key][c] for c in used]
            number = np.array([used.index(c) if c in sums[key] else 0 for c in sorted(cs)])
            problems[key] = (np.array([cs[c] for c in sorted(cs)], dtype=float), number, np.array([s.mean for s in found]),
                             np.array([s.deviation / s.n for s in found]), np.array([s.n for s in found]))
        out |= {key: s / n for key, (s, n) in added(points, problems, add, group_col, x, set_of, None).items()}
    return out


def total_deviation(points: DataFrame, near: Mapping[Key, list[float]], group_col: str = "grp", x: str = "x",
                    set_of: Mapping[int, int] | None = None) -> dict[Key, ClusterSums]:
    """All points of each problem as one cluster; ``near`` gives some point among them."""
    found = cluster_sums(points, {key: {0: point} for key, point in near.items()}, group_col, x, set_of)
    return {key: sums[0] for key, sums in found.items()}


def _moved(old: Mapping[int, list[float]], new: Mapping[int, list[float]], tol: float) -> bool:
    for c, vec in new.items():
        prev = old.get(c)
        if prev is None:
            continue
        if any(abs(a - b) > tol for a, b in zip(vec, prev)):
            return True
    return False


def _claim_state(points: DataFrame, init: Mapping, caps: Mapping, tol: float, state_dir: str) -> None:
    """Mark a new state folder with what it belongs to; refuse one that belongs to another run."""
    spark = points.sparkSession
    own = sha256(repr((sorted((k, sorted(c.items())) for k, c in init.items()), sorted(caps.items()), tol,
                       sorted(points.inputFiles()))).encode()).hexdigest()
    path = f"{state_dir.rstrip('/')}/_run"  # readers of the state pass over names with an underscore
    try:
        found = spark.read.schema("run string").parquet(path).first()
    except AnalysisException:
        found = None
    if found is None:
        spark.createDataFrame([(own,)], "run string").coalesce(1).write.mode("append").parquet(path)
    elif found["run"] != own:
        raise ValueError(f"{state_dir} holds the state of a run with other points, centroids or settings")


def _load_state(spark: SparkSession, state_dir: str, result: LloydResult,
                init: dict[Key, dict[int, list[float]]]) -> tuple[dict, int]:
    try:
        rows = spark.read.parquet(state_dir).collect()
    except Exception as exc:  # no state yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return init, 0
        raise
    by_key: dict[Key, dict[int, list]] = {}
    last_step = 0
    for r in rows:
        last_step = max(last_step, r["step"])
        by_key.setdefault((r["grp"], r["run"]), {}).setdefault(r["iteration"], []).append(r)
    active = {}
    for key, start in init.items():
        its = by_key.get(key)
        if not its:
            active[key] = start
            continue
        for i in sorted(its):
            for r in its[i]:
                result.history.append(tuple(r[f.name] for f in HISTORY_SCHEMA.fields))
        last = max(its)
        lastrows = its[last]
        result.iterations[key] = last
        centers = {r["cluster"]: list(r["center"]) for r in lastrows}
        if lastrows[0]["finished"]:
            result.final[key] = centers
            result.converged[key] = bool(lastrows[0]["converged"])
        else:
            active[key] = centers
    return active, last_step


def lloyd(points: DataFrame, init: Mapping[Key, Mapping[int, list[float]]],
          max_iter: Mapping[int, int] | int, group_col: str = "grp", x: str = "x",
          tol: float = 1e-9, state_dir: str | None = None,
          stop_after_steps: int | None = None, engine: str = "vectorized",
          set_of: Mapping[int, int] | None = None, weight: str | None = None,
          every_iteration: bool = True) -> LloydResult:
    """Run Lloyd iterations for every problem in ``init`` (``(group, run) -> {cluster: center}``).

    ``points`` holds ``group_col`` and the coordinate column ``x``; every run of a
    group uses the group's points, or those of ``set_of[group]`` if given, so that groups can share
    points. ``weight`` names a column that says how many points a row stands for.
    ``max_iter`` is one cap or a cap per group. With ``state_dir`` the iterations are appended there and a later call
    resumes from them. ``stop_after_steps`` ends the call early, as an interrupted job
    would; the result is then partial. ``engine`` is "vectorized" (numpy per task,
    partial sums combined by Spark) or "sql" (built-in expressions only, for points that
    aren't shared or weighted); both give the same assignments. Without ``every_iteration`` the
    history holds each problem's last iteration only.
    """
    if engine == "sql" and (set_of or weight):
        raise ValueError("the sql engine takes neither shared nor weighted points")
    spark = points.sparkSession
    caps = max_iter if isinstance(max_iter, Mapping) else {g: max_iter for g, _ in init}
    for g, cap in caps.items():
        if cap < 1:
            raise ValueError(f"max_iter must be at least 1 (group {g})")
    result = LloydResult()
    active = {k: {int(c): [float(v) for v in vec] for c, vec in cs.items()} for k, cs in init.items()}
    step = 0
    if state_dir:
        _claim_state(points, active, caps, tol, state_dir)
        active, step = _load_state(spark, state_dir, result, active)
    used = share_out(points.select(group_col, x, *[weight] * bool(weight)), active, group_col, set_of).persist()
    unsaved: dict = {}

    def save() -> None:
        """Append the rows since the last save; each problem's last iteration carries its centroids."""
        rows = [(*row, means[row[3]] if i == len(its) - 1 else None, step)
                for its in unsaved.values() for i, (rows, means) in enumerate(its) for row in rows]
        if rows:
            spark.createDataFrame(rows, T.StructType([*STATE_SCHEMA.fields, T.StructField("step", T.IntegerType())])) \
                .coalesce(1).write.mode("append").parquet(state_dir)
        unsaved.clear()

    try:
        steps_run = 0
        while active:
            if stop_after_steps is not None and steps_run >= stop_after_steps:
                break
            stats = (_step_stats_sql(used, active, group_col, x) if engine == "sql"
                     else cluster_sums(used, active, group_col, x, set_of, weight))
            step += 1
            steps_run += 1
            nxt = {}
            for key, old in active.items():
                it = result.iterations.get(key, 0) + 1
                result.iterations[key] = it
                found = stats.get(key, {})
                new = {c: v.mean for c, v in found.items()}
                converged = it >= 2 and not _moved(old, new, tol)
                finished = converged or it >= caps[key[0]] or not new
                rows = [(key[0], key[1], it, c, int(round(v.n)), float(v.distance), float(v.squared), finished, converged)
                        for c, v in sorted(found.items())]
                if every_iteration or finished:
                    result.history.extend(rows)
                if state_dir:
                    unsaved.setdefault(key, []).append((rows, new))
                if finished:
                    result.final[key] = new
                    result.converged[key] = converged
                else:
                    nxt[key] = new
            active = nxt
            if state_dir and steps_run % SAVE_EVERY == 0:
                save()
        if state_dir:
            save()
    finally:
        used.unpersist()
    return result


def settle(points: DataFrame, starts: DataFrame, set_col: str = "set_id", group_col: str = "request_id",
           tol: float = 1e-9) -> DataFrame:
    """Run Lloyd iterations to the end for every problem of ``starts``, as ``lloyd`` does.

    ``points``: set, x. ``starts``: set, group, run, cluster, x, max_iter. Returns one row per problem: set, group, run,
    iterations, final_distance, n_clusters (surviving) and centers, the final ones by cluster.

    A problem runs in one task beside the points of its set, and a set with much work is sent to several tasks
    with a part of its problems each. Problems on sets of more than ``SET_CELLS`` coordinates advance together in ``lloyd``.
    """
    by = [set_col, group_col, "run"]
    starts = written(starts.groupBy(*by).agg(
        F.max("max_iter").cast("int").alias("max_iter"),
        F.array_sort(F.collect_list(F.struct("cluster", F.col("x").alias("center")))).alias("centers")), "starts")
    width = F.size(F.col("centers")[0]["center"])
    work = starts.groupBy(set_col).agg(F.max(width).alias("_width"), F.sum(width.cast("double") * F.size("centers")).alias("_compared"))
    sets = written(points.groupBy(set_col).agg(F.count(F.lit(1)).alias("_n")).join(work, set_col).select(
        set_col, (F.col("_n") * F.col("_width") > SET_CELLS).alias("_large"),
        F.ceil(F.col("_n") * F.col("_compared") / TASK_WORK).cast("int").alias("_parts")), "set-work")

    small = sets.where("NOT _large")
    part = F.pmod(F.xxhash64(group_col, "run"), F.col("_parts")).cast("int").alias("_part")
    problems = starts.join(small, set_col).select(F.col(set_col).alias("_set"), part, F.col(group_col).alias("grp"), "run", "max_iter", "centers")
    copies = small.select(set_col, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    beside = points.select(set_col, "x").join(copies, set_col).select(F.col(set_col).alias("_set"), "_part", "x")
    found = beside.groupBy("_set", "_part").cogroup(problems.groupBy("_set", "_part")).applyInArrow(
        _to_the_end(tol), "_set bigint, grp bigint, run int, iterations int, final_distance double, n_clusters int, "
                          "centers array<struct<cluster: int, center: array<double>>>")
    found = found.select(F.col("_set").alias(set_col), F.col("grp").alias(group_col), *found.columns[2:])

    large = sets.where("_large").select(set_col)
    if large.isEmpty():
        return found
    rows = starts.join(large, set_col, "left_semi").collect()
    set_of = {r[group_col]: r[set_col] for r in rows}
    result = lloyd(points.join(large, set_col, "left_semi"), {(r[group_col], r["run"]): dict(r["centers"]) for r in rows},
                   {r[group_col]: r["max_iter"] for r in rows}, group_col=set_col, tol=tol, set_of=set_of, every_iteration=False)
    spark = points.sparkSession
    ends = result.runs_df(spark, group_col).join(result.centers_df(spark, group_col), [group_col, "run"])
    return found.unionByName(ends.join(starts.select(*by), [group_col, "run"]).select(*found.columns))


def _to_the_end(tol: float) -> Callable:
    """A function from the points of a set and some problems on them to the problems' last iterations."""
    add, block_cells = _adding(TIE_RTOL), CACHED_CELLS

    def run_all(points, problems):
        import numpy as np
        import pyarrow as pa
        out = []
        if len(problems) and len(points):
            X = points["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)
            X = np.asfortranarray(X[np.lexsort(X.T)])  # in one order, whatever the order of arrival, sums are the same to the last bit
            w = np.ones(len(X))
        for problem in problems.to_pylist() if len(points) else ():
            ids = np.array([c["cluster"] for c in problem["centers"]])
            C = np.array([c["center"] for c in problem["centers"]], dtype=float)
            step = max(1, block_cells // C.size)
            if problem["max_iter"] < 1:
                raise ValueError(f"max_iter must be at least 1 (group {problem['grp']})")
            for iteration in range(1, problem["max_iter"] + 1):
                sums = sum(add(X[lo:lo + step], w[lo:lo + step], C) for lo in range(0, len(X), step)).reshape(len(C), -1)
                used = sums[:, -1] > 0
                sums, ids, old = sums[used], ids[used], C[used]
                C = old + sums[:, :-3] / sums[:, -1:]
                if iteration > 1 and not (np.abs(C - old) > tol).any():
                    break
            out.append({"_set": problem["_set"], "grp": problem["grp"], "run": problem["run"], "iterations": iteration,
                        "final_distance": float((sums[:, -3] / sums[:, -1]).sum()), "n_clusters": len(ids),
                        "centers": [{"cluster": c, "center": center} for c, center in zip(ids.tolist(), C.tolist())]})
        return pa.Table.from_pylist(out, pa.schema([
            ("_set", pa.int64()), ("grp", pa.int64()), ("run", pa.int32()), ("iterations", pa.int32()), ("final_distance", pa.float64()),
            ("n_clusters", pa.int32()), ("centers", pa.list_(pa.struct([("cluster", pa.int32()), ("center", pa.list_(pa.float64()))])))]))
    return run_all


def coordinate_means(df: DataFrame, keys: list[str], x: str = "x") -> DataFrame:
    """Per key and coordinate position: the mean (sum / count) and the row count n.

    The count rides along as an extra position, so one aggregate gives both.
    """
    values = F.concat(F.col(x), F.array(F.lit(1.0)))
    sums = (
        df.select(*keys, F.size(x).alias("_d"), F.posexplode(values).alias("pos", "v"))
        .groupBy(*keys, "_d", "pos").agg(F.sum("v").alias("s"))
    )
    counts = sums.where(F.col("pos") == F.col("_d")).select(*keys, F.col("s").alias("_n"))
    return (
        sums.where(F.col("pos") < F.col("_d")).join(counts, keys)
        .select(*keys, F.col("pos").cast("int").alias("pos"), (F.col("s") / F.col("_n")).alias("value"),
                F.col("_n").cast("bigint").alias("n"))
    )
