"""Point sets cleaned and scaled for clustering, described as mixtures, and checked for wrong labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import strip_whitespace
from cairn.functions.vectors import squared_distance, usable_vector
from cairn.operators.mixtures import fit_mixtures
from cairn.operators.quantiles import exact_quantiles
from cairn.plans import clustering as cl
from cairn.session import scratch_path, written, written_to
from cairn.sources.tables import read_table

#: How many interquartile ranges beyond the quartiles a point may lie.
OUTLIER_RANGES = 5
ROUNDING = 1e-9
#: Interquartile range of a normal distribution with variance 1.
NORMAL_RANGE = 1.349
LEAST_SPREAD = 1e-3
#: Classifiers of labels; the first of the best is used.
RULES = ("normal", "nearest", "frequent")


def tidy_label(label: Column) -> Column:
    """The label without white space around it, in lower case; null if nothing is left."""
    tidy = F.lower(strip_whitespace(label))
    return F.when(tidy != "", tidy)


def _by_position(rows: DataFrame, by: list[str], **columns: Column) -> DataFrame:
    """One row for each group, with arrays of the columns in the order of ``pos``."""
    sorted_rows = F.array_sort(F.collect_list(F.struct("pos", *[c.alias(name) for name, c in columns.items()])))
    return rows.groupBy(*by).agg(sorted_rows.alias("_rows")).select(*by, *[F.col("_rows")[name].alias(name) for name in columns])


def write_prepared_points(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write ``points``, cleaned and scaled, and ``rejected`` under ``out_dir``; returned are both paths.

    A usable point stays if some label of its set has all of its coordinates within ``OUTLIER_RANGES``
    interquartile ranges of that label's quartiles, or if its set has no labels. Each coordinate is then
    centred on its mean and divided by its sample standard deviation over the set's remaining points.
    Rejected points carry the reason ``unusable vector`` or ``fits no label``.
    """
    root = out_dir.rstrip("/")
    sets = read_table(spark, base_dir, "point_sets").select("set_id", "dims")
    rows = read_table(spark, base_dir, "points").join(sets, "set_id").select(
        "point_id", "set_id", "x", tidy_label(F.col("label")).alias("label"), usable_vector(F.col("x"), F.col("dims")).alias("_usable"))
    usable = rows.where("_usable").drop("_usable")
    quartiles = exact_quantiles(usable.where("label IS NOT NULL").select("set_id", "label", F.posexplode("x").alias("pos", "v")),
                                ["set_id", "label", "pos"], "v", [0.25, 0.75])
    q1, q3 = F.col("quantiles")[0], F.col("quantiles")[1]
    reach = (q3 - q1) * OUTLIER_RANGES + ROUNDING
    ranges = written(_by_position(quartiles, ["set_id", "label"], low=q1 - reach, high=q3 + reach)
                     .groupBy("set_id").agg(F.collect_list(F.struct("low", "high")).alias("_ranges")), "label-ranges")
    always = lambda values: F.forall(values, lambda v: v)
    fits = F.exists("_ranges", lambda r: always(F.zip_with("x", r["low"], lambda v, low: v >= low))
                    & always(F.zip_with("x", r["high"], lambda v, high: v <= high)))
    reason = F.when(~F.col("_usable"), "unusable vector").when(F.col("_ranges").isNotNull() & ~fits, "fits no label")
    judged = written(rows.join(ranges, "set_id", "left").select("point_id", "set_id", "x", "label", reason.alias("reason")),
                     "judged-points")
    written_to(judged.where("reason IS NOT NULL"), f"{root}/rejected")

    left = judged.where("reason IS NULL").drop("reason")
    moments = left.select("set_id", F.posexplode("x").alias("pos", "v")).groupBy("set_id", "pos").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("_deviation"), (F.min("v") == F.max("v")).alias("_equal"))
    scale = written(_by_position(moments, ["set_id"], mean=F.col("mean"), deviation=F.when(~F.col("_equal"), F.col("_deviation"))),
                    "set-scales")
    scaled = F.zip_with(F.zip_with("x", "mean", lambda v, mean: v - mean), "deviation",
                        lambda v, deviation: F.coalesce(v / deviation, F.lit(0.0)))
    written_to(left.join(scale, "set_id").select("point_id", "set_id", scaled.alias("x"), "label"), f"{root}/points")
    return {name: f"{root}/{name}" for name in ("points", "rejected")}


def prepare_point_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points without unusable vectors and outliers, all coordinates on one scale, labels tidied.

    Written with the rejected points as ``write_prepared_points`` does, under ``out_dir`` or a fresh folder
    below the session's checkpoint folder.
    """
    return spark.read.parquet(write_prepared_points(spark, base_dir, out_dir or scratch_path(spark, "prepared-points"))["points"])


def fit_cluster_mixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 'first' request, the prepared points of its set as a mixture of k round clusters, each with a
    weight, variance and mean of its own, which k-means cannot tell apart."""
    req = cl.requests(spark, base_dir, "first")
    points = prepare_point_table(spark, base_dir).join(req.select("set_id").distinct(), "set_id", "left_semi")
    starts = cl.initial_centers(cl.first_k_points(points, req, set_col="set_id"))
    asked = req.collect()
    fitted, likelihood = fit_mixtures(points, starts, {r["request_id"]: r["max_iter"] for r in asked}, "set_id",
                                      set_of={r["request_id"]: r["set_id"] for r in asked})
    return spark.createDataFrame(
        [(key[0], c, part.weight, part.variance, list(part.mean), likelihood[key])
         for key, parts in fitted.items() for c, part in sorted(parts.items())],
        "request_id bigint, component int, weight double, variance double, mean array<double>, log_likelihood double")


def _rule_labels(models: Column, x: Column) -> Column:
    """What each rule predicts for ``x`` from models (label, share, median, spread): the likeliest label if
    labels are normal distributions, the one with the nearest median, and the most frequent one."""
    def best(score) -> Column:
        return F.array_min(F.transform(models, lambda m: F.struct(score(m).alias("score"), m["label"].alias("label"))))["label"]

    def surprise(m: Column) -> Column:
        parts = F.zip_with(F.zip_with(x, m["median"], lambda v, median: v - median), m["spread"],
                           lambda away, spread: away * away / (spread * spread) / 2 + F.log(spread))
        return F.aggregate(parts, -F.log(m["share"]), lambda total, part: total + part)

    return F.struct(best(surprise).alias("normal"), best(lambda m: squared_distance(x, m["median"])).alias("nearest"),
                    best(lambda m: -m["share"]).alias("frequent"))


def check_point_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable point of the labelled sets with a label predicted from other points of its set, and
    whether its own label is missing, agrees or is suspect.

    Points with even and odd ids predict each other, by the rule that does best on the predicting half. If
    all labelled points are in one half, that half gets the most frequent label of a set's other points.
    """
    sets = read_table(spark, base_dir, "point_sets").where("label_kind = 'labelled'").select("set_id")
    points = written(cl.usable_points(spark, base_dir).join(sets, "set_id", "left_semi").select(
        "point_id", "set_id", "x", tidy_label(F.col("label")).alias("label"),
        F.coalesce(F.pmod("point_id", F.lit(2)), F.lit(0)).cast("int").alias("half")), "labelled-points")
    labelled = points.where("label IS NOT NULL")
    by = ["set_id", "half", "label"]
    quartiles = exact_quantiles(labelled.select(*by, F.posexplode("x").alias("pos", "v")), [*by, "pos"], "v", [0.25, 0.5, 0.75])
    q = F.col("quantiles")
    counts = written(labelled.groupBy(*by).agg(F.count(F.lit(1)).cast("double").alias("share")), "label-counts")
    models = _by_position(quartiles, by, median=q[1], spread=F.greatest((q[2] - q[0]) / NORMAL_RANGE, F.lit(LEAST_SPREAD)))
    of_half = lambda half: F.collect_list(F.when(F.col("half") == half, F.struct("label", "share", "median", "spread")))
    both = written(models.join(counts, by).groupBy("set_id").agg(of_half(0).alias("_even"), of_half(1).alias("_odd")), "label-models")

    even = F.col("half") == 0
    predicted = written(points.join(both, "set_id").select(
        "point_id", "set_id", "label", "half",
        _rule_labels(F.when(even, F.col("_even")).otherwise(F.col("_odd")), F.col("x")).alias("_own"),
        _rule_labels(F.when(even, F.col("_odd")).otherwise(F.col("_even")), F.col("x")).alias("_other")), "predicted-labels")
    right = [F.avg((F.col("_own")[rule] == F.col("label")).cast("double")) for rule in RULES]
    chosen = predicted.where("label IS NOT NULL").groupBy("set_id", (1 - F.col("half")).alias("half")).agg(
        F.array(*right).alias("_right")).select("set_id", "half", F.array_position("_right", F.array_max("_right")).alias("_rule"))

    # The two most frequent labels tell which one leads when any one point is left out.
    totals = counts.groupBy("set_id", "label").agg(F.sum("share").alias("n")).groupBy("set_id").agg(
        F.sum("n").alias("_n"), F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), "label"))), 1, 2).alias("_top"))
    others = F.array_min(F.transform("_top", lambda t: F.struct(
        (t["less"] + F.when(t["label"] == F.col("label"), 1).otherwise(0)).alias("less"), t["label"].alias("label"))))["label"]
    by_rule = F.coalesce(*[F.when(F.col("_rule") == i + 1, F.col("_other")[rule]) for i, rule in enumerate(RULES)])
    verdict = F.when(F.col("label").isNull(), "missing").when(F.col("label") == F.col("prediction"), "agrees").otherwise("suspect")
    return (predicted.join(totals.where("_n >= 2"), "set_id").join(chosen, ["set_id", "half"], "left")
            .withColumn("prediction", F.coalesce(by_rule, others))
            .select("point_id", "set_id", "label", "prediction", verdict.alias("verdict")))
