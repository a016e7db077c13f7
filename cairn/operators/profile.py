"""Profiling operators: summary statistics, shares, frequencies, bins, densities, correlation.

Several measures are profiled in one pass by stacking them into ``(measure, value)``
rows and grouping by measure; every aggregate here combines map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def stack(df: DataFrame, measures: dict[str, Column], name: str = "measure",
          value: str = "value") -> DataFrame:
    """Long form: one row per input row and measure, nulls kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias(name), c.cast("double").alias(value)) for m, c in measures.items()
    ])).alias("_e")).select("_e.*")


def describe(long: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count, mean, sample std (null below 2), min, interpolated quartiles, max per measure.

    ``percentile`` interpolates at (n-1)p as the definition asks; it keeps one counter
    per distinct value, which is small for bounded scores. All statistics are null
    for a measure without values, which still gets its row.
    """
    used = long.where(F.col("value").isNotNull())
    agg = used.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"), F.max("value").alias("max"),
    )
    names = long.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return names.join(agg, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
    )


def approx_quantiles(long: DataFrame, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per measure in bounded memory (rank error about 1/accuracy)."""
    probs = [float(p) for p in probabilities]
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("measure")
        .agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
        .select("measure", F.posexplode("_q").alias("_i", "value"))
        .select("measure", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
                "value")
    )


def conditional_shares(df: DataFrame, conditions: dict[str, Column], name: str) -> DataFrame:
    """Count per named condition and its one-decimal percentage of the counted total."""
    agg = df.agg(*[F.count_if(c).alias(f"_c{i}") for i, c in enumerate(conditions.values())])
    total = sum((F.col(f"_c{i}") for i in range(len(conditions))), F.lit(0))
    rows = [F.struct(F.lit(k).alias(name), F.col(f"_c{i}").cast("bigint").alias("n"))
            for i, k in enumerate(conditions)]
    return (
        agg.select(F.explode(F.array(*rows)).alias("_r"), total.alias("_t"))
        .select(f"_r.{name}", "_r.n",
                F.when(F.col("_t") > 0, F.round(F.col("n") * 100.0 / F.col("_t"), 1)).alias("pct"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of every value (null included) of each column, with its share of the rows."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_e")).select("_e.*")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column"))
    return counts.select("column", "value", "n", (F.col("n") / total).alias("share"))


def histogram(long: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins per measure between its minimum and maximum, empty bins included.

    Bin i covers [lo + i*w, lo + (i+1)*w) and the last bin also holds the maximum;
    density is n / (total * w). A measure whose values are all equal gets one bin
    with a null density.
    """
    used = long.where(F.col("value").isNotNull())
    stats = used.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                        F.count(F.lit(1)).alias("total"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = (
        used.join(F.broadcast(stats), "measure")
        .withColumn("bin", F.when(F.col("w") > 0, F.least(
            F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(bins - 1))).otherwise(0).cast("int"))
        .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.select("measure", "lo", "hi", "w", "total", F.explode(
        F.when(F.col("w") > 0, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(F.array(F.lit(0)))
    ).alias("bin"))
    return (
        grid.join(binned, ["measure", "bin"], "left")
        .select(
            "measure", "bin",
            F.when(F.col("w") > 0, F.col("lo") + F.col("bin") * F.col("w")).otherwise(F.col("lo")).alias("bin_lo"),
            F.when(F.col("w") > 0, F.col("lo") + (F.col("bin") + 1) * F.col("w")).otherwise(F.col("hi")).alias("bin_hi"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.when(F.col("w") > 0, F.coalesce("n", F.lit(0)) / (F.col("total") * F.col("w"))).alias("density"),
        )
    )


def kernel_density(long: DataFrame, grid_points: int = 101, bandwidth: Column | None = None) -> DataFrame:
    """Gaussian kernel density per measure on ``grid_points`` evenly spaced points from
    the minimum to the maximum. ``bandwidth`` is an expression of ``measure``, by default
    s * n^(-1/5) (Scott's rule).

    Values are first counted per distinct value; each distinct value then adds its
    weighted kernel to every grid point, and the sums combine map-side, so the work
    is (distinct values x grid points) with no pairing of rows.
    """
    used = long.where(F.col("value").isNotNull())
    stats = (
        used.groupBy("measure")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
             F.stddev_samp("value").alias("s"))
        .where(F.col("n") >= 2)
        .withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2) if bandwidth is None else bandwidth)
        .where(F.col("h") > 0)
    )
    distinct = used.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("c"))
    steps = grid_points - 1
    g = F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / steps
    kernel = F.exp(-0.5 * F.pow((g - F.col("value")) / F.col("h"), 2))
    contrib = (
        distinct.join(F.broadcast(stats), "measure")
        .select("measure", "value", "c", "lo", "hi", "h", "n",
                F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("j"))
        .groupBy("measure", "j", "lo", "hi", "h", "n")
        .agg(F.sum(F.col("c") * kernel).alias("_k"))
    )
    return contrib.select(
        "measure", F.col("j").cast("int").alias("j"), g.alias("g"),
        (F.col("_k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def bandwidth_likelihoods(long: DataFrame, bandwidths: Sequence[int]) -> DataFrame:
    """measure, bandwidth, n, log_likelihood and chosen: how well a Gaussian kernel density of
    each bandwidth predicts every value from all the others.

    The likelihood is the mean logarithm; a value far from all others keeps its true one, however
    small. Within 1e-9 of the highest the smallest bandwidth is chosen. Measures with fewer than
    two values have no rows. Every distinct value is compared with every other one, so measures
    must have few of them, as whole-number scores do, while the number of rows doesn't matter.
    """
    counted = long.where(F.col("value").isNotNull()).groupBy("measure", F.col("value").cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("c"))
    whole = counted.groupBy("measure").agg(F.sum("c").alias("n"), F.collect_list(F.struct("value", "c")).alias("_all")).where("n >= 2")
    pairs = counted.join(whole, "measure").select("*", F.explode(F.array(*map(F.lit, bandwidths))).alias("bandwidth"))
    itself = lambda e: (e["value"] == F.col("value")).cast("int")
    terms = F.transform(F.filter("_all", lambda e: e["c"] > itself(e)), lambda e: (
        F.log(e["c"] - itself(e)) - F.pow((e["value"] - F.col("value")) / F.col("bandwidth"), 2) / 2))
    # Terms are taken relative to the greatest, which keeps their sum above 0.
    logs = pairs.withColumn("_terms", terms).withColumn("_top", F.array_max("_terms")).withColumn(
        "_log", F.col("_top") + F.log(F.aggregate("_terms", F.lit(0.0), lambda s, t: s + F.exp(t - F.col("_top")))))
    scale = F.log((F.col("n") - 1) * F.col("bandwidth") * math.sqrt(2 * math.pi))
    found = logs.groupBy("measure", "bandwidth", "n").agg((F.sum(F.col("c") * (F.col("_log") - scale)) / F.col("n")).alias("log_likelihood"))
    measure = Window.partitionBy("measure")
    good = F.col("log_likelihood") >= F.max("log_likelihood").over(measure) - 1e-9
    return found.withColumn("_good", F.when(good, F.col("bandwidth"))).select(
        "measure", "bandwidth", "n", "log_likelihood", (F.col("bandwidth") == F.min("_good").over(measure)).alias("chosen"))


def matched_differences(df: DataFrame, treated: Column, strata: Sequence[str], outcomes: Sequence[str]) -> DataFrame:
    """How much higher each outcome is where ``treated`` is true than where it is false.

    One row per outcome over rows that have it: subject, n_treated, n_control, n_matched (treated
    rows in strata that also hold a control), raw_difference of the means, and
    adjusted_difference: that of each stratum with both kinds, averaged by its treated rows. Null
    is a stratum value of its own; a difference without rows to compare is null. Rows are
    counted and added up per stratum in one pass.
    """
    sides = {"t": treated, "c": ~treated}
    parts = [F.struct(F.lit(o).alias("subject"), *[expr.alias(f"{kind}{side}") for side, cond in sides.items() for kind, expr in (
        ("n", F.count(F.when(cond, F.col(o)))), ("s", F.coalesce(F.sum(F.when(cond, F.col(o))), F.lit(0))))]) for o in outcomes]
    cells = df.groupBy(*strata).agg(F.array(*parts).alias("_p")).select(F.inline("_p"))
    both = (F.col("nt") > 0) & (F.col("nc") > 0)
    inside = F.when(both, F.col("nt") * (F.try_divide("st", "nt") - F.try_divide("sc", "nc")))
    found = cells.groupBy("subject").agg(
        F.sum("nt").alias("n_treated"), F.sum("nc").alias("n_control"), F.sum(F.when(both, F.col("nt")).otherwise(0)).alias("n_matched"),
        (F.try_divide(F.sum("st"), F.sum("nt")) - F.try_divide(F.sum("sc"), F.sum("nc"))).alias("raw_difference"),
        F.sum(inside).alias("_sum"))
    named = df.sparkSession.createDataFrame([(o,) for o in outcomes], "subject string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return named.join(found, "subject", "left").select(
        "subject", count("n_treated"), count("n_control"), count("n_matched"), "raw_difference",
        F.try_divide("_sum", "n_matched").alias("adjusted_difference"))


def product_sums(df: DataFrame, columns: Sequence[str]) -> dict[tuple[bool, ...], tuple[int, list[int], list[list[int]]]]:
    """Count, sums and sums of products of whole-number columns, in one pass.

    Rows are grouped by which columns are present, so that every pair can be looked at on the rows that have
    both. Sums of whole numbers are exact, so nothing is lost when they are subtracted later.
    There are at most 2^columns groups.
    """
    cols = list(columns)
    size = len(cols)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    value = [F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in cols]
    rows = df.groupBy(F.array(*[F.col(c).isNotNull() for c in cols]).alias("_present")).agg(
        F.count(F.lit(1)), *[F.sum(v) for v in value], *[F.sum(value[i] * value[j]) for i, j in pairs]).collect()
    out = {}
    for row in rows:
        products = [[0] * size for _ in cols]
        for (i, j), v in zip(pairs, row[2 + size:]):
            products[i][j] = products[j][i] = v
        out[tuple(row[0])] = (row[1], list(row[2:2 + size]), products)
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of whole-number columns, over rows where both are present.

    Null below two such rows or where one side is constant; 1 on the diagonal unless null.
    """
    cols = list(columns)
    groups = product_sums(df, cols)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = [(n, s[i], s[j], q[i][i], q[j][j], q[i][j]) for there, (n, s, q) in groups.items() if there[i] and there[j]]
            n, x, y, xx, yy, xy = map(sum, zip(*both)) if both else (0,) * 6
            left, right = n * xx - x * x, n * yy - y * y
            rows.append((a, b, (n * xy - x * y) / math.sqrt(left * right) if left and right else None))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def principal_components(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """component, variable, loading and explained share of whole-number columns scaled to variance 1.

    Rows with a null are left out, and so are columns that are constant over the others. The loading of
    greatest size is positive in each component; within 1e-6 the earlier column counts as the greater.
    """
    schema = "component int, variable string, loading double, explained double"
    n, sums, products = product_sums(df, columns).get((True,) * len(columns), (0, [], []))
    spread = [i for i in range(len(sums)) if n * products[i][i] > sums[i] ** 2]
    if n < 2 or not spread:
        return df.sparkSession.createDataFrame([], schema)
    moments = [[n * products[i][j] - sums[i] * sums[j] for j in spread] for i in spread]
    r = np.array([[m / math.sqrt(moments[i][i] * moments[j][j]) for j, m in enumerate(row)] for i, row in enumerate(moments)])
    variances, directions = np.linalg.eigh(r)
    rows = []
    for number, at in enumerate(np.argsort(-variances, kind="stable"), start=1):
        loading = directions[:, at]
        loading = loading * np.sign(loading[np.argmax(np.abs(loading) >= np.abs(loading).max() - 1e-6)])
        rows += [(number, columns[i], float(v), float(max(variances[at], 0) / len(spread))) for i, v in zip(spread, loading)]
    return df.sparkSession.createDataFrame(rows, schema)


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-n, not a global sort)."""
    return df.orderBy(*order_by).limit(n)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))
