"""Exact quantiles of many groups, of which some may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.session import written

#: Distance of the approximate bounds from each fraction, and the sketch's accuracy.
MARGIN = 0.0005
ACCURACY = 10_000


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, fractions: Sequence[float]) -> DataFrame:
    """Quantiles of ``value`` in each group, as the array ``quantiles`` in the order of ``fractions``.

    A fraction p of n values stands at place (n - 1) * p of their ascending order, and is interpolated
    between its neighbours. Null values don't count; groups without values give no row.

    A sketch cuts each group closely below and above every wanted place. Rows are then only counted in
    each piece, and just the pieces with a wanted place are sorted: about a thousandth of a large group
    for each fraction. The result is exact however far off the sketch is.
    """
    by = list(by)
    near = sorted({min(max(p + side, 0.0), 1.0) for p in fractions for side in (-MARGIN, MARGIN)})
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    bounds = written(rows.groupBy(*by).agg(F.percentile_approx("_v", near, ACCURACY).alias("_bounds"),
                                           F.count(F.lit(1)).alias("_total")), "quantile-bounds")
    piece = sum((F.when(F.col("_v") > F.col("_bounds")[i], 1).otherwise(0) for i in range(len(near))), F.lit(0))
    pieces = rows.join(bounds.drop("_total"), by).select(*by, "_v", piece.alias("_piece"))

    before = Window.partitionBy(*by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counted = pieces.groupBy(*by, "_piece").agg(F.count(F.lit(1)).alias("_size")).withColumn(
        "_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    place = [(F.col("_total") - 1) * F.lit(float(p)) for p in fractions]
    wanted = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(p), F.ceil(p)) for p in place])))
    inside = lambda start, size: F.filter("_wanted", lambda r: (r >= F.col(start)) & (r < F.col(start) + F.col(size)))
    searched = written(counted.join(bounds.select(*by, wanted.alias("_wanted")), by).select(
        *by, "_piece", "_before", inside("_before", "_size").alias("_wanted")).where(F.size("_wanted") > 0), "quantile-pieces")

    lower = Window.partitionBy(*by, "_piece").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    values = pieces.join(searched.select(*by, "_piece"), [*by, "_piece"], "left_semi").groupBy(
        *by, "_piece", "_v").agg(F.count(F.lit(1)).alias("_n"))
    found = (values.withColumn("_below", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
             .join(searched, [*by, "_piece"]).withColumn("_start", F.col("_before") + F.col("_below"))
             .select(*by, "_v", F.explode(inside("_start", "_n")).alias("_place")))
    at = found.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_place", "_v"))).alias("_at"))
    low, high = ([F.col("_at")[side(p)] for p in place] for side in (F.floor, F.ceil))
    return at.join(bounds.select(*by, "_total"), by).select(*by, F.array(*[
        a + (b - a) * (p - F.floor(p)) for a, b, p in zip(low, high, place)]).alias("quantiles"))
