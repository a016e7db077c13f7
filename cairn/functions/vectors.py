"""Column expressions over coordinate arrays (``array<double>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def finite(v: Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(_INF))


def usable_vector(x: Column, dims: Column | int) -> Column:
    """A vector clustering can use: non-null, exactly ``dims`` values, all finite."""
    dims = F.lit(dims) if isinstance(dims, int) else dims
    return F.coalesce(
        x.isNotNull() & (F.size(x) == dims) & F.forall(x, finite), F.lit(False))


def vector_reject_reason(x: Column, dims: Column) -> Column:
    """First reason a vector is not usable: 'null', 'wrong_length', 'non_finite'; else null."""
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.size(x) != dims, F.lit("wrong_length"))
        .when(F.exists(x, lambda v: ~finite(v)), F.lit("non_finite"))
    )


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda p, q: (p - q) * (p - q)), F.lit(0.0),
                       lambda acc, v: acc + v)


def euclidean_distance(a: Column, b: Column) -> Column:
    """Unsquared Euclidean distance between two arrays of equal length."""
    return F.sqrt(squared_distance(a, b))


# Squared distances within this relative gap count as a tie: points equidistant in
# exact arithmetic can differ in the last bits depending on summation order.
TIE_RTOL = 1e-12


def nearest_center(x: Column, centers: Column) -> Column:
    """Nearest entry of ``centers`` (array of struct<cluster int, center array<double>>,
    sorted by cluster) as struct<d2 double, cluster int>; on a tie (within TIE_RTOL)
    the lower cluster id wins."""
    scored = F.transform(
        centers,
        lambda c: F.struct(squared_distance(x, c["center"]).alias("d2"), c["cluster"].alias("cluster")))
    best = F.array_min(F.transform(scored, lambda s: s["d2"]))
    return F.filter(scored, lambda s: s["d2"] <= best * (1.0 + TIE_RTOL))[0]


def format_point_line(x: Column, label: Column) -> Column:
    """Coordinates then label, joined by single commas. Doubles are written in their
    shortest text that parses back to the same value; a null label gives an empty field."""
    coords = F.array_join(F.transform(x, lambda v: v.cast("string")), ",")
    return F.concat(coords, F.lit(","), F.coalesce(label.cast("string"), F.lit("")))
