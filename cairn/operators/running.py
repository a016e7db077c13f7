"""Running totals and gapless numbering that stay distributed.

A window ordered over a whole group puts that group in one task. When a group can be
as large as the data (one model's scores, one big file), the totals are computed in
two levels instead: the ordered values are cut into contiguous blocks, each block is
summed (small table), block offsets come from a window over the block table, and the
final value is the block offset plus a window within the block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def descending_running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                              value_cols: Sequence[str], n_blocks: int = 256,
                              accuracy: int = 10000) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group whose ``order_col``
    is greater than or equal to this row's. ``order_col`` must be unique within a group
    (aggregate to one row per value first).

    Blocks are cut at approximate quantiles of ``order_col`` per group, so each block
    holds about 1/n_blocks of the group's distinct values; the result is exact
    whatever the quantile error, because blocks only need to be contiguous.
    """
    group_cols = list(group_cols)
    fractions = [i / n_blocks for i in range(1, n_blocks)]
    bounds = (
        df.groupBy(*group_cols)
        .agg(F.percentile_approx(order_col, fractions, accuracy).alias("_bounds"))
        .select(*group_cols, F.reverse(F.array_sort(F.array_distinct("_bounds"))).alias("_bounds"))
    )
    order = F.col(order_col)
    blocked = (
        df.join(bounds, group_cols, "inner")
        .withColumn("_block", F.size(F.filter("_bounds", lambda b: b > order)))
        .drop("_bounds")
    )
    block_totals = blocked.groupBy(*group_cols, "_block").agg(
        *[F.sum(v).alias(f"_bt_{v}") for v in value_cols]
    )
    across = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *group_cols, "_block",
        *[F.coalesce(F.sum(f"_bt_{v}").over(across), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    within = Window.partitionBy(*group_cols, "_block").orderBy(order.desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = blocked.join(offsets, [*group_cols, "_block"], "inner")
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.col(f"_off_{v}") + F.sum(v).over(within))
    return out.drop("_block", *[f"_off_{v}" for v in value_cols])


def gapless_index(df: DataFrame, order_cols: Sequence[str], block_of: Column,
                  name: str = "row_index", counts: DataFrame | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order_cols`` order without gaps or a global sort.

    ``block_of`` maps a row to a block key that increases with ``order_cols`` (for
    files: the path and a line-number range). Rows are counted per block, block
    offsets come from a window over the small block table, and rows are numbered
    within their block. ``counts`` gives the rows ``_n`` of every block ``_blk`` if they are
    known; its other columns are added to the block's rows.
    """
    order_cols = list(order_cols)
    with_block = df.withColumn("_blk", block_of)
    if counts is None:
        counts = with_block.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(
        F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    within = Window.partitionBy("_blk").orderBy(*order_cols)
    return (
        with_block.join(offsets, "_blk", "inner")
        .withColumn(name, (F.col("_off") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_blk", "_off")
    )
