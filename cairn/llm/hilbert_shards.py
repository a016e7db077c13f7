"""Shards in Hilbert-curve order, so that readers can skip files on several columns at once.

Every dimension is quantised at its own quantiles, the cell's number on the Hilbert curve
orders the rows, and equal runs of that order become the shards. Cells that are near on
the curve are near in every dimension, so a shard spans a small part of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parts into which the rows of a cell are dealt, as one cell may hold most rows.
CELL_PARTS = 64
#: Rows of the table of cell parts at most, which makes its size known.
MOST_PARTS = 1 << 20


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """The curve as an automaton. A state says how the curve runs through a cube: its entry
    corner and its direction. For each state and corner: the corner's turn, and the
    state of the smaller cube there."""
    size = 1 << dims
    turn = lambda value, by: ((value << by % dims) | (value >> (dims - by % dims))) & (size - 1)
    gray = lambda i: i ^ (i >> 1)
    order = {gray(i): i for i in range(size)}
    turns, states = [], []
    for state in range(size * dims):
        entry, direction = divmod(state, dims)
        for corner in range(size):
            i = order[turn(corner ^ entry, dims - (direction + 1) % dims)]
            start = gray(2 * ((i - 1) // 2)) if i else 0
            odd = i if i % 2 else max(i - 1, 0)
            along = ((odd ^ (odd + 1)).bit_length() - 1) % dims if i else 0
            turns.append(i)
            states.append((entry ^ turn(start, direction + 1)) * dims + (direction + along + 1) % dims)
    return turns, states


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Number of the cell on the Hilbert curve, from its coordinates of ``bits`` bits each."""
    dims = len(cells)
    turns, states = (F.array(*map(F.lit, x)) for x in _curve_steps(dims))
    corners = F.array(*[
        sum((F.shiftright(c, level).bitwiseAND(1) * (1 << j) for j, c in enumerate(cells)), F.lit(0)).cast("int")
        for level in reversed(range(bits))])

    def step(at: Column, corner: Column) -> Column:
        entry = F.get(states, at["state"] * (1 << dims) + corner)
        return F.struct(entry.alias("state"),
                        (at["index"] * (1 << dims) + F.get(turns, at["state"] * (1 << dims) + corner)).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("index"))
    return F.aggregate(corners, start, step, lambda at: at["index"])


def _number(column: Column, kind: T.DataType) -> Column:
    """A number that orders like the column: of a string, its first six bytes."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        digits = F.rpad(F.hex(F.substring(column.cast("binary"), 1, 6)), 12, "0")
        return F.conv(digits, 16, 10).cast("double")
    if isinstance(kind, (T.DateType, T.TimestampType)):
        return column.cast("timestamp").cast("double")
    return column.cast("double")


def assign_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, id_column: str = "doc_id",
                  bits: int = 4) -> DataFrame:
    """Add curve_index, shard (from 0) and slot (gapless from 0 in each shard) to all rows.

    Numbers of rows in two shards differ by one at most. Rows of a cell are ordered by a
    hash of the id and then by the id. Nulls in a dimension come first; null ids and
    repeated rows are placed like others, equal ones in any order; an empty table gives
    none. Existing columns with the added names are replaced.
    """
    if (1 << bits * len(dimensions)) * CELL_PARTS > MOST_PARTS:
        raise ValueError("too many cells: take fewer dimensions or bits")
    names = [c for c in rows.columns if c not in ("curve_index", "shard", "slot")]
    numbers = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"),
                          F.xxhash64(F.col(f"`{id_column}`")).alias("_spread"),
                          *[_number(F.col(f"`{d}`"), rows.schema[d].dataType).alias(f"_{i}")
                            for i, d in enumerate(dimensions)])
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = numbers.agg(*[F.percentile_approx(f"_{i}", steps, 1000) for i in range(len(dimensions))]).first()
    cells = [sum(((F.col(f"_{i}") > cut).cast("int") for cut in c or []), F.lit(0)) for i, c in enumerate(cuts)]
    placed = numbers.select("_row", "_spread", hilbert_index([F.coalesce(c, F.lit(0)) for c in cells], bits).alias("_cell"),
                            F.pmod("_spread", F.lit(CELL_PARTS)).alias("_part"))

    by_part = Window.orderBy("_cell", "_part")
    parts = placed.groupBy("_cell", "_part").agg(F.count("*").alias("_n")).select(
        "_cell", "_part", (F.sum("_n").over(by_part) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.orderBy(F.lit(0)).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"))
    inside = Window.partitionBy("_cell", "_part").orderBy("_spread", F.col(f"_row.`{id_column}`"))
    place = F.col("_before") + F.row_number().over(inside) - 1
    counted = placed.join(F.broadcast(parts), ["_cell", "_part"]).withColumn("_place", place)
    shard = f"_place * {shards} div _all"
    first = F.expr(f"(({shard}) * _all + {shards - 1}) div {shards}")
    return counted.select(*[F.col(f"_row.`{c}`") for c in names], F.col("_cell").alias("curve_index"),
                          F.expr(shard).cast("int").alias("shard"), (F.col("_place") - first).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder for each shard, rows in slot order; fails if ``path`` exists."""
    shards = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    shards.write.partitionBy("shard").parquet(path)
