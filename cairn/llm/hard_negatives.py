"""Hard negatives for contrastive training: rows of another label that score nearly as high
as a true partner.

Vectors are rounded to integers, so that scores are exact and don't depend on the order of
additions. The rows are cut into ranges of (label, vector), each of which a task packs into an
R-tree. The anchors, a given query set, visit every range in blocks: first for their positives,
then for negatives within a window of scores below each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.packed_rtree import PackedTree, unbounded
from cairn.llm.tables import kept

#: Rows in one range, and anchors that one task compares with it.
RANGE_ROWS = 16_384
BLOCK_ANCHORS = 65_536
#: Anchors that a task works on at a time.
TOGETHER = 1024
_FOUND = "anchor_id bigint, window int, score bigint, id bigint"


def usable_rows(vectors: DataFrame, scale: int, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id, label, vector`` with the components floor(scale * x); see ``mine`` for what is left out."""
    x, largest = F.col(vector_column), F.sqrt(F.lit(float(1 << 55)) / F.greatest(F.size(vector_column), F.lit(1))) / scale
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < largest - 1))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull() & fine).select(
        F.col(id_column).cast("bigint").alias("id"), F.struct(F.col(label_column).cast("bigint").alias("label"), whole.alias("vector")).alias("_row"))
    return rows.groupBy("id").agg(F.min("_row").alias("_row")).select("id", "_row.*")


def _ranges(spark: SparkSession, rows: DataFrame, copies: int) -> DataFrame:
    """The rows with the number of their range. Of equal vectors with equal labels only the
    first ``copies`` ids are kept: no anchor can need more of them."""
    number = F.row_number().over(Window.partitionBy("label", "vector").orderBy("id"))
    distinct = kept(spark, rows.withColumn("_n", number).where(F.col("_n") <= copies).drop("_n"), "vector-rows")
    ranges = max(1, -(-distinct.count() // RANGE_ROWS))
    return kept(spark, distinct.repartitionByRange(ranges, "label", "vector", "id")
                .withColumn("range", F.spark_partition_id()), "vector-ranges")


def _arrays(batch: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat = batch["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return batch["id"].to_numpy(), batch["label"].to_numpy(), flat.reshape(-1, width).astype(np.int64)


def _by_width(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    widths = np.asarray(pa.compute.list_value_length(table["vector"]))
    for width in np.unique(widths):
        yield int(width), table.filter(pa.array(widths == width))


def _searched(spark: SparkSession, ranges: DataFrame, asked: DataFrame, anchors: int, k: int,
              percent: tuple[int, int] | None) -> DataFrame:
    """The best rows in each range for ``asked`` (range, id, label, vector, scores).

    Rows of a range reach their task before the anchors, which then stream past them.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows, trees = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.stack([table[c].to_numpy() for c in ("range", "block", "asks")], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if cell != tuple(keys[a, :2]):
                    cell, rows, trees = tuple(keys[a, :2]), [], None
                if not keys[a, 2]:
                    rows.append(table.slice(a, b - a))
                    continue
                if trees is None:
                    trees = {w: PackedTree(*_arrays(part, w)) for w, part in _by_width(pa.concat_tables(rows))} if rows else {}
                for start in range(a, b, TOGETHER):
                    for width, part in _by_width(table.slice(start, min(TOGETHER, b - start))):
                        if width in trees:
                            yield _answers(trees[width], part, width)

    def _answers(tree: PackedTree, part: pa.Table, width: int) -> pa.RecordBatch:
        ids, labels, vectors = _arrays(part, width)
        if percent is None:
            least, most = unbounded(len(ids))
        else:
            scores = part["scores"].to_pylist()
            most_windows = max(map(len, scores))
            table = np.array([s + [-1] * (most_windows - len(s)) for s in scores], np.int64)  # a negative score gives an empty window
            least, most = -(-percent[0] * table // 100), percent[1] * table // 100
        q, window, score, found = tree.search(ids, labels, vectors, least, most, k, percent is None)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[q]), pa.array(window.astype(np.int32)), pa.array(score), pa.array(found)], ["anchor_id", "window", "score", "id"])

    blocks = -(-anchors // BLOCK_ANCHORS)
    columns = ["range", "block", "asks", "id", "label", "vector", "scores"]
    held = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(0).alias("asks"),
                         F.lit(None).cast("array<bigint>").alias("scores"))
    asked = asked.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(1).alias("asks"))
    cells = max(1, ranges.agg(F.max("range")).first()[0] + 1) * blocks
    both = held.select(*columns).union(asked.select(*columns)).repartition(cells, "range", "block")
    return both.sortWithinPartitions("range", "block", "asks").mapInArrow(search, _FOUND)


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         percent: tuple[int, int] = (50, 95), scale: int = 256, id_column: str = "vec_id",
         vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    A score is the inner product of two vectors with components floor(scale * x). An anchor's
    positives are the ``positives`` other rows of its label with the highest scores. For each of them, the
    ``negatives`` highest-scoring rows of other labels are returned whose score lies within
    ``percent`` of the positive's. Equal scores go by the smaller id; labels are integers.

    ``is_anchor`` is a condition on ``id``. Rows take no part that have a null id, label or
    vector, or a component that is null, not finite or so large that scores could exceed 64 bits. Of rows that share an id,
    the one with the smallest label and vector counts. Vectors of different widths aren't
    compared. Fewer partners give fewer rows, and an empty table none. Further columns are ignored.
    """
    rows = kept(spark, usable_rows(vectors, scale, id_column, vector_column, label_column), "vectors")
    anchors = rows.where(is_anchor)
    count = anchors.count()
    if not count:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    ranges = _ranges(spark, rows, max(positives + 1, negatives))
    labels = ranges.select("label", "range").distinct()
    asked = anchors.join(labels, "label").withColumn("scores", F.lit(None).cast("array<bigint>"))
    near = kept(spark, _ranked(_searched(spark, ranges, asked, count, positives, None), positives, "anchor_id").select(
        "anchor_id", F.col("rank").alias("_positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.transform(F.array_sort(F.collect_list(
        F.struct("_positive", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    everywhere = anchors.join(scores, "id").join(F.broadcast(ranges.select("range").distinct()))
    far = _ranked(_searched(spark, ranges, everywhere, count, negatives, percent), negatives, "anchor_id", "window")
    return far.withColumn("_positive", F.col("window") + 1).join(near, ["anchor_id", "_positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
