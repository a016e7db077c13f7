"""Tables that operators keep while they run, and sums of wide vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import scratch_path


#: Ids of documents lie above this; what is below stands for documents without an id.
LEAST_ID = -(1 << 62)


def document_key(id_column: str, text_column: str) -> Column:
    """The id of a document, or a number below all ids, made from its text, if it has none.

    Documents without an id so stay apart, unless their texts are equal.
    """
    of_text = F.shiftrightunsigned(F.xxhash64(text_column), 2) + F.lit(2 * LEAST_ID)
    return F.coalesce(F.col(id_column).cast("bigint"), of_text)


def shown_id(key: str) -> Column:
    """The id that ``document_key`` was made from, null for documents without one."""
    return F.when(F.col(key) >= LEAST_ID, F.col(key))


def kept(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """The rows, written below the session's checkpoint folder and read again.

    All executors share that folder, so losing one repeats no earlier step, and Spark
    knows the size of what it joins next.
    """
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def summed_parts(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sum the vectors of rows ``part int, vector array<double>`` by part.

    Tasks send one vector for each part they hold, and Spark adds them up; the driver gets
    one for each part.
    """
    total = Summarizer.sum(array_to_vector(F.col("vector"))).alias("total")
    return {r.part: np.array(r.total) for r in
            parts.groupBy("part").agg(total).select("part", vector_to_array("total").alias("total")).collect()}
