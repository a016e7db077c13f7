"""Incremental loading of point text lines with Structured Streaming.

Line records (file_path, line_no, line) land as files, each holding whole source
files, in file_path order. Each micro-batch is classified like the batch loader
(``cairn.operators.point_text``); row_index continues from the lines indexed by
earlier batches, read from a small progress table. Outputs are written under
``batch_id=<n>`` folders with overwrite, so a micro-batch replayed after a failure
rewrites the same rows, and the checkpoint makes a restart resume after the last
committed batch: no line is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import point_text as pt

LINE_SCHEMA = "file_path string, line_no bigint, line string"


def _offset(spark: SparkSession, progress_dir: str, batch_id: int) -> int:
    try:
        prev = spark.read.parquet(progress_dir).where(F.col("batch_id") < batch_id)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
    return int(prev.agg(F.sum("n_indexed")).first()[0] or 0)


def load_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Classify one micro-batch of line records and write its points, rejects and progress."""
    spark = batch.sparkSession
    root = table_dir.rstrip("/")
    offset = _offset(spark, f"{root}/progress", batch_id)
    classified = pt.classify_lines(batch.select("file_path", "line_no", "line")).withColumn(
        "row_index", F.col("row_index") + F.lit(offset)).persist()
    try:
        n = classified.count()
        pt.valid_points(classified).write.mode("overwrite").parquet(f"{root}/points/batch_id={batch_id}")
        pt.rejected_lines(classified).write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        (spark.createDataFrame([(batch_id, n)], "batch_id long, n_indexed long").drop("batch_id")
         .write.mode("overwrite").parquet(f"{root}/progress/batch_id={batch_id}"))
    finally:
        classified.unpersist()


def start_point_line_loader(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                            files_per_batch: int | None = None):
    """Start a stream that loads every landed line file once, then stops (available-now trigger)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    return (
        stream.writeStream
        .foreachBatch(lambda df, bid: load_batch(df, bid, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def loaded_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed point table the stream has built: file_path, line_no, row_index, x, dims, label."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/points").select(
        "file_path", "line_no", "row_index", "x", "dims", "label")


def loaded_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/rejects").select(
        "file_path", "line_no", "row_index", "reason", "line")
