"""Maintaining the current student table from a stream of record versions.

Two Structured Streaming queries share the landing folder:

* the upsert query normalises versions, drops those with a score outside 0..100,
  and keeps, in Spark's state store, each student's version with the greatest
  recorded_at (``max`` of a struct led by recorded_at, update output mode). There
  is no watermark: a version recorded long before it arrives still competes by
  recorded_at and is never dropped for lateness. Each micro-batch's changed rows
  are written under ``batch_id=<n>`` with overwrite, so a replay is harmless;
* the quarantine query appends the out-of-range versions to a file sink.

Both keep progress in checkpoints, so a restart resumes without loss or double
application; applying the same version twice cannot change a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import students as st

STUDENT_SCHEMA = (
    "student_id bigint, gender string, race_ethnicity string, parental_level_of_education string, "
    "lunch string, test_preparation_course string, math_score int, reading_score int, writing_score int, "
    "recorded_at timestamp, ingested_at timestamp"
)


def _latest(df: DataFrame) -> DataFrame:
    fields = [c for c in st.CURRENT_COLUMNS if c != "student_id"]
    return df.groupBy("student_id").agg(F.max(F.struct(*fields)).alias("_v")).select(
        "student_id", *[F.col(f"_v.{c}").alias(c) for c in fields])


def start_student_upserts(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None):
    """Start the upsert and quarantine queries (available-now trigger); returns both."""
    root = table_dir.rstrip("/")
    reader = spark.readStream.schema(STUDENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(landing_dir)
    versions = st.normalize_versions(raw)
    current = _latest(versions.where(st.valid_version(versions)))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    upserts = (
        current.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/upserts")
        .trigger(availableNow=True)
        .start()
    )
    rejects = (
        st.rejected_versions(raw).writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return [upserts, rejects]


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """Versions the stream rejected for a score outside 0..100."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/quarantine")


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current student table: each student's newest valid version among the changes."""
    changes = spark.read.parquet(f"{table_dir.rstrip('/')}/changes").drop("batch_id")
    return _latest(changes).select(*st.CURRENT_COLUMNS)
