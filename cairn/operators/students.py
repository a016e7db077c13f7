"""Preparing student score records: validation, current versions, derived columns, codes.

Raw rows are record *versions* keyed by (student_id, recorded_at); exact repeats
occur, corrections arrive as later versions, and some arrive late. The *current*
table keeps, per student, the valid version with the greatest recorded_at, so
arrival order never matters and merging is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.text import normalize_text
from cairn.session import written

CATEGORY_COLUMNS = ["gender", "race_ethnicity", "parental_level_of_education", "lunch",
                    "test_preparation_course"]
SCORE_COLUMNS = ["math_score", "reading_score", "writing_score"]
CURRENT_COLUMNS = ["student_id", "recorded_at", "ingested_at", *CATEGORY_COLUMNS, *SCORE_COLUMNS]

# Fixed codes of the ethnicity groups; the other categories are coded in sorted order.
RACE_CODES = {"group a": 1, "group b": 2, "group c": 3, "group d": 4, "group e": 5}
CODE_NAMES = {"gender": "gender_code", "race_ethnicity": "race_code",
              "parental_level_of_education": "education_code", "lunch": "lunch_code",
              "test_preparation_course": "prep_code"}
FEATURE_CODES = ["gender_code", "race_code", "education_code", "lunch_code", "prep_code"]


def score_in_range(c: Column) -> Column:
    return c.isNull() | c.between(0, 100)


def valid_version(df: DataFrame) -> Column:
    """Every score is null or within 0..100."""
    cond = None
    for s in SCORE_COLUMNS:
        cond = score_in_range(F.col(s)) if cond is None else cond & score_in_range(F.col(s))
    return cond


def normalize_versions(raw: DataFrame) -> DataFrame:
    """Normalise the text columns of raw versions (no deduplication)."""
    return raw.select(
        "student_id", "recorded_at", "ingested_at",
        *[normalize_text(F.col(c)).alias(c) for c in CATEGORY_COLUMNS],
        *[F.col(s).cast("int").alias(s) for s in SCORE_COLUMNS],
    )


def distinct_versions(raw: DataFrame) -> DataFrame:
    """One row per (student_id, recorded_at); rows sharing that key are copies."""
    return normalize_versions(raw).dropDuplicates(["student_id", "recorded_at"])


def valid_versions(raw: DataFrame) -> DataFrame:
    """Distinct versions whose scores are all null or within 0..100."""
    return distinct_versions(raw).where(valid_version(raw))


def rejected_versions(raw: DataFrame) -> DataFrame:
    """Distinct versions with a non-null score outside 0..100, naming the offending columns.

    Rows sharing (student_id, recorded_at) are copies, so filtering before removing
    repeats gives the same rows while deduplicating only the rejected ones.
    """
    bad = [F.when(F.col(s).isNotNull() & ~F.col(s).between(0, 100), F.lit(s)) for s in SCORE_COLUMNS]
    return (
        raw.select("student_id", "recorded_at", *SCORE_COLUMNS)
        .withColumn("bad_columns", F.filter(F.array(*bad), lambda s: s.isNotNull()))
        .where(F.size("bad_columns") > 0)
        .dropDuplicates(["student_id", "recorded_at"])
        .select("student_id", "recorded_at", "bad_columns",
                *[F.col(s).cast("int").alias(s) for s in SCORE_COLUMNS])
    )


def current_students(raw: DataFrame) -> DataFrame:
    """Per student, the valid version with the greatest recorded_at.

    One aggregation: the maximum of a struct led by recorded_at, combined map-side,
    so a student with many versions never gathers them in one place.
    """
    fields = [c for c in CURRENT_COLUMNS if c != "student_id"]
    latest = (
        normalize_versions(raw).where(valid_version(raw))
        .groupBy("student_id")
        .agg(F.max(F.struct(*fields)).alias("_v"))
    )
    return latest.select("student_id", *[F.col(f"_v.{c}").alias(c) for c in fields])


def student_history(raw: DataFrame) -> DataFrame:
    """Periods in which a student's record held: valid_from, valid_to (null for the last), its
    categories and scores, and ``changed``, the columns that differ from the period before.

    Valid versions follow each other by recorded_at, and neighbours that agree in all values form
    one period, so arrival order and repeated loads don't matter. A value that comes back later
    starts a new period. Both windows use one shuffle and sort by student.
    """
    values = [*CATEGORY_COLUMNS, *SCORE_COLUMNS]
    order = Window.partitionBy("student_id").orderBy("recorded_at")
    # The version before belongs to the period before, as soon as anything differs from it.
    before = F.lag(F.struct(*values)).over(order)
    differs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values])
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differs))
    steps = valid_versions(raw).withColumn("_before", before).withColumn("changed", changed).where(
        F.col("_before").isNull() | (F.size("changed") > 0))
    return steps.select("student_id", F.col("recorded_at").alias("valid_from"),
                        F.lead("recorded_at").over(order).alias("valid_to"), *values, "changed")


def merged_students(current: DataFrame, raw: DataFrame) -> DataFrame:
    """The current table after more raw versions: newer recorded versions replace older ones.

    Merging the same versions again, or in any split and order, gives the same table.
    """
    return current_students(current.select(*CURRENT_COLUMNS).union(normalize_versions(raw).select(*CURRENT_COLUMNS)))


def derived_scores(cur: DataFrame) -> DataFrame:
    """Total, rounded-up percentage, pass flags (>= 50) and failing status at 150 and 205."""
    total = F.col("math_score") + F.col("reading_score") + F.col("writing_score")
    return cur.select(
        "student_id",
        total.cast("int").alias("total_score"),
        F.ceil(total / 3.0).cast("int").alias("percentage"),
        *[(F.col(s) >= 50).cast("int").alias(f"pass_{s.split('_')[0]}") for s in SCORE_COLUMNS],
        (total <= 150).cast("int").alias("status_150"),
        (total <= 205).cast("int").alias("status_205"),
    )


def all_passed(cur: DataFrame) -> DataFrame:
    """1 when every score is at least 50, 0 when all are present and one is lower, else null."""
    flags = [(F.col(s) >= 50).cast("int") for s in SCORE_COLUMNS]
    return cur.select("student_id", (flags[0] * flags[1] * flags[2]).alias("all_passed"))


def fit_category_codes(cur: DataFrame) -> DataFrame:
    """The code dictionary: column, value, code, n for every non-null category value.

    Sorted columns number their distinct values from 0 in code-point order (string
    comparison in Spark is byte order of UTF-8, which is code-point order); the
    ethnicity groups take fixed codes 1..5 and other values a null code. The window
    runs per column over distinct values only.
    """
    stacked = cur.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS
    ])).alias("e")).select("e.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = F.dense_rank().over(Window.partitionBy("column").orderBy("value")) - 1
    race = F.create_map(*[x for kv in RACE_CODES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return counts.select(
        "column", "value",
        F.when(F.col("column") == "race_ethnicity", F.try_element_at(race, F.col("value")))
        .otherwise(rank).cast("int").alias("code"),
        "n",
    )


def apply_codes(cur: DataFrame, dictionary: DataFrame, keep: Sequence[str] = ("student_id",)) -> DataFrame:
    """Replace each category with its code from a fitted dictionary; unknown values get null.

    The dictionary is joined on the value, whatever its size: Spark broadcasts a small one
    and splits frequent values of a large one.
    """
    out = cur
    for c in CATEGORY_COLUMNS:
        codes = dictionary.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(CODE_NAMES[c]))
        out = out.join(codes, c, "left")
    return out.select(*keep, *[CODE_NAMES[c] for c in CATEGORY_COLUMNS],
                      *[c for c in cur.columns if c not in keep and c not in CATEGORY_COLUMNS])


def encoded_students(cur: DataFrame) -> DataFrame:
    """Current students with codes (fitted on ``cur``), status and pass flags."""
    enc = apply_codes(cur, written(fit_category_codes(cur), "category-codes"))
    total = F.col("math_score") + F.col("reading_score") + F.col("writing_score")
    return enc.select(
        F.col("student_id").alias("id"), *FEATURE_CODES,
        (total <= 150).cast("int").alias("status"),
        (F.col("reading_score") >= 50).cast("int").alias("pass_reading"),
        (F.col("writing_score") >= 50).cast("int").alias("pass_writing"),
        "math_score",
    )
