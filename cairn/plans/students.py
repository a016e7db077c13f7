"""Student record jobs: ingest, quarantine, current table, derived columns, codes, profiles.

Input: the ``students`` table of raw record versions. Text is normalised (Unicode
white space trimmed, inner runs collapsed, lower case, empty to null); a version
is valid when each score is null or within 0..100; the current table holds each
student's valid version with the greatest recorded_at.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``students``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.keyed_random import keyed_uniform, keyed_uniform_sql
from cairn.functions.text import normalize_text_sql
from cairn.operators import profile as pf
from cairn.operators import students as st
from cairn.session import scratch_path, written, written_to
from cairn.sources.files import read_csv_typed, write_headerless_csv
from cairn.sources.tables import read_table

SPLIT_SEED = 22
TRAIN_SHARE = 0.6
HISTOGRAM_BINS = 20
# Column order of the headerless exports.
CLASSIFICATION_LAYOUT = ["id", *st.FEATURE_CODES, "status"]
REGRESSION_LAYOUT = ["id", *st.FEATURE_CODES, "pass_reading", "pass_writing", "math_score"]
DENSITY_GRID = 101


def raw_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "students")


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.current_students(raw_students(spark, base_dir))


def _totals(cur: DataFrame) -> DataFrame:
    total = F.col("math_score") + F.col("reading_score") + F.col("writing_score")
    return cur.select(*st.SCORE_COLUMNS, total.alias("total_score"),
                      F.ceil(total / 3.0).alias("percentage"))


def classification_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded classification rows: id, the five codes and status, all non-null."""
    enc = st.encoded_students(current(spark, base_dir))
    cols = ["id", *st.FEATURE_CODES, "status"]
    return enc.select(*cols).dropna(subset=cols)


def split_column(seed: int, train_share: float, key: str = "id"):
    """'train' when the keyed uniform of (seed, key) falls below the train share."""
    return F.when(keyed_uniform(seed, F.col(key)) < train_share, F.lit("train")).otherwise(F.lit("test"))


# --------------------------------------------------------------------------- jobs

def ingest_student_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid record versions, normalised, one row per (student_id, recorded_at).

    Writes them to ``out_dir/valid`` and the others to ``out_dir/rejected``; without
    ``out_dir``, below a fresh folder under the session's checkpoint folder.
    """
    out, raw = out_dir or scratch_path(spark, "student-records"), raw_students(spark, base_dir)
    written_to(st.rejected_versions(raw), f"{out}/rejected")
    return written_to(st.valid_versions(raw).select(*st.CURRENT_COLUMNS), f"{out}/valid")


def student_record_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions with a score outside 0..100, naming the offending columns."""
    return st.rejected_versions(raw_students(spark, base_dir))


def upsert_student_records(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """The current student table: one row per student, newest valid recorded version.

    Merges the records of ``base_dir`` into the table stored at ``table_dir``, if given, and
    writes the result at ``out_dir`` or a fresh folder under the session's checkpoint folder.
    The stored table itself isn't touched, so a failed merge can be repeated.
    """
    raw = raw_students(spark, base_dir)
    table = st.merged_students(spark.read.parquet(table_dir), raw) if table_dir else st.current_students(raw)
    return written_to(table.select(*st.CURRENT_COLUMNS), out_dir or scratch_path(spark, "current-students"))


def derive_score_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, rounded-up percentage, pass flags and status at 150 and 205 per current student."""
    return st.derived_scores(current(spark, base_dir))


def all_passed_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when a current student passed all three subjects, 0 when not, null when a score is missing."""
    return st.all_passed(current(spark, base_dir))


def label_encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category code dictionary fitted on the current students, with value counts."""
    return st.fit_category_codes(current(spark, base_dir)).select("column", "value", "code", "n")


def _read_export(spark: SparkSession, path: str, layout: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.LongType() if c == "id" else T.IntegerType()) for c in layout])
    return read_csv_typed(spark, path, schema)


def prepare_student_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The encoded classification layout: id, five codes, status (1 = total at most 150).

    Writes what ``write_student_tables`` does, below ``out_dir`` or a fresh folder under the
    session's checkpoint folder, and returns the classification file as read back.
    """
    paths = write_student_tables(spark, base_dir, out_dir or scratch_path(spark, "student-tables"))
    return _read_export(spark, paths["classification"], CLASSIFICATION_LAYOUT)


def export_regression_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The encoded regression layout: id, five codes, reading/writing pass flags, math score.

    Written as a headerless file at ``out_dir``, or a fresh folder under the session's
    checkpoint folder, and read back.
    """
    path = out_dir or scratch_path(spark, "regression-table")
    write_headerless_csv(st.encoded_students(current(spark, base_dir)).select(*REGRESSION_LAYOUT), path)
    return _read_export(spark, path, REGRESSION_LAYOUT)


def write_student_tables(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the headerless classification and regression files and the rejected versions;
    fails if a target exists."""
    enc = written(st.encoded_students(written(current(spark, base_dir), "current-students")), "encoded-students")
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("classification", "regression", "rejected")}
    write_headerless_csv(enc.select(*CLASSIFICATION_LAYOUT), paths["classification"])
    write_headerless_csv(enc.select(*REGRESSION_LAYOUT), paths["regression"])
    written_to(st.rejected_versions(raw_students(spark, base_dir)), paths["rejected"])
    return paths


def index_labels_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Math-score class labels indexed by descending frequency, ties by the label's text."""
    from pyspark.sql.window import Window
    counts = (
        current(spark, base_dir).where(F.col("math_score").isNotNull())
        .groupBy(F.col("math_score").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per distinct label: the ordering window sees the label set, not the data.
    order = Window.orderBy(F.desc("n"), F.col("label").cast("string"))
    return counts.select(F.col("label").cast("int"), "n",
                         (F.row_number().over(order) - 1).cast("int").alias("idx"))


def categorical_feature_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which feature slots hold at most four distinct codes (treated as categorical by trees)."""
    enc = st.encoded_students(current(spark, base_dir)).dropna(subset=st.FEATURE_CODES)
    long = enc.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"), F.col(c).alias("v"))
        for i, c in enumerate(st.FEATURE_CODES)
    ])).alias("_e")).select("_e.*")
    return (
        long.groupBy("slot", "feature", "v").agg(F.lit(1).alias("_one"))
        .groupBy("slot", "feature").agg(F.count(F.lit(1)).alias("n_distinct"))
        .select(F.col("slot").cast("int"), "feature", "n_distinct",
                (F.col("n_distinct") <= 4).alias("categorical"))
    )


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 60/40 split of the classification rows, keyed by seed 22 and id."""
    return classification_rows(spark, base_dir).select(
        "id", split_column(SPLIT_SEED, TRAIN_SHARE).alias("split"))


def student_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows, distinct versions, current rows and the current table's column count."""
    raw = raw_students(spark, base_dir)
    versions = raw.groupBy("student_id", "recorded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max(st.valid_version(raw)).alias("ok"))
    per_student = versions.groupBy("student_id").agg(
        F.sum("copies").alias("raw"), F.count(F.lit(1)).alias("versions"), F.max("ok").alias("ok"))
    return per_student.agg(
        F.coalesce(F.sum("raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_versions"),
        F.count_if("ok").cast("bigint").alias("current_rows"),
        F.lit(len(st.CURRENT_COLUMNS)).alias("n_columns"),
    )


def student_head_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current students by id (a distributed top-n, not a global sort)."""
    return current(spark, base_dir).select(*st.CURRENT_COLUMNS).orderBy("student_id").limit(n)


def _score_measures(cur: DataFrame, with_percentage: bool = True) -> DataFrame:
    t = _totals(cur)
    names = [*st.SCORE_COLUMNS, "total_score"] + (["percentage"] if with_percentage else [])
    return pf.stack(t, {m: F.col(m) for m in names})


def describe_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each score, total and percentage."""
    names = [*st.SCORE_COLUMNS, "total_score", "percentage"]
    return pf.describe(_score_measures(current(spark, base_dir)), names)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles 1..99 of each score and the total, in bounded memory."""
    probs = [round(i / 100, 2) for i in range(1, 100)]
    return pf.approx_quantiles(_score_measures(current(spark, base_dir), False), probs)


def gender_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and one-decimal percentages of female and male current students."""
    g = F.col("gender")
    return pf.conditional_shares(current(spark, base_dir),
                                 {"female": g == "female", "male": g == "male"}, "gender")


def math_pass_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and one-decimal percentages of current students failing (< 50) and passing math."""
    m = F.col("math_score")
    return pf.conditional_shares(current(spark, base_dir), {"fail": m < 50, "pass": m >= 50}, "outcome")


def category_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and share of every normalised value (null included) of each category column."""
    return pf.value_counts(current(spark, base_dir), st.CATEGORY_COLUMNS)


def status_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current students per failing status (1, 0 or null) at cutoffs 150 and 205."""
    total = F.col("math_score") + F.col("reading_score") + F.col("writing_score")
    cur = current(spark, base_dir).select(total.alias("t"))
    long = cur.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("cutoff"), (F.col("t") <= c).cast("int").alias("status"))
        for c in (150, 205)
    ])).alias("_e")).select("_e.*")
    return long.groupBy("cutoff", "status").agg(F.count(F.lit(1)).alias("n"))


def failing_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing share and mean scores for every value of each category, nulls in a row of their own."""
    cur = current(spark, base_dir)
    total = F.col("math_score") + F.col("reading_score") + F.col("writing_score")
    long = cur.select(total.alias("_total"), *st.SCORE_COLUMNS, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in st.CATEGORY_COLUMNS
    ])).alias("_e")).select("_e.*", "_total", *st.SCORE_COLUMNS)
    return long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count("_total").alias("n_status"),
        F.avg((F.col("_total") <= 150).cast("int")).alias("failing_share"),
        *[F.avg(s).alias(f"mean_{s.split('_')[0]}") for s in st.SCORE_COLUMNS])


def score_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty equal-width bins of total score and percentage with their densities."""
    t = _totals(current(spark, base_dir))
    long = pf.stack(t, {"total_score": F.col("total_score"), "percentage": F.col("percentage")})
    return pf.histogram(long, HISTOGRAM_BINS)


def total_measures(cur: DataFrame) -> DataFrame:
    """measure and value: total score and percentage of every student."""
    return pf.stack(_totals(cur), {"total_score": F.col("total_score"), "percentage": F.col("percentage")})


def score_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of total score and percentage on a 101-point grid."""
    return pf.kernel_density(total_measures(current(spark, base_dir)), DENSITY_GRID)


def encoded_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five category codes, under the names of their categories, and the three scores."""
    cur = current(spark, base_dir)
    enc = st.apply_codes(cur, written(st.fit_category_codes(cur), "category-codes"))
    return enc.select(*[F.col(st.CODE_NAMES[c]).alias(c) for c in st.CATEGORY_COLUMNS], *st.SCORE_COLUMNS)


def score_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair among the five category codes and three scores."""
    return pf.correlation_matrix(encoded_scores(spark, base_dir), [*st.CATEGORY_COLUMNS, *st.SCORE_COLUMNS])


# --------------------------------------------------------------------------- reference SQL

def _norm(c: str) -> str:
    return f"{normalize_text_sql(c)} AS {c}"


_VALID = ("(math_score IS NULL OR math_score BETWEEN 0 AND 100) AND "
          "(reading_score IS NULL OR reading_score BETWEEN 0 AND 100) AND "
          "(writing_score IS NULL OR writing_score BETWEEN 0 AND 100)")

CURRENT_SQL = f"""
WITH norm AS (
  SELECT student_id, recorded_at, ingested_at,
         {_norm('gender')}, {_norm('race_ethnicity')}, {_norm('parental_level_of_education')},
         {_norm('lunch')}, {_norm('test_preparation_course')},
         CAST(math_score AS INT) AS math_score, CAST(reading_score AS INT) AS reading_score,
         CAST(writing_score AS INT) AS writing_score
  FROM students
), valid AS (SELECT DISTINCT * FROM norm WHERE {_VALID})
, cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY recorded_at DESC) AS rn FROM valid)
  WHERE rn = 1)
, t AS (SELECT *, math_score + reading_score + writing_score AS total_score,
               CAST(ceil((math_score + reading_score + writing_score) / 3.0) AS INT) AS percentage
        FROM cur)
"""

_CODES_SQL = CURRENT_SQL + """
, stacked AS (
  SELECT 'gender' AS col, gender AS value FROM cur
  UNION ALL SELECT 'race_ethnicity', race_ethnicity FROM cur
  UNION ALL SELECT 'parental_level_of_education', parental_level_of_education FROM cur
  UNION ALL SELECT 'lunch', lunch FROM cur
  UNION ALL SELECT 'test_preparation_course', test_preparation_course FROM cur)
, dict AS (SELECT col, value, count(*) AS n FROM stacked WHERE value IS NOT NULL GROUP BY col, value)
, codes AS (
  SELECT col, value, n,
         CAST(CASE WHEN col = 'race_ethnicity' THEN
                (CASE value WHEN 'group a' THEN 1 WHEN 'group b' THEN 2 WHEN 'group c' THEN 3
                            WHEN 'group d' THEN 4 WHEN 'group e' THEN 5 END)
              ELSE dense_rank() OVER (PARTITION BY col ORDER BY value) - 1 END AS INT) AS code
  FROM dict)
, enc AS (
  SELECT cur.student_id AS id, g.code AS gender_code, r.code AS race_code, e.code AS education_code,
         l.code AS lunch_code, p.code AS prep_code,
         CAST(math_score + reading_score + writing_score <= 150 AS INT) AS status,
         CAST(reading_score >= 50 AS INT) AS pass_reading, CAST(writing_score >= 50 AS INT) AS pass_writing,
         math_score, reading_score, writing_score
  FROM cur
  LEFT JOIN codes g ON g.col = 'gender' AND g.value = cur.gender
  LEFT JOIN codes r ON r.col = 'race_ethnicity' AND r.value = cur.race_ethnicity
  LEFT JOIN codes e ON e.col = 'parental_level_of_education' AND e.value = cur.parental_level_of_education
  LEFT JOIN codes l ON l.col = 'lunch' AND l.value = cur.lunch
  LEFT JOIN codes p ON p.col = 'test_preparation_course' AND p.value = cur.test_preparation_course)
"""

INGEST_STUDENT_RECORDS_SQL = CURRENT_SQL + """
SELECT student_id, recorded_at, ingested_at, gender, race_ethnicity, parental_level_of_education,
       lunch, test_preparation_course, math_score, reading_score, writing_score FROM valid
"""

STUDENT_RECORD_REJECTS_SQL = """
WITH v AS (SELECT DISTINCT student_id, recorded_at, CAST(math_score AS INT) AS math_score,
                  CAST(reading_score AS INT) AS reading_score, CAST(writing_score AS INT) AS writing_score
           FROM students)
SELECT student_id, recorded_at,
       list_filter([CASE WHEN math_score NOT BETWEEN 0 AND 100 THEN 'math_score' END,
                    CASE WHEN reading_score NOT BETWEEN 0 AND 100 THEN 'reading_score' END,
                    CASE WHEN writing_score NOT BETWEEN 0 AND 100 THEN 'writing_score' END],
                   lambda s: s IS NOT NULL) AS bad_columns,
       math_score, reading_score, writing_score
FROM v
WHERE math_score NOT BETWEEN 0 AND 100 OR reading_score NOT BETWEEN 0 AND 100
   OR writing_score NOT BETWEEN 0 AND 100
"""

UPSERT_STUDENT_RECORDS_SQL = CURRENT_SQL + """
SELECT student_id, recorded_at, ingested_at, gender, race_ethnicity, parental_level_of_education,
       lunch, test_preparation_course, math_score, reading_score, writing_score FROM cur
"""

DERIVE_SCORE_COLUMNS_SQL = CURRENT_SQL + """
SELECT student_id, CAST(total_score AS INT) AS total_score, percentage,
       CAST(math_score >= 50 AS INT) AS pass_math, CAST(reading_score >= 50 AS INT) AS pass_reading,
       CAST(writing_score >= 50 AS INT) AS pass_writing,
       CAST(total_score <= 150 AS INT) AS status_150, CAST(total_score <= 205 AS INT) AS status_205
FROM t
"""

ALL_PASSED_FLAG_SQL = CURRENT_SQL + """
SELECT student_id,
       CASE WHEN math_score IS NULL OR reading_score IS NULL OR writing_score IS NULL THEN NULL
            WHEN math_score >= 50 AND reading_score >= 50 AND writing_score >= 50 THEN 1 ELSE 0 END
         AS all_passed
FROM cur
"""

LABEL_ENCODE_CATEGORIES_SQL = _CODES_SQL + """
SELECT col AS "column", value, code, n FROM codes
"""

PREPARE_STUDENT_TABLES_SQL = _CODES_SQL + """
SELECT id, gender_code, race_code, education_code, lunch_code, prep_code, status FROM enc
"""

EXPORT_REGRESSION_TABLE_SQL = _CODES_SQL + """
SELECT id, gender_code, race_code, education_code, lunch_code, prep_code, pass_reading, pass_writing,
       math_score FROM enc
"""

INDEX_LABELS_BY_FREQUENCY_SQL = CURRENT_SQL + """
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS INT) AS idx
FROM (SELECT math_score AS label, count(*) AS n FROM cur WHERE math_score IS NOT NULL GROUP BY math_score)
"""

CATEGORICAL_FEATURE_SLOTS_SQL = _CODES_SQL + """
, complete AS (SELECT * FROM enc WHERE gender_code IS NOT NULL AND race_code IS NOT NULL
           AND education_code IS NOT NULL AND lunch_code IS NOT NULL AND prep_code IS NOT NULL)
, s AS (
  SELECT 0 AS slot, 'gender_code' AS feature, count(DISTINCT gender_code) AS n_distinct FROM complete
  UNION ALL SELECT 1, 'race_code', count(DISTINCT race_code) FROM complete
  UNION ALL SELECT 2, 'education_code', count(DISTINCT education_code) FROM complete
  UNION ALL SELECT 3, 'lunch_code', count(DISTINCT lunch_code) FROM complete
  UNION ALL SELECT 4, 'prep_code', count(DISTINCT prep_code) FROM complete)
SELECT CAST(slot AS INT) AS slot, feature, n_distinct, n_distinct <= 4 AS categorical FROM s
WHERE n_distinct > 0
"""

TRAIN_TEST_SPLIT_SQL = _CODES_SQL + f"""
SELECT id, CASE WHEN {keyed_uniform_sql("'22'", 'id')} < 0.6 THEN 'train' ELSE 'test' END AS split
FROM enc
WHERE gender_code IS NOT NULL AND race_code IS NOT NULL AND education_code IS NOT NULL
  AND lunch_code IS NOT NULL AND prep_code IS NOT NULL AND status IS NOT NULL
"""

STUDENT_TABLE_SHAPE_SQL = CURRENT_SQL + """
SELECT (SELECT count(*) FROM students) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT student_id, recorded_at FROM students)) AS distinct_versions,
       (SELECT count(*) FROM cur) AS current_rows,
       11 AS n_columns
"""

STUDENT_HEAD_ROWS_SQL = CURRENT_SQL + """
SELECT student_id, recorded_at, ingested_at, gender, race_ethnicity, parental_level_of_education,
       lunch, test_preparation_course, math_score, reading_score, writing_score
FROM cur ORDER BY student_id LIMIT 5
"""

_MEASURES_SQL = """
, m AS (
  SELECT 'math_score' AS measure, CAST(math_score AS DOUBLE) AS value FROM t
  UNION ALL SELECT 'reading_score', reading_score FROM t
  UNION ALL SELECT 'writing_score', writing_score FROM t
  UNION ALL SELECT 'total_score', total_score FROM t
  UNION ALL SELECT 'percentage', percentage FROM t)
"""

DESCRIBE_SCORES_SQL = CURRENT_SQL + _MEASURES_SQL + """
SELECT measure, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM m GROUP BY measure
"""

GENDER_SHARES_SQL = CURRENT_SQL + """
, c AS (SELECT count(*) FILTER (WHERE gender = 'female') AS f, count(*) FILTER (WHERE gender = 'male') AS m FROM cur)
SELECT 'female' AS gender, f AS n, CASE WHEN f + m > 0 THEN round(100.0 * f / (f + m), 1) END AS pct FROM c
UNION ALL
SELECT 'male', m, CASE WHEN f + m > 0 THEN round(100.0 * m / (f + m), 1) END FROM c
"""

MATH_PASS_SHARES_SQL = CURRENT_SQL + """
, c AS (SELECT count(*) FILTER (WHERE math_score < 50) AS f, count(*) FILTER (WHERE math_score >= 50) AS p FROM cur)
SELECT 'fail' AS outcome, f AS n, CASE WHEN f + p > 0 THEN round(100.0 * f / (f + p), 1) END AS pct FROM c
UNION ALL
SELECT 'pass', p, CASE WHEN f + p > 0 THEN round(100.0 * p / (f + p), 1) END FROM c
"""

CATEGORY_VALUE_COUNTS_SQL = CURRENT_SQL + """
, s AS (
  SELECT 'gender' AS col, gender AS value FROM cur
  UNION ALL SELECT 'race_ethnicity', race_ethnicity FROM cur
  UNION ALL SELECT 'parental_level_of_education', parental_level_of_education FROM cur
  UNION ALL SELECT 'lunch', lunch FROM cur
  UNION ALL SELECT 'test_preparation_course', test_preparation_course FROM cur)
SELECT col AS "column", value, count(*) AS n, count(*) / (SELECT count(*) FROM cur) AS share
FROM s GROUP BY col, value
"""

STATUS_VALUE_COUNTS_SQL = CURRENT_SQL + """
, s AS (SELECT 150 AS cutoff, CAST(total_score <= 150 AS INT) AS status FROM t
        UNION ALL SELECT 205, CAST(total_score <= 205 AS INT) FROM t)
SELECT CAST(cutoff AS INT) AS cutoff, status, count(*) AS n FROM s GROUP BY cutoff, status
"""

SCORE_HISTOGRAMS_SQL = CURRENT_SQL + """
, m AS (SELECT 'total_score' AS measure, CAST(total_score AS DOUBLE) AS value FROM t WHERE total_score IS NOT NULL
        UNION ALL SELECT 'percentage', percentage FROM t WHERE percentage IS NOT NULL)
, st AS (SELECT measure, min(value) AS lo, max(value) AS hi, count(*) AS total, (max(value) - min(value)) / 20 AS w
         FROM m GROUP BY measure)
, b AS (SELECT m.measure, CAST(CASE WHEN w > 0 THEN least(floor((value - lo) / w), 19) ELSE 0 END AS INT) AS bin,
               count(*) AS n
        FROM m JOIN st ON m.measure = st.measure GROUP BY m.measure, bin)
, g AS (SELECT measure, lo, hi, w, total, CAST(unnest(CASE WHEN w > 0 THEN range(20) ELSE [0] END) AS INT) AS bin FROM st)
SELECT g.measure, g.bin,
       CASE WHEN w > 0 THEN lo + g.bin * w ELSE lo END AS bin_lo,
       CASE WHEN w > 0 THEN lo + (g.bin + 1) * w ELSE hi END AS bin_hi,
       coalesce(b.n, 0) AS n,
       CASE WHEN w > 0 THEN coalesce(b.n, 0) / (total * w) END AS density
FROM g LEFT JOIN b ON g.measure = b.measure AND g.bin = b.bin
"""

SCORE_DENSITY_SQL = CURRENT_SQL + """
, m AS (SELECT 'total_score' AS measure, CAST(total_score AS DOUBLE) AS value FROM t WHERE total_score IS NOT NULL
        UNION ALL SELECT 'percentage', percentage FROM t WHERE percentage IS NOT NULL)
, st AS (SELECT measure, count(*) AS n, min(value) AS lo, max(value) AS hi,
                stddev_samp(value) * pow(count(*), -0.2) AS h
         FROM m GROUP BY measure HAVING count(*) >= 2)
, g AS (SELECT measure, n, h, CAST(unnest(range(101)) AS INT) AS j, lo, hi FROM st WHERE h > 0)
, gp AS (SELECT *, lo + j * (hi - lo) / 100 AS gv FROM g)
SELECT gp.measure, gp.j, gp.gv AS g,
       sum(exp(-0.5 * pow((gp.gv - m.value) / gp.h, 2))) / (gp.n * gp.h * sqrt(2 * pi())) AS density
FROM gp JOIN m ON gp.measure = m.measure
GROUP BY gp.measure, gp.j, gp.gv, gp.n, gp.h
"""

SCORE_CORRELATION_MATRIX_SQL = _CODES_SQL + """
, v AS (SELECT gender_code AS gender, race_code AS race_ethnicity, education_code AS parental_level_of_education,
               lunch_code AS lunch, prep_code AS test_preparation_course, math_score, reading_score, writing_score
        FROM enc)
, l AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM v)
        ON gender, race_ethnicity, parental_level_of_education, lunch, test_preparation_course,
           math_score, reading_score, writing_score INTO NAME col VALUE val)
, pairs AS (SELECT a.col AS col_a, b.col AS col_b, CAST(a.val AS DOUBLE) AS x, CAST(b.val AS DOUBLE) AS y
            FROM l a JOIN l b ON a.rid = b.rid)
, s AS (SELECT col_a, col_b, count(*) AS n, covar_samp(x, y) AS cv, stddev_samp(x) AS sx, stddev_samp(y) AS sy
        FROM pairs GROUP BY col_a, col_b)
, names AS (SELECT unnest(['gender', 'race_ethnicity', 'parental_level_of_education', 'lunch',
                           'test_preparation_course', 'math_score', 'reading_score', 'writing_score']) AS c)
SELECT na.c AS col_a, nb.c AS col_b,
       CASE WHEN s.n >= 2 AND s.sx > 0 AND s.sy > 0 THEN
            CASE WHEN na.c = nb.c THEN 1.0 ELSE s.cv / (s.sx * s.sy) END END AS r
FROM names na JOIN names nb ON TRUE
LEFT JOIN s ON s.col_a = na.c AND s.col_b = nb.c
"""

FAILING_RATE_BY_CATEGORY_SQL = f"""{CURRENT_SQL}
, totals AS (SELECT *, math_score + reading_score + writing_score AS total FROM cur),
long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, total, math_score, reading_score, writing_score FROM totals"
    for c in st.CATEGORY_COLUMNS)})
SELECT column_name AS "column", value, count(*) AS n, count(total) AS n_status,
       avg(CASE WHEN total <= 150 THEN 1.0 WHEN total > 150 THEN 0.0 END) AS failing_share,
       avg(math_score) AS mean_math, avg(reading_score) AS mean_reading, avg(writing_score) AS mean_writing
FROM long GROUP BY 1, 2
"""
