"""Looks into the student table: a profile of a raw export, the failing status of students who
lack a score, what drives the variation between students, the effect of the preparation course,
the smoothing of density curves, the best status model, and the history of every record.

Jobs that write a file do so at ``out_dir`` or in a fresh folder under the session's checkpoint
folder, and works only with what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import normalize_text_sql
from cairn.operators import kmeans as km
from cairn.operators import logistic
from cairn.operators import model_choice as mc
from cairn.operators import profile as pf
from cairn.operators import students as st
from cairn.operators.column_types import profile_columns
from cairn.plans.point_files import load_point_files
from cairn.plans.students import (CLASSIFICATION_LAYOUT, DENSITY_GRID, classification_rows, current, encoded_scores, raw_students,
                                  total_measures)
from cairn.session import scratch_path, written, written_to
from cairn.sources.files import (normalize_column_names, read_csv_text, read_numeric_csv, write_csv_with_header,
                                 write_headerless_csv, write_text_lines)

PROFILES = 3
PROFILE_MAX_ITER = 10
BANDWIDTHS = range(1, 21)
PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5


def profile_student_file(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type, missing and distinct values of every column of the student export: a CSV file of all
    raw rows under a header whose names contain spaces."""
    path = out_dir or scratch_path(spark, "student-export")
    raw = raw_students(spark, base_dir)
    write_csv_with_header(raw.toDF(*[c.replace("_", " ") for c in raw.columns]), path)
    return profile_columns(normalize_column_names(read_csv_text(spark, path)))


def predict_missing_status(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing status of the current students who lack a score, and its probability, by logistic
    regression on the five category codes of all students who have a status."""
    path = out_dir or scratch_path(spark, "status-table")
    encoded = st.encoded_students(current(spark, base_dir)).select(*CLASSIFICATION_LAYOUT)
    write_headerless_csv(encoded.dropna(subset=st.FEATURE_CODES), path)
    rows = read_numeric_csv(spark, path, len(CLASSIFICATION_LAYOUT), label_pos=len(CLASSIFICATION_LAYOUT) - 1, id_pos=0)
    features = [c for c in rows.columns if c not in ("id", "label")]
    weights = logistic.fit_logistic(rows.where("label IS NOT NULL"), features, "label")
    unknown = rows.where("label IS NULL" if weights else "FALSE")
    chance = logistic.probability(features, weights or [0.0] * (1 + len(features)))
    return unknown.select("id", chance.alias("probability")).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def score_principal_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal components of the five category codes and three scores of the current students."""
    return pf.principal_components(encoded_scores(spark, base_dir), [*st.CATEGORY_COLUMNS, *st.SCORE_COLUMNS])


def student_score_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three groups of current students with alike scores: size, mean scores and failing share.

    The scores go through a file of plain coordinates. Equal lines are counted once: there are at
    most 101^3 different ones, so that clustering doesn't slow down as the students grow in number. It starts from the
    three students of smallest id.
    """
    path = out_dir or scratch_path(spark, "score-lines")
    scored = current(spark, base_dir).select("student_id", *st.SCORE_COLUMNS).dropna()
    write_text_lines(scored.select(F.concat_ws(",", *st.SCORE_COLUMNS).alias("line")), "line", path)
    points, _ = load_point_files(spark, path, has_label=False)
    counted = written(points.groupBy("x").agg(F.count(F.lit(1)).alias("n")).withColumn("grp", F.lit(0).cast("bigint")), "score-counts")
    first = scored.orderBy("student_id").limit(PROFILES).collect()
    if len(first) < PROFILES:
        return spark.createDataFrame([], "cluster int, n bigint, mean_math double, mean_reading double, mean_writing double, failing_share double")
    start = {(0, 0): {i: [float(row[c]) for c in st.SCORE_COLUMNS] for i, row in enumerate(first)}}
    final = km.lloyd(counted, start, PROFILE_MAX_ITER, weight="n").final
    n, total = F.col("n"), F.aggregate("x", F.lit(0.0), lambda a, v: a + v)
    return km.assign(counted, final, "grp").groupBy("cluster").agg(
        F.sum(n).alias("n"), *[(F.sum(F.col("x")[i] * n) / F.sum(n)).alias(f"mean_{c.split('_')[0]}") for i, c in enumerate(st.SCORE_COLUMNS)],
        (F.sum(F.when(total <= 150, n).otherwise(0)) / F.sum(n)).alias("failing_share"))


def preparation_course_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much better students score who completed the preparation course, per subject: over all
    students, and compared only within students alike in all other categories."""
    course = F.col("test_preparation_course")
    students = current(spark, base_dir).where(course.isin("completed", "none"))
    others = [c for c in st.CATEGORY_COLUMNS if c != "test_preparation_course"]
    return pf.matched_differences(students, course == "completed", others, st.SCORE_COLUMNS).withColumnsRenamed(
        {"n_treated": "n_completed", "n_control": "n_none"})


def choose_density_bandwidth(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well density curves of total score and percentage predict left-out students, for each
    bandwidth. The curves of the chosen ones are written at ``out_dir``."""
    measures = written(total_measures(current(spark, base_dir)), "score-measures")
    found = written(pf.bandwidth_likelihoods(measures, BANDWIDTHS), "bandwidths")
    best = {r.measure: r.bandwidth for r in found.where("chosen").collect()}
    chosen = F.coalesce(*[F.when(F.col("measure") == m, float(h)) for m, h in best.items()], F.lit(1.0))
    written_to(pf.kernel_density(measures, DENSITY_GRID, chosen), out_dir or scratch_path(spark, "density-curves"))
    return found


def tune_status_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-fold log loss and accuracy of logistic status models for each encoding of the
    categories and each penalty. The chosen one is fitted to all rows and written at ``out_dir``."""
    counted = written(mc.count_rows(classification_rows(spark, base_dir), st.FEATURE_CODES, "status",
                                    F.pmod("id", F.lit(FOLDS))), "counted-students")
    found = written(mc.cross_validate(counted, st.FEATURE_CODES, PENALTIES), "candidates")
    for best in found.where("chosen").collect():
        written_to(mc.fit_candidate(counted, st.FEATURE_CODES, best.encoding, best.penalty), out_dir or scratch_path(spark, "status-model"))
    return found


def track_student_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each state of a student's record held, and what every correction changed."""
    return st.student_history(raw_students(spark, base_dir))


_VALUES = [*st.CATEGORY_COLUMNS, *st.SCORE_COLUMNS]
_VALID = " AND ".join(f"coalesce({s} BETWEEN 0 AND 100, TRUE)" for s in st.SCORE_COLUMNS)
_VERSIONS = (f"SELECT DISTINCT student_id, recorded_at, {', '.join(f'{normalize_text_sql(c)} AS {c}' for c in st.CATEGORY_COLUMNS)}, "
             f"{', '.join(st.SCORE_COLUMNS)} FROM students WHERE {_VALID}")

# Each version is compared with the one before, column by column.
TRACK_STUDENT_HISTORY_SQL = f"""
WITH versions AS ({_VERSIONS}),
compared AS (
  SELECT *, row_number() OVER w AS number,
    list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VALUES)}], lambda x: x IS NOT NULL) AS diff
  FROM versions WINDOW w AS (PARTITION BY student_id ORDER BY recorded_at))
SELECT student_id, recorded_at AS valid_from, lead(recorded_at) OVER (PARTITION BY student_id ORDER BY recorded_at) AS valid_to,
  {', '.join(_VALUES)}, CASE WHEN number = 1 THEN [] ELSE diff END AS changed
FROM compared WHERE number = 1 OR len(diff) > 0"""

_CURRENT = f"WITH current AS (SELECT * FROM ({_VERSIONS}) QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY recorded_at DESC) = 1)"

# Every completed student is compared with the mean of students alike.
PREPARATION_COURSE_EFFECT_SQL = _CURRENT + ", " + """
scores AS (
  UNPIVOT (SELECT concat_ws('|', coalesce(gender, '?'), coalesce(race_ethnicity, '?'), coalesce(parental_level_of_education, '?'),
                            coalesce(lunch, '?')) AS stratum, test_preparation_course AS course, math_score, reading_score, writing_score
           FROM current WHERE test_preparation_course IN ('completed', 'none'))
  ON math_score, reading_score, writing_score INTO NAME subject VALUE score),
controls AS (SELECT stratum, subject, avg(score) AS mean FROM scores WHERE course = 'none' GROUP BY ALL)
SELECT s.subject, count(*) FILTER (course = 'completed') AS n_completed, count(*) FILTER (course = 'none') AS n_none,
  count(*) FILTER (course = 'completed' AND mean IS NOT NULL) AS n_matched,
  avg(score) FILTER (course = 'completed') - avg(score) FILTER (course = 'none') AS raw_difference,
  avg(score - mean) FILTER (course = 'completed') AS adjusted_difference
FROM scores s LEFT JOIN controls c ON s.stratum = c.stratum AND s.subject = c.subject GROUP BY s.subject"""

# The counts and types that the file must show, taken from the table itself.
PROFILE_STUDENT_FILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{name}' AS \"column\", '{kind}' AS type, count(*) AS n_rows, "
    f"count(*) - count(nullif(CAST({name} AS VARCHAR), '')) AS n_missing, "
    f"count(DISTINCT nullif(CAST({name} AS VARCHAR), '')) AS n_distinct FROM students"
    for i, (name, kind) in enumerate([
        ("student_id", "bigint"), *[(c, "string") for c in st.CATEGORY_COLUMNS], *[(c, "int") for c in st.SCORE_COLUMNS],
        ("recorded_at", "timestamp"), ("ingested_at", "timestamp")]))
