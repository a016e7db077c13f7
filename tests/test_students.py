import glob

import pytest
from pyspark.sql import functions as F

from cairn.functions.text import normalize_text
from cairn.operators import profile as pf
from cairn.operators import students as st
from cairn.plans import students as plan
from tests.oracle import assert_matches

CASES = [
    (plan.ingest_student_records, plan.INGEST_STUDENT_RECORDS_SQL),
    (plan.student_record_rejects, plan.STUDENT_RECORD_REJECTS_SQL),
    (plan.upsert_student_records, plan.UPSERT_STUDENT_RECORDS_SQL),
    (plan.derive_score_columns, plan.DERIVE_SCORE_COLUMNS_SQL),
    (plan.all_passed_flag, plan.ALL_PASSED_FLAG_SQL),
    (plan.label_encode_categories, plan.LABEL_ENCODE_CATEGORIES_SQL),
    (plan.prepare_student_tables, plan.PREPARE_STUDENT_TABLES_SQL),
    (plan.export_regression_table, plan.EXPORT_REGRESSION_TABLE_SQL),
    (plan.index_labels_by_frequency, plan.INDEX_LABELS_BY_FREQUENCY_SQL),
    (plan.categorical_feature_slots, plan.CATEGORICAL_FEATURE_SLOTS_SQL),
    (plan.train_test_split, plan.TRAIN_TEST_SPLIT_SQL),
    (plan.student_table_shape, plan.STUDENT_TABLE_SHAPE_SQL),
    (plan.student_head_rows, plan.STUDENT_HEAD_ROWS_SQL),
    (plan.describe_scores, plan.DESCRIBE_SCORES_SQL),
    (plan.gender_shares, plan.GENDER_SHARES_SQL),
    (plan.math_pass_shares, plan.MATH_PASS_SHARES_SQL),
    (plan.category_value_counts, plan.CATEGORY_VALUE_COUNTS_SQL),
    (plan.status_value_counts, plan.STATUS_VALUE_COUNTS_SQL),
    (plan.score_histograms, plan.SCORE_HISTOGRAMS_SQL),
    (plan.score_density, plan.SCORE_DENSITY_SQL),
    (plan.score_correlation_matrix, plan.SCORE_CORRELATION_MATRIX_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, medium_dir, job, sql):
    assert_matches(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_normalize_text(spark):
    # made-up category spellings for the test
    rows = [(" Some  College ",), ("GROUP  c",), ("　",), ("",), (None,), ("sécondary",)]
    df = spark.createDataFrame(rows, "v string").select(normalize_text(F.col("v")).alias("n"))
    assert [r.n for r in df.collect()] == ["some college", "group c", None, None, None, "sécondary"]


def test_score_boundaries(spark):
    rows = [(1, 0, 0, 1), (2, 50, 50, 50), (3, 49, 51, 51), (4, 68, 68, 69), (5, 68, 69, 69), (6, None, 60, 60)]
    cur = spark.createDataFrame(rows, "student_id long, math_score int, reading_score int, writing_score int")
    got = {r.student_id: r for r in st.derived_scores(cur).collect()}
    assert (got[1].total_score, got[1].percentage, got[1].status_150, got[1].status_205) == (1, 1, 1, 1)
    assert (got[2].total_score, got[2].percentage, got[2].pass_math, got[2].status_150) == (150, 50, 1, 1)
    assert (got[3].percentage, got[3].pass_math, got[3].pass_reading, got[3].status_150, got[3].status_205) == (51, 0, 1, 0, 1)
    assert (got[4].total_score, got[4].status_205) == (205, 1)
    assert (got[5].total_score, got[5].percentage, got[5].status_205) == (206, 69, 0)
    assert (got[6].total_score, got[6].pass_math, got[6].pass_reading, got[6].status_150) == (None, None, 1, None)
    passed = {r.student_id: r.all_passed for r in st.all_passed(cur).collect()}
    assert passed == {1: 0, 2: 1, 3: 0, 4: 1, 5: 1, 6: None}


def test_describe_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    (r,) = pf.describe(pf.stack(df, {"v": F.col("v")}), ["v"]).collect()
    assert (r.mean, r.q1, r.median, r.q3) == (4.0, 1.75, 2.5, 4.75)
    assert r.std == pytest.approx(4.082483, abs=1e-6)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in pf.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0


def test_late_older_version_never_wins(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [  # made-up student versions: the newer one arrives first
        (7, t + dt.timedelta(days=2), t + dt.timedelta(days=2), "Female", "group B", "x", "y", "none", 60, 70, 80),
        (7, t, t + dt.timedelta(days=5), "female", "group B", "x", "y", "none", 10, 20, 30),
        (7, t + dt.timedelta(days=3), t + dt.timedelta(days=3), "female", "group B", "x", "y", "none", 999, 20, 30),
    ]
    raw = spark.createDataFrame(rows, ", ".join([
        "student_id long", "recorded_at timestamp", "ingested_at timestamp", "gender string",
        "race_ethnicity string", "parental_level_of_education string", "lunch string",
        "test_preparation_course string", "math_score int", "reading_score int", "writing_score int"]))
    (cur,) = st.current_students(raw).collect()
    assert cur.math_score == 60 and cur.gender == "female"
    (rej,) = st.rejected_versions(raw).collect()
    assert rej.bad_columns == ["math_score"]


def test_quantile_bounds(spark, medium_dir):
    q = plan.approx_score_quantiles(spark, medium_dir).collect()
    t = plan._totals(plan.current(spark, medium_dir)).toPandas()
    for r in q:
        vals = t[r.measure].dropna().astype(float)
        n = len(vals)
        assert r.value in set(vals)
        assert (vals < r.value).sum() <= (r.p + 0.01) * n
        assert (vals <= r.value).sum() >= (r.p - 0.01) * n


def test_split_is_stable_and_near_sixty_percent(spark, medium_dir):
    a = {r.id: r.split for r in plan.train_test_split(spark, medium_dir).collect()}
    b = {r.id: r.split for r in plan.train_test_split(spark, medium_dir).repartition(3).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for s in a.values() if s == "train") / n
    assert abs(share - 0.6) <= 4 * (0.24 / n) ** 0.5


def test_write_student_tables(spark, small_dir, scratch):
    import uuid
    out = f"{scratch}/students-{uuid.uuid4().hex}"
    paths = plan.write_student_tables(spark, small_dir, out)
    cls = spark.read.csv(paths["classification"])
    assert len(cls.columns) == 7 and cls.count() == plan.prepare_student_tables(spark, small_dir).count()
    reg = spark.read.csv(paths["regression"])
    assert len(reg.columns) == 9
    assert glob.glob(f"{paths['regression']}/part-*")
    with pytest.raises(Exception):
        plan.write_student_tables(spark, small_dir, out)


def test_generic_head_and_shape(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id int, v string")
    assert [r.id for r in pf.head_rows(df, ["id"], 2).collect()] == [1, 2]
    (shape,) = pf.table_shape(df).collect()
    assert (shape.rows, shape.columns) == (3, 2)


def test_each_text_is_searched_once_for_white_space(spark):
    # made-up values
    rows = [("  Group\u00a0\u2003 C\t",), ("\u3000 \n",), ("",), (None,), ("a b",)]
    df = spark.createDataFrame(rows, "v string").select(normalize_text(F.col("v")).alias("v"))
    assert [r.v for r in df.collect()] == ["group c", None, None, None, "a b"]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1
