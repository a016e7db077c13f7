"""Small made-up inputs for cases that the tables don't hold."""

import pytest
from pyspark.sql import functions as F
from cairn.operators import kmeans as km
from cairn.operators import students as st
from cairn.operators.point_text import parse_lines

SPECS = "spec_id long, n_points long, k int, dim int, stddev double, seed long"


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("f", 1, "\r\r"), ("f", 2, "1,2,a\r"), ("f", 3, "\r")],
                                  "file_path string, line_no long, line string")
    got = {r.line_no: (r.row_index, r.pre_reason) for r in parse_lines(lines).collect()}
    assert set(got) == {1, 2} and got[1][1] == "blank" and got[2] == (got[1][0] + 1, None)


def _points(spark):
    return spark.createDataFrame([(1, i, [float(i % 7), float(i % 3)]) for i in range(40)],
                                 "grp long, point_id long, x array<double>")


def test_assign_without_centroids_gives_no_rows(spark):
    got = km.assign(_points(spark), {}, "grp")
    assert got.columns == ["grp", "point_id", "x", "run", "cluster", "distance"] and got.count() == 0


def test_small_batches_assign_alike(spark, monkeypatch):
    points = _points(spark)
    centers = {(1, r): {0: [0.0, float(r)], 1: [5.0, 1.0]} for r in range(4)}
    whole = {engine: sorted(map(str, km.assign(points, centers, "grp", engine=engine).drop("x").collect()))
             for engine in ("vectorized", "sql")}
    monkeypatch.setattr(km, "MODEL_BROADCAST_LIMIT_BYTES", 1)
    for engine in whole:
        assert sorted(map(str, km.assign(points, centers, "grp", engine=engine).drop("x").collect())) == whole["sql"]
    assert whole["vectorized"] == whole["sql"]


def test_state_of_another_run_is_refused(spark, scratch):
    points, state = _points(spark), f"{scratch}/claimed-state"
    km.lloyd(points, {(1, 0): {0: [0.0, 0.0], 1: [5.0, 1.0]}}, 5, state_dir=state)
    with pytest.raises(ValueError, match="another|other"):
        km.lloyd(points, {(1, 0): {0: [1.0, 0.0], 1: [5.0, 1.0]}}, 5, state_dir=state)


def test_many_category_values_are_encoded(spark):
    n = 120_000
    cur = spark.range(n).select(F.col("id").alias("student_id"), *[
        (F.format_string("v%07d", "id") if c == "lunch" else F.lit("group a")).alias(c) for c in st.CATEGORY_COLUMNS],
        *[F.lit(60).alias(s) for s in st.SCORE_COLUMNS])
    got = st.encoded_students(cur).agg(F.count("*"), F.sum((F.col("lunch_code") == F.col("id")).cast("int")),
                                       F.min("race_code"), F.max("gender_code")).first()
    assert tuple(got) == (n, n, 1, 0)


def test_sets_without_open_problems_are_not_read(spark):
    x = F.when(F.col("grp") == 2, F.raise_error(F.lit("read")).cast("array<double>")).otherwise(F.col("x"))
    points = _points(spark).union(_points(spark).withColumn("grp", F.lit(2))).withColumn("x", x)
    assert km.cluster_sums(points, {(1, 0): {0: [0.0, 0.0]}})[1, 0][0].n == 40
