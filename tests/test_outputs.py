import datetime as dt
import uuid

import pytest

from cairn.operators import students as st
from cairn.plans import clustering, point_files, students


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def out(scratch):
    return f"{scratch}/outputs-{uuid.uuid4().hex}"


def test_student_records_are_written_with_rejects(spark, odd_dir, out):
    valid = students.ingest_student_records(spark, odd_dir, out)
    assert rows(spark.read.parquet(f"{out}/valid")) == rows(valid)
    assert rows(spark.read.parquet(f"{out}/rejected")) == rows(students.student_record_rejects(spark, odd_dir))
    with pytest.raises(Exception, match="(?i)exists"):
        students.ingest_student_records(spark, odd_dir, out)


def test_merging_in_any_split_gives_the_same_table(spark):
    # Made-up records: the second version of student 1 arrives before the first.
    day = lambda n: dt.datetime(2026, 3, n)
    record = lambda i, n, math: (i, day(n), day(20 - n), " Female", "group A", "", "standard", "none", math, 50, 60)
    raw = spark.createDataFrame([record(1, 5, 71), record(1, 2, 70), record(2, 3, 40), record(2, 4, 999), record(3, 1, None)],
                                st.normalize_versions(spark.createDataFrame([record(1, 1, 1)], st.CURRENT_COLUMNS)).schema)
    whole = st.current_students(raw)
    assert {r.student_id: r.math_score for r in whole.collect()} == {1: 71, 2: 40, 3: None}
    late, early = raw.where("recorded_at >= '2026-03-04'"), raw.where("recorded_at < '2026-03-04'")
    for first, second in ((late, early), (early, late), (raw, raw)):
        assert rows(st.merged_students(st.current_students(first), second)) == rows(whole)


def test_stored_student_table_is_the_same_after_a_replay(spark, small_dir, out):
    table = students.upsert_student_records(spark, small_dir, out_dir=f"{out}/1")
    replayed = students.upsert_student_records(spark, small_dir, f"{out}/1", f"{out}/2")
    assert rows(spark.read.parquet(f"{out}/2")) == rows(replayed) == rows(table)


def test_point_lines_are_written_with_rejects(spark, odd_dir, out):
    points = point_files.ingest_point_lines(spark, odd_dir, out)
    assert rows(spark.read.parquet(f"{out}/points")) == rows(points)
    assert rows(spark.read.parquet(f"{out}/rejected")) == rows(point_files.point_line_rejects(spark, odd_dir))


def test_clustering_resumes_in_its_folder(spark, small_dir, out):
    first, again = (sorted(clustering.cluster_points_lloyd(spark, small_dir, out).collect()) for _ in range(2))
    assert first and len(first) == len(again)
    for a, b in zip(first, again):
        # Distances are sums over clusters, in any order.
        assert a[:3] + a[4:] == b[:3] + b[4:] and a.intra_distance == pytest.approx(b.intra_distance, rel=1e-12)
