import datetime as dt
import uuid

from pyspark.sql import functions as F

from cairn.operators import point_text as pt
from cairn.operators import students as st
from cairn.streaming import point_lines as spl
from cairn.streaming import students as sst


def _root(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex}"


def test_point_line_stream_equals_batch_after_restart(spark, scratch):
    root = _root(scratch, "pl")
    # made-up point files: two folders, a blank line, a header and a short line
    files = {
        "in/a/f1.csv": ["1,2,x", "", "3,4,y\r", "x1,x2,label"],
        "in/a/f2.csv": ["5,6,z", "7,8,9,w", "  "],
        "in/b/f3.csv": ["1.5,2.5,q", "n/a,1,q", "4,5,q"],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, spl.LINE_SCHEMA)
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    names = sorted(files)
    for i, f in enumerate(names[:2]):
        lines.where(F.col("file_path") == f).coalesce(1).write.parquet(f"{landing}/feed={i:06d}")
    spl.start_point_line_loader(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    lines.where(F.col("file_path") == names[2]).coalesce(1).write.parquet(f"{landing}/feed=000002")
    spl.start_point_line_loader(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    # a restart with nothing new loads nothing twice
    spl.start_point_line_loader(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    expected = pt.valid_points(pt.classify_lines(lines))
    got = spl.loaded_points(spark, table)
    key = ["file_path", "line_no", "row_index", "x", "dims", "label"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))
    exp_rej = pt.rejected_lines(pt.classify_lines(lines)).select("file_path", "line_no", "row_index", "reason")
    got_rej = spl.loaded_rejects(spark, table).select("file_path", "line_no", "row_index", "reason")
    assert sorted(map(tuple, got_rej.collect())) == sorted(map(tuple, exp_rej.collect()))


def test_student_stream_applies_late_versions(spark, scratch):
    root = _root(scratch, "st")
    t = dt.datetime(2026, 1, 1)
    schema = sst.STUDENT_SCHEMA

    def row(sid, rec_days, ing_days, math):
        # made-up student versions
        return (sid, " Female ", "group B", "x", "y", "none", math, 60, 60,
                t + dt.timedelta(days=rec_days), t + dt.timedelta(days=ing_days))

    batches = [
        [row(1, 5, 5, 70), row(2, 1, 1, 40), row(2, 1, 1, 40)],
        [row(1, 1, 9, 10), row(2, 3, 9, 999), row(3, 2, 9, 55)],  # late older version, bad score
        [row(2, 4, 12, 45)],
    ]
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    all_rows = []
    for i, b in enumerate(batches):
        all_rows += b
        spark.createDataFrame(b, schema).coalesce(1).write.parquet(f"{landing}/feed={i:06d}")
        for q in sst.start_student_upserts(spark, landing, table, ckpt, files_per_batch=1):
            q.awaitTermination()
    got = {r.student_id: r for r in sst.current_table(spark, table).collect()}
    expected = {r.student_id: r for r in st.current_students(spark.createDataFrame(all_rows, schema)).collect()}
    assert got.keys() == expected.keys() == {1, 2, 3}
    assert got[1].math_score == 70 and got[2].math_score == 45 and got[1].gender == "female"
    for k in got:
        assert got[k].asDict() == expected[k].asDict()
    rej = sst.quarantined(spark, table).collect()
    assert [(r.student_id, r.bad_columns) for r in rej] == [(2, ["math_score"])]
