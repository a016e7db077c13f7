import uuid

import pytest
from pyspark.sql import functions as F

from cairn.operators import point_text as pt
from cairn.plans import point_files as pf
from tests import brute_kmeans as bk
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (pf.ingest_point_lines, pf.INGEST_POINT_LINES_SQL),
    (pf.point_line_rejects, pf.POINT_LINE_REJECTS_SQL),
], ids=["ingest", "rejects"])
def test_matches_sql(spark, medium_dir, odd_dir, job, sql):
    assert_matches(job(spark, medium_dir), medium_dir, sql)
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_reasons_and_index_hand_case(spark):
    # made-up point lines covering every reason
    rows = [("d/a.csv", 1, "1,2,x"), ("d/a.csv", 2, ""), ("d/a.csv", 3, "   "), ("d/a.csv", 4, "5"),
            ("d/a.csv", 5, "1,,x"), ("d/a.csv", 6, "1,NaN,x"), ("d/a.csv", 7, " 3 , 4 ,y\r"),
            ("d/a.csv", 8, "1,2,3,z"), ("d/a.csv", 9, "x1,x2,label"), ("d/b.csv", 1, "1e3,-.5,q"),
            ("d/b.csv", 2, "\r")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    c = {(r.file_path, r.line_no): r for r in pt.classify_lines(df).collect()}
    assert ("d/a.csv", 2) not in c and ("d/b.csv", 2) not in c
    assert [c[("d/a.csv", i)].row_index for i in (1, 3, 4, 5, 6, 7, 8, 9)] == list(range(8))
    assert c[("d/b.csv", 1)].row_index == 8
    reasons = {k[1]: r.reason for k, r in c.items() if k[0] == "d/a.csv"}
    assert reasons == {1: None, 3: "blank", 4: "too_few_fields", 5: "empty_field", 6: "non_numeric",
                       7: None, 8: "wrong_width", 9: "non_numeric"}
    pts = {(r.file_path, r.line_no): r for r in pt.valid_points(pt.classify_lines(df)).collect()}
    assert pts[("d/a.csv", 7)].x == [3.0, 4.0] and pts[("d/a.csv", 7)].label == "y"
    assert pts[("d/b.csv", 1)].x == [1000.0, -0.5]


def test_every_nonempty_line_once(spark, medium_dir):
    ok = pf.ingest_point_lines(spark, medium_dir).select("file_path", "line_no")
    bad = pf.point_line_rejects(spark, medium_dir).select("file_path", "line_no")
    lines = spark.read.parquet(f"{medium_dir}/point_lines.parquet").where(
        F.regexp_replace("line", "\r$", "") != "")
    assert ok.count() + bad.count() == lines.count()
    assert ok.union(bad).distinct().count() == lines.count()


def test_cluster_point_files_matches_brute_force(spark, small_dir):
    import numpy as np
    pts = pf.ingest_point_lines(spark, small_dir).toPandas()
    pts["folder"] = pts["file_path"].str.rsplit("/", n=1).str[0]
    got = {}
    for r in pf.cluster_point_files(spark, small_dir).collect():
        got.setdefault(r.folder, {})[r.iteration] = r
    for folder, g in pts.groupby("folder"):
        counts = g["dims"].value_counts()
        w = max(d for d, c in counts.items() if c == counts.max())
        g = g[g["dims"] == w].sort_values("row_index")
        X = np.array(g["x"].tolist(), dtype=float)
        if len(X) < 3:
            assert folder not in got
            continue
        hist, _, conv = bk.lloyd(X, {c: X[c] for c in range(3)}, 10)
        assert len(got[folder]) == len(hist)
        for i, h in enumerate(hist, start=1):
            assert got[folder][i].intra_distance == pytest.approx(sum(v[1] for v in h.values()), rel=1e-9)
            assert got[folder][i].n_clusters == len(h)
        assert got[folder][len(hist)].converged == conv


def test_written_point_files_round_trip(spark, small_dir, scratch):
    out = f"{scratch}/points-{uuid.uuid4().hex}"
    pf.write_point_sets(spark, small_dir, out)
    back = (spark.read.text(out).select(F.col("set_id"), F.split("value", ",", -1).alias("f")))
    back_rows = sorted((r.set_id, tuple(float(v) for v in r.f[:-1]), r.f[-1]) for r in back.collect())
    from cairn.plans.clustering import usable_points
    orig = sorted((r.set_id, tuple(r.x), r.label or "") for r in usable_points(spark, small_dir).collect())
    assert back_rows == orig
    with pytest.raises(Exception):
        pf.write_point_sets(spark, small_dir, out)


def test_load_point_files_matches_line_records(spark, scratch):
    import os
    folder = f"{scratch}/load-{uuid.uuid4().hex}"
    os.makedirs(folder)
    # made-up point file with a blank line and a bad coordinate
    with open(f"{folder}/p.csv", "w") as fh:
        fh.write("1,2,a\n\n3,n/a,b\n4,5,c\r\n")
    ok, bad = pf.load_point_files(spark, folder)
    assert sorted((r.line_no, r.row_index, tuple(r.x), r.label) for r in ok.collect()) == [
        (1, 0, (1.0, 2.0), "a"), (4, 2, (4.0, 5.0), "c")]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "non_numeric")]


def test_quick_look_agrees_with_every_check(spark, monkeypatch):
    """Lines accepted at once must be those that pass field by field, with and without labels."""
    fields = ["1", "-2.5", "+.5e3", "7.", "1e999", "9" * 400, "1e+07", " 3 ", "", "x", "NaN", ".", "e5", "1\t", "0x1", "12e", "-", " 4"]
    lines = [",".join(fields[(i * j + i) % len(fields)] for j in range(1 + i % 4)) for i in range(300)] + ["1,2,", ",,", " ", "5"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_path string, line_no long, line string")

    def parsed(has_label):
        rows = pt.parse_lines(df, has_label=has_label).select("line_no", "fields", "n_coords", "pre_reason").collect()
        return {r.line_no: (r.fields, r.n_coords, r.pre_reason) for r in rows}

    quick = [parsed(True), parsed(False)]
    monkeypatch.setattr(pt, "_surely_valid", lambda line, has_label: F.lit(False))
    assert [parsed(True), parsed(False)] == quick
    assert {r[2] for r in quick[0].values()} == {None, "blank", "too_few_fields", "empty_field", "non_numeric"}


def test_lines_of_one_large_file_are_shared_out(spark):
    n = 200_000
    lines = spark.range(1, n + 1).select(F.lit("in/large.csv").alias("file_path"), F.col("id").alias("line_no"),
                                         F.concat_ws(",", "id", F.lit("a")).alias("line"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would join small partitions again
    try:
        tasks = pt.classify_lines(lines).groupBy(F.spark_partition_id()).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("row_index") == F.col("line_no") - 1).alias("right")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(t.right for t in tasks) == n
    assert max(t.n for t in tasks) < n
