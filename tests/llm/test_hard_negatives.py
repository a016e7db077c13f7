import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import hard_negatives as h
from cairn.llm import packed_rtree

SCHEMA = "vec_id bigint, embedding array<double>, label int, rank string"


def brute(rows, anchor):
    """All pairs, compared one by one."""
    rows = {r[0]: (r[2], np.floor(256 * np.array(r[1])).astype(np.int64)) for r in rows}
    out = set()
    for a in filter(anchor, rows):
        label, x = rows[a]
        scores = sorted((-int(x @ y), i) for i, (_, y) in rows.items() if i != a and len(y) == len(x))
        for minus, p in [(s, i) for s, i in scores if rows[i][0] == label][:5]:
            fit = [(s, i) for s, i in scores if rows[i][0] != label and 50 * minus >= 100 * s >= 95 * minus]
            out |= {(a, p, r + 1, i, -minus, -s) for r, (s, i) in enumerate(fit[:3])}
    return out


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(packed_rtree, "LEAF", 16)
    monkeypatch.setattr(h, "RANGE_ROWS", 150)
    monkeypatch.setattr(h, "BLOCK_ANCHORS", 20)


def test_equals_all_pairs(spark, small_parts):
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in rng.normal(0, 0.1, 8).round(1)], int(rng.integers(4)), "x") for i in range(400)]
    rows += [(1000 + i, rows[3][1], rows[3][2], "copy") for i in range(60)]
    rows += [(2000 + i, [float(i), 1.0], i % 2, "narrow") for i in range(20)]
    odd = [(None, [0.1] * 8, 1, "x"), (3001, None, 1, "x"), (3002, [0.1] * 8, None, "x"), (3003, [float("nan")] * 8, 1, "x"),
           (3004, [float("inf")] * 8, 1, "x"), (3005, [1e300] * 8, 1, "x"), rows[0], rows[0]]
    schema = SCHEMA
    table = spark.createDataFrame(rows + odd, schema).repartition(3)
    got = h.mine(spark, table, F.col("id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute(rows, lambda i: i % 10 == 0)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(expected) > 300 and set(got) == expected


def test_large_components(spark):
    rows = [(i, [float(v * 50_000 + i % 7), 3.0], i % 3, "x") for i, v in enumerate([9, 8, 8, 7, 7, 6, 6, 5, 5, 4] * 3)]
    got = h.mine(spark, spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0)
    assert {tuple(r) for r in got.collect()} == brute(rows, lambda i: i % 5 == 0)


def test_no_rows(spark):
    assert h.mine(spark, spark.createDataFrame([], SCHEMA), F.col("id") % 5 == 0).count() == 0
