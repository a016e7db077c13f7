from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.llm.hilbert_shards import assign_shards, hilbert_index, write_shards


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2), (4, 1)])
def test_curve_visits_every_cell_in_single_steps(spark, dims, bits):
    cells = spark.range(1 << dims * bits)
    coordinates = [F.expr(f"cast(shiftright(id, {i * bits}) & {(1 << bits) - 1} as int)") for i in range(dims)]
    rows = sorted(tuple(r) for r in cells.select(hilbert_index(coordinates, bits), *coordinates).collect())
    assert [r[0] for r in rows] == list(range(1 << dims * bits))
    assert all(sum(abs(a - b) for a, b in zip(x[1:], y[1:])) == 1 for x, y in zip(rows, rows[1:]))


def test_runs_are_even_gapless_and_narrow(spark, tmp_path):
    rows = [(i, ["de", "en", "fr", None][i % 4], f"src{i * 7 % 13}", i * i % 997, "x") for i in range(1003)]
    rows += [(None, None, None, None, None), (5, "en", "src1", 5, "x"), (5, "en", "src1", 5, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, size bigint, _cell string")
    got = assign_shards(table, ["lang", "source", "size"], 24)
    assert got.columns == [*table.columns, "curve_index", "shard", "slot"]
    found = got.collect()
    assert Counter(map(str, (tuple(r)[:5] for r in found))) == Counter(map(str, rows))
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in counts.items() for i in range(n)}
    write_shards(got, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == len(rows)
    spans = back.groupBy("shard").agg(F.countDistinct("lang").alias("n")).collect()
    assert sum(s.n for s in spans) < 24 * 2.5


def test_few_rows_and_none(spark):
    schema = "doc_id bigint, size int"
    assert assign_shards(spark.createDataFrame([], schema), ["size"], 24).count() == 0
    few = assign_shards(spark.createDataFrame([(1, 3), (2, None)], schema), ["size"], 24).collect()
    assert len({r.shard for r in few}) == 2 and {r.slot for r in few} == {0}
