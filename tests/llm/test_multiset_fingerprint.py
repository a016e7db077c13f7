import random

from pyspark.sql import functions as F

from cairn.llm import multiset_fingerprint as mf


def test_order_insertions_and_deletions(spark):
    rows = [("a b. c\nd", "d\nc\na b.", "x", "d\nx\nc\na b."), ("", "", "y\nz", "z\ny\n"), (None, "", "q", "q\n")]
    table = spark.createDataFrame(rows, "a string, shuffled string, extra string, more string")
    v = {c: mf.paragraph_vector(F.col(c)) for c in table.columns}
    got = table.select(
        v["a"] == v["shuffled"], mf.insert_paragraphs(v["a"], v["extra"]) == v["more"],
        mf.delete_paragraphs(v["more"], v["extra"]) == v["a"], v["a"] == v["more"],
        mf.likeness(v["a"], v["shuffled"]), F.length(mf.fingerprint_text(v["a"]))).collect()
    assert [tuple(r) for r in got] == [(True, True, True, False, 1.0, 5 * 8 + 27 * 16 * 4)] * 3


def test_likeness_follows_the_shared_share(spark):
    rng = random.Random(4)
    part = lambda n: [str(rng.random()) for _ in range(n)]
    rows = []
    for total in (20, 200, 1500):
        for share in (0.0, 0.5, 0.9, 1.0):
            for _ in range(4):
                common = part(int(total * share))
                a, b = common + part(total - len(common)), common + part(total - len(common))
                rows.append((share, "\n".join(a), "\n".join(b)))
    table = spark.createDataFrame(rows, "share double, a string, b string")
    got = table.select("share", mf.likeness(mf.paragraph_vector(F.col("a")), mf.paragraph_vector(F.col("b"))).alias("found"))
    means = {r[0]: r[1] for r in got.groupBy("share").agg(F.avg("found")).collect()}
    assert means[1.0] == 1 and means[0.0] < 0.2 and abs(means[0.5] - 0.5) < 0.15 and abs(means[0.9] - 0.9) < 0.08


def test_half_edited_long_texts(spark):
    rng = random.Random(6)
    part = lambda n: [f"{rng.random()}." for _ in range(n)]
    rows = []
    for _ in range(8):
        common = part(10_000)
        rows.append((" ".join(common + part(10_000)), " ".join(common + part(10_000))))
    table = spark.createDataFrame(rows, "a string, b string")
    found = [r[0] for r in table.select(mf.likeness(mf.paragraph_vector(F.col("a")), mf.paragraph_vector(F.col("b")))).collect()]
    assert min(found) > 0 and abs(sum(found) / len(found) - 0.5) < 0.15


def test_edits_take_from_the_next_document(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-50, 5000), 60)
    rows = [(i, "".join(rng.choice("aé日😀\n. ") for _ in range(rng.randint(0, 30))), "x") for i in ids]
    rows[3] = (rows[3][0], None, "x")
    expected = {}
    ordered = sorted((i, t or "") for i, t, _ in rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        expected[i] = (len(text), text[:len(text) - half] + after[:half])
    table = spark.createDataFrame(rows, "doc_id bigint, text string, vector string").repartition(4)
    got = mf.compare_with_edits(spark, table).collect()
    assert {r.doc_id: (r.n_chars, r.edited) for r in got} == expected


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert mf.compare_with_edits(spark, spark.createDataFrame([], schema)).count() == 0
    got = mf.compare_with_edits(spark, spark.createDataFrame([(None, "ab"), (None, "ab"), (7, "cd")], schema)).collect()
    assert sorted(r.edited for r in got) == ["aa", "ac", "ca"]
    assert mf.compare_with_edits(spark, spark.createDataFrame([(1, "abcd")], schema)).first().edited == "abab"
