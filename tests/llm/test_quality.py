import zlib

import numpy as np
from pyspark.sql import functions as F

from cairn.llm.quality import isotonic, score_quality, text_statistics


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_quality(spark, docs, labels)
    judged = scores.join(labels, "doc_id").filter("held_out").select(
        "quality", (F.col("score") >= 0.3).cast("int").alias("predicted"), "score").toPandas()
    assert len(judged) > 600
    good, bad = judged[judged.quality == 1], judged[judged.quality == 0]
    assert good.predicted.mean() > 0.98 and bad.predicted.mean() < 0.1
    assert np.mean([(good.score > s).mean() + (good.score == s).mean() / 2 for s in bad.score]) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "good text here", 1), (1, "good text here", 1), (2, "!!! ###", 2), (None, None, None), (4, "", 0)],
        "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (9, 1)], "doc_id bigint, quality int")
    for judged in (labels, labels.limit(0)):
        got = score_quality(spark, docs, judged).collect()
        assert sorted(str(r.doc_id) for r in got) == ["1", "1", "2", "4", "None"]
        assert all(0 <= r.score <= 1 for r in got)
        assert all(r.held_out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert score_quality(spark, docs.limit(0), labels).count() == 0


def test_isotonic_and_statistics():
    assert isotonic(np.array([1.0, 3, 2, 4, 0]), np.ones(5)).tolist() == [1, 2.25, 2.25, 2.25, 2.25]
    assert len(text_statistics("a B 1.")) == len(text_statistics(None))
