"""Quality scores of documents from their statistics.

A Gaussian kernel machine in its approximate form: random Fourier features of the
statistics and ridge regression on them. Every task adds up its part of the normal
equations, whose size doesn't depend on the number of rows. Isotonic calibration on rows
kept apart turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import kept, summed_parts
from cairn.llm.words import byte_slices

FEATURES = 256
#: Distance of standardised statistics over which the kernel falls off.
BANDWIDTH = 4.0
RIDGE = 1e-3
#: Steps into which raw scores from -1 to 2 are sorted for calibration.
CALIBRATION_STEPS = 600

SLICE_BYTES = 8 << 20


def _byte_kinds() -> np.ndarray:
    """Bytes by kind: lower case, upper case, digits, spaces, sentence marks, other marks, not ASCII."""
    kinds = np.zeros((256, 7))
    for b in range(256):
        c = chr(b)
        kinds[b, 6 if b > 127 else 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else
              3 if c.isspace() else 4 if c in ".,;:'\"?-()" else 5] = 1
    return kinds


_KINDS = _byte_kinds()


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text; an empty one has zeros."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return np.zeros(17)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS / len(data)
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    return np.concatenate([shares, [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), lengths.mean(), lengths.std(),
        np.log1p(lengths.max()), (lengths <= 3).mean(), len(set(words)) / len(words),
        len(set(lines)) / len(lines), (lengths == 1).mean()]])


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray | None = None
    values: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        directions = rng.normal(0, 1 / BANDWIDTH, (len(self.mean), FEATURES))
        waves = np.cos((statistics - self.mean) / self.scale @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.values)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(v * w + u * x) / (w + x), w + x, n + m]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["_x"].to_numpy())


def fit_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit on rows ``_x`` (statistics), ``_y`` (0 or 1) and ``_fit`` (false: calibration).

    None if there are no rows of both labels.
    """
    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            x = _matrix(frame)
            total = total + np.concatenate([[len(x), frame["_y"].sum()], x.sum(0), (x ** 2).sum(0)])
        if not np.isscalar(total):
            yield pd.DataFrame({"part": [0], "vector": [total]})

    schema = "part int, vector array<double>"
    sums = summed_parts(labelled.mapInPandas(moments, schema)).get(0)
    if sums is None or not 0 < sums[1] < sums[0]:
        return None
    mean, square = np.split(sums[2:] / sums[0], 2)
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean ** 2, 1e-12)) + 1e-6, np.zeros(FEATURES + 1))

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            z = model.features(_matrix(frame))
            total += z.T @ np.column_stack([z, frame["_y"]])
        yield pd.DataFrame({"part": range(len(total)), "vector": list(total)})

    sums = summed_parts(labelled.filter("_fit").mapInPandas(equations, schema))
    rows = np.stack([sums[i] for i in range(FEATURES + 1)]) if sums else np.zeros((FEATURES + 1, FEATURES + 2))
    ridge = RIDGE * max(1.0, rows[-1, -2]) * np.eye(FEATURES + 1) / FEATURES
    ridge[-1, -1] = 1e-9
    model.weights = np.linalg.solve(rows[:, :-1] + ridge, rows[:, -1])

    def outcomes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            step = np.rint((model.raw(_matrix(frame)) + 1) / 3 * CALIBRATION_STEPS).astype(int)
            yield pd.DataFrame({"step": step, "y": frame["_y"].to_numpy()})

    seen = labelled.filter("NOT _fit").mapInPandas(outcomes, "step int, y double").groupBy("step").agg(
        F.sum("y").alias("y"), F.count("*").alias("n")).orderBy("step").collect()
    base = sums and rows[-1, -1] / max(1.0, rows[-1, -2]) or 0.5
    n = np.array([r.n for r in seen] or [1.0])
    # One more outcome at the base rate for each step keeps thin steps from 0 and 1.
    y = np.array([r.y for r in seen] or [base])
    model.steps = np.array([r.step for r in seen] or [0]) * 3 / CALIBRATION_STEPS - 1
    model.values = np.clip(isotonic((y + 0.1 * base) / (n + 0.1), n), 0, 1)
    return model


def score_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, held_out_of: int = 5,
                  id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Score every document: id, held_out, score (0 to 1, higher is better).

    The model learns from labelled documents whose crc32 of the id, as text, isn't divisible
    by ``held_out_of``; the others are marked held_out. Only the text is an input of the
    score. Null and empty texts are scored by their statistics, all zero. Documents without
    a label, or with a null one, aren't learned from; repeated rows are scored and learned
    from each on their own; a null id is held out. If labels of both kinds are missing, all
    scores are 0.5. Other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE_BYTES):
                x = [text_statistics(t) for t in part.column("_text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(x, pa.list_(pa.float64()))], ["_id", "_x"])

    rows = documents.select(F.col(id_column).cast("bigint").alias("_id"), F.col(text_column).alias("_text"))
    measured = kept(spark, rows.mapInArrow(measure, "_id bigint, _x array<double>"), "statistics")
    fold = F.coalesce(F.crc32(F.col("_id").cast("string")), F.lit(0))
    judged = labels.filter(F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("_id"), F.col(label_column).cast("double").alias("_y")).distinct()
    labelled = measured.join(judged, "_id").filter(fold % held_out_of != 0).select(
        "_x", "_y", (F.pmod(F.xxhash64("_id"), F.lit(4)) != 0).alias("_fit"))
    model = fit_quality(kept(spark, labelled, "labelled"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"_id": frame["_id"], "score": model.score(_matrix(frame)) if model else 0.5})

    # Ids travel as text: a null among numbers would turn them into floats.
    scored = measured.select(F.col("_id").cast("string"), "_x").mapInPandas(score, "_id string, score double")
    scored = scored.select(F.col("_id").cast("bigint").alias("_id"), "score")
    return scored.select(F.col("_id").alias(id_column), (fold % held_out_of == 0).alias("held_out"), "score")


def drop_low_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, least: float = 0.3,
                     id_column: str = "doc_id", **options) -> DataFrame:
    """The documents, all columns, without those that score below ``least``."""
    scores = score_quality(spark, documents, labels, id_column=id_column, **options)
    gone = kept(spark, scores.filter(F.col("score") < least).select(F.col(id_column).alias("_gone")).distinct(), "rejected")
    return documents.join(gone, documents[id_column].eqNullSafe(F.col("_gone")), "left_anti")
