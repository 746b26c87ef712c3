"""A text quality classifier: kernel ridge regression on document statistics.

Random Fourier features turn a Gaussian kernel into a fixed number of columns.
Tasks add up the normal equations of their rows, so training needs one pass and
memory for one small matrix, however many labels there are. Isotonic regression
turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm import spans
from tidemark.llm.language import in_fold
from tidemark.session import fresh_work_dir
from tidemark.sources.tables import read_table

FEATURES = 256
RIDGE = 1e-3
#: Steps between 0 and 1 in which fitted values are calibrated.
STEPS = 500
#: From this probability on a text counts as good.
GOOD = 0.7

_CLASSES = np.zeros(256, np.uint8)  # 0: other symbols
for _k, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                             b" \t\r", b"\n", b".,;:'\"-()", b"!?", bytes(range(128, 256))), 1):
    _CLASSES[list(_bytes)] = _k
N_STATISTICS = 18


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of :data:`N_STATISTICS` numbers per text: sizes, kinds of characters, repetition.

    Null counts as empty, which has zeros only.
    """
    data, offsets = spans.text_bytes(texts)
    starts, ends, first = spans.words(data, offsets)
    hashes, kinds = spans.span_hashes(data, starts, ends), _CLASSES[data]
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    rows = np.zeros((len(texts), N_STATISTICS))
    for row, a, b, i, j in zip(rows, offsets, offsets[1:], first, first[1:]):
        if i == j:
            continue
        shares = np.bincount(kinds[a:b], minlength=9) / (b - a)
        own = hashes[i:j]
        _, counts = np.unique(own, return_counts=True)
        lengths = (ends[i:j] - starts[i:j])
        endings = kinds[ends[i:j] - 1]
        lines = max(1, int(np.count_nonzero(data[a:b] == 10)) + 1)
        row[:] = (*shares, np.log1p(b - a), np.log1p(j - i), lengths.mean(), lengths.std(),
                  len(counts) / (j - i), counts.max() / (j - i),
                  len(np.unique(pairs[i:j - 1])) / (j - i - 1) if j - i > 1 else 1.0,
                  np.isin(endings, (0, 7)).mean(), np.log1p((j - i) / lines))
    return rows


@dataclass
class QualityModel:
    """A fitted classifier; a few arrays of fixed size, which every task gets."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray | None
    scores: np.ndarray | None

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        if self.scores is None:
            return np.ones(len(statistics))
        fitted = fourier_features(statistics, self.mean, self.scale) @ self.weights
        return np.interp(fitted, self.levels, self.scores)


def fourier_features(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Cosines at random frequencies, whose products approximate a Gaussian kernel; and a constant."""
    random = np.random.default_rng(3)
    frequencies = random.normal(size=(N_STATISTICS, FEATURES)) / np.sqrt(N_STATISTICS)
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    near = np.clip((statistics - mean) / scale, -8, 8)
    waves = np.cos(near @ frequencies + phases) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(waves))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest sequence that never falls (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools.pop()
            pools.append([(u * x + v * w) / (x + w), x + w, m + n])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def invert(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a positive definite matrix, by elimination; such a matrix needs no pivoting.

    Element-wise steps only: threaded linear algebra libraries can block in a
    process that also runs a JVM connection.
    """
    rows = np.hstack([matrix, np.eye(len(matrix))])
    for k in range(len(matrix)):
        rows[k] /= rows[k, k]
        others = rows[:, k].copy()
        others[k] = 0
        rows -= others[:, None] * rows[k]
    return rows[:, len(matrix):]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from the statistics of ``docs.text``.

    All labelled documents are used; of several labels of a document the mean
    counts. The statistics of labelled documents are written once to the
    cluster's shared folder. Without labels, the model scores every text 1.
    """
    spark = docs.sparkSession

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in spans.pieces(batches):
            rows = text_statistics(piece["text"])
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(list(rows))], ["doc_id", "x"])

    labels = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.avg("quality").alias("y"))
    kept = fresh_work_dir(spark, "quality")
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, x array<double>")
     .join(labels, "doc_id").select("x", "y").write.parquet(kept))
    rows = spark.read.schema("x array<double>, y double").parquet(kept)

    moments = rows.agg(*[f(F.get("x", F.lit(k))) for f in (F.avg, F.stddev_pop)
                         for k in range(N_STATISTICS)], F.count(F.lit(1))).first()
    if not moments[-1]:
        return QualityModel(np.zeros(0), np.ones(0), np.zeros(0), None, None)
    mean, scale = np.array(moments[:-1], float).reshape(2, -1)
    scale = np.maximum(scale, 1e-6)

    def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = batch["x"].flatten().to_numpy().reshape(-1, N_STATISTICS)
        return fourier_features(x, mean, scale), batch["y"].to_numpy()

    def normal_equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z, y = features(batch)
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["row", "sums"])

    def add_up(rows: pa.Table) -> pa.Table:
        sums = np.sum(rows["sums"].to_pylist(), axis=0)
        return pa.table({"row": rows["row"][:1], "sums": [sums.tolist()]})

    sums = (rows.mapInArrow(normal_equations, "row long, sums array<double>")
            .groupBy("row").applyInArrow(add_up, "row long, sums array<double>").orderBy("row").collect())
    equations = np.array([r.sums for r in sums])
    inverse = invert(equations[:, :-1] + RIDGE * moments[-1] / FEATURES * np.eye(FEATURES + 1))
    weights = (inverse * equations[:, -1]).sum(axis=1)

    def left_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each row would get from a model fitted without it, so that calibration isn't too sure."""
        for batch in batches:
            z, y = features(batch)
            own = np.minimum(np.einsum("ij,jk,ik->i", z, inverse, z, optimize=True), 0.99)
            fitted = np.clip((z @ weights - own * y) / (1 - own), -1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.round(fitted * STEPS).astype(np.int64)), pa.array(y)], ["step", "y"])

    steps = (rows.mapInArrow(left_out, "step long, y double").groupBy("step")
             .agg(F.avg("y").alias("y"), F.count("y").alias("n")).orderBy("step").collect())
    return QualityModel(mean, scale, weights, np.array([s.step / STEPS for s in steps]),
                        isotonic(np.array([s.y for s in steps]), np.array([s.n for s in steps])))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` to ``docs`` (replacing such a column): how likely a text is good, 0 to 1.

    Every row stays; null texts are scored like empty ones.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in spans.pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(model(text_statistics(piece["text"])))],
                [*piece.schema.names, "quality_score"])

    kept = docs.drop("quality_score")
    return kept.mapInArrow(score, StructType([*kept.schema, StructField("quality_score", DoubleType())]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is kept out of learning."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(docs.where(~in_fold(4, 2)), read_table(spark, sf_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))
