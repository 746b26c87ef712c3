"""Near-duplicate embeddings: vectors meet in spherical caps around many random directions.

A cap holds the vectors whose product with its direction exceeds a threshold.
Directions are the sums of two random vectors, one from each half of a code. The
caps that hold a vector are listed from those halves that can still reach the
threshold, so there may be far more caps than anyone could test one by one.
Caps of one code are alike, and a pair may lie in none of them; so there are many
codes, drawn independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import ceil, erfc, exp, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, FloatType

from tidemark.llm.links import blocks, components, forest, in_blocks, sides
from tidemark.session import fresh_work_dir
from tidemark.sources.tables import read_table

#: Caps that two vectors just alike enough share on average, and vectors in a cap.
SHARED, IN_CAP = 28, 16
#: Independent codes. Two vectors just alike enough share no cap of a code up to 3 times in 4, whatever their
#: dimensions, and so no cap at all fewer than once in 10,000 times.
CODES = 32


def cap_threshold(n_vectors: int, cosine: float) -> tuple[float, int]:
    """The threshold at which a cap holds :data:`IN_CAP` of the vectors, and how many caps are needed."""
    def above(t: float) -> float:
        return erfc(t / sqrt(2)) / 2

    low, high = 0.0, 12.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) * n_vectors > IN_CAP else (low, middle)
    step = 0.01
    rest = sqrt(1 - cosine * cosine)
    both = sum(exp(-x * x / 2) / sqrt(2 * pi) * above((low - cosine * x) / rest) * step
               for x in (low + step * (k + 0.5) for k in range(800)))
    return low, int(SHARED / both) + 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that no square overflows."""
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _code_size(n_caps: int) -> int:
    """Random vectors in each half of a code, so that all codes together have ``n_caps`` caps."""
    return ceil(sqrt(n_caps / CODES))


@lru_cache(maxsize=2)
def _codes(dims: int, size: int) -> np.ndarray:
    """Both halves of every code: an array of codes, halves, dimensions and random vectors."""
    return np.random.default_rng(dims).normal(scale=sqrt(0.5), size=(CODES, 2, dims, size)).astype(np.float32)


def _caps(vectors: np.ndarray, threshold: float, n_caps: int) -> list[np.ndarray]:
    """The numbers of the caps that hold each unit vector, ascending."""
    size = _code_size(n_caps)
    vectors = vectors.astype(np.float32)
    owners, caps = [], []
    for code, (left, right) in enumerate(_codes(vectors.shape[1], size)):
        left, right = vectors @ left, vectors @ right
        row, i = np.nonzero(left >= threshold - right.max(axis=1, keepdims=True))
        other, j = np.nonzero(right >= threshold - left.max(axis=1, keepdims=True))
        # Each candidate on the left meets all those on the right of its vector.
        counts = np.bincount(other, minlength=len(vectors))
        first, times = (np.cumsum(counts) - counts)[row], counts[row]
        place = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        row, i, j = np.repeat(row, times), np.repeat(i, times), j[place]
        held = left[row, i] + right[row, j] >= threshold
        owners.append(row[held])
        caps.append((code * size + i[held]) * size + j[held])
    owner, cap = np.concatenate(owners), np.concatenate(caps)
    order = np.lexsort((cap, owner))
    return np.split(cap[order], np.cumsum(np.bincount(owner, minlength=len(vectors)))[:-1])


def near_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between embeddings whose cosine is at least ``cosine``, in double precision.

    Returns a row for each row of ``embeddings``: ``vec_id, n_links`` (other
    vectors linked directly), ``component_id`` (smallest id that can be reached
    over links, itself included) and ``kept`` (whether it is that vector). Vectors
    that are null, empty or zero, or hold nulls, NaN or infinities, link with
    nothing, and neither do rows without ``vec_id``. Vectors of different lengths
    aren't compared.

    Equal vectors are one node from the start. Pairs are found by shared caps and
    then computed exactly: no link is false, and by :data:`SHARED` and :data:`CODES`
    fewer than one in ten thousand is missed. A pair counts in its first common cap only, and
    leaves it as part of sums and of a spanning forest, never as a row.
    """
    spark = embeddings.sparkSession
    # Vectors travel once for each cap, in the precision that they came in.
    stored = "<f4" if embeddings.schema["embedding"].dataType == ArrayType(FloatType()) else "<f8"
    values = F.col("vector")
    usable = ((F.size(values) > 0) & F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                                              & ~F.isnan(x)) & F.exists(values, lambda x: x != 0))
    listed = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                               F.col("embedding").cast("array<double>").alias("vector"))
    fit = listed.where(F.col("vec_id").isNotNull() & usable)
    path = fresh_work_dir(spark, "vectors", "nodes")
    fit.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("vec_id").alias("copies")).write.parquet(path)
    nodes = spark.read.schema("vector array<double>, node long, copies long").parquet(path)
    threshold, n_caps = cap_threshold(max(nodes.count(), 2 * IN_CAP + 2), cosine)
    number = "<u4" if CODES * _code_size(n_caps) ** 2 < 2**32 else "<i8"

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 512) for b in batches for k in range(0, b.num_rows, 512)):
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            for dims in np.unique(lengths):
                own = batch.filter(pa.array(lengths == dims))
                vectors = own["vector"].flatten().to_numpy().reshape(-1, dims)
                caps = _caps(_unit(vectors), threshold, n_caps)
                counts = [len(c) for c in caps]
                rows = np.repeat(np.arange(len(caps)), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(caps) * 4096 + dims % 4096), own["node"].take(pa.array(rows)),
                     own["copies"].take(pa.array(rows)),
                     pa.array([v.tobytes() for v in vectors.astype(stored)], pa.binary()).take(pa.array(rows)),
                     pa.array([c[:k].tobytes() for c in (c.astype(number) for c in caps) for k in range(len(c))],
                              pa.binary())],
                    ["cap", "node", "copies", "values", "earlier"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "cap"):
            rows, columns = sides(block)
            ids, copies = block["node"].to_numpy(), block["copies"].to_numpy()
            units = _unit(np.frombuffer(b"".join(block["values"].to_pylist()), stored).reshape(len(ids), -1))
            linked = units[rows] @ units[columns].T >= cosine
            linked &= ids[rows][:, None] != ids[columns]
            if not linked.any():
                continue
            # Leave out pairs that share an earlier cap: those are counted there.
            earlier = [np.frombuffer(c, number) for c in block["earlier"].to_pylist()]
            owner = np.repeat(np.arange(len(ids)), [len(c) for c in earlier])
            names, place, counts = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
            often = counts > 1
            holds = np.zeros((len(ids), int(often.sum())), np.float32)
            of = often[place]
            holds[owner[of], (np.cumsum(often) - 1)[place[of]]] = 1
            linked &= holds[rows] @ holds[columns].T == 0
            n = np.zeros(len(ids), np.int64)
            n[rows] = linked @ copies[columns]
            if rows is not columns:
                n[columns] += linked.T @ copies[rows]
            tree = forest(linked, rows, columns, len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), pa.array(ids[tree])],
                                             ["node", "n_links", "next"])

    met = in_blocks(nodes.mapInArrow(decode, "cap long, node long, copies long, values binary, earlier binary"),
                    "cap", "node")
    path = fresh_work_dir(spark, "vectors", "links")
    met.mapInArrow(compare, "node long, n_links long, next long").where(
        "n_links > 0 or node <> next").write.parquet(path)
    links = spark.read.schema("node long, n_links long, next long").parquet(path)
    found = components(links.select(F.col("node").alias("a"), F.col("next").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n"))
    placed = nodes.join(counts, "node", "left").join(found, "node", "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    fits = F.when(F.col("vec_id").isNotNull() & usable, values)
    return (listed.withColumn("vector", fits).join(placed, F.col("vector") == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, linked and grouped."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
