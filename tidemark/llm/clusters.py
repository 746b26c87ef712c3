"""Clusters of vectors around centroids, with far centroids ruled out for whole blocks of vectors.

Vectors are put in the order of a Hilbert curve and cut into blocks, so that those
of a block are close to each other. Each block keeps the smallest and greatest
value of every component. These boxes bound the distance of all its vectors to a
centroid, and only centroids that can be the nearest are compared with them.
All arithmetic is on integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.session import fresh_work_dir
from tidemark.sources.tables import read_table

#: Vectors in a block, and bits of each component that place a vector on the curve.
BLOCK, BITS = 256, 3
#: Components must stay below this, so that squared distances fit in 64 bits.
LARGEST = 2**17


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> list[bytes]:
    """Where grid cells, a row each, lie on a Hilbert curve, as text that sorts in its order."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            inverted = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(inverted, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(inverted, below, swapped)
            if axis:
                x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = np.concatenate([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [key.tobytes() for key in np.packbits(planes, axis=0).T]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact distances of every vector to every centroid."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) * vectors.shape[1] ** 0.5 < 2**25:
        a, b = vectors.astype(float), centroids.astype(float)  # no sum reaches 2**53
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones, the first.

    All ``vectors`` lie in the box from ``low`` to ``high``.
    """
    least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(1)
    most = (np.maximum(np.abs(low - centroids), np.abs(high - centroids)) ** 2).sum(1)
    candidates = np.flatnonzero(least <= most.min())
    distances = squared_distances(vectors, centroids[candidates])
    best = distances.argmin(1)
    return candidates[best], distances[np.arange(len(best)), best]


def _blocks(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids of each stored block, with numbers and distances of their centroids, and the vectors."""
    dims = centroids.shape[1]
    for batch in batches:
        for ids, values, low, high in zip(batch["ids"], *(batch[c].to_pylist() for c in ("values", "low", "high"))):
            vectors = np.frombuffer(values, "<i4").reshape(-1, dims).astype(np.int64)
            box = [np.frombuffer(side, "<i4").astype(np.int64) for side in (low, high)]
            yield ids.values, *nearest(vectors, *box, centroids), vectors


def cluster_vectors(embeddings: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Lloyd's clustering of ``embeddings``, in exact integers.

    Components are multiplied by ``scale`` and rounded down. Centroids start as the
    ``k`` vectors whose ``seed:vec_id`` has the smallest SHA-256, numbered from 0.
    Each of ``rounds`` gives every vector to the nearest centroid (of equally near
    ones, the first) and moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null if beyond 64
    bits) and ``centroid_sha256`` (of its components, joined by commas). Vectors
    that are null, have another length than ``dims`` or hold nulls, NaN, infinities or
    components beyond :data:`LARGEST` have no row. Repeated rows count each time;
    rows without ``vec_id`` take part, but no centroid starts with them unless there
    are too few others. With fewer than ``k`` vectors there are fewer centroids.
    """
    spark = embeddings.sparkSession
    fits = (F.size("vector") == dims) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    kept = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("vector")).where(fits)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    started = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.floor(np.array([r.vector for r in started]).reshape(-1, dims) * scale).astype(np.int64)
    low, high = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, dims)
            cells = ((vectors - low) * ((1 << BITS) / (high - low or 1))).astype(np.int64).clip(0, (1 << BITS) - 1)
            values = np.floor(vectors * scale).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(hilbert_keys(cells), pa.binary()),
                 pa.array([v.tobytes() for v in values], pa.binary())], ["vec_id", "key", "value"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            values = b"".join(batch["value"].to_pylist())
            vectors = np.frombuffer(values, "<i4").reshape(-1, dims)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch["vec_id"].to_pylist()], pa.list_(pa.int64())),
                 *[pa.array([side], pa.binary())
                   for side in (values, vectors.min(0).tobytes(), vectors.max(0).tobytes())]],
                ["ids", "values", "low", "high"])

    # Equal vectors are dealt out by their ids, so that a frequent one doesn't fill one task.
    columns = "ids array<long>, values binary, low binary, high binary"
    path = fresh_work_dir(spark, "clusters", "blocks")
    by = ["key", F.xxhash64("vec_id")]
    (kept.mapInArrow(place, "vec_id long, key binary, value binary").repartitionByRange(*by)
     .sortWithinPartitions(*by).mapInArrow(pack, columns).write.parquet(path))
    stored = spark.read.schema(columns).parquet(path)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of each cluster's vectors in this task, the number of vectors last."""
        total = np.zeros((len(centroids), dims + 1), np.int64)
        for _, cluster, _, vectors in _blocks(batches, centroids):
            np.add.at(total, cluster, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.int64()))],
            ["cluster", "sums"])

    for _ in range(rounds if len(centroids) else 0):
        found = (stored.mapInArrow(sums, "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
                 .groupBy("cluster", "pos").agg(F.sum("col")).collect())
        total = np.zeros((len(centroids), dims + 1), np.int64)
        for cluster, at, value in found:
            total[cluster, at] = value
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :-1] // total[filled, -1:]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, cluster, distance, _ in _blocks(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    path = fresh_work_dir(spark, "clusters", "assigned")
    stored.mapInArrow(assign, "vec_id long, cluster int, distance long").write.parquet(path)
    assigned = spark.read.schema("vec_id long, cluster int, distance long").parquet(path)
    sizes = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()))

    def long(value) -> int | None:
        return int(value) if value < 2**63 else None

    facts = spark.createDataFrame(
        [(c, long(size), long(sum(sizes.values())), sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c, size in sizes.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's cluster among eight."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
