"""What near-duplicate operators share: comparing the members of buckets, and following links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.session import fresh_work_dir, landed

#: Members of a bucket that one task compares with each other, or with as many others.
BLOCK = 2048


def in_blocks(members: DataFrame, key: str, member: str) -> DataFrame:
    """Deal out the members of each bucket so that every two of them meet in one small block.

    Adds ``row_block`` and ``column_block``. A bucket of up to :data:`BLOCK`
    members is one block. A larger one is cut into k parts, and blocks compare
    each two parts, for which every member is copied k times; so no task holds a
    whole hot bucket. Rows come sorted by block.

    ``members`` is evaluated twice. The first time only finds the large buckets,
    at most one for every :data:`BLOCK` members, which are written to the
    cluster's shared folder; as long as they are few, Spark joins them without
    another shuffle of the members.
    """
    path = fresh_work_dir(members.sparkSession, "large_buckets")
    (members.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_parts"))
     .where("_parts > 1").write.parquet(path))
    large = members.sparkSession.read.schema(f"{key} long, _parts long").parquet(path)
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    return (members.join(large, key, "left").withColumn("_part", F.pmod(F.xxhash64(member), parts))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumns({"row_block": F.least("_part", "_other"),
                          "column_block": F.greatest("_part", "_other"),
                          "in_rows": F.col("_part") <= F.col("_other")})
            .drop("_parts", "_part", "_other")
            .repartition(key, "row_block", "column_block")
            .sortWithinPartitions(key, "row_block", "column_block"))


def blocks(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The blocks of :func:`in_blocks`, each as one batch."""
    names = [key, "row_block", "column_block"]
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch[n].to_numpy(zero_copy_only=False) for n in names])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], cuts):
            yield batch.slice(a, b - a)
        rest = batch.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def sides(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two parts that a block compares; twice the same for a part with itself."""
    if block["row_block"][0].as_py() == block["column_block"][0].as_py():
        every = np.arange(block.num_rows)
        return every, every
    rows = block["in_rows"].to_numpy(zero_copy_only=False)
    return np.flatnonzero(rows), np.flatnonzero(~rows)


def forest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """For each member another one, so that these links alone connect what ``linked`` connects."""
    label = np.arange(size, dtype=np.int32)
    while True:
        before = label.copy()
        low = np.where(linked, label[columns], size).min(axis=1, initial=size)
        np.minimum.at(label, rows, low)
        low = np.where(linked, label[rows][:, None], size).min(axis=0, initial=size)
        np.minimum.at(label, columns, low)
        if (label == before).all():
            return label


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that can be reached over the edges ``a, b``.

    Nodes without an edge to another node are left out. Every step links all
    neighbours of a node to the smallest one, first the larger neighbours, then
    the smaller, until each component is a star around its smallest node; the
    number of steps grows with the logarithm of its size. Steps are written to
    the cluster's shared folder.
    """
    def written(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = landed(frame.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
                                                    ).distinct(), "links")
        return frame, tuple(frame.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = written(edges.select(F.col("a").cast("long"), F.col("b").cast("long")))
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
        before = state
        edges, state = written(smaller)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
