"""Approximate nearest neighbours: a graph grown by joins of neighbours of neighbours, and a search along its links.

Every vector keeps a list of the nearest ones known. Lists start from blocks of
vectors that random trees put together. Then vectors that name the same neighbour
meet there and learn of each other, until few lists change. A query starts at
its own place and follows the links of the nearest vectors it has found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm.links import blocks, in_blocks, sides
from tidemark.session import landed
from tidemark.sources.tables import read_table

#: Trees, vectors in a block, and vectors that the trees are fitted to.
TREES, BLOCK, SAMPLE = 8, 4096, 16384
#: Length of a vector's list, and how many of a list's new entries are followed in a round.
LIST, FOLLOWED = 32, 12
#: Rounds end when fewer than this share of the followed entries is left, or after so many.
SETTLED, ROUNDS = 0.25, 8
#: Links from a vector to the nearest in its list, and to others that have it in theirs. Queries follow both.
LINKS, BACK = 22, 10
#: Length of a query's list, vectors whose links are followed at once, and how often.
FOUND, BEAM, HOPS = 128, 32, 6

#: An entry of a list: a vector, how near it is, and whether it was followed.
ENTRY = np.dtype([("id", "<i8"), ("near", "<f4"), ("old", "u1")])
_LISTS = "node long, code binary, found binary, next array<long>"


def _binary(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """``flat`` cut into values of so many entries."""
    offsets = np.append(0, np.cumsum(counts * flat.itemsize)).astype(np.int32)
    data = np.ascontiguousarray(flat).tobytes()
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _flat(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a column of :func:`_binary`, and the number in each value."""
    column = pc.fill_null(column, b"")
    counts = pc.binary_length(column).to_numpy(zero_copy_only=False) // kind.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), counts


def encode(vectors: np.ndarray) -> pa.Array:
    """Vectors with a byte for each component, after the step between two byte values."""
    step = np.maximum(np.abs(vectors).max(axis=1, initial=0, keepdims=True) / 127, 1e-30).astype("<f4")
    rounded = np.rint(vectors / step).astype(np.int8)
    codes = np.concatenate([step.view(np.uint8), rounded.view(np.uint8)], axis=1)
    return _binary(codes.ravel(), np.full(len(codes), codes.shape[1]))


def decode(codes: list[bytes], width: int) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, width)
    return raw[:, 4:].view(np.int8).astype(np.float32) * np.ascontiguousarray(raw[:, :4]).view("<f4")


def fit_tree(sample: np.ndarray, depth: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds that halve the sample, its halves, and so on."""
    directions = np.zeros((1 << depth, sample.shape[1]), np.float32)
    thresholds = np.zeros(1 << depth, np.float32)
    members = {1: np.arange(len(sample))}
    for node in range(1, 1 << depth):
        own = members.pop(node)
        if len(own) > 1:
            a, b = random.choice(own, 2, replace=False)
            directions[node] = sample[a] - sample[b]
        products = sample[own] @ directions[node]
        thresholds[node] = np.median(products) if len(own) else 0
        above = products > thresholds[node]
        members[2 * node], members[2 * node + 1] = own[~above], own[above]
    return directions, thresholds


def leaf_of(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    directions, thresholds = tree
    node = np.ones(len(vectors), np.int64)
    for _ in range(len(thresholds).bit_length() - 1):
        node = 2 * node + (np.einsum("nd,nd->n", vectors, directions[node]) > thresholds[node])
    return node


def _nearest(near: np.ndarray, ids: np.ndarray, count: int) -> pa.Array:
    """The ``count`` greatest values of each row that are above minus infinity, as lists of entries."""
    if near.shape[1] > count:
        at = np.argpartition(-near, count - 1, axis=1)[:, :count]
        near, ids = np.take_along_axis(near, at, 1), ids[at]
    else:
        ids = np.broadcast_to(ids, near.shape)
    kept = near > -np.inf
    flat = np.zeros(int(kept.sum()), ENTRY)
    flat["id"], flat["near"] = ids[kept], near[kept]
    return _binary(flat, kept.sum(axis=1))


def _groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Sorted rows, cut between keys only."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        keys = batch[key].to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        cut = changes[-1] + 1 if len(changes) else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut) if batch.num_rows else None
    if rest is not None:
        yield rest


def _merged(lists: DataFrame, length: int, followed: int) -> DataFrame:
    """One list for each ``node``, of its ``length`` nearest entries; ``next`` are the nearest to follow now.

    One row of each node has its ``code``.
    """
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches, "node"):
            nodes = batch["node"].to_numpy()
            codes = batch.filter(pc.is_valid(batch["code"]))
            group = np.searchsorted(codes["node"].to_numpy(), nodes)
            flat, counts = _flat(batch["found"], ENTRY)
            owner = np.repeat(group, counts)
            order = np.lexsort((1 - flat["old"], flat["id"], owner))
            flat, owner = flat[order], owner[order]
            first = np.append(True, (owner[1:] != owner[:-1]) | (flat["id"][1:] != flat["id"][:-1]))[:len(flat)]
            flat, owner = flat[first], owner[first]
            order = np.lexsort((flat["id"], -flat["near"], owner))
            flat, owner = flat[order], owner[order]
            kept = np.arange(len(flat)) - np.searchsorted(owner, owner) < length
            flat, owner = flat[kept].copy(), owner[kept]
            new = np.flatnonzero(flat["old"] == 0)
            new = new[np.arange(len(new)) - np.searchsorted(owner[new], owner[new]) < followed]
            flat["old"][new] = 1
            ends = np.append(0, np.cumsum(np.bincount(owner[new], minlength=codes.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [codes["node"], codes["code"], _binary(flat, np.bincount(owner, minlength=codes.num_rows)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat["id"][new]))],
                ["node", "code", "found", "next"])

    return lists.repartition("node").sortWithinPartitions("node").mapInArrow(merge, _LISTS)


def _first_lists(nodes: DataFrame, count: int, width: int, seed: int) -> DataFrame:
    """The nearest vectors of each one among those that share a leaf of a tree with it."""
    sampled = nodes.where(F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(ceil(count / SAMPLE))) == 0).select("code")
    sample = decode([r.code for r in sampled.collect()], width)
    depth = max(0, min(ceil(log2(count / BLOCK)), int(log2(max(len(sample), 1) / 64))))
    parts = ceil(count / (BLOCK << depth))
    random = np.random.default_rng(seed)
    trees = [fit_tree(sample, depth, random) for _ in range(TREES if depth or parts > 1 else 1)]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(seed)
        for batch in batches:
            vectors = decode(batch["code"].to_pylist(), width)
            for number, tree in enumerate(trees):
                leaf = (number << depth + 1) + leaf_of(vectors, tree)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * parts + draw.integers(0, parts, len(leaf))), batch["node"], batch["code"]],
                    ["leaf", "node", "code"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches, "leaf"):
            leaves = batch["leaf"].to_numpy()
            heads = np.flatnonzero(np.append(True, leaves[1:] != leaves[:-1]))
            for a, b in zip(heads, np.append(heads[1:], len(leaves))):
                ids, vectors = batch["node"].to_numpy()[a:b], decode(batch["code"].slice(a, b - a).to_pylist(), width)
                for at in range(0, len(ids), 512):
                    near = vectors[at:at + 512] @ vectors.T
                    near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at:at + 512]), _nearest(near, ids, LIST // 2 if len(trees) > 1 else LIST)],
                        ["node", "found"])

    return (nodes.mapInArrow(place, "leaf long, node long, code binary").repartition("leaf")
            .sortWithinPartitions("leaf").mapInArrow(compare, "node long, found binary"))


def neighbour_graph(nodes: DataFrame, count: int, width: int, seed: int = 1) -> DataFrame:
    """For each of ``count`` rows ``node, code``, the list of the nearest others found."""
    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors that follow the same one learn of others nearer than the last in their lists."""
        for block in blocks(batches, "center"):
            rows, columns = sides(block)
            ids, last = block["node"].to_numpy(), block["last"].to_numpy()
            vectors = decode(block["code"].to_pylist(), width)
            for a, b in [(rows, columns)] + [(columns, rows)] * (rows is not columns):
                near = vectors[a] @ vectors[b].T
                near[(near <= last[a][:, None]) | (ids[a][:, None] == ids[b])] = -np.inf
                useful = (near > -np.inf).any(axis=1)
                if useful.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[a][useful]), _nearest(near[useful], ids[b], FOLLOWED // 2)], ["node", "found"])

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, counts = _flat(batch["found"], ENTRY)
            last = np.full(len(counts), -np.inf, np.float32)
            full = counts >= LIST
            last[full] = flat["near"][np.cumsum(counts)[full] - 1]
            own = batch["next"].value_lengths().to_numpy(zero_copy_only=False)
            at = pa.array(np.repeat(np.arange(len(own)), own))
            yield pa.RecordBatch.from_arrays(
                [batch["next"].flatten(), batch["node"].take(at), batch["code"].take(at), pa.array(last).take(at)],
                ["center", "node", "code", "last"])

    def with_codes(lists: DataFrame, known: DataFrame) -> DataFrame:
        return known.unionByName(lists, allowMissingColumns=True)

    graph = landed(_merged(with_codes(_first_lists(nodes, count, width, seed), nodes), LIST, FOLLOWED), "graph")
    for _ in range(ROUNDS):
        if graph.agg(F.sum(F.size("next"))).first()[0] <= SETTLED * FOLLOWED * count:
            break
        met = in_blocks(graph.mapInArrow(members, "center long, node long, code binary, last float"), "center", "node")
        learnt = met.mapInArrow(meet, "node long, found binary")
        graph = landed(_merged(with_codes(learnt, graph.drop("next")), LIST, FOLLOWED), "graph")
    return graph


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``embeddings`` that ``is_query`` selects.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score`` (in double precision, of the
    vectors as stored); equal scores are in order of ``vec_id``. All rows but the query's
    own are candidates; if there are fewer than ``k``, all are returned. Vectors that are null,
    empty or zero, or hold nulls, NaN or infinities take no part, and neither do rows without
    ``vec_id``. A shorter vector counts as if it ended in zeros. Rows that repeat id and vector are one.

    Equal vectors are one place in the graph. The result is approximate: a near
    vector is missed if no chain of links leads to it. For inner products, vectors get one more
    component that makes all equally long, so that the nearest have the largest product.
    """
    usable = ((F.size("vector") > 0) & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
                              F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & usable))
    # More copies than these can't be among the nearest.
    copies = (rows.select("vector", "vec_id").distinct()
              .withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
              .where(F.col("n") <= k + 1).groupBy("vector")
              .agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")))
    places = landed(copies, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, dims, longest = places.agg(F.count("node"), F.max(F.size("vector")), F.max(square)).first()
    if not count:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score")).limit(0)
    width = 4 + dims + 1

    def padded(column: pa.Array) -> np.ndarray:
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        out = np.zeros((len(lengths), dims))
        out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
        return out

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = padded(batch["vector"]) / longest ** 0.5
            rest = np.sqrt(np.maximum(1 - (vectors * vectors).sum(axis=1, keepdims=True), 0))
            unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], encode(np.hstack([vectors, rest])), encode(np.hstack([unit, 0 * rest]))],
                ["node", "code", "query"])

    codes = landed(places.mapInArrow(coded, "node long, code binary, query binary"), "codes")
    graph = neighbour_graph(codes.select("node", "code"), count, width)

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, counts = _flat(batch["found"], ENTRY)
            place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["node"].to_numpy(), counts)), pa.array(flat["id"]), pa.array(place)],
                ["center", "node", "place"])

    listed = graph.mapInArrow(links, "center long, node long, place long")
    # Vectors that are in nobody's list can be reached from those in their own.
    some = Window.partitionBy("center").orderBy(F.xxhash64("center", "node"))
    back = (listed.select(F.col("node").alias("center"), F.col("center").alias("node"))
            .withColumn("place", F.row_number().over(some)).where(F.col("place") <= BACK))
    linked = landed(listed.where(F.col("place") < LINKS).union(back).select("center", "node").distinct()
                    .join(codes.select("node", "code"), "node")
                    .groupBy("center").agg(F.collect_list(F.struct("node", "code")).alias("links")), "graph")
    asked = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").distinct().join(
        places.select("vector", "node"), "vector").select("query_id", "node")
    asked = landed(asked, "queries")

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            ends = batch["links"].value_lengths().to_numpy(zero_copy_only=False)
            found = batch["links"].flatten()
            query = decode(batch["code"].to_pylist(), width)
            flat = np.zeros(len(found), ENTRY)
            flat["id"] = found.field("node").to_numpy()
            flat["near"] = np.einsum("nd,nd->n", decode(found.field("code").to_pylist(), width),
                                     np.repeat(query, ends, axis=0))
            yield pa.RecordBatch.from_arrays([batch["node"], _binary(flat, ends)], ["node", "found"])

    own = F.array("node").alias("next")
    state = codes.join(asked.select("node").distinct(), "node").select(
        "node", F.col("query").alias("code"), F.lit(None).cast("binary").alias("found"), own)
    for _ in range(HOPS):
        requests = state.select("node", "code", F.explode("next").alias("center"))
        answers = requests.join(linked, "center").select("node", "code", "links").mapInArrow(
            follow, "node long, found binary")
        state = landed(_merged(state.drop("next").unionByName(answers, allowMissingColumns=True), FOUND, BEAM), "search")

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, counts = _flat(batch["found"], ENTRY)
            at = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts) < 2 * k
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["node"].to_numpy(), counts)[at]), pa.array(flat["id"][at])], ["query", "node"])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = np.einsum("nd,nd->n", padded(batch["vector"]), padded(batch["of_query"]))
            yield pa.RecordBatch.from_arrays([batch["query"], batch["ids"], pa.array(products)], ["query", "ids", "score"])

    pairs = state.mapInArrow(nearest, "query long, node long").union(
        state.select("node", "node")).distinct()
    of_query = places.select(F.col("node").alias("query"), F.col("vector").alias("of_query"))
    scored = (pairs.join(places, "node").join(of_query, "query").select("query", "ids", "vector", "of_query")
              .mapInArrow(score, "query long, ids array<long>, score double")
              .select("query", F.explode("ids").alias("vec_id"), "score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    scored = scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("n"))
    return (asked.join(scored, asked["node"] == scored["query"]).where("vec_id <> query_id")
            .select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
