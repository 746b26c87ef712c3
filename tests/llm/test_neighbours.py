"""Neighbour search over made-up vectors: recall against brute force, copies, ties and odd vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, score double"


def search(spark, rows, k):
    table = spark.createDataFrame([(i, v, 0.0) for i, v in rows], SCHEMA)
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def by_brute_force(rows, query, k):
    vectors = dict(rows)
    own = np.array(vectors[query])
    return sorted(((i, float(own @ np.array(v))) for i, v in rows if i != query), key=lambda r: (-r[1], r[0]))[:k]


def test_few_vectors_are_searched_exactly(spark):
    rnd = np.random.default_rng(2)
    rows = [(k, v.tolist()) for k, v in enumerate(rnd.normal(size=(60, 8)) * rnd.uniform(0.5, 2, (60, 1)))]
    rows += [(k, rows[20][1]) for k in range(60, 130)]  # a frequent vector
    odd = [(140, None), (141, []), (142, [0.0] * 8), (143, [math.nan] * 8), (144, [1.0, None]), (None, [1.0] * 8)]
    found = search(spark, rows + odd + rows[:3], 10)
    assert sorted(found) == [0, 20, 40, 60, 80, 100, 120]
    for query, got in found.items():
        want = by_brute_force(rows, query, 10)
        assert [i for i, _ in got] == [i for i, _ in want]
        assert np.allclose([s for _, s in got], [s for _, s in want], rtol=1e-12)


def test_all_candidates_of_a_small_table_and_an_empty_one(spark):
    found = search(spark, [(0, [1.0, 0.0]), (1, [0.5]), (2, [-1.0, 3.0])], 20)
    assert found == {0: [(1, 0.5), (2, -1.0)]}
    assert search(spark, [], 20) == {} and search(spark, [(1, None), (20, [0.0])], 20) == {}


def test_links_reach_nine_of_ten_neighbours_beyond_one_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 512)
    rnd = np.random.default_rng(7)
    vectors = rnd.normal(size=(6000, 24))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = search(spark, rows, 20)
    shares = []
    for query, got in found.items():
        near = vectors @ vectors[query]
        near[query] = -np.inf
        shares.append(len(set(np.argsort(-near)[:20]) & {i for i, _ in got}) / 20)
    assert len(found) == 300 and np.mean(shares) >= 0.9
