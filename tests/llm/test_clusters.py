"""Clusters of small made-up vectors, against a version in plain Python integers."""

import hashlib
import math
import random

import numpy as np

from tidemark.llm import clusters


def by_definition(rows, k, rounds, dims):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    return {(i, c, d, sum(e for _, b, e in found if b == c), sum(e for *_, e in found),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found}


def test_clusters_match_plain_integers(spark):
    rnd = random.Random(5)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = [(k, [x + rnd.gauss(0, .3) for x in rnd.choice(centres)]) for k in range(700)]
    rows += [(k, rows[3][1]) for k in range(700, 1000)]  # a frequent vector
    rows += [(1000, None), (1001, [1.0] * 5), (1002, [None] + [1.0] * 5), (1003, [math.nan] * 6),
             (1004, [math.inf] * 6), (1005, [0.0] * 6), (1006, [9000.5] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    got = clusters.cluster_vectors(table, k=5, rounds=4, dims=6)
    assert {tuple(r) for r in got.collect()} == by_definition(rows, 5, 4, 6) and got.count() == 1002


def test_few_equal_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = clusters.cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], schema), dims=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in few.collect()) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert clusters.cluster_vectors(spark.createDataFrame([], schema)).collect() == []


def test_the_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = clusters.hilbert_keys(cells, bits)
        walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
