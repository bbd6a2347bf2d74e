"""Clusters of whole-number vectors against a comparison with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from courtside.llm.centroids import Centroids, clustered


def plain_version(rows: list[tuple], k: int, rounds: int, dim: int, scale: int) -> dict:
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows
            if v is not None and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centers = [kept[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        at = {i: nearest(v)[1] for i, v in kept.items()}
        centers = [[sum(x) // len(x) for x in zip(*[kept[i] for i in at if at[i] == j])] or c
                   for j, c in enumerate(centers)]
    final = {i: nearest(v) for i, v in kept.items()}
    total = sum(d for d, _ in final.values())
    return {i: (c, d, sum(e for e, o in final.values() if o == c), total, centers[c]) for i, (d, c) in final.items()}


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(5, 8))
    rows = [(i, [float(x) for x in middles[i % 5] + rng.normal(size=8) / 4]) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 7), (2003, [None] + [1.0] * 7),
             (2004, [math.nan] * 8), (2005, [math.inf] + [0.0] * 7), (2006, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    for k in (1, 7, 16):
        got = {r.vec_id: tuple(r)[1:] for r in clustered(table, k=k, dim=8, scale=10).collect()}
        assert got == plain_version(rows, k, 3, 8, 10)


def test_search_skips_centroids_and_keeps_the_smallest_number_of_equals():
    rng = np.random.default_rng(6)
    # Clusters that differ in their means, each with vectors around it; some centroids are equal.
    centers = rng.integers(-500, 500, (62, 16)) + rng.integers(-900, 900, (62, 1))
    centers[10:20] = centers[30:40]
    vectors = np.concatenate([centers[rng.integers(0, 62, 2000)] + rng.integers(-90, 90, (2000, 16)), centers,
                              rng.integers(-900, 900, (500, 16))])
    apart = ((vectors[:, None] - centers[None]) ** 2).sum(axis=2)
    number, distance, compared = Centroids(centers).nearest(vectors)
    assert (distance == apart.min(axis=1)).all() and (number == apart.argmin(axis=1)).all()
    assert compared < apart.size / 2


def test_vectors_of_any_size_and_tables_without_vectors(spark):
    huge = spark.createDataFrame([(1, [3e38] * 4), (1, [-3e38] * 4), (None, [0.0] * 4)],
                                 "vec_id long, embedding array<float>")
    rows = clustered(huge, k=2, dim=4).collect()
    assert sorted((r.vec_id or 0, r.cluster) for r in rows)[1:] == [(1, 0), (1, 1)]
    assert clustered(huge.where("vec_id > 5"), dim=4).count() == 0
    assert clustered(huge, dim=64).count() == 0
