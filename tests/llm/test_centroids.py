"""Centroid clustering against brute force with whole numbers."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from trailhouse.llm.centroids import CellGrid, cluster_report, cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute(rows, clusters, rounds):
    ids = [k for k, _ in rows]
    vectors = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda k: (sha256(f"2:{ids[k]}".encode()).hexdigest()))
    centroids = vectors[order[:clusters]].copy()
    assign = lambda: ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = assign().argmin(axis=1)
        for k in range(len(centroids)):
            if (own == k).any():
                centroids[k] = vectors[own == k].sum(axis=0) // (own == k).sum()
    distance = assign()
    return {k: (int(d.argmin()), int(d.min())) for k, d in zip(ids, distance)}, centroids


@pytest.mark.parametrize("bits", [2, 6])
def test_clusters_equal_brute_force(spark, bits):
    draw = np.random.default_rng(3)
    middles = draw.normal(0, 1, (5, 8))
    rows = [(k, (middles[k % 5] + draw.normal(0, 0.2, 8)).astype(np.float32).tolist()) for k in range(300)]
    rows += [(300 + k, rows[7][1]) for k in range(40)]
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8), (905, [float("-inf")] * 8)]
    table = spark.createDataFrame([(*r, "own") for r in rows + odd], SCHEMA)
    assigned, centroids = cluster_vectors(table, clusters=7, rounds=3, dims=8, bits=bits)
    expected, middle = brute(rows, 7, 3)
    assert centroids.tolist() == middle.tolist()
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected

    report = {r.vec_id: r for r in cluster_report(assigned, centroids).collect()}
    assert len(report) == len(rows) and {r.inertia for r in report.values()} == {sum(d for _, d in expected.values())}
    own = report[0]
    assert own.cluster_inertia == sum(d for c, d in expected.values() if c == own.cluster)
    assert own.centroid_sha256 == sha256(",".join(map(str, middle[own.cluster].tolist())).encode()).hexdigest()


def test_equally_near_centroids_give_the_smallest_number():
    vectors = np.array([[0, 0], [4, 0], [2, 0]])
    grid = CellGrid(vectors.min(axis=0), vectors.max(axis=0), 1)
    assert nearest(vectors, grid.place(vectors), grid, np.array([[4, 0], [0, 0], [0, 0]])).tolist() == [1, 0, 0]


def test_few_repeated_and_very_large_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [3e38, -3e38], "")], SCHEMA)
    assigned, centroids = cluster_vectors(table, clusters=40, dims=2)
    assert len(centroids) == 3 and sorted(r.distance for r in assigned.collect()) == [0, 0, 0]
    assigned, centroids = cluster_vectors(table.limit(0), dims=2)
    assert assigned.isEmpty() and cluster_report(assigned, centroids).isEmpty()
