"""Clusters against plain integer arithmetic over all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from gambit.llm.clustering import cluster_vectors, nearest
from gambit.llm.simplex import Simplex, bounds

SCHEMA = "vec_id long, embedding array<double>, label int"


def _cluster(rows, dimensions, n_clusters, rounds):
    """Cluster by comparing every vector with every centroid."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in order[:n_clusters]]

    def assign(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(assign(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    return sorted(((i, *assign(v)[::-1]) for i, v in kept), key=repr), centroids


def _check(spark, rows, dimensions, n_clusters, rounds=3):
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(3)
    found, centroids = cluster_vectors(frame, dimensions, n_clusters, rounds, seed="2")
    expected, expected_centroids = _cluster(rows, dimensions, n_clusters, rounds)
    assert centroids.tolist() == expected_centroids
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected


def test_clusters_equal_plain_arithmetic(spark):
    draw = random.Random(9)
    middles = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(middles)]) for i in range(400)]
    rows += [(500, None), (501, []), (502, [1.0] * 7), (503, [1.0] * 7 + [None]), (504, [float("nan")] * 8), (505, [float("-inf")] * 8)]
    rows += [(None, [0.5] * 8), *rows[:30], *((600 + k, [0.25] * 8) for k in range(50))]
    _check(spark, rows, 8, 15)


def test_ties_and_flat_pivots(spark):
    # All vectors lie on a line of whole steps, so that many are as near to two centroids.
    _check(spark, [(i, [i % 9 / 256, 0.0, 1.0]) for i in range(60)], 3, 7)


def test_fewer_vectors_than_clusters_and_none(spark):
    _check(spark, [(1, [0.5, 1.0]), (2, [0.1, -1.0])], 2, 5)
    _check(spark, [], 2, 5)


def test_components_out_of_range_are_refused(spark):
    with pytest.raises(Exception, match="too large to cluster"):
        cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0], 0)], SCHEMA), 2, 1, 1, "2")


def test_bounds_hold_and_rule_centroids_out():
    draw = np.random.default_rng(3)
    middles = draw.integers(-150, 150, (40, 64))
    points = middles[draw.integers(0, 40, 500)] + draw.integers(-20, 20, (500, 64))
    simplex = Simplex(middles[:12])
    exact = ((points[:, None] - middles) ** 2).sum(axis=2)
    lower, upper = bounds(simplex.apexes(points), simplex.apexes(middles))
    assert (lower <= exact + 1e-3).all() and (upper >= exact - 1e-3).all()
    assert (lower <= upper.min(axis=1)[:, None]).mean() < 0.7
    cluster, squares = nearest(points, simplex.apexes(points), middles, simplex)
    assert (cluster == exact.argmin(axis=1)).all() and (squares == exact.min(axis=1)).all()
