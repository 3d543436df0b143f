"""Clusters equal a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from hourglass.llm.centroids import cluster_vectors, nearest_centroid

VECTORS = "vec_id long, label int, cluster string, embedding array<float>"


def plain_clusters(rows: list[tuple]) -> list[tuple]:
    """Every vector against every centroid, in Python integers."""
    kept = {r[0]: [math.floor(64 * x) for x in r[3]] for r in rows
            if r[3] and len(r[3]) == 64 and all(x is not None and math.isfinite(x) for x in r[3])}
    start = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [kept[i] for i in start]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((away(v, c), k) for k, c in enumerate(centroids))
    for _ in range(3):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, vs in groups.items():
            centroids[k] = [sum(xs) // len(xs) for xs in zip(*vs, strict=True)]
    found = {i: nearest(v) for i, v in kept.items()}
    total = sum(d for d, _ in found.values())
    own = {k: sum(d for d, c in found.values() if c == k) for k in range(16)}
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((i, k, d, own[k], total, digest(k)) for i, (d, k) in found.items())


@pytest.mark.parametrize("size", [5, 600])
def test_equals_plain_version(spark, size):
    r = random.Random(size)
    vector = lambda spread: [round(r.gauss(0, spread), 2) * 0.5 for _ in range(64)]
    same = vector(1)
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [1.0] * 63 + [float("inf")]]
    rows = [(i, None, "x", vector(0.3)) for i in range(size)] + [(size + i, 1, None, same) for i in range(size // 3)]
    rows += [(2 * size + i, 0, "", v) for i, v in enumerate(odd)]
    got = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(7))
    single = [(i, a, b, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, a, b, v in rows]
    assert sorted(map(tuple, got.collect())) == plain_clusters(single)


def test_no_usable_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([(1, 1, "x", None)], VECTORS)).collect() == []
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_ties_go_to_the_smaller_number():
    r = np.random.default_rng(3)
    vectors, centroids = r.integers(-2, 3, (500, 3)), r.integers(-2, 3, (9, 3))
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    cluster, distance = nearest_centroid(vectors, centroids)
    assert (cluster == apart.argmin(1)).all() and (distance == apart.min(1)).all()
