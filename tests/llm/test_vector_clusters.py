"""Clusters against a plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tablewright.llm import vector_clusters as vc


def plain_clusters(rows: list[tuple]) -> list[tuple]:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:16]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(4):
        found = [min((distance(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
        if step < 3:
            for j in range(len(centroids)):
                own = [v for (_, v), (_, k) in zip(kept, found) if k == j]
                if own:
                    centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    inertia = [sum(d for d, k in found if k == j) for j in range(len(centroids))]
    return sorted((i, j, d, inertia[j], sum(inertia), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
                  for (i, _), (d, j) in zip(kept, found))


def grouped_vectors(n: int) -> list[tuple]:
    rng = random.Random(2)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(12)]
    return [(i, [float(np.float32(x + rng.gauss(0, 0.15))) for x in middles[min(int(rng.expovariate(0.4)), 11)]]) for i in range(n)]


def test_equals_plain_clusters(spark, tmp_path):
    rows = grouped_vectors(400)
    rows += [(1_000, None), (1_001, [0.5] * 63), (1_002, [None] + [0.5] * 63), (1_003, [math.nan] + [0.5] * 63), (1_004, [math.inf] + [0.5] * 63)]
    rows += [(2_000 + i, [0.25] * 64) for i in range(150)]  # ties
    random.Random(3).shuffle(rows)
    (spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 as cluster", "2 as distance", "'a' as vector")
     .write.parquet(f"{tmp_path}/embeddings.parquet"))
    assert sorted(map(tuple, vc.embedding_clusters(spark, str(tmp_path)).collect())) == plain_clusters(rows)


def test_bounds_spare_comparisons_and_more_than_full_drift_would(spark, monkeypatch):
    vectors = spark.createDataFrame(grouped_vectors(3_000), "vec_id bigint, embedding array<float>")
    compared = lambda: vc.cluster_vectors(vectors)[0].filter("compared").count()
    tight = compared()
    monkeypatch.setattr(vc, "tight_drift", lambda old, new, radius: np.tile(np.linalg.norm(new - old, axis=1), (len(old), 1)))
    full = compared()
    assert tight < full < 3_000


def test_drift_is_a_bound_and_below_the_full_way():
    rng = np.random.default_rng(5)
    for _ in range(60):
        old = rng.normal(size=(5, 3)) * 4
        new, radius = old + rng.normal(size=(5, 3)) * rng.uniform(0, 4), rng.uniform(0, 5, 5)
        new[4] = old[4]
        drift = vc.tight_drift(old, new, radius)
        way = np.linalg.norm(new - old, axis=1)
        assert (drift <= way + 1e-9).all() and (drift[:, 4] == 0).all()
        direction = rng.normal(size=(4_000, 3))
        inside = direction / np.linalg.norm(direction, axis=1)[:, None] * rng.uniform(0, 1, (4_000, 1)) ** (1 / 3)
        for i in range(5):
            points = old[i] + radius[i] * inside
            for j in range(5):
                nearer = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                assert nearer.max() <= drift[i, j] + 1e-9
    apart = vc.tight_drift(np.array([[0.0, 0], [10, 0]]), np.array([[0.0, 0], [10, 3]]), np.array([1.0, 1.0]))
    assert apart[0, 1] < 1  # it moved past the sphere, not towards it


def test_large_components_stay_exact():
    vectors = np.array([[2**27, -2**27], [2**27 - 1, 5]], np.int64)
    centroids = np.array([[-2**27, 2**27], [3, 4]], np.int64)
    assert vc.squared_distances(vectors, centroids).tolist() == [
        [sum((int(a) - int(b)) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]


def test_odd_rows(spark):
    few = spark.createDataFrame([(None, [1.0] * 64), (3, [1.0] * 64), (3, [1.0] * 64), (4, [-1e30] * 64)], "vec_id bigint, embedding array<double>")
    rows = vc.cluster_vectors(few)[0].collect()
    assert [(r["cluster"], r["distance"]) for r in rows] == [(0, 0)] * 3
    assert vc.cluster_vectors(few.limit(0))[0].count() == 0
