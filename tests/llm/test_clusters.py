"""Clusters of embeddings against a plain calculation with Python integers."""

import hashlib
import math

import numpy as np
import pytest

from letterflow.llm import jobs, pivot_clusters
from pyspark.sql import functions as F

from ..conftest import ODD, SMALL


def plain(rows, k=16, rounds=3, dims=64, scale=64):
    """``{vec_id: (cluster, distance)}`` and the centroids, without any bounds."""
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    for last in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in kept.items()}
        for n in range(len(centroids) if last < rounds else 0):
            own = [kept[i] for i in kept if found[i][1] == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[n]
    return {i: (n, d) for i, (d, n) in found.items()}, centroids


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
def test_clusters_match_a_plain_calculation(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected, centroids = plain(rows)
    found = jobs.embedding_clusters(spark, tables_dir).collect()
    n_kept = sum(i in expected and v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
                 for i, v in rows)
    assert len(found) == n_kept
    spread = {n: sum(r.distance for r in found if r.cluster == n) for n in range(16)}
    for r in found:
        assert (r.cluster, r.distance) == expected[r.vec_id]
        assert (r.cluster_inertia, r.inertia) == (spread[r.cluster], sum(spread.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_odd_vectors_and_ties(spark, work_dir):
    rows = [(i, [float(i % 3), 0.5]) for i in range(12)] + [
        (None, [1.0, 0.5]), (20, None), (21, [1.0]), (22, [None, 1.0]), (23, [math.nan, 1.0]), (24, [math.inf, 1.0]), (1, [1.0, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    found = pivot_clusters.fit(frame, f"{work_dir}/a", k=5, dims=2)
    got = found.vectors.collect()
    assert len(got) == 14 and {r.distance for r in got} == {0}
    firsts = {tuple(c): i for i, c in reversed(list(enumerate(found.centroids.tolist())))}
    scaled = {i: (v[0] * 64, 32) for i, v in rows[:13]}
    assert all(r.cluster == firsts[scaled[r.vec_id]] for r in got)
    assert pivot_clusters.fit(frame.limit(0), f"{work_dir}/b", k=5, dims=2).vectors.count() == 0


def test_bounds_never_rule_out_the_nearest():
    random = np.random.default_rng(3)
    means = random.integers(-400, 400, (12, 64))
    points = means[random.integers(0, 12, 4000)] + random.integers(-20, 20, (4000, 64))
    pivots = pivot_clusters.Pivots.choose(means, 6)
    best, distance, calculated = pivot_clusters.nearest(points, pivots.distances(points), means, pivots)
    every = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (every.argmin(axis=1) == best).all() and (every.min(axis=1) == distance).all()
    assert calculated < 0.5 * every.size
