"""Clusters of embeddings around centroids, with most distances ruled out instead of calculated.

Vectors are turned into integers, so every distance, sum and centroid is exact and the same
whatever the partitioning.  A few fixed pivots are chosen once and each vector's distances to
them are stored with it.  For a vector v, a centroid c and pivots p, s, Ptolemy's inequality gives

    d(v, c) * d(p, s) >= |d(v, p) * d(c, s) - d(v, s) * d(c, p)|

so the stored distances bound those to any centroid from below.  Bounds are rounded down, and
a centroid is left out only if its bound exceeds a distance already known; the others are
calculated exactly.

The driver holds the centroids and sums of one row per cluster, never vectors of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components up to this size keep squared distances within 64 bits.
LARGEST = 1 << 26
ROUNDING = 1e-12


def _points(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has ``dims`` finite components, and those as ``floor(scale * x)``."""
    column = column.fill_null([])
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dims)
    begins = np.concatenate(([0], np.cumsum(sizes)))[rows]
    found = values[begins[:, None] + np.arange(dims)].reshape(len(rows), dims)
    whole = np.isfinite(found).all(axis=1)
    found = np.floor(scale * found[whole])
    if found.size and np.abs(found).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // scale}")
    return rows[whole], found.astype(np.int64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows."""
    return ((a - b) ** 2).sum(axis=-1)


@dataclass
class Pivots:
    points: np.ndarray

    @classmethod
    def choose(cls, candidates: np.ndarray, n: int) -> Pivots:
        """Up to ``n`` different candidates, each as far as possible from those before it."""
        chosen = candidates[:1]
        while 0 < len(chosen) < n:
            gaps = np.min([_squared(candidates, p) for p in chosen], axis=0)
            if not gaps.max():
                break
            chosen = np.concatenate((chosen, candidates[[gaps.argmax()]]))
        return cls(chosen)

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([_squared(points, p) for p in self.points], axis=1).astype(float))

    def bounds(self, to_vectors: np.ndarray, to_centroids: np.ndarray) -> np.ndarray:
        """What the squared distance of each vector to each centroid is at least."""
        found = np.zeros((len(to_vectors), len(to_centroids)))
        between = self.distances(self.points)
        for p, s in combinations(range(len(self.points)), 2):
            one = to_vectors[:, [p]] * to_centroids[:, s]
            two = to_vectors[:, [s]] * to_centroids[:, p]
            np.maximum(found, (np.abs(one - two) - ROUNDING * (one + two)) / between[p, s], out=found)
        return found ** 2 * (1 - ROUNDING)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots,
            ) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each point's nearest centroid, the smaller one of equals, its squared
    distance, and how many distances were calculated."""
    bounds = pivots.bounds(to_pivots, pivots.distances(centroids))
    best = bounds.argmin(axis=1)
    distance = _squared(points, centroids[best])
    first, calculated = best.copy(), len(points)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (first != number))
        own = _squared(points[rows], centroid)
        closer = (own < distance[rows]) | ((own == distance[rows]) & (number < best[rows]))
        best[rows[closer]], distance[rows[closer]] = number, own[closer]
        calculated += len(rows)
    return best, distance, calculated


@dataclass
class Clusters:
    """``vectors`` has ``vec_id``, ``cluster`` and the squared ``distance``; ``centroids`` are integers."""
    vectors: DataFrame
    centroids: np.ndarray


def fit(embeddings: DataFrame, path: str, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
        seed: int = 1, n_pivots: int = 6) -> Clusters:
    """Assign all vectors (``vec_id``, ``embedding``) to ``k`` centroids after ``rounds`` rounds.

    Vectors that are null, have another number of components than ``dims``, or a null or
    infinite one, are left out.  The first centroids are the vectors whose ids hash lowest with
    ``seed``; a missing id counts as empty text, and rows with equal ids are all kept.  Fewer
    than ``k`` vectors give as many clusters, and an empty table gives none.  Other columns are
    left out.  The integer vectors are stored under ``path``, which all executors must reach."""
    spark = embeddings.sparkSession
    given = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    def prepared(pivots: Pivots | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, points = _points(batch["embedding"], dims, scale)
                far = pivots.distances(points) if pivots and len(points) else np.zeros((len(points), 0))
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(rows)), pa.array([p.tobytes() for p in points.astype("<i4")], pa.binary()),
                    pa.array([p.tobytes() for p in far.astype("<f8")], pa.binary())], names=["vec_id", "point", "to_pivots"])
        return given.mapInArrow(run, "vec_id long, point binary, to_pivots binary")

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = prepared(None).orderBy(key, "point").limit(k).collect()
    centroids = np.array([np.frombuffer(r.point, "<i4") for r in first], dtype=np.int64).reshape(len(first), dims)
    pivots = Pivots.choose(centroids, n_pivots)
    prepared(pivots).write.parquet(path)
    stored = spark.read.schema("vec_id long, point binary, to_pivots binary").parquet(path)

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = np.frombuffer(b"".join(batch["point"].to_pylist()), "<i4").astype(np.int64).reshape(-1, dims)
        far = np.frombuffer(b"".join(batch["to_pivots"].to_pylist()), "<f8").reshape(len(points), -1)
        return points, *nearest(points, far, centroids, pivots)[:2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((len(centroids), dims), dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            points, best, _ = assigned(batch)
            np.add.at(total, best, points)
            n += np.bincount(best, minlength=len(n))
        own = np.repeat(np.arange(len(n)), dims)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.tile(np.arange(dims), len(n))), pa.array(total.ravel()),
                                          pa.array(n[own])], names=["cluster", "component", "total", "n"])

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assigned(batch)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(best.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    for _ in range(rounds if len(centroids) else 0):
        # A number per cluster and component, whatever the number of vectors.
        moved = centroids.copy()
        whole = F.col("total").cast("decimal(38,0)")
        for r in stored.mapInArrow(sums, "cluster long, component long, total long, n long").groupBy(
                "cluster", "component").agg(F.sum(whole).alias("total"), F.sum("n").alias("n")).collect():
            if r.n:
                moved[r.cluster, r.component] = int(r.total) // r.n
        centroids = moved
    return Clusters(stored.mapInArrow(distances, "vec_id long, cluster int, distance long"), centroids)


def digest(centroid: np.ndarray) -> str:
    """Checksum of a centroid's components as decimal numbers."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
