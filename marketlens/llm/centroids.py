"""Clustering vectors around centroids, exactly, with an equal-average equal-variance search.

Vectors are quantised to integers.  For every vector the centroids are tried from the one with the
nearest component sum outwards.  With ``d`` components, the squared distance times ``d`` is at least
the squared difference of the sums plus the squared difference of the deviations, so the search
stops where the sums alone are too far apart and skips centroids whose deviation rules them out.
What is left is measured in integers, so ties and results do not depend on rounding.

Each round is one pass over the vectors; a task adds up its vectors per cluster, so only sums are
shuffled and only the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import settled
from marketlens.llm.top_k import quantised

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
SEED = 3

# Components up to this size keep squared distances of 64 components within 64 bits.
MOST = 1 << 27


@dataclass(frozen=True)
class Clustering:
    rows: DataFrame  # vec_id, cluster and distance (squared) of every vector
    centroids: np.ndarray  # one row of integers per cluster


def _deviation(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The root of the summed squared differences from the mean, times the root of their number."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.sqrt(np.maximum(vectors.shape[1] * squares.astype(float) - sums.astype(float) ** 2, 0))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and its squared distance; ties go to the smaller number."""
    width = vectors.shape[1]
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    tried = centroids[order]
    sums, own = tried.sum(axis=1), vectors.sum(axis=1)
    deviations, own_deviation = _deviation(tried, sums), _deviation(vectors, own)
    right = np.searchsorted(sums, own)
    left = right - 1
    found = np.full(len(vectors), len(order))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    at = np.arange(len(vectors))
    while len(at):
        lower = np.where(left[at] >= 0, own[at] - sums[left[at]], np.inf)
        upper = np.where(right[at] < len(order), sums[np.minimum(right[at], len(order) - 1)] - own[at], np.inf)
        gap = np.minimum(lower, upper)
        # Bounds are floats; the slack keeps a centroid that they only seem to rule out.
        limit = width * best[at].astype(float) * (1 + 1e-9) + 1
        open_ = (gap < np.inf) & (gap**2 <= limit)
        at, gap, limit, down = at[open_], gap[open_], limit[open_], (lower <= upper)[open_]
        place = np.where(down, left[at], right[at])
        left[at] -= down
        right[at] += ~down
        apart = deviations[place] - own_deviation[at]
        likely = gap**2 + apart**2 * (1 - 1e-6) <= limit
        rows, place = at[likely], place[likely]
        distance = ((vectors[rows] - tried[place]) ** 2).sum(axis=1)
        number = order[place]
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], number[better]
    return found, best


def _cluster_sums(frames: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[pd.DataFrame]:
    """Per cluster and component the sum over a task's vectors, and their number."""
    sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
    for frame in frames:
        if len(frame):
            vectors = np.stack(frame["terms"].to_numpy()).astype(np.int64)
            cluster, _ = nearest(vectors, centroids)
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(centroids))
    cluster, component = np.indices(sums.shape)
    yield pd.DataFrame({
        "cluster": cluster.ravel(), "component": component.ravel(), "total": sums.ravel(),
        "n": counts.repeat(sums.shape[1]),
    })


def _assigned(frames: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            vectors = np.stack(frame["terms"].to_numpy()).astype(np.int64)
            cluster, distance = nearest(vectors, centroids)
            yield pd.DataFrame({"vec_id": frame["vec_id"], "cluster": cluster, "distance": distance})


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, scale: int = SCALE, seed: int = SEED) -> Clustering:
    """Group ``vectors`` (``vec_id``, ``embedding``) around ``clusters`` centroids.

    The first centroids are vectors picked by a hash of ``seed`` and id.  Each round assigns every
    vector to the nearest centroid and moves the centroid to the floor of the mean; one without
    vectors stays.  After the last round vectors are assigned once more.

    Vectors without an id, with another number of components, or with one that is null, not finite
    or beyond :data:`MOST` when quantised take no part.  Repeated rows all count.  With fewer
    vectors than clusters there are fewer clusters, and an empty table gives an empty result.
    """
    kept = settled(
        vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("terms"))
        .where(F.col("vec_id").isNotNull() & (F.size("terms") == components)
               & F.forall("terms", lambda x: x.between(-MOST, MOST)))
    )
    picked = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(picked, "terms").limit(clusters).collect()
    centroids = np.array([r.terms for r in first], np.int64).reshape(len(first), components)
    for _ in range(rounds if len(first) else 0):
        moved = centroids.copy()
        sums = kept.mapInPandas(
            lambda frames, c=centroids: _cluster_sums(frames, c),
            "cluster int, component int, total long, n long",
        ).groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        for r in sums.where("n > 0").collect():
            moved[r.cluster, r.component] = r.total // r.n
        if (moved == centroids).all():
            break
        centroids = moved
    rows = kept.mapInPandas(lambda frames: _assigned(frames, centroids),
                            "vec_id long, cluster int, distance long")
    return Clustering(settled(rows), centroids)
