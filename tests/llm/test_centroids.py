"""Clustering around centroids against brute force in plain Python."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from marketlens.llm import queries
from marketlens.llm.centroids import cluster_vectors, nearest


def brute_force(rows, clusters, rounds, scale, seed):
    """rows: [(id, vector)]; (id, cluster, distance) and the centroids."""
    terms = [(i, tuple(math.floor(scale * float(x)) for x in v)) for i, v in rows]
    picked = sorted(terms, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in picked[:clusters]]

    def assign():
        out = []
        for i, v in terms:
            d = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, d.index(min(d)), min(d)))
        return out

    for _ in range(rounds):
        groups = {}
        for (_, v), (_, c, _) in zip(terms, assign()):
            groups.setdefault(c, []).append(v)
        for c, members in groups.items():
            centroids[c] = tuple(sum(x) // len(members) for x in zip(*members))
    return sorted(assign()), centroids


def test_ties_repeats_and_rows_that_take_no_part(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.choice([-1, -0.3, 0, 0.25, 1])) for _ in range(5)]) for i in range(120)]
    rows += [(200 + i, [0.5] * 5) for i in range(30)] + rows[:4]
    bad = [(500, None), (501, [1.0] * 4), (502, [None] * 5), (503, [float("nan")] * 5), (504, []),
           (505, [float("inf")] * 5), (506, [1e30] * 5), (None, [1.0] * 5)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").repartition(5)
    got = cluster_vectors(df, clusters=6, rounds=4, components=5, scale=8)
    rows = [(i, np.array(v, np.float32)) for i, v in rows]
    want, centroids = brute_force(rows, 6, 4, 8, 3)
    assert sorted(map(tuple, got.rows.collect())) == want
    assert got.centroids.tolist() == list(map(list, centroids))


def test_search_equals_measuring_every_distance():
    rng = np.random.default_rng(5)
    for spread in (3, 1000, 1 << 27):
        vectors, centroids = (rng.integers(-spread, spread, (n, 64)) for n in (300, 40))
        centroids[7] = centroids[3]
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        found, best = nearest(vectors, centroids)
        assert (found == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_fewer_vectors_than_clusters(spark):
    df = spark.createDataFrame([(1, [0.1]), (2, [0.9])], "vec_id long, embedding array<float>")
    assert len(cluster_vectors(df, components=1).centroids) == 2
    assert cluster_vectors(df.limit(0), components=1).rows.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [
        (r.vec_id, r.embedding) for r in queries.read(spark, path, "embeddings").collect()
        if r.vec_id is not None and r.embedding and len(r.embedding) == 64
        and None not in r.embedding and all(map(math.isfinite, r.embedding))
    ]
    want, centroids = brute_force(rows, 8, 10, 1024, 3)
    got = queries.vector_clusters(spark, path).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    assert {r.inertia for r in got} == {sum(d for _, _, d in want)}
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        text = ",".join(map(str, centroids[r.cluster]))
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()
