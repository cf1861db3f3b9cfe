"""Exact top-k search against brute force."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries, top_k as search


def brute_force(rows, is_query, k):
    """rows: {id: vector}; the expected (query, rank, vector, score) rows."""
    terms = {i: [math.floor(64 * x) for x in v] for i, v in rows.items()}
    out = []
    for q in filter(is_query, terms):
        scores = sorted(
            (-sum(a * b for a, b in zip(terms[q], v)), i) for i, v in terms.items() if i != q
        )
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_ties_signs_and_rows_that_take_no_part(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 9)
    monkeypatch.setattr(search, "SHARD_SIZE", 40)
    rng = random.Random(1)
    rows = {i: [float(rng.choice([-2, -0.5, 0, 0.25, 1])) for _ in range(7)] for i in range(150)}
    rows |= {i: [0.5] * 7 for i in range(150, 190)} | {190: [], 191: [-3.0] * 7}
    bad = [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("-inf"), 1.0]),
           (None, [1.0] * 7), (3, rows[3])]
    df = spark.createDataFrame([*rows.items(), *bad], "vec_id long, embedding array<float>")
    got = search.top_k(df, F.col("vec_id") % 10 == 0, k=12).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 10 == 0, 12)


def test_fewer_candidates_than_wanted(spark):
    df = spark.createDataFrame([(1, [0.1]), (2, [0.2])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, search.top_k(df, F.lit(True)).collect())) == [(1, 1, 2, 72), (2, 1, 1, 72)]
    assert search.top_k(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = {
        r.vec_id: np.floor(np.array(r.embedding, float) * 64).astype(int)
        for r in queries.read(spark, path, "embeddings").collect()
        if r.embedding and None not in r.embedding and all(map(math.isfinite, r.embedding))
    }
    got = {}
    for r in queries.similar_vectors(spark, path).collect():
        got.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    ids = np.array(sorted(rows))
    matrix = np.stack([rows[i] for i in ids])
    for q in ids[ids % 20 == 0]:
        scores = matrix @ rows[q]
        best = [(-s, i) for s, i in sorted(zip(-scores, ids)) for s in [-s] if i != q][:20]
        assert sorted(got[q]) == [(rank, *x) for rank, x in enumerate(best, 1)]
