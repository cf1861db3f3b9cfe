"""Exact top-k search by inner product, with MaxScore pruning.

Vectors are quantised to integers.  Each dimension is a term, and its posting list holds the
component of every vector.  The largest and smallest component of a list bound what the term can
add to a score, so a query's terms split into essential ones, whose lists are read for all
vectors, and the rest, which together cannot lift a vector over the score to beat.  Those are
probed only for vectors that are still competitive.

Queries and vectors are dealt into blocks of bounded size.  A task searches one block of vectors
(a shard) for one block of queries, and the shards' best rows are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import settled
from marketlens.operators.ranking import top_n_per_group

QUERY_BLOCK = 2_000
SHARD_SIZE = 8_000
_PROBED_AT_ONCE = 4


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is no finite number."""
    bad = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_in_shard(query: np.ndarray, postings: np.ndarray, bounds: np.ndarray, own: int,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the vectors that may be among the ``k`` best, ties included.

    ``postings`` has one row per term, ``bounds`` each row's smallest and largest component, and
    ``own`` is the place of the query's own vector, or -1.
    """
    most = (query[:, None] * bounds).max(axis=1)
    order = np.argsort(-most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    n = postings.shape[1]
    first = np.setdiff1d(np.arange(min(n, k + 1)), [own])
    to_beat = -np.inf if len(first) < k else np.partition(query @ postings[:, first], -k)[-k]
    essential = int(np.argmax(rest < to_beat)) if rest.min() < to_beat else len(order)
    scores = np.zeros(n, np.int64)
    for term in order[:essential]:
        scores += query[term] * postings[term]
    places = np.flatnonzero(scores + rest[essential] >= to_beat)
    places = places[places != own]
    scores = scores[places]
    for at in range(essential, len(order), _PROBED_AT_ONCE):
        terms = order[at:at + _PROBED_AT_ONCE]
        scores = scores + query[terms] @ postings[np.ix_(terms, places)]
        if len(scores) > k:
            competitive = scores + rest[min(at + _PROBED_AT_ONCE, len(order))] >= to_beat
            places, scores = places[competitive], scores[competitive]
    if len(scores) > k:
        last = np.partition(scores, -k)[-k]
        places, scores = places[scores >= last], scores[scores >= last]
    return places, scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _search(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(shard):
        shard = shard.sort_values("vec_id", ignore_index=True)
        width = max(queries["terms"].map(len).max(), shard["terms"].map(len).max())
        postings = np.ascontiguousarray(_matrix(shard["terms"], width).T)
        bounds = np.stack([postings.min(axis=1), postings.max(axis=1)], axis=1)
        ids = shard["vec_id"].to_numpy()
        for query_id, query in zip(queries["vec_id"], _matrix(queries["terms"], width)):
            at = int(np.searchsorted(ids, query_id))
            own = at if at < len(ids) and ids[at] == query_id else -1
            places, scores = best_in_shard(query, postings, bounds, own, k)
            best = np.lexsort((places, -scores))[:k]  # places follow the ids
            found.append((np.full(len(best), query_id), ids[places[best]], scores[best]))
    columns = [np.concatenate(c) if found else np.empty(0, np.int64) for c in zip(*found)] or [
        np.empty(0, np.int64)
    ] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best other vectors for every vector for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product of the quantised vectors; ties go to the smaller
    id, and a query with fewer candidates returns them all.

    Vectors that are null, lack an id or hold a null or non-finite component take no part.  Where
    an id repeats, the smallest of its quantised vectors counts.  Missing trailing components are
    zeros.  An empty table gives an empty table.
    """
    terms = settled(
        vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("terms"))
        .where("vec_id IS NOT NULL AND terms IS NOT NULL")
        .groupBy("vec_id").agg(F.min("terms").alias("terms"))
    )
    queries = terms.where(is_query)
    shards = -(-max(terms.count(), 1) // SHARD_SIZE)
    blocks = -(-max(queries.count(), 1) // QUERY_BLOCK)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Rows with the part they fall into, once for every part of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    keys = ["block", "shard"]
    found = (
        dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)
        .cogroup(dealt(terms, "shard", shards, "block", blocks).groupBy(*keys))
        .applyInPandas(lambda q, s: _search(q, s, k), "query_id long, vec_id long, score long")
    )
    return top_n_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score"
    )
