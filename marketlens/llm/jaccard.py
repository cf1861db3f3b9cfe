"""Joining documents whose sets of word n-grams are nearly equal, exactly.

In any fixed order of the n-grams, two sets with a Jaccard similarity of at least ``t`` share one
of the first ``n - ceil(t n) + 1`` of each.  That holds for every order, so a pair is a candidate
only if it shares such a prefix under several different orders; the candidates of the orders are
intersected before anything is verified.

The work is done in two steps.  First the documents are dealt into clusters that no similar pair
crosses.  A prefix that is longer by ``m - 1`` holds at least ``m`` n-grams of any similar set, so a
document without ``m`` shared ones has no partner.  The sets of the others are cut into more
segments, by hash range, than two similar sets can have differences, so such a pair has a segment in
common; texts that merely share a phrase or a passage rarely do.  Then the sets of each cluster meet
in a task, which intersects the orders, verifies the rest exactly and returns links that connect
what belongs together, not every pair.  Equal sets count as one from the start, and very large
clusters are compared in blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.shared import settled, small_side, text_blocks, written

SHINGLE_WORDS = 3
PERCENT = 90

# The orders: by the n-gram's hash times each of these odd numbers.
ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

CLUSTER_BLOCK = 4_000  # sets of one cluster that a task compares with as many others
_RUN_SHINGLES = 1 << 18  # n-grams that are cut into segments at once
_RUN_DOCS = 1_000  # documents whose n-grams are hashed at once
_SEED = 42
_STEP = np.uint64(0xD6E8FEB86659FD93)


def prefix_length(n: int | np.ndarray, percent: int = PERCENT) -> int | np.ndarray:
    return n - (percent * n + 99) // 100 + 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text the sorted, distinct hashes of its word n-grams.

    Words are split at ASCII white space, with A-Z in lower case.  A text with fewer words than an
    n-gram is one n-gram; one without words, or null, has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    place = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    words = pc.list_flatten(split)
    real = pc.greater(pc.binary_length(words), 0)
    place, encoded = place[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(w.as_buffer(), _SEED) for w in encoded.dictionary), np.uint64,
        len(encoded.dictionary),
    )[encoded.indices.to_numpy(zero_copy_only=False)]
    total = np.zeros(len(hashes), np.uint64)
    for ahead in range(shingle_words):
        inside = place[ahead:] == place[:len(place) - ahead]
        here = total[:len(place) - ahead]
        here[inside] = _mixed(here[inside] + hashes[ahead:][inside])
    bounds = np.searchsorted(place, np.arange(len(texts) + 1))
    sets = []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        end = max(stop - shingle_words + 1, min(start + 1, stop))
        sets.append(np.unique(total[start:end]))
    return sets


def _set_rows(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in text_blocks(batch, _RUN_DOCS):
            sets = shingle_sets(docs.column("text"), shingle_words)
            packed = [s.astype("<u8").tobytes() for s in sets]
            nodes = [
                np.uint64(xxhash.xxh64_intdigest(p, _SEED)).astype(np.int64) if p else None
                for p in packed
            ]
            yield pa.RecordBatch.from_arrays(
                [docs.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "n_shingles", "node", "shingles"],
            )


def must_share(n: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """How many n-grams of its longer prefix a set shares with every similar set."""
    return np.maximum(prefix_length(n, percent) // 2, 1)


def _prefixes(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The first hashes of every set, enough to share :func:`must_share` of them."""
    for frame in frames:
        if len(frame):
            sizes = frame["n_shingles"].to_numpy(np.int64)
            lengths = prefix_length(sizes, percent) + must_share(sizes, percent) - 1
            first = [s[:8 * length] for s, length in zip(frame["shingles"], lengths)]
            yield pd.DataFrame({
                "shingle": np.frombuffer(b"".join(first), "<i8"),
                "node": frame["node"].to_numpy(np.int64).repeat(lengths),
            })


def _size_bands(last: int) -> np.ndarray:
    """Lower ends of bands of set sizes, each about a quarter wide, up to one above ``last``."""
    ends = [1]
    while ends[-1] <= last:
        ends.append(max(ends[-1] + 1, ends[-1] * 5 // 4))
    return np.array(ends, np.int64)


def segment_keys(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``sets`` and keys, such that any two similar but different sets share a key.

    Sets of at most ``s`` n-grams and their similar larger ones differ in at most
    ``d = (100 - percent) s / percent``.  Of ``d + 1 + spare`` segments more than ``spare`` are
    equal.  Each segment that is not empty gives a key; a set with more than ``spare`` empty ones,
    which is very rare, gets one key more, that of all such sets.  The smaller set's size band
    decides on the segments, so a set is cut for every band that a smaller partner may lie in.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate(sets)
    mixed = _mixed(values)
    bands = _size_bands(int(sizes.max()))
    differences = (100 - percent) * (np.append(bands[1:], bands[-1] + 1) - 1) // percent
    spare = 2 + differences // 8
    lowest = np.searchsorted(bands, (percent * sizes + 99) // 100, "right") - 1
    highest = np.searchsorted(bands, sizes, "right") - 1
    places, keys = [], []
    for back in range(int((highest - lowest).max()) + 1):
        band = highest - back
        cut = (band >= lowest) & (differences[band] > 0)
        if not cut.any():
            continue
        segments = (differences + 1 + spare)[band]
        inside = np.flatnonzero(cut.repeat(sizes))
        owner = np.arange(len(sets)).repeat(sizes)[inside]
        # Sets are sorted, so each segment is a run of neighbours.
        segment = ((values[inside] >> np.uint64(32)) * segments[owner].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(
            (np.diff(owner, prepend=-1) != 0) | (np.diff(segment.astype(np.int64), prepend=-1) != 0)
        )
        content = np.add.reduceat(mixed[inside], first)
        label = (band[owner[first]].astype(np.uint64) << np.uint64(32)) + segment[first] + np.uint64(1)
        places.append(owner[first])
        keys.append(_mixed(content + _mixed(label)))
        full = np.bincount(owner[first], minlength=len(sets))
        sparse = np.flatnonzero(cut & (segments - full > spare[band]))
        places.append(sparse)
        keys.append(_mixed(band[sparse].astype(np.uint64) << np.uint64(32)))
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(places), np.concatenate(keys)


def _segment_rows(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        run = frame["n_shingles"].cumsum() // _RUN_SHINGLES
        for _, part in frame.groupby(run):
            places, keys = segment_keys([np.frombuffer(s, "<u8") for s in part["shingles"]], percent)
            yield pd.DataFrame({"shingle": keys.view(np.int64), "node": part["node"].to_numpy()[places]})


def _segments(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every segment, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + (starts - ends + lengths).repeat(lengths)


def similar_links(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Pairs of places that connect what similar pairs connect among ``sets``.

    Each set is compared only with those that nothing has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles, codes, holding = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.arange(len(sets)).repeat(sizes)
    postings = []
    for factor in ORDERS:
        # Rare n-grams first; those of a single set cannot be shared.
        order = np.lexsort(((shingles * factor)[codes], holding[codes], owner))
        place = np.arange(len(codes)) - starts.repeat(sizes)
        first = order[(place < prefix_length(sizes, percent).repeat(sizes)) & (holding[codes[order]] > 1)]
        by_code = first[np.argsort(codes[first], kind="stable")]
        at = np.searchsorted(codes[by_code], np.arange(len(shingles) + 1))
        own = np.searchsorted(owner[first], np.arange(len(sets) + 1))
        postings.append((codes[first], own, owner[by_code], at))
    unreached, queue, links = np.ones(len(sets), bool), [], []
    held = np.zeros(len(shingles), bool)
    for seed in range(len(sets)):
        if not unreached[seed]:
            continue
        unreached[seed] = False
        queue.append(seed)
        while queue:
            here = queue.pop()
            near = unreached & (100 * np.minimum(sizes, sizes[here]) >= percent * np.maximum(sizes, sizes[here]))
            for prefix, own, owners, at in postings:
                mine = prefix[own[here]:own[here + 1]]
                sharing = np.zeros(len(sets), bool)
                sharing[owners[_segments(at[mine], at[mine + 1] - at[mine])]] = True
                near &= sharing
                if not near.any():
                    break
            near = np.flatnonzero(near)
            if not len(near):
                continue
            mine = codes[starts[here]:starts[here] + sizes[here]]
            held[mine] = True
            hits = held[codes[_segments(starts[near], sizes[near])]]
            both = np.add.reduceat(hits, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            held[mine] = False
            near = near[100 * both >= percent * (sizes[near] + sizes[here] - both)]
            unreached[near] = False
            queue.extend(near.tolist())
            links.extend((here, other) for other in near.tolist())
    return np.array(links, np.int64).reshape(-1, 2)


def _group_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    rows = rows.drop_duplicates("node")
    pairs = similar_links([np.frombuffer(s, "<u8") for s in rows["shingles"]], percent)
    nodes = rows["node"].to_numpy()[pairs]
    return pd.DataFrame({"a": nodes[:, 0], "b": nodes[:, 1]})


def _in_several(rows: DataFrame) -> DataFrame:
    """Each ``shingle`` of ``rows`` that several nodes have, with the smallest of them."""
    return settled(
        rows.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"))
        .where("low < high").select("shingle", "low")
    )


def _able(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` of every set whose longer prefix shares enough n-grams with those of other sets.

    N-grams that only one set has there are counted against it, so the prefixes are never joined
    with the n-grams that several sets share.
    """
    alone = (
        sets.mapInPandas(lambda frames: _prefixes(frames, percent), "shingle long, node long")
        .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("high"))
        .where("node = high").groupBy("node").agg(F.count("*").alias("alone"))
    )
    return (
        sets.select("node", "n_shingles").distinct().join(alone, "node", "left")
        .where(F.coalesce("alone", F.lit(0)) < F.expr(f"n_shingles - ({percent} * n_shingles + 99) div 100 + 1"))
        .select("node")
    )


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``cluster`` of every set that may have a partner."""
    sets = sets.where("node IS NOT NULL").select("node", "n_shingles", "shingles")
    able = settled(_able(sets, percent))
    segments = written(
        sets.mapInPandas(lambda frames: _segment_rows(frames, percent), "shingle long, node long")
        .join(small_side(able), "node", "left_semi"),
        "segments",
    )
    links = segments.join(small_side(_in_several(segments)), "shingle").select("node", "low").distinct()
    others = connected_components(links)
    return settled(
        others.select("node", F.col("root").alias("cluster"))
        .union(others.select("root", "root").distinct())
    )


def set_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes of ``sets`` which similar pairs connect.

    ``sets`` has ``doc_id``, ``node`` and ``shingles``; rows with one node have equal sets.
    """
    clusters = _clusters(sets, percent)
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    bins = clusters.count() // CLUSTER_BLOCK + 1
    blocks = F.ceil(F.col("size") / CLUSTER_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        clusters.join(small_side(sizes), "cluster")
        .select("node", blocks.alias("blocks"),
                F.when(blocks > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins)))
                .alias("bin"))
        .select("node", "bin", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("node", "bin", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )
    # One document stands for all with an equal set.
    firsts = sets.join(small_side(clusters), "node").groupBy("node").agg(F.min("doc_id").alias("_first"))
    wanted = settled(dealt.join(firsts, "node"))
    return (
        sets.select("doc_id", "node", "shingles").join(small_side(wanted), "node").where("doc_id = _first")
        .select("bin", "left", "right", "node", "shingles")
        .groupBy("bin", "left", "right")
        .applyInPandas(lambda rows: _group_links(rows, percent), "a long, b long")
    )


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` has ``doc_id`` and ``text``.  Two documents are linked if the intersection of their
    sets of word n-grams is at least ``percent`` percent of the union; ``component_id`` is the
    smallest id that links reach, the document's own included.  N-grams are compared by 64-bit
    hashes.

    Null and empty texts have no n-grams and stay alone, repeated rows stay and are linked, and an
    empty table gives an empty table.  Rows without an id take no part.
    """
    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sets = written(
        rows.mapInArrow(lambda batches: _set_rows(batches, shingle_words),
                        "doc_id long, n_shingles long, node long, shingles binary"),
        "shingle-sets",
    )
    linked = connected_components(set_links(sets, percent))
    firsts = sets.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    roots = linked.select("root").distinct().select("root", F.col("root").alias("node"))
    members = settled(linked.select("root", "node").union(roots.select("root", "node")))
    rooted = settled(
        firsts.join(small_side(members), "node", "left").where("copies > 1 OR root IS NOT NULL")
        .select("node", "first", F.coalesce("root", "node").alias("root"))
    )
    lowest = settled(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    groups = settled(rooted.join(small_side(lowest), "root").select("node", "component_id"))
    return sets.select("doc_id", "n_shingles", "node").join(small_side(groups), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
