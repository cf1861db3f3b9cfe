"""Near-duplicate documents by SimHash, found through a popcount embedding.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The Manhattan distance of
two embeddings never exceeds the number of differing bits, so fingerprints within ``d`` bits lie
within distance ``d`` of each other.  With the segments dealt into ``d + 4`` blocks, at least four
blocks then have distance zero: the pair shares a cell in the grid that these four blocks span.
One grid per choice of four blocks therefore finds every pair, and only cell mates are compared,
exactly, bit by bit.  Four equal blocks rather than fewer mean more grids but far fewer cell mates
by chance, whose number grows with the square of the corpus.

A cell yields the links of a spanning tree rather than all its pairs, which is enough to connect
its members.  Very full cells are compared in blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.shared import settled, small_side, written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CELL_BLOCK = 50_000  # fingerprints of one cell that a task compares with as many others

_EVEN_BITS = 0x5555555555555555
_SEGMENTS = 32
_EQUAL_BLOCKS = 4
_HASHES_AT_ONCE = 1 << 16
_FEW = 8  # cells up to this size are compared pair by pair


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit is set if more than half the shingle hashes set it.

    Words are split at ASCII white space, with A-Z in lower case.  A text with fewer words than a
    shingle is one shingle; null or no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        stop = min(n, start + _HASHES_AT_ONCE)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
             for i in range(start, stop)),
            np.uint64, stop - start,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def embedding(bits: Column) -> Column:
    """The bit counts of the 32 two-bit segments, two bits each, packed like the fingerprint."""
    high = F.shiftrightunsigned(bits, 1)
    twos = F.shiftleft(high.bitwiseAND(bits).bitwiseAND(F.lit(_EVEN_BITS)), 1)
    return twos.bitwiseOR(high.bitwiseXOR(bits).bitwiseAND(F.lit(_EVEN_BITS)))


def _grid_masks(max_distance: int) -> list[int]:
    """For each choice of four blocks, the bits of the embedding that lie in them (signed)."""
    dealt = np.array_split(np.arange(_SEGMENTS), max_distance + _EQUAL_BLOCKS)
    blocks = [sum(3 << (2 * int(s)) for s in segments) for segments in dealt]
    masks = [sum(chosen) for chosen in combinations(blocks, _EQUAL_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one column ``bits`` without repeats.  The result has the columns ``a`` and
    ``b``; not every close pair is listed, but every close pair is connected through listed ones.
    """
    in_grids = F.array(*[
        F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
        for i, mask in enumerate(_grid_masks(max_distance))
    ])
    cells = distinct.select("bits", embedding(F.col("bits")).alias("counts")).select(
        "bits", F.inline(in_grids)
    )
    shared = cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / CELL_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    keys = ["grid", "cell", "left", "right"]
    return (
        cells.join(shared, ["grid", "cell"])
        .select("grid", "cell", "bits", blocks.alias("blocks"))
        .select("grid", "cell", "bits", own.alias("own"),
                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("grid", "cell", F.least("own", "other").alias("left"),
                F.greatest("own", "other").alias("right"), "bits")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(lambda frames: _cell_links(frames, keys, max_distance), "a long, b long")
        .distinct()
    )


def _cell_links(frames: Iterator[pd.DataFrame], keys: list[str],
                max_distance: int) -> Iterator[pd.DataFrame]:
    """Links inside each run of rows with equal ``keys``; a run may go on in the next frame."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(last.sum())
        if not cut and held and (held[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
            held.append(frame)
            continue
        ready = pd.concat([*held, frame.iloc[:cut]])
        held = [frame.iloc[cut:]]
        yield _links(ready, keys, max_distance)
    if held:
        yield _links(pd.concat(held), keys, max_distance)


def _links(rows: pd.DataFrame, keys: list[str], max_distance: int) -> pd.DataFrame:
    bits = rows["bits"].to_numpy().view(np.uint64)
    changed = np.zeros(len(rows), bool)
    for key in keys:
        values = rows[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    run = np.cumsum(changed)
    sizes = np.bincount(run) if len(rows) else np.zeros(0, int)
    starts = np.cumsum(sizes) - sizes
    pairs = [
        _spanning_links(bits[s:s + n], max_distance) + s
        for s, n in zip(starts[sizes > _FEW], sizes[sizes > _FEW])
    ]
    few = np.flatnonzero(sizes[run] <= _FEW) if len(rows) else np.zeros(0, int)
    for step in range(1, _FEW):
        left, right = few[:-step], few[step:]
        near = (run[left] == run[right]) & (
            np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        )
        pairs.append(np.stack([left[near], right[near]], axis=1))
    found = bits.view(np.int64)[np.concatenate(pairs)]
    return pd.DataFrame({"a": found.min(axis=1), "b": found.max(axis=1)})


def _spanning_links(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Index pairs that connect what is connected among ``bits`` by steps of ``max_distance``.

    Each fingerprint is compared only with those that nothing has reached yet, so a dense group
    costs a few passes over its members.
    """
    pairs = [np.empty((0, 2), np.int64)]
    rest, reached = np.arange(len(bits)), []
    while len(rest):
        if not reached:
            reached.append(int(rest[0]))
            rest = rest[1:]
        at = reached.pop()
        near = np.bitwise_count(bits[rest] ^ bits[at]) <= max_distance
        found = rest[near]
        if len(found):
            pairs.append(np.stack([np.full(len(found), at), found], axis=1))
            reached.extend(found.tolist())
            rest = rest[~near]
    return np.concatenate(pairs)


def fingerprint_groups(marked: DataFrame, max_distance: int = MAX_DISTANCE,
                       id_col: str = "doc_id") -> DataFrame:
    """One row per distinct ``bits`` of ``marked``: its group's ``root`` and ``component_id``.

    ``root`` is the smallest fingerprint of the group, ``component_id`` the smallest ``id_col``
    (null only if all ids are).  Copies meet here as counts of one fingerprint, so a group of
    exact copies costs no more than a single document.
    """
    firsts = settled(marked.groupBy("bits").agg(F.min(id_col).alias("_first")))
    roots = connected_components(fingerprint_links(firsts.select("bits"), max_distance))
    rooted = firsts.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    lowest = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    return settled(rooted.join(lowest, "root").select("bits", "root", "component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``docs`` has ``doc_id`` and ``text``.  Documents belong together if a chain of fingerprints
    connects them in steps of at most ``max_distance`` bits.  Null and empty texts share the
    fingerprint zero; repeated rows stay, in one group.  An empty table gives an empty table.
    """
    bits = fingerprints(F.col("text"), shingle_words)
    marked = settled(docs.select("doc_id", bits.alias("bits")))
    groups = fingerprint_groups(marked, max_distance)
    return marked.join(small_side(groups), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near-duplicates: the document with the smallest id of each group stays.

    Where several rows share the kept id, one of them stays.  The rows are written with their
    fingerprints, so each text is read once and rows are picked by a narrow key.
    """
    marked = written(docs.withColumn("_bits", fingerprints(F.col("text"), shingle_words)), "fingerprinted")
    ids = marked.select("doc_id", F.col("_bits").alias("bits"))
    groups = fingerprint_groups(ids, max_distance)
    repeated = settled(
        ids.join(small_side(groups), "bits").where("doc_id <=> component_id")
        .groupBy("root").agg(F.count("*").alias("n")).where("n > 1")
        .select(F.col("root").alias("_root"))
    )
    kept = (
        marked.join(small_side(groups.toDF("_bits", "_root", "_first")), "_bits")
        .where("doc_id <=> _first")
    )
    once = kept.join(small_side(repeated), "_root", "left_anti")
    several = kept.join(small_side(repeated), "_root").dropDuplicates(["_root"])
    return once.select(*docs.columns).union(several.select(*docs.columns))
