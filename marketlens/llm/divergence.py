"""How far the sources of one language differ in the words they use.

Counting works on chunks, the runs of text between white space.  Most documents repeat the same
chunks, so each distinct chunk is split into terms once and its terms are joined back to the places
where it occurs.

Documents are counted in blocks.  A block keeps one row per distinct chunk with the places (the
documents inside the block) and how often it occurs there, packed into bytes.  After the join a
block's rows meet again, which is where a document that has a term in several chunks is counted
once.  Packed rows make the two shuffles far smaller than one row per document and chunk would, and
a block bounds what a task holds, however common a word or large a source is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import ascii_lower, small_side, text_blocks, written
from marketlens.operators.ranking import top_n_per_group

# Terms: runs of ASCII letters and of characters beyond ASCII.
TERM = r"[A-Za-z\x{80}-\x{10FFFF}]+"

MIN_DOCS = 30  # documents of a language that a term must occur in to be compared
TOP_TERMS = 50
UNIT = 1_000_000_000  # shares are whole numbers of billionths
PRIOR = 5  # added to every count

# Chunks with a common term, at about 100 bytes each, that may be broadcast.
MAX_BROADCAST_CHUNKS = 2_000_000

PLACE, COUNT = "<u2", "<u4"  # how a block's places and counts are packed
_BLOCKS_PER_TASK = 1 << 32

_CHUNKS = "block long, chunk string, places binary, counts binary, docs string"


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct chunk of a block, and one that lists the block's documents."""
    first = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    numbers = count(first)
    for batch in batches:
        for docs in text_blocks(batch, rows=1 << 16):
            block = next(numbers)
            split = pc.ascii_split_whitespace(docs.column("text"))
            place = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
            encoded = pc.list_flatten(split).dictionary_encode()
            code = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            pairs, counts = np.unique(code * docs.num_rows + place, return_counts=True)
            code, place = pairs // docs.num_rows, pairs % docs.num_rows
            starts = np.flatnonzero(np.diff(code, prepend=-1))
            chunks = encoded.dictionary.take(pa.array(code[starts]))
            n = len(chunks)

            def packed(values: np.ndarray, kind: str) -> pa.Array:
                values = values.astype(kind)
                offsets = np.append(starts, len(code)) * values.itemsize if n else np.zeros(1)
                offsets = pa.py_buffer(offsets.astype(np.int32))
                return pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(values)])

            listed = json.dumps([docs.column("lang").to_pylist(), docs.column("source").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), chunks, packed(place, PLACE), packed(counts, COUNT),
                 pa.nulls(n, pa.string())],
                ["block", "chunk", "places", "counts", "docs"],
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()),
                 pa.nulls(1, pa.binary()), pa.array([listed])],
                ["block", "chunk", "places", "counts", "docs"],
            )


def _block_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents and occurrences of every term per language and source of one block."""
    listed = json.loads(rows["docs"].dropna().iloc[0])
    group, groups = pd.factorize(pd.MultiIndex.from_arrays(listed))
    found = rows[rows["term"].notna()]
    term, terms = pd.factorize(found["term"])
    lengths = found["places"].map(len).to_numpy(np.int64) // np.dtype(PLACE).itemsize
    place = np.frombuffer(b"".join(found["places"]), PLACE).astype(np.int64)
    times = np.frombuffer(b"".join(found["counts"]), COUNT) * found["times"].to_numpy(np.int64).repeat(lengths)
    pairs, at = np.unique(term.repeat(lengths) * len(group) + place, return_inverse=True)
    times = np.bincount(at, times, len(pairs)).astype(np.int64)
    # One source after the other, so that equal names lie together and compress well.
    key, at = np.unique(group[pairs % len(group)] * len(terms) + pairs // len(group), return_inverse=True)
    names = groups[key // max(len(terms), 1)]
    return pd.DataFrame({
        "lang": names.get_level_values(0), "source": names.get_level_values(1),
        "term": terms.take(key % max(len(terms), 1)), "docs": np.bincount(at, minlength=len(key)),
        "n": np.bincount(at, times, len(key)).astype(np.int64),
    })


def term_counts(docs: DataFrame, min_docs: int = 1) -> DataFrame:
    """``docs`` and ``n``, the documents that hold a ``term`` and its occurrences, per ``lang`` and
    ``source``.

    Terms that fewer than ``min_docs`` documents hold may be left out: a term's documents are at
    most those of its chunks together.
    """
    chunks = written(docs.select("text", "lang", "source").mapInArrow(_chunk_rows, _CHUNKS), "chunks")
    terms = written(
        chunks.where("chunk IS NOT NULL").groupBy("chunk")
        .agg((F.sum(F.octet_length("places")) / np.dtype(PLACE).itemsize).cast("long").alias("docs"))
        .select("chunk", "docs", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
        .select("chunk", "docs", ascii_lower(F.col("term")).alias("term"))
        .groupBy("chunk", "term").agg(F.max("docs").alias("docs"), F.count("*").alias("times")),
        "chunk-terms",
    )
    common = terms.groupBy("term").agg(F.sum("docs").alias("most")).where(F.col("most") >= min_docs)
    looked_up = written(terms.join(common, "term").select("chunk", "term", "times"), "common-terms")
    columns = ["block", "term", "times", "places", "counts", "docs"]
    lists = chunks.where("docs IS NOT NULL").withColumns(
        {"term": F.lit(None).cast("string"), "times": F.lit(None).cast("long")}
    )
    return (
        chunks.where("chunk IS NOT NULL").join(small_side(looked_up, MAX_BROADCAST_CHUNKS), "chunk")
        .select(*columns).union(lists.select(*columns))
        .groupBy("block").applyInPandas(_block_counts, "lang string, source string, term string, docs long, n long")
        .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    )


def _share(n, total, terms):
    """The share of a count in billionths, smoothed, rounded down, plus one; exact for any size."""
    above = (F.lit(UNIT).cast("decimal(10,0)") * (n + PRIOR).cast("decimal(20,0)"))
    return F.lit(1) + F.call_function("div", above, (total + PRIOR * terms).cast("decimal(20,0)"))


def _pair_sums(frames: Iterator[pd.DataFrame], bases: dict[str, dict[str, int]]) -> Iterator[pd.DataFrame]:
    """Summed differences of a task's terms for every two sources of a language.

    ``bases`` has each language's sources with the share of a term that they lack.
    """
    sums = {lang: np.zeros((len(b), len(b)), np.int64) for lang, b in bases.items()}
    places = {lang: {source: i for i, source in enumerate(b)} for lang, b in bases.items()}
    for frame in frames:
        for lang, rows in frame.groupby("lang"):
            shares = np.tile(np.fromiter(bases[lang].values(), np.int64), (len(rows), 1))
            for row, by_source in zip(shares, rows["by_source"]):
                for entry in by_source:
                    row[places[lang][entry["source"]]] = entry["p"]
            for i in range(shares.shape[1]):
                sums[lang][i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
    for lang, b in bases.items():
        names = np.array(list(b), object)
        yield pd.DataFrame({
            "lang": lang, "source": names.repeat(len(b)), "item": np.tile(names, len(b)),
            "value": sums[lang].ravel(),
        })


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    ``docs`` has ``text``, ``lang`` and ``source``, null counting as an empty text.  A language keeps
    the terms that at least ``min_docs`` of its documents hold, and every source gives each kept term
    a smoothed share in billionths.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: in part ``pair`` the summed difference to every other source of the language, in part
    ``term`` the ``top_terms`` terms that the source uses most above the language as a whole.

    Values are exact integers; ties go to the item that sorts first.  Repeated rows all count.  A
    language without kept terms has differences of 0, one with a single source has no pairs, and an
    empty table gives an empty result.  Every source is listed beside every other, so the list of
    sources is taken to be short enough for one task.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = written(term_counts(docs, min_docs), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all_n")).where(
        F.col("docs") >= min_docs
    ).select("lang", "term", "all_n")
    found = written(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "all_n"), "kept")
    langs = found.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_n"))
    groups = written(
        docs.select("lang", "source").distinct()
        .join(found.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("terms", "lang_n", "source_n")]),
        "sources",
    )
    shares = found.join(small_side(groups), ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("source_n"), F.col("terms")).alias("p"),
        _share(F.col("all_n"), F.col("lang_n"), F.col("terms")).alias("q"),
    )
    bases: dict[str, dict[str, int]] = {}
    lacking = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("source_n"), F.col("terms"))).otherwise(0)
    for r in groups.select("lang", "source", lacking.alias("p")).orderBy("lang", "source").collect():
        bases.setdefault(r.lang, {})[r.source] = r.p
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("by_source"))
    schema = "lang string, source string, item string, value long"
    every = [(lang, a, b, 0) for lang, base in bases.items() for a in base for b in base]
    pairs = (
        by_term.mapInPandas(lambda frames: _pair_sums(frames, bases), schema)
        .union(docs.sparkSession.createDataFrame(every, schema))
        .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    terms = shares.where("p > q").select(
        "lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")
    )
    order, by = [F.desc("value"), F.col("item")], ["lang", "source"]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.withColumn("part", F.lit("pair")).unionByName(
        top_n_per_group(terms, by, order, top_terms).withColumn("part", F.lit("term"))
    ).select("lang", "source", "part", "item", "value", "rank")
