"""Token ids as compressed bit planes.

Documents are encoded in ascending id order and their ids are stored as one long sequence.  The
sequence is cut into segments of whole documents, one row each, so any segment can be read, or
written again after a lost executor, on its own.  Inside a segment the ids form blocks of fixed
size.  A block is transposed: bit (or byte) number ``i`` of all its ids becomes plane ``i``.
Planes of the high bits are almost constant and compress to nearly nothing.  Each plane is a
zstandard frame, and the segment's index says where every block starts and how long its planes are.

Segments are rows of a Parquet table, so they live in any store that Spark writes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.shared import settled, small_side

BLOCK_IDS = 65_536
SEGMENT_IDS = 1_000_000
_LEVEL = 3
_CACHED_WORDS = 1_000_000

# A segment: where it belongs, its documents, its index (one entry per block) and its planes.
SEGMENT = (
    "part int, place int, n_ids long, doc_ids array<long>, lengths array<long>, "
    "plane_bits int, blocks array<struct<ids:int,offset:long,planes:array<int>>>, data binary"
)


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space.

    Such a tokenizer never lets a token reach across white space, so a text's ids are those of its
    words in a row, and the ids of a word that was met before need not be worked out again.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._ids: dict[bytes, bytes] = {}

    def _encode(self, word: bytes) -> bytes:
        ids = self._ids.get(word)
        if ids is None:
            found = self._tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
            ids = self._ids[word] = np.array(found, "<u4").tobytes()
        return ids

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for null."""
        if len(self._ids) > _CACHED_WORDS:
            self._ids.clear()
        return b"".join(map(self._encode, (text or "").encode("utf-8").split()))


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    """This Python worker's encoder, kept from task to task with the words it knows."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The compressed planes of a block of 32-bit ids; ``plane_bits`` is 1 or 8."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        columns = np.unpackbits(columns, axis=1, bitorder="little")
        planes = np.packbits(columns.T, axis=1, bitorder="little")
    else:
        planes = np.ascontiguousarray(columns.T)
    packer = zstandard.ZstdCompressor(level=_LEVEL)
    return [packer.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: Sequence[bytes], n: int, plane_bits: int = 8) -> np.ndarray:
    """The ``n`` ids that :func:`to_planes` stored."""
    unpacker = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes])
    if plane_bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n, bitorder="little").T, axis=1,
                           bitorder="little")
        return np.ascontiguousarray(rows).view("<u4").ravel()
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _segment(part: int, place: int, docs: list[tuple[int | None, bytes]], block_ids: int,
             plane_bits: int) -> dict:
    ids = np.frombuffer(b"".join(d for _, d in docs), "<u4")
    blocks, data, offset = [], [], 0
    for start in range(0, len(ids), block_ids):
        block = ids[start:start + block_ids]
        planes = to_planes(block, plane_bits)
        blocks.append({"ids": len(block), "offset": offset, "planes": [len(p) for p in planes]})
        data += planes
        offset += sum(map(len, planes))
    return {
        "part": part, "place": place, "n_ids": len(ids), "doc_ids": [i for i, _ in docs],
        "lengths": [len(d) // 4 for _, d in docs], "plane_bits": plane_bits, "blocks": blocks,
        "data": b"".join(data),
    }


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                    block_ids: int = BLOCK_IDS, segment_ids: int = SEGMENT_IDS,
                    plane_bits: int = 8) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) in ascending id order into a new table at ``path``.

    Every document ends with ``end_id``.  A null text has that id alone; a null ``doc_id`` sorts
    first; rows that repeat an id all stay, in the order of their texts.  ``tokenizer_file`` must
    drop white space and be readable on every executor.  A segment ends with the document that
    fills it, so a very long document makes a long segment of its own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        held, waiting, place = [], 0, 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                held.append((None if doc_id is pd.NA else int(doc_id), encoder(text) + end))
                waiting += len(held[-1][1]) // 4
                if waiting >= segment_ids:
                    yield pd.DataFrame([_segment(part, place, held, block_ids, plane_bits)])
                    held, waiting, place = [], 0, place + 1
        if held:
            yield pd.DataFrame([_segment(part, place, held, block_ids, plane_bits)])

    # Ranges of ids alone: their bounds are sampled through the driver, where texts don't belong.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    ordered.mapInPandas(encode, SEGMENT).write.parquet(path)


def _decoded(frames: Iterator[pd.DataFrame], use: Callable[[np.ndarray], dict],
             ) -> Iterator[pd.DataFrame]:
    """Per document of each segment: its place in the whole sequence and what ``use`` makes of its ids."""
    for frame in frames:
        for row in frame.itertuples():
            ids = []
            for block in row.blocks:
                ends = block["offset"] + np.cumsum([0, *block["planes"]])
                planes = [row.data[a:b] for a, b in zip(ends[:-1], ends[1:])]
                ids.append(from_planes(planes, block["ids"], row.plane_bits))
            ids = np.concatenate(ids)
            ends = np.cumsum(row.lengths)
            yield pd.DataFrame([
                {"doc_id": doc_id, "start": row.start + end - n, "n_tokens": n, **use(ids[end - n:end])}
                for doc_id, n, end in zip(row.doc_ids, row.lengths, ends)
            ]).astype({"doc_id": "Int64"})


def _read(spark: SparkSession, path: str, use: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """Decode all segments, with ``start`` counted over the whole table.

    Running sums take two steps, inside each part and over the parts' totals, so that no task sees
    more than its part's segments or one row per part.
    """
    segments = spark.read.parquet(path)
    sizes = segments.select("part", "place", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("all"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumn("within", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
        .join(parts.withColumn("first", F.coalesce(F.sum("all").over(before), F.lit(0))), "part")
        .select("part", "place", (F.col("first") + F.col("within")).alias("start"))
    )
    return segments.join(small_side(settled(starts)), ["part", "place"]).mapInPandas(
        lambda frames: _decoded(frames, use), f"doc_id long, start long, n_tokens long, {schema}"
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every stored document."""
    return _read(spark, path, lambda ids: {"ids": ids.astype(np.int64)}, "ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    return _read(
        spark, path, lambda ids: {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())},
        "ids_crc32 long",
    )
