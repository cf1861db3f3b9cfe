"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import run_dir, shared_dir

# A side with at most this many narrow rows may be broadcast: some tens of MB.
MAX_BROADCAST_ROWS = 1_000_000

# Text that a task handles at once where it works on whole columns.
BLOCK_BYTES = 1 << 24

# Words: runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the shared checkpoint folder, so that a lost executor
    or a later action never computes them again."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written as a Parquet table below the shared folder.

    Takes less room than a checkpoint, and later steps read only the columns they need.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has few rows, else as it is, for a shuffled join.

    ``df`` should be settled or a stored table, since its rows are counted.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def text_blocks(batch: pa.RecordBatch, rows: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about :data:`BLOCK_BYTES` of ``text`` and at most ``rows`` rows."""
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        sizes = pc.binary_length(part.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        for first, end in zip(starts, [*starts[1:], len(run)]):
            yield part.slice(first, end - first)
