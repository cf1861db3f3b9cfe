"""Stable placement of rows on shards through a permutation-filled lookup table.

Each shard has its own preference order over the slots of a prime-sized table.  Shards take turns
claiming the first free slot of their order until the table is full, so every shard ends up with
the same number of slots, give or take one.  A row's key hashes to a slot, and the slot names the
shard: one step, whatever the number of shards.  Adding or removing a shard moves few other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime, so that every stride visits all slots


def lookup_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position in ``shards`` of its owner."""
    if not 0 < len(set(shards)) == len(shards) <= table_size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if table_size < 2 or any(table_size % d == 0 for d in range(2, int(table_size**0.5) + 1)):
        raise ValueError(f"table_size must be a prime number, not {table_size}")
    slots, strides = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        slots.append(int.from_bytes(digest[:8], "little") % table_size)
        strides.append(int.from_bytes(digest[8:], "little") % (table_size - 1) + 1)
    owner = [-1] * table_size
    free = table_size
    while free:
        for shard, stride in enumerate(strides):
            while owner[slots[shard]] >= 0:
                slots[shard] = (slots[shard] + stride) % table_size
            owner[slots[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_owners(spark: SparkSession, shards: Sequence[str],
                table_size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows: ``slot`` and the ``shard`` that owns it."""
    owner = lookup_table(shards, table_size)
    return spark.createDataFrame(pa.table({
        "slot": pa.array(range(table_size), pa.int32()),
        "shard": pa.array([shards[i] for i in owner], pa.string()),
    }))


def place_on_shards(df: DataFrame, shards: Sequence[str], key: str = "doc_id",
                    table_size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    The table has ``table_size`` rows of a few bytes, so broadcasting it is safe at any data size,
    and rows are placed where they are, without a shuffle.  Rows with equal keys share a shard; a
    null key has a shard too.  Columns of ``df`` named ``slot`` or ``shard`` are replaced.
    """
    placed = df.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    )
    return placed.join(F.broadcast(slot_owners(df.sparkSession, shards, table_size)), "slot") \
        .select(*placed.columns, "shard")
