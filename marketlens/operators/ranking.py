"""Ranking helpers that keep the work distributed.

``with_global_position`` numbers the rows of a DataFrame 1, 2, ... in a total
order without moving them to one partition: a range-partitioned sort puts
contiguous key ranges in order, each row gets its place inside its partition, and
a table with one row per partition (bounded by the partition count, so safe to
broadcast) supplies each partition's offset.  The sorted rows are checkpointed to
the shared folder first, so both passes see the same partitioning even after an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition in the upper bits


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "pos", dtype: str = "long"
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (ties broken arbitrarily)."""
    shared_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1))
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum in a single task is bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranked.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast(dtype))
        .drop("_part", "_offset", "_mid")
    )


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked 1..n inside each group.

    Spark plans ``row_number() <= n`` as a per-partition group limit before the
    shuffle, so a group with very many rows contributes at most ``n`` rows per map
    task to the exchange.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
