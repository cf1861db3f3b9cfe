"""Connected components of a graph whose links are rows.

Every round replaces each node's links by links to the smallest node it knows of, first among all
neighbours (large star), then among the smaller ones (small star).  Components become stars after
a few rounds, whatever their shape, and a node with very many neighbours only ever takes part in
minimums and joins, never in a collected group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is not a root.

    ``links`` has two columns of one orderable type; direction, repeats, self-links and links with
    a null end do not matter.
    """
    a, b = links.columns
    edges = settled(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where((F.col(a) != F.col(b)))
        .distinct()
    )
    state = None
    while True:
        edges = settled(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return edges
        state = now


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select("node", "root").union(edges.select("root", "node")).toDF("at", "to")
    lowest = both.groupBy("at").agg(F.min("to").alias("low"))
    return (
        both.where("to > at").join(lowest, "at")
        .select(F.col("to").alias("node"), F.least("at", "low").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(lowest, "node").where("root > low").select("root", "low")
    return lowest.union(moved).toDF("node", "root").distinct()
