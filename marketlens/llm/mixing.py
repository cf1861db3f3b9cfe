"""Mixing sources to target weights.

Every source gets a budget of words.  Documents take their place inside their source by a
hash of their id, which is a random but repeatable order, and the source's budget is cut out of
that order: whole passes over the source first (epochs), then the documents up to the point where
the running word count reaches what is left.

The running count never needs a sort of all documents.  The hash range is cut into equal slices;
word totals per source and slice show which slice holds the cut, and only that slice is sorted.
The outcome is one small row per source, which every document then compares itself with, so texts
are never shuffled and a source that holds most of the corpus is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import WORD, settled, small_side

SLICE_BITS = 12  # 4,096 slices of the hash range per source


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float,
                   most_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order (null last) take ``weights`` in turn and share ``share`` times
    all words.  No target exceeds ``most_epochs`` times its source's size; what a capped source
    leaves over goes to the others by weight, until none is above its cap.

    With the sources sorted by cap per weight, the capped ones come first, so running sums give
    for each source the level (target per weight) that holds if exactly the sources before it are
    capped.  The windows run over the per-source table alone.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_cap_per_weight", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share))
        - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onwards)
    return (
        totals.withColumn(
            "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)
        )
        .withColumn("_cap", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("_cap_per_weight", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn(
            "_level",
            F.max(F.when(F.col("_level") <= F.col("_cap_per_weight"), F.col("_level")))
            .over(everything),
        )
        .withColumn(
            "target",
            F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))),
        )
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_epochs: float = 2.0, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """Add to every document how often the mix takes it.

    ``docs`` has ``id_col``, ``text`` and ``source``.  Added columns: ``size`` (words),
    ``source_size``, ``target`` (budget of its source in words) and ``copies``.  Documents are
    taken whole; the one that straddles the end of a budget is taken if at least half of it fits,
    so a source misses its target by half a document at most.  Reruns with one ``seed`` agree.

    A null text has 0 words; a null source is a source of its own; rows with equal id and size
    share one place in the order and are taken together.  An empty table gives an empty table.
    Columns of ``docs`` named like an added one are replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    spot = F.shiftright(key, 64 - SLICE_BITS)
    docs = docs.drop("size", "source_size", "target", "copies")
    slices = settled(
        docs.groupBy("source", spot.alias("_slice")).agg(F.sum(word_count("text")).alias("_words"))
    )
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("_words").alias("source_size")),
        weights, share, most_epochs,
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    plan = targets.withColumn("_epochs", F.coalesce(epochs, F.lit(0)).cast("int")).withColumn(
        "_rest", F.col("target") - F.col("_epochs") * F.col("source_size")
    )
    running = Window.partitionBy("source").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = (
        slices.withColumn("_after", F.sum("_words").over(running))
        .withColumn("_before", F.col("_after") - F.col("_words"))
        .alias("s")
        .join(plan.alias("p"), F.expr("s.source <=> p.source"))
        .where("_rest > 0 AND _before <= _rest AND _rest < _after")
        .select("s.source", F.col("_slice").alias("_cut_slice"), "_before", "_rest")
    )
    reached = settled(reached)
    return _apply_cuts(docs, settled(plan), reached, key, spot, id_col)


def _apply_cuts(docs: DataFrame, plan: DataFrame, reached: DataFrame, key: Column, spot: Column,
                id_col: str) -> DataFrame:
    """Find the last document taken inside each source's cut slice, then mark all documents."""
    in_cut = (
        docs.select("source", "text", F.col(id_col).alias("_id"), key.alias("_key"),
                    spot.alias("_slice")).alias("d")
        .join(small_side(reached).alias("r"),
              F.expr("d.source <=> r.source AND d._slice = r._cut_slice"))
        .select("d.source", "_before", "_rest",
                F.struct("_key", "_id", word_count("text").alias("_size")).alias("_place"))
    )
    running = Window.partitionBy("source").orderBy("_place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    after = F.col("_before") + F.sum("_place._size").over(running)
    last = (
        in_cut.withColumn("_after", after)
        .where(F.col("_after") * 2 - F.col("_place._size") <= F.col("_rest") * 2)
        .groupBy("source").agg(F.max("_place").alias("_last"))
    )
    cuts = settled(
        plan.alias("p")
        .join(reached.alias("r"), F.expr("p.source <=> r.source"), "left")
        .join(last.alias("l"), F.expr("p.source <=> l.source"), "left")
        .select(F.col("p.source").alias("_source"), "source_size", "target", "_epochs",
                "_cut_slice", "_last")
    )
    place = F.struct(key.alias("_key"), F.col(id_col).alias("_id"), F.col("size").alias("_size"))
    once_more = (spot < F.col("_cut_slice")) | (
        (spot == F.col("_cut_slice")) & (place <= F.col("_last"))
    )
    return (
        docs.withColumn("size", word_count("text"))
        .join(small_side(cuts), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("_epochs") + F.coalesce(once_more, F.lit(False)).cast("int"))
        .drop("_source", "_epochs", "_cut_slice", "_last")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as many times as :func:`mix_sources` takes it, columns as they
    were."""
    rows = docs.select(id_col, "text", "source", F.struct("*").alias("_row"))
    return (
        mix_sources(rows, id_col=id_col, **options)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
        .select("_row.*")
    )
