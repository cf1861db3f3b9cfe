"""Finding benchmark passages in a corpus.

Benchmark items are cut into windows of consecutive normalised words.  The windows form a hash set
that is broadcast after a check of its size (a larger set is joined by a shuffle), every word
window of every document is looked up in it, and a second, independent hash verifies each hit.
The words under the hits are then counted per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import ascii_lower, settled, small_side

# Words: ASCII letters and digits, and every character beyond ASCII.  The classes list what they
# match; their negated forms take many times longer.
TOKEN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
ANY_CASE_TOKEN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

WINDOW = 10


def normalised_words(text: Column) -> Column:
    """Lower-case words without punctuation; an empty array for null."""
    return F.coalesce(
        F.regexp_extract_all(ascii_lower(text), F.lit(TOKEN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def _window_keys(words: Column, start: Column, most: int, length: Column) -> list[Column]:
    """Two independent hashes of a window's length and its words from the 0-based ``start``.

    Hashes skip nulls, so places beyond the last word add nothing.
    """
    parts = [F.get(words, start + i) for i in range(most)]
    return [F.xxhash64(length, *parts), F.xxhash64(-length, *parts)]


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window: ``_length``, two hashes and the ``_items`` that hold it."""
    length = F.least(F.size("_words"), F.lit(window))
    first, second = _window_keys(F.col("_words"), F.col("_start"), window, F.col("_length"))
    return (
        items.select("item_id", normalised_words("text").alias("_words"))
        .select("item_id", "_words", length.alias("_length"),
                F.posexplode("_words").alias("_start", "_word"))
        .where("_start + _length <= size(_words)")
        .select("_length", first.alias("_hash"), second.alias("_check"), "item_id")
        .groupBy("_length", "_hash", "_check")
        .agg(F.collect_set("item_id").alias("_items"))
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every document what it shares with the benchmark ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  A window is
    ``window`` consecutive words of an item, or all words of a shorter item.  Added columns:
    ``n_words``, ``n_hit`` (words inside at least one found window) and ``items`` (the ids of
    items with found windows, sorted as strings).

    Null texts have no words; an item without words is never found, and one without an id is found
    but not named.  Repeated rows get equal results, also where rows share an id but not a text.
    Empty tables on either side give zeros.  Columns of ``docs`` named like an added one are
    replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    windows = settled(benchmark_windows(items, window))
    lengths = sorted(r[0] for r in windows.select("_length").distinct().collect()) or [window]
    text_hash = F.xxhash64("text")
    placed = docs.select(
        F.col("doc_id").alias("_id"), text_hash.alias("_text"),
        normalised_words("text").alias("_words"),
    ).select("_id", "_text", "_words", F.posexplode("_words").alias("_start", "_word"))
    candidates = [
        F.struct(F.lit(n).alias("_length"), first.alias("_hash"), second.alias("_check"))
        for n in lengths
        for first, second in [_window_keys(F.col("_words"), F.col("_start"), n, F.lit(n))]
    ]
    hits = (
        placed.select("_id", "_text", "_start", F.inline(F.array(*candidates)))
        .join(small_side(windows), ["_length", "_hash", "_check"])
        .groupBy("_id", "_text")
        .agg(
            F.collect_set(
                F.struct("_start", (F.col("_start") + F.col("_length")).alias("_end"))
            ).alias("_spans"),
            F.array_distinct(F.flatten(F.collect_list("_items"))).alias("_items"),
        )
        .select(
            "_id", "_text", covered(F.col("_spans")).alias("n_hit"),
            F.array_sort(F.transform("_items", lambda i: i.cast("string"))).alias("items"),
        )
    )
    return (
        docs.withColumn("_text", text_hash).alias("d")
        .join(small_side(settled(hits)).alias("h"),
              F.expr("d.doc_id <=> h._id AND d._text = h._text"), "left")
        .select(
            *[F.col(f"d.`{c}`") for c in docs.columns],
            F.coalesce(F.regexp_count("d.text", F.lit(ANY_CASE_TOKEN)), F.lit(0)).cast("long")
            .alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def covered(spans: Column) -> Column:
    """Number of places inside at least one of the half-open ``spans`` (start, end)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["_end"])
        return F.struct(
            end.alias("end"),
            (done["n"] + end - F.greatest(done["end"], span["_start"])).alias("n"),
        )

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["n"])


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with a benchmark item, columns as they were."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    return benchmark_overlap(rows, items, window).where("n_hit = 0").select("_row.*")
