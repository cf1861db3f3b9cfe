"""The stored price and headline tables as ingestion extends them.

A stored table starts as the table of a data folder, which no job changes.  Whatever jobs add lies
in a store, a folder of their own: scheduled runs, continuous runs, late bulk loads and rewrites all
write numbered batches (see :mod:`marketlens.sources.batches`), and readers see folder and store as
one table.  Ids come from the batch number, so they are unique and grow with arrival whatever jobs
run, and in whatever order.

Beside the stored rows, a batch keeps a row without an id for every poll that was dealt with and
stored nothing.  The polls of a store are therefore known from the store itself, and no poll is ever
stored twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.operators.ids import max_stored_id
from marketlens.operators.watchlist import bounded_broadcast
from marketlens.sources.batches import (
    current_batches,
    finish,
    has_batches,
    is_done,
    newest_per_key,
    read_batches,
    take_number,
)
from marketlens.sources.store import path_exists
from marketlens.sources.tables import read_table, table_path

POLL_KEY = ["poll_id", "ticker"]

# What a store keeps of each row beyond the stored table's own columns.  A poll of prices whose
# newer bars land later gets a row with the next ``version``, which takes the place of the one before.
ROWS = {
    "stock_prices": T.StructType([
        *schemas.STOCK_PRICES.fields,
        T.StructField("poll_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("bad_columns", T.ArrayType(T.StringType())),
    ]),
    "news_sentiment": T.StructType([
        *schemas.NEWS_SENTIMENT.fields,
        T.StructField("poll_id", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]),
}


def stored_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def first_ids_above(spark: SparkSession, folder: str, name: str, store: str) -> int:
    """The greatest id of the folder's table; looked up only for the first batch of a store."""
    if has_batches(spark, stored_path(store, name)):
        return 0
    return max_stored_id(read_table(spark, folder, name))


def with_newest_versions(rows: DataFrame) -> DataFrame:
    """Price rows without those that a later version of their poll has replaced."""
    replaced = rows.where("version > 1").select(*POLL_KEY, (F.col("version") - 1).alias("version"))
    if replaced.isEmpty():
        return rows
    return rows.join(bounded_broadcast(replaced), [*POLL_KEY, "version"], "left_anti")


def store_rows(spark: SparkSession, store: str, name: str,
               before: int | None = None) -> tuple[DataFrame, list[int]]:
    """Every row that ``store`` keeps for table ``name``, and the batches that now make it up."""
    path = stored_path(store, name)
    numbers = current_batches(spark, path, before)
    rows = read_batches(spark, path, ROWS[name], numbers).drop("batch")
    return (with_newest_versions(rows) if name == "stock_prices" else rows), numbers


def read_added(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The stored rows that ``store`` holds of table ``name``."""
    rows, _ = store_rows(spark, store, name)
    return rows.where("id IS NOT NULL").select(*schemas.TABLES[name].fieldNames())


def read_stored(spark: SparkSession, folder: str, name: str, store: str | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` with everything ``store`` adds to it."""
    if store is None:
        return read_table(spark, folder, name)
    added = read_added(spark, store, name)
    if 0 in current_batches(spark, stored_path(store, name)):
        return read_table(spark, folder, name).unionByName(added)
    return added


def read_one_batch(spark: SparkSession, store: str, name: str, number: int) -> DataFrame:
    """The rows that one write stored; none if it found nothing to store."""
    path = stored_path(store, name)
    numbers = [number] if is_done(spark, path, number) else []
    rows = read_batches(spark, path, ROWS[name], numbers)
    return rows.where("id IS NOT NULL").select(*schemas.TABLES[name].fieldNames())


def rejected_price_polls(spark: SparkSession, store: str) -> DataFrame:
    """Polls whose newest bar cannot be stored, as far as their bars have landed."""
    rows, _ = store_rows(spark, store, "stock_prices")
    return rows.where(F.size("bad_columns") > 0).select(
        *POLL_KEY, "bar_time", F.lit("missing_value").alias("reason"), "bad_columns"
    )


def rejected_news_polls(spark: SparkSession, store: str) -> DataFrame:
    """News responses that could not be ingested, with the reason."""
    rows, _ = store_rows(spark, store, "news_sentiment")
    return rows.where("reason IS NOT NULL").select(*POLL_KEY, "http_status", "reason")


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """The stored feature table: each ticker as the last batch that computed it left it."""
    path = stored_path(store, "daily_features")
    numbers = [n for n in current_batches(spark, path) if n]
    if not numbers:
        raise FileNotFoundError(f"no feature table in the store {store}")
    return newest_per_key(read_batches(spark, path, schemas.DAILY_FEATURES, numbers), "ticker", numbers)


def has_features(spark: SparkSession, store: str) -> bool:
    return bool(set(current_batches(spark, stored_path(store, "daily_features"))) - {0})


def save_model(spark: SparkSession, model: PipelineModel, store: str) -> None:
    """Save the direction model of ``store``; once whole, it serves instead of the one before."""
    path = stored_path(store, "direction_model")
    number = take_number(spark, path)
    model.write().save(f"{path}/batch={number}")
    finish(spark, path, number)


def model_path(spark: SparkSession, store: str) -> str | None:
    """The folder of the direction model that ``store`` saved last; None if it has none."""
    path = stored_path(store, "direction_model")
    newest = max(current_batches(spark, path))
    return f"{path}/batch={newest}" if newest else None


def newly_landed(spark: SparkSession, folder: str, name: str, store: str,
                 watchlist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of landed files that no run with ``store`` has read, and the list of all files.

    A file counts as read with its size and time of change, so one that was written again is read
    again; so are all files when the watchlist has changed.  Pass the list to :func:`mark_read` once
    the rows are stored.
    """
    path = table_path(folder, name)
    listed = watchlist.agg(F.bit_xor(F.xxhash64("ticker"))).first()[0]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        .select("path", "modificationTime", "length", F.lit(listed).cast("long").alias("watchlist"))
    )
    seen = f"{store}/read/{name}"
    if not path_exists(spark, seen):
        return read_table(spark, folder, name), files
    new = files.join(spark.read.parquet(seen), files.columns, "left_anti")
    paths = [row.path for row in new.select("path").collect()]
    schema = schemas.TABLES[name]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows, new


def mark_read(files: DataFrame, store: str, name: str) -> None:
    """Remember landed files, so that later runs with ``store`` leave them out."""
    if not files.isEmpty():
        files.coalesce(1).write.mode("append").parquet(f"{store}/read/{name}")
