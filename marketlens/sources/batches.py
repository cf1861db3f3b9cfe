"""Tables kept as numbered batches, which several jobs may extend.

Every write takes the next number and fills a folder of its own, ``batch=<number>``.  It counts once
its entry in ``_done`` exists, so readers see all of a write or nothing.  A write can take the place
of earlier batches, which its entry then lists: a corrected copy of the table, or several small
batches folded into one.  Number 0 stands for the rows that a table had before its first batch.

A write may have a name.  A job that starts again under the same name gets its old number: it fills
the folder again if the write was not finished, and leaves it alone if it was.
"""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.store import file_system, path_exists

# Batch n owns the ids from n * ID_BLOCK on, so no two writes ever give out the same id.
ID_BLOCK = 1 << 40

# Batches that replace nothing are folded into one when there are this many.
FOLD_AT = 50

_writers: dict[str, threading.RLock] = defaultdict(threading.RLock)


def writing(path: str) -> threading.RLock:
    """A lock for writers of the table at ``path``: the jobs of one application take turns, so each
    knows what the one before has stored."""
    return _writers[path.rstrip("/")]


def _entries(spark: SparkSession, folder: str) -> dict[int, int]:
    """The numbers that have a file in ``folder``, with its length."""
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        return {}
    files = {s.getPath().getName(): s.getLen() for s in fs.listStatus(path)}
    return {int(name): size for name, size in files.items() if name.isdigit()}


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all."""
    fs, part = file_system(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(part)
    out.write(bytearray(text, "utf-8"))
    out.close()
    fs.rename(part, file_system(spark, path)[1])


def _read_text(spark: SparkSession, path: str) -> str:
    fs, file = file_system(spark, path)
    stream = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def take_number(spark: SparkSession, path: str, name: str | None = None,
                above: int | None = None) -> int:
    """The number of the next write to the table at ``path``, or the one that ``name`` took before.

    The first write's ids lie above ``above``, the greatest id that the table had at the start.
    """
    record = f"{path}/_names/{quote(name, safe='')}" if name else None
    if record and path_exists(spark, record):
        return int(_read_text(spark, record))
    number = max([(above or 0) // ID_BLOCK, *_entries(spark, f"{path}/_taken")]) + 1
    while not _create(spark, f"{path}/_taken/{number}"):
        number += 1
    if record:
        _write_text(spark, record, str(number))
    return number


def _create(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if another writer has."""
    fs, file = file_system(spark, path)
    try:
        fs.create(file, False).close()
    except Py4JJavaError:
        if fs.exists(file):
            return False
        raise
    return True


def has_batches(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_taken")


def is_done(spark: SparkSession, path: str, number: int) -> bool:
    return path_exists(spark, f"{path}/_done/{number}")


def write_batch(df: DataFrame, path: str, number: int, replaces: Iterable[int] = ()) -> None:
    """Write batch ``number``, which takes the place of the batches that ``replaces`` names.

    Rebalancing lets adaptive execution write a few files of the advisory size rather than one
    small file per shuffle partition.
    """
    df.hint("rebalance").write.mode("overwrite").parquet(f"{path}/batch={number}")
    finish(df.sparkSession, path, number, replaces)


def finish(spark: SparkSession, path: str, number: int, replaces: Iterable[int] = ()) -> None:
    """Let batch ``number`` count, now that its folder is whole."""
    _write_text(spark, f"{path}/_done/{number}", " ".join(map(str, sorted(replaces))))


def current_batches(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """The batches that make up the table now, or those of them numbered below ``before``.

    Of two writes that replace the same batch the lower number counts and the other is left out,
    with everything it replaced back in its place, so no row is lost or doubled.
    """
    current = {0}
    for number, size in sorted(_entries(spark, f"{path}/_done").items()):
        if before is not None and number >= before:
            break
        replaced = set(map(int, _read_text(spark, f"{path}/_done/{number}").split())) if size else set()
        if replaced <= current:
            current = current - replaced | {number}
    return sorted(current)


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 numbers: Iterable[int]) -> DataFrame:
    """The rows of the given batches with their number in ``batch``; no other folder is opened."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    folders = [f"{path}/batch={n}" for n in numbers if n]
    if not folders:
        return spark.createDataFrame([], full).where(F.lit(False))
    return spark.read.schema(full).option("basePath", path).parquet(*folders)


def fold_small(spark: SparkSession, path: str, schema: T.StructType, at: int = FOLD_AT) -> None:
    """Copy the batches that replace nothing into one, once there are ``at`` of them.

    The result of a fold is not folded again, so a row is copied once at most.
    """
    sizes = _entries(spark, f"{path}/_done")
    small = [n for n in current_batches(spark, path) if n and not sizes[n]]
    if len(small) >= at:
        rows = read_batches(spark, path, schema, small).drop("batch")
        write_batch(rows, path, take_number(spark, path), small)


def newest_per_key(rows: DataFrame, key: str, numbers: list[int]) -> DataFrame:
    """For each ``key`` the rows of the last of the given batches that has it.

    Only the later batches are searched for keys; their keys must be few enough to broadcast or are
    joined by a shuffle, as Spark measures them.
    """
    if len(numbers) > 1:
        later = rows.where(F.col("batch") > numbers[0]).groupBy(key).agg(F.max("batch").alias("_last"))
        rows = rows.join(later, key, "left").where("_last IS NULL OR batch = _last").drop("_last")
    return rows.drop("batch")
