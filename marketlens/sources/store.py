"""Stored tables: create, append, and replace-in-full with atomic visibility.

An append adds files to a Parquet folder and never touches earlier ones.  A table
that is replaced in full, such as the feature table, gets a new version folder; a
version is visible once its commit marker is written, so readers see the old or
the new table, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas

_DDL = {
    "stock_prices": (
        "id BIGINT NOT NULL, ticker STRING NOT NULL, timestamp STRING NOT NULL, "
        "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
    ),
    "news_sentiment": (
        "id BIGINT NOT NULL, ticker STRING NOT NULL, headline STRING NOT NULL, "
        "source STRING, published_at STRING, sentiment_score DOUBLE, "
        "sentiment_label STRING, fetched_at STRING"
    ),
}


def create_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Register the two stored tables at ``root`` if absent; safe to repeat."""
    paths = {}
    for name, columns in _DDL.items():
        path = f"{root.rstrip('/')}/{name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'"
        )
        paths[name] = path
    return paths


def append_rows(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the Parquet table at ``path``; earlier files stay untouched.

    The rebalance hint lets adaptive execution cut the output into files of the
    advisory size, instead of one small file per shuffle partition of a batch.
    """
    rows.hint("rebalance").write.mode("append").parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether a replace-in-full table has been written at ``path``."""
    return bool(_committed_versions(spark, path))


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, root = file_system(spark, path)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(
            status.getPath().suffix("/_SUCCESS")
        ):
            versions.append(int(name[2:]))
    return sorted(versions)


def replace_table(df: DataFrame, path: str, keys: tuple[str, ...] = ("ticker", "date")) -> str:
    """Write ``df``, clustered by ``keys``, as the new version of the table at ``path``.

    Returns the version's folder.

    Each version is its own folder ``v=<n>``; the Hadoop output committer writes
    ``_SUCCESS`` only after all files are in place, and readers take the newest
    version that has it.
    """
    spark = df.sparkSession
    versions = _committed_versions(spark, path)
    fs, root = file_system(spark, path)
    existing = []
    if fs.exists(root):
        existing = [
            int(s.getPath().getName()[2:])
            for s in fs.listStatus(root)
            if s.getPath().getName().startswith("v=")
        ]
    version = max(existing + versions + [0]) + 1
    target = f"{path.rstrip('/')}/v={version:08d}"
    clustered(df, keys).write.mode("errorifexists").parquet(target)
    return target


def clustered(df: DataFrame, keys: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, so each file covers a key range.

    Parquet keeps min/max statistics per row group, so a reader filtering one
    ticker skips the files and row groups of all others.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def read_current(spark: SparkSession, path: str, schema=schemas.DAILY_FEATURES) -> DataFrame:
    """The newest committed version of a replace-in-full table."""
    versions = _committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/v={versions[-1]:08d}")
