"""Readers for the stored tables, the landed inputs and the side tables.

Every table is read with its explicit schema from ``<folder>/<name>.parquet``; a
reader never infers types.  Scans only declare the read: Catalyst prunes the
columns a query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.values import nan_to_null


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table kept in its own folder (or file) at ``path``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def scan_prices(prices: DataFrame) -> DataFrame:
    """Every stored price row; NaN prices become null, nothing is dropped."""
    return prices.select(
        "id",
        "ticker",
        "timestamp",
        *[nan_to_null(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        "volume",
    )


def scan_news(news: DataFrame) -> DataFrame:
    """Every stored headline row; a NaN score becomes null, nothing is dropped."""
    return news.select(
        "id",
        "ticker",
        "headline",
        "source",
        "published_at",
        nan_to_null(F.col("sentiment_score")).alias("sentiment_score"),
        "sentiment_label",
        "fetched_at",
    )


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed price bars, every row as landed (NaN stays NaN)."""
    return read_table(spark, folder, "price_bars")


def read_landed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Landed files of table ``name`` in Parquet, CSV (with a header) or JSON lines.

    The schema is always the table's fixed schema; times in text formats are read
    as zoneless ``yyyy-MM-dd HH:mm:ss`` (or ISO 8601) wall-clock values.
    """
    reader = spark.read.schema(schemas.TABLES[name])
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported format {fmt!r}")
