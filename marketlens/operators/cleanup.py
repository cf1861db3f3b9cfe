"""Optional clean-up of re-stored rows: keep the row stored last of each group.

The stored tables are append-only and every re-poll stores a row again.  Both
operators group on the identifying columns and keep the row with the highest id
through an aggregate, so a ticker with many repeats is pre-aggregated on the map
side instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last_stored(df: DataFrame, keys: list[str]) -> DataFrame:
    """Of each group of rows equal in ``keys`` (null equals null), keep the highest id."""
    others = [c for c in df.columns if c not in keys and c != "id"]
    # Null keys form their own group (as equal values); grouping treats nulls as equal.
    aggs = [F.max_by(c, "id").alias(c) for c in others]
    return df.groupBy(*keys).agg(F.max("id").alias("id"), *aggs).select(*df.columns)


def dedupe_stored_prices(prices: DataFrame) -> DataFrame:
    """One stored price row per exact (ticker, timestamp): the latest stored."""
    return keep_last_stored(prices, ["ticker", "timestamp"])


def dedupe_stored_news(news: DataFrame) -> DataFrame:
    """One stored headline per exact (ticker, headline, source, published_at)."""
    return keep_last_stored(news, ["ticker", "headline", "source", "published_at"])
