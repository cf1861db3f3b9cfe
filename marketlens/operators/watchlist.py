"""The configured ticker list and joins against it.

The watchlist is configuration: a fixed list that does not grow with the data.
Joins against it broadcast it once its row count has been checked against a
bound; beyond the bound the planner is left to pick a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table (watchlist, lexicon, modifiers) that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def normalize_ticker(c):
    """Trim surrounding white space and upper-case a configured ticker."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def watchlist_tickers(watchlist: DataFrame) -> DataFrame:
    """Configured tickers, trimmed and upper-cased, each once."""
    return (
        watchlist.select(normalize_ticker(F.col("ticker")).alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def filter_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows of ``df`` whose exact ticker is on the watchlist."""
    return df.join(bounded_broadcast(watchlist_tickers(watchlist)), "ticker", "left_semi")
