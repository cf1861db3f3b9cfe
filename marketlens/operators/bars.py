"""Price poll operators: newest bar per poll, normalisation, validation.

A poll returns every bar of the session so far; only its newest bar is stored.
The newest bar is picked with an aggregate keyed by (poll_id, ticker), so the
map side keeps one candidate per poll and ticker before the shuffle, however many
bars a busy ticker returns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.times import parse_price_time, wall_clock_text
from marketlens.functions.values import is_missing, nan_to_null
from marketlens.operators.features import bar_aggregates
from marketlens.operators.watchlist import watchlist_tickers

POLL_KEY = ["poll_id", "ticker"]
BAR_VALUES = ["Open", "High", "Low", "Close", "Volume"]
BAR_MINUTES = 5
RAW_COLUMNS = ["ticker", "poll_id", "polled_at", "bar_time", *BAR_VALUES]


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Provider fields to stored names: prices double with NaN as null, volume bigint."""
    return bars.select(
        "ticker",
        "poll_id",
        "bar_time",
        *[nan_to_null(F.col(c)).alias(c.lower()) for c in ("Open", "High", "Low", "Close")],
        nan_to_null(F.col("Volume")).try_cast("bigint").alias("volume"),
    )


def latest_bar(bars: DataFrame) -> DataFrame:
    """The bar with the greatest bar_time of each (poll_id, ticker), values as landed.

    Rows equal in (poll_id, ticker, bar_time) are copies, so the pick is exact.
    """
    others = [c for c in RAW_COLUMNS if c not in (*POLL_KEY, "bar_time")]
    return bars.groupBy(*POLL_KEY).agg(
        F.max("bar_time").alias("bar_time"),
        *[F.max_by(c, "bar_time").alias(c) for c in others],
    ).select(*RAW_COLUMNS)


def with_bad_columns(latest: DataFrame) -> DataFrame:
    """Add ``bad_columns``: names of the five values that are null or NaN, in order."""
    names = F.array(*[F.when(is_missing(F.col(c)), F.lit(c)) for c in BAR_VALUES])
    return latest.withColumn("bad_columns", F.filter(names, lambda x: x.isNotNull()))


def quarantine_price_bars(latest: DataFrame) -> DataFrame:
    """Newest poll bars that must not be stored, with the reason and the bad columns."""
    return (
        with_bad_columns(latest)
        .where(F.size("bad_columns") > 0)
        .select(*POLL_KEY, "bar_time", F.lit("missing_value").alias("reason"), "bad_columns")
    )


def accepted_bars(latest: DataFrame) -> DataFrame:
    """Newest poll bars with all five values present."""
    ok = None
    for c in BAR_VALUES:
        cond = ~is_missing(F.col(c))
        ok = cond if ok is None else ok & cond
    return latest.where(ok)


def format_times(latest: DataFrame) -> DataFrame:
    """Bar time and fetch time as stored second-precision texts."""
    return latest.select(
        *POLL_KEY,
        wall_clock_text(F.col("bar_time")).alias("timestamp"),
        wall_clock_text(F.col("polled_at")).alias("fetched_at"),
    )


def to_stored_prices(accepted: DataFrame, extra: tuple = ()) -> DataFrame:
    """Accepted bars in the stored price layout (``id`` must already be present)."""
    return accepted.select(
        "id",
        "ticker",
        wall_clock_text(F.col("bar_time")).alias("timestamp"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Volume").try_cast("bigint").alias("volume"),
        *extra,
    )


def tickers_without_data(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Watchlist tickers that no landed poll returned a bar for."""
    seen = bars.select("ticker").distinct()
    return watchlist_tickers(watchlist).join(seen, "ticker", "left_anti")


def last_polled_bars(bars: DataFrame) -> DataFrame:
    """Of the rows with one ticker and bar time the one polled last, as it is.

    The choice is an aggregate, so copies of a busy ticker's bars shrink before the shuffle.
    """
    # One number that orders polls by time, then id, keeps the aggregate in hash tables.
    polled = F.unix_micros(F.col("polled_at").cast("timestamp")).cast("decimal(18,0)")
    order = polled * F.lit(Decimal(10**19)) + F.col("poll_id")
    return bars.withColumn("_order", order).groupBy("ticker", "bar_time").agg(
        F.max("poll_id").alias("poll_id"), *[F.max_by(c, "_order").alias(c) for c in BAR_VALUES]
    )


def full_session_ohlcv(bars: DataFrame) -> DataFrame:
    """One bar per ticker and day from every 5-minute bar that polls returned."""
    return (
        normalize_bars(last_polled_bars(bars)).withColumn("date", F.to_date("bar_time"))
        .groupBy("ticker", "date")
        .agg(F.count(F.lit(1)).alias("bars"), *bar_aggregates(F.col("bar_time")))
    )


def finished_bars(bars: DataFrame) -> DataFrame:
    """The bars that were polled after their last minute, so that no value changes any more."""
    return bars.where(F.col("polled_at") >= F.col("bar_time") + F.make_dt_interval(mins=F.lit(BAR_MINUTES)))


def with_final_values(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored price rows with the values of their finished bar, as it was polled last.

    A value that the finished bar lacks stays as stored, and so does a row without such a bar; NaN
    prices become null.  Other columns and the number of rows stay.
    """
    values = [c.lower() for c in BAR_VALUES]
    final = normalize_bars(last_polled_bars(finished_bars(bars))).select(
        F.col("ticker").alias("_ticker"), "bar_time", *[F.col(v).alias(f"_{v}") for v in values]
    ).withColumnRenamed("bar_time", "_bar_time")
    same_bar = (F.col("ticker") == F.col("_ticker")) & (parse_price_time(F.col("timestamp")) == F.col("_bar_time"))
    stored = {v: F.col(v) if v == "volume" else nan_to_null(F.col(v)) for v in values}
    return prices.join(final, same_bar, "left").select(*[
        F.coalesce(f"_{c}", stored[c]).alias(c) if c in stored else c for c in prices.columns
    ])
