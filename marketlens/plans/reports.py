"""Report jobs: ticker lists, chart series, latest rows, KPIs and headline lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import bars
from marketlens.operators import features as feat
from marketlens.operators import quality
from marketlens.operators import reports as rep
from marketlens.session import run_dir
from marketlens.sources.store import clustered
from marketlens.sources.tables import read_table


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.daily_features(
        read_table(spark, folder, "stock_prices"), read_table(spark, folder, "news_sentiment")
    )


def distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with daily price rows, numbered in code-point order."""
    return rep.distinct_tickers(feat.daily_ohlcv(read_table(spark, folder, "stock_prices")))


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """The newest daily feature row of each ticker."""
    return rep.latest_per_ticker(_features(spark, folder))


def ticker_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker's feature rows, oldest first, numbered by ``seq``."""
    return rep.with_seq(_features(spark, folder)).select(
        "ticker", "seq", "date", "day_close", "daily_return", "ma_7", "ma_14",
        "volatility_7", "avg_sentiment", "num_articles", "positive_ratio",
    )


def price_ma_series(spark: SparkSession, folder: str) -> DataFrame:
    """Data behind the price chart: close and both moving averages per day."""
    daily = feat.price_indicators(read_table(spark, folder, "stock_prices"))
    return rep.with_seq(daily).select("ticker", "seq", "date", "day_close", "ma_7", "ma_14")


def sentiment_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Data behind the overlay chart: daily sentiment beside the close."""
    return rep.with_seq(_features(spark, folder)).select(
        "ticker", "seq", "date", "avg_sentiment", "day_close"
    )


def filter_ticker(spark: SparkSession, folder: str, ticker: str | None = None) -> DataFrame:
    """One ticker's feature rows; by default the first ticker in sorted order.

    The equality filter on the partition column passes through the windows and
    aggregates down to the Parquet scan.
    """
    if ticker is None:
        daily = feat.daily_ohlcv(read_table(spark, folder, "stock_prices"))
        ticker = daily.agg(F.min("ticker")).first()[0]
    return _features(spark, folder).where(F.col("ticker") == F.lit(ticker))


def recent_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest stored headlines of each ticker."""
    return rep.recent_headlines(read_table(spark, folder, "news_sentiment"))


def ticker_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Close, return, sentiment and article count of each ticker's newest day."""
    return rep.ticker_kpis(latest_features(spark, folder))


def approx_unique_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and estimated distinct headlines per ticker and UTC day."""
    return rep.approx_unique_headlines(read_table(spark, folder, "news_sentiment"))


def repolled_bars_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: stored rows, distinct bars, repeats and late arrivals."""
    return rep.repolled_bars_report(read_table(spark, folder, "stock_prices"))


def sentiment_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: correlation of a news day's sentiment with the next day's return."""
    news = read_table(spark, folder, "news_sentiment")
    features = feat.joined_features(read_table(spark, folder, "stock_prices"), news)
    return rep.sentiment_return_correlation(features)


def sentiment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: price days, those with news, and the share with news."""
    return rep.sentiment_coverage(
        feat.daily_ohlcv(read_table(spark, folder, "stock_prices")),
        feat.daily_sentiment(read_table(spark, folder, "news_sentiment")),
    )


def price_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: trading days in its span without a daily bar."""
    return rep.price_day_gaps(feat.daily_ohlcv(read_table(spark, folder, "stock_prices")))


def full_session_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars from every 5-minute bar the polls returned, last poll first."""
    return bars.full_session_ohlcv(read_table(spark, folder, "price_bars"))


def weekly_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Prices and news by ticker and week, written as a table for reporting tools."""
    report = rep.weekly_market_report(
        read_table(spark, folder, "stock_prices"), read_table(spark, folder, "news_sentiment")
    )
    path = f"{run_dir(spark, 'reports')}/weekly_market_report"
    clustered(report, ("ticker", "week_start")).write.parquet(path)
    return spark.read.parquet(path)


def next_session_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment per trading day, with the news of the days before it that had no trading."""
    return feat.next_session_sentiment(
        read_table(spark, folder, "stock_prices"), read_table(spark, folder, "news_sentiment")
    )


def headline_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored article, how far the price moved in the trading hour after it."""
    return rep.headline_price_reaction(
        read_table(spark, folder, "news_sentiment"), read_table(spark, folder, "price_bars")
    )


def bad_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with a price far off its neighbours, written to a quarantine table."""
    path = f"{run_dir(spark, 'quarantine')}/bad_ticks"
    quality.bad_ticks(read_table(spark, folder, "price_bars")).write.parquet(path)
    return spark.read.parquet(path)


def poll_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which news collection stood still for a ticker."""
    return quality.poll_outages(read_table(spark, folder, "news_responses"))
