"""Feature jobs: daily bars, indicators, daily sentiment and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleanup
from marketlens.operators import features as feat
from marketlens.sources.stored import read_stored
from marketlens.sources.tables import read_table, scan_news, scan_prices


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_prices")


def _news(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_sentiment")


def daily_features(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """For each ticker and trading day: bar, return, averages, volatility, sentiment.

    With ``store``, the rows that ingest jobs have added there count too.
    """
    return feat.daily_features(
        read_stored(spark, folder, "stock_prices", store),
        read_stored(spark, folder, "news_sentiment", store),
    )


def scan_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored price row with NaN prices as null."""
    return scan_prices(_prices(spark, folder))


def scan_news_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored headline row."""
    return scan_news(_news(spark, folder))


def parse_price_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored price time as a zoneless timestamp and its date."""
    return feat.with_price_time(_prices(spark, folder)).select("id", "ts", "date")


def parse_news_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored publish time as a UTC instant without zone, and its UTC date."""
    return feat.with_news_time(_news(spark, folder)).select("id", "published_utc", "date")


def daily_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per ticker and day; open and close in arrival (id) order."""
    return feat.daily_ohlcv(_prices(spark, folder))


def daily_ohlcv_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per ticker and day; open and close in bar-time order."""
    return feat.with_return(feat.daily_ohlcv(_prices(spark, folder), order="event_time"))


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day open-to-close return per ticker and day."""
    return feat.with_return(feat.daily_ohlcv(_prices(spark, folder))).select(
        *feat.KEY, "daily_return"
    )


def ma_7(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row moving average of the daily close."""
    return feat.moving_average(_prices(spark, folder), 7).withColumnRenamed("ma", "ma_7")


def ma_14(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen-row moving average of the daily close."""
    return feat.moving_average(_prices(spark, folder), 14).withColumnRenamed("ma", "ma_14")


def moving_average_n(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """Moving average of the daily close over ``n`` day-rows."""
    return feat.moving_average(_prices(spark, folder), n)


def volatility_7(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row sample standard deviation of the daily return."""
    daily = feat.with_return(feat.daily_ohlcv(_prices(spark, folder)))
    return daily.select(*feat.KEY, feat.rolling_stddev("daily_return", 7).alias("volatility_7"))


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score, scored count and positive share per ticker and UTC day."""
    return feat.daily_sentiment(_news(spark, folder))


def join_price_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Price days with their indicators and unfilled news sentiment."""
    return feat.joined_features(_prices(spark, folder), _news(spark, folder))


def fill_missing_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The joined rows with missing sentiment set to 0."""
    return feat.fill_missing_sentiment(join_price_sentiment(spark, folder))


def dedupe_stored_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One stored price row per ticker and bar time: the one stored last."""
    return cleanup.dedupe_stored_prices(_prices(spark, folder))


def dedupe_stored_news(spark: SparkSession, folder: str) -> DataFrame:
    """One stored headline row per article and ticker: the one stored last."""
    return cleanup.dedupe_stored_news(_news(spark, folder))


def daily_features_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The daily features after removing re-polled bars and re-stored headlines."""
    return feat.daily_features(
        cleanup.dedupe_stored_prices(_prices(spark, folder)),
        cleanup.dedupe_stored_news(_news(spark, folder)),
    )


def news_without_price_days(spark: SparkSession, folder: str) -> DataFrame:
    """News days whose sentiment the feature table loses for lack of a price row."""
    sentiment = feat.daily_sentiment(_news(spark, folder), with_rows=True)
    price_days = feat.daily_ohlcv(_prices(spark, folder)).select(*feat.KEY)
    return sentiment.join(price_days, feat.KEY, "left_anti").select(
        *feat.KEY, F.col("news_rows")
    )
