"""Daily price and sentiment features per ticker and trading day.

Stored price rows roll up to one bar per ticker and day, the bar gets a same-day
return, and row windows over the daily bars give moving averages and volatility.
Stored headlines roll up to daily sentiment, which is left-joined onto the price
days.  The heavy work is two aggregations with map-side partial aggregation, so a
ticker holding a large share of the raw rows never lands in one task; the windows
run on the small daily table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.times import parse_news_time, parse_price_time
from marketlens.functions.values import safe_ratio
from marketlens.sources.tables import scan_news, scan_prices

KEY = ["ticker", "date"]
SENTIMENT_COLUMNS = ["avg_sentiment", "num_articles", "positive_ratio"]
OHLCV_COLUMNS = ["day_open", "day_close", "day_high", "day_low", "day_volume"]


def with_price_time(prices: DataFrame) -> DataFrame:
    """Add ``ts`` (zoneless bar time) and its ``date``; both null for bad texts."""
    return prices.withColumn("ts", parse_price_time(F.col("timestamp"))).withColumn(
        "date", F.to_date(F.col("ts"))
    )


def with_news_time(news: DataFrame) -> DataFrame:
    """Add ``published_utc`` (UTC, zone dropped) and its UTC ``date``."""
    return news.withColumn(
        "published_utc", parse_news_time(F.col("published_at"))
    ).withColumn("date", F.to_date(F.col("published_utc")))


def daily_ohlcv(prices: DataFrame, order: str = "arrival") -> DataFrame:
    """One open-high-low-close-volume bar per ticker and day.

    ``order="arrival"`` takes the open of the first and the close of the last
    stored row (by id) that has a value; ``order="event_time"`` orders by the bar
    time, then id.  Rows with an unreadable time are dropped, NaN counts as null,
    and repeated rows all count.
    """
    rows = with_price_time(scan_prices(prices)).where(F.col("date").isNotNull())
    if order == "arrival":
        first_key: Column = F.col("id")
    elif order == "event_time":
        first_key = F.struct(F.col("ts"), F.col("id"))
    else:
        raise ValueError(f"order must be 'arrival' or 'event_time', not {order!r}")

    return rows.groupBy(*KEY).agg(*bar_aggregates(first_key))


def bar_aggregates(order: Column) -> list[Column]:
    """One bar from the rows of a group: first open and last close by ``order``, nulls skipped."""

    def keyed(value: str) -> Column:
        return F.when(F.col(value).isNotNull(), order)

    return [
        F.min_by("open", keyed("open")).alias("day_open"),
        F.max_by("close", keyed("close")).alias("day_close"),
        F.max("high").alias("day_high"),
        F.min("low").alias("day_low"),
        F.coalesce(F.sum("volume"), F.lit(0).cast("bigint")).alias("day_volume"),
    ]


def daily_return(day_open: Column, day_close: Column) -> Column:
    """Same-day open-to-close return; null for a missing or zero open."""
    return safe_ratio(day_close - day_open, day_open)


def by_ticker(n: int) -> Window:
    """The current day-row and the ``n - 1`` day-rows before it, per ticker."""
    return Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)


def rolling_mean(c: str, n: int) -> Column:
    """Mean of ``c`` over ``n`` day-rows; null until ``n`` non-null values are in the window."""
    if n < 1:
        raise ValueError("window length must be at least 1")
    w = by_ticker(n)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def rolling_stddev(c: str, n: int) -> Column:
    """Sample standard deviation of ``c`` over ``n`` day-rows, null until full."""
    w = by_ticker(n)
    return F.when(F.count(c).over(w) == n, F.stddev_samp(c).over(w))


def with_return(daily: DataFrame) -> DataFrame:
    return daily.withColumn(
        "daily_return", daily_return(F.col("day_open"), F.col("day_close"))
    )


def with_indicators(daily: DataFrame, short: int = 7, long: int = 14, vol: int = 7) -> DataFrame:
    """Add ``ma_7``, ``ma_14`` and ``volatility_7``; one window exchange for all three."""
    return daily.select(
        "*",
        rolling_mean("day_close", short).alias("ma_7"),
        rolling_mean("day_close", long).alias("ma_14"),
        rolling_stddev("daily_return", vol).alias("volatility_7"),
    )


def score_sum(score: str = "sentiment_score") -> Column:
    """Sum of scores in exact decimals, so it never depends on the order of the rows."""
    return F.sum(F.col(score).try_cast("decimal(28,18)"))


def daily_sentiment(news: DataFrame, with_rows: bool = False) -> DataFrame:
    """Mean score, scored count and positive share per ticker and UTC day.

    A null label counts as not positive; rows without a readable publish time are
    dropped.  ``with_rows`` adds ``news_rows``, the count of all rows.
    """
    rows = with_news_time(scan_news(news)).where(F.col("date").isNotNull())
    aggs = [
        F.try_divide(
            score_sum().cast("double"), F.count("sentiment_score").cast("double")
        ).alias("avg_sentiment"),
        F.count("sentiment_score").alias("num_articles"),
        F.avg(
            F.when(F.col("sentiment_label").eqNullSafe("positive"), 1.0).otherwise(0.0)
        ).alias("positive_ratio"),
    ]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("news_rows"))
    return rows.groupBy(*KEY).agg(*aggs)


def join_price_sentiment(prices_daily: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left equi-join on exact (ticker, date): price days drive, news-only days drop."""
    return prices_daily.join(sentiment.select(*KEY, *SENTIMENT_COLUMNS), KEY, "left")


def fill_missing_sentiment(df: DataFrame) -> DataFrame:
    """Sentiment columns 0 where null; price indicators keep their nulls."""
    return df.fillna(0, subset=SENTIMENT_COLUMNS)


FEATURE_COLUMNS = [
    "ticker",
    "date",
    *OHLCV_COLUMNS,
    "daily_return",
    "ma_7",
    "ma_14",
    "volatility_7",
    *SENTIMENT_COLUMNS,
]


def price_indicators(prices: DataFrame, order: str = "arrival") -> DataFrame:
    """Daily bars with return, moving averages and volatility."""
    return with_indicators(with_return(daily_ohlcv(prices, order)))


def joined_features(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Daily bars, indicators and (unfilled) sentiment.

    The join runs on the two daily aggregates, which are both hash-partitioned on
    (ticker, date), so it adds no exchange; the windows follow on the joined rows.
    """
    daily = with_return(daily_ohlcv(prices))
    joined = join_price_sentiment(daily, daily_sentiment(news))
    return with_indicators(joined).select(*FEATURE_COLUMNS)


def daily_features(prices: DataFrame, news: DataFrame) -> DataFrame:
    """One feature row per ticker and trading day: the main table of the library."""
    return fill_missing_sentiment(joined_features(prices, news))


def moving_average(prices: DataFrame, n: int = 7) -> DataFrame:
    """Mean daily close over ``n`` day-rows per ticker (``ma``)."""
    daily = daily_ohlcv(prices)
    return daily.select(*KEY, rolling_mean("day_close", n).alias("ma"))


def next_session_sentiment(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Daily sentiment in which news of a day without trading counts for the ticker's next trading day.

    Headlines are summed up per day first; the trading day is then looked up among the ticker's days
    alone.  News after a ticker's last trading day counts nowhere yet.  ``carried_rows`` tells how
    many headlines come from earlier days.
    """
    positive = F.when(F.col("sentiment_label").eqNullSafe("positive"), 1).otherwise(0)
    daily = with_news_time(scan_news(news)).where(F.col("date").isNotNull()).groupBy(*KEY).agg(
        score_sum().alias("scores"), F.count("sentiment_score").alias("scored"),
        F.sum(positive).alias("positive"), F.count(F.lit(1)).alias("rows"),
    )
    sessions = daily_ohlcv(prices).select(*KEY, F.col("date").alias("session"))
    onwards = Window.partitionBy("ticker").orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    placed = sessions.join(daily, KEY, "full").withColumn("session", F.min("session").over(onwards))
    summed = placed.where(F.col("session").isNotNull()).groupBy("ticker", "session").agg(
        F.sum("scores").alias("scores"), F.sum("scored").alias("scored"),
        F.sum("positive").alias("positive"), F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("date") < F.col("session"), F.col("rows"))).alias("carried"),
    )
    mean = F.try_divide(F.col("scores").cast("double"), F.col("scored").cast("double"))
    return summed.select(
        "ticker", F.col("session").alias("date"),
        F.coalesce(mean, F.lit(0.0)).alias("avg_sentiment"),
        F.coalesce("scored", F.lit(0)).cast("long").alias("num_articles"),
        F.coalesce(F.try_divide("positive", "rows"), F.lit(0.0)).alias("positive_ratio"),
        F.coalesce("carried", F.lit(0)).cast("long").alias("carried_rows"),
    )
